"""Training-data operators: text cleaning, deduplication, mixing, packing and vector search."""
