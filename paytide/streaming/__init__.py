"""Structured Streaming jobs over the landing area and the raw table.

Each job takes a streaming DataFrame (landing-object listings or appended
raw rows), writes to folders under a job root and keeps its progress in a
checkpoint there. Micro-batch outputs are written to a folder named after
the batch id and overwritten if the batch is replayed, so a restart after a
failure neither repeats nor loses output. Results are independent of how
rows are grouped into micro-batches.
"""
