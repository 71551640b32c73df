"""Multi-step jobs that write tables: loading, rebuilding, incremental updates."""
