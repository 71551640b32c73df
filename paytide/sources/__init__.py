"""Readers and writers at the edges of the jobs: tables, landing area, CSV batch files."""
