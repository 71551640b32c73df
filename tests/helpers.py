"""Small helpers for building rows and comparing results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from paytide.sources import tables

RAW_COLS = [f.name for f in tables.RAW_SCHEMA.fields]


def raw_rows(spark, rows):
    """A raw-table DataFrame from made-up test tuples (transaction_id, user_id, timestamp, amount, currency,
    merchant, merchant_category, card_type[, source_file])."""
    full = [tuple(r) + ("s3://bucket/feed/generated_transactions_2026-01-02.csv",) * (9 - len(r)) for r in rows]
    return spark.createDataFrame(full, tables.RAW_SCHEMA)


def ts(text):
    return dt.datetime.fromisoformat(text)


def norm(value, digits=6):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits)
    return value


def bag(df, digits=6):
    return Counter(tuple(norm(v, digits) for v in row) for row in df.collect())
