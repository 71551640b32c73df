"""Staging: the raw table in the models' column order, with the event date added."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.functions import dates

STAGED_COLUMNS = (
    "amount", "card_type", "currency", "merchant", "merchant_category",
    "transaction_timestamp", "transaction_date", "transaction_id", "user_id",
)


def stage_transactions(raw: DataFrame) -> DataFrame:
    """One row per raw row; renames `timestamp` and adds its date. Values are copied unchanged."""
    return raw.select(
        "amount", "card_type", "currency", "merchant", "merchant_category",
        F.col("timestamp").alias("transaction_timestamp"),
        dates.event_date("timestamp").alias("transaction_date"),
        "transaction_id", "user_id",
    )
