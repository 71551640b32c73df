"""Enrichment: tax year, reportability band and discretionary flag per payment."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytide import config
from paytide.functions import dates, labels
from paytide.operators import calendar

ENRICHED_COLUMNS = (
    "amount", "card_type", "currency", "merchant", "merchant_category",
    "transaction_timestamp", "transaction_date", "uk_tax_year",
    "transaction_id", "user_id", "reportability_status", "is_discretionary",
)


def enrich_transactions(staged: DataFrame,
                        calendar_start: _dt.date = config.CALENDAR_START,
                        calendar_end: _dt.date = config.CALENDAR_END) -> DataFrame:
    """One row per staged row; the row count never changes.

    uk_tax_year is the date dimension's value for the payment date: the left
    join on the calendar is replaced by the same rule evaluated in place, with
    null outside the calendar range, so the plan has no join and no shuffle.
    """
    return staged.select(
        "amount", "card_type", "currency", "merchant", "merchant_category",
        "transaction_timestamp", "transaction_date",
        dates.calendar_tax_year("transaction_date", calendar_start, calendar_end).alias("uk_tax_year"),
        "transaction_id", "user_id",
        labels.reportability_status(F.col("amount")).alias("reportability_status"),
        labels.is_discretionary(F.col("merchant_category")).alias("is_discretionary"),
    )


def join_calendar(spark: SparkSession, staged: DataFrame, calendar_start: _dt.date = config.CALENDAR_START,
                  calendar_end: _dt.date = config.CALENDAR_END) -> DataFrame:
    """Staged rows left-joined to the date dimension's uk_tax_year on the payment date.

    The same result as the in-place rule of `enrich_transactions`, for callers
    that keep the calendar as a table. The planner chooses the join.
    """
    cal = calendar.dim_date(spark, calendar_start, calendar_end).select(
        F.col("date_day").alias("transaction_date"), "uk_tax_year")
    return staged.join(cal, "transaction_date", "left")
