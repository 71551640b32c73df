"""Compliance cases: the evidence of all payment screens, gathered per user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide import config
from paytide.functions import money
from paytide.operators import enrich, ledger, screens, staging
from paytide.session import freeze

KINDS = ("high_value", "retry", "split", "structuring", "reportable")


def suspicious_activity_cases(raw: DataFrame) -> DataFrame:
    """One row per user with a payment that any screen flags; repeated loads of a payment count once.

    Payments are numbered first, so that one flagged by several screens is counted once in
    flagged_payments. Only flagged payments are shuffled by user. A null user is a user of its own.
    """
    payments = ledger.raw_dedup_snapshot(raw).select(*config.RAW_COLUMNS)
    payments = payments.withColumn("transaction_id", F.monotonically_increasing_id().cast("string")).transform(freeze)
    staged = staging.stage_transactions(payments)
    bands = enrich.enrich_transactions(staged)
    found = (screens.high_value_screen(staged), screens.rapid_retry_screen(staged), screens.split_payment_windows(payments),
             bands.where(F.col("reportability_status") == config.STRUCTURING_LABEL),
             bands.where(F.col("reportability_status") == config.REPORTABLE_LABEL))
    hits = None
    for kind, rows in zip(KINDS, found):
        part = rows.select("transaction_id", "user_id", "transaction_timestamp", "amount", F.lit(kind).alias("kind"))
        hits = part if hits is None else hits.unionByName(part)
    flagged = hits.groupBy("transaction_id").agg(
        *(F.first(c).alias(c) for c in ("user_id", "transaction_timestamp", "amount")),
        *(F.max((F.col("kind") == k).cast("long")).alias(k) for k in KINDS))
    return flagged.groupBy("user_id").agg(
        *(F.sum(k).alias(f"{k}_payments") for k in KINDS), F.count(F.lit(1)).alias("flagged_payments"),
        money.to_pounds(F.sum(money.pennies("amount"))).alias("flagged_amount"),
        F.min("transaction_timestamp").alias("first_flagged"), F.max("transaction_timestamp").alias("last_flagged"))
