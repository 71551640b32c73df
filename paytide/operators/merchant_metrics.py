"""Merchant-quarter performance metrics.

Per merchant and calendar quarter: total spend, rank among the quarter's
merchants (with gaps), and the change against the merchant's previous
*active* quarter. Merchant text is compared exactly.

Plan: partial aggregation to (merchant, year, quarter) penny totals; one
shuffle by quarter for the rank; one shuffle by merchant for the lag. Both
windows run over aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytide.functions import labels, money

MERCHANT_QUARTERLY_COLUMNS = (
    "merchant", "transaction_quarter", "transaction_year", "quarter_total_amount",
    "previous_qtr_total_amount", "current_qtr_merchant_rank", "previous_qtr_merchant_rank",
    "rank_change", "amount_change", "rank_change__label", "amount_change__label",
)


def merchant_quarter_totals(staged: DataFrame) -> DataFrame:
    """merchant, transaction_year, transaction_quarter, total_pennies."""
    d = F.col("transaction_date")
    return (staged
            .groupBy("merchant", F.year(d).alias("transaction_year"), F.quarter(d).alias("transaction_quarter"))
            .agg(F.sum(money.pennies("amount")).alias("total_pennies")))


def quarter_rank_window() -> Window:
    return (Window.partitionBy("transaction_year", "transaction_quarter")
            .orderBy(F.col("total_pennies").desc_nulls_last()))


def rank_totals(totals: DataFrame) -> DataFrame:
    """Add `rk`, the merchant's rank among the quarter's merchants."""
    return totals.withColumn("rk", F.rank().over(quarter_rank_window()))


def metrics_from_ranked(ranked: DataFrame) -> DataFrame:
    """Previous-quarter values and labels over ranked (merchant, year, quarter, total_pennies, rk) rows."""
    by_time = (Window.partitionBy("merchant")
               .orderBy(F.col("transaction_year").asc_nulls_last(), F.col("transaction_quarter").asc_nulls_last()))
    prev = ranked.select("*", F.lag("total_pennies").over(by_time).alias("prev_pennies"),
                         F.lag("rk").over(by_time).alias("prev_rk"))
    c, p = F.col("total_pennies"), F.col("prev_pennies")
    change_pennies = F.when(p != 0, c - p)
    rank_change = (F.col("prev_rk") - F.col("rk")).cast("int")
    return prev.select(
        "merchant",
        F.col("transaction_quarter").cast("int").alias("transaction_quarter"),
        F.col("transaction_year").cast("int").alias("transaction_year"),
        money.to_pounds(c).alias("quarter_total_amount"),
        money.to_pounds(p).alias("previous_qtr_total_amount"),
        F.col("rk").cast("int").alias("current_qtr_merchant_rank"),
        F.col("prev_rk").cast("int").alias("previous_qtr_merchant_rank"),
        rank_change.alias("rank_change"),
        money.to_pounds(change_pennies).alias("amount_change"),
        labels.rank_change_label(rank_change).alias("rank_change__label"),
        labels.amount_change_label(change_pennies).alias("amount_change__label"),
    )


def metrics_from_totals(totals: DataFrame) -> DataFrame:
    return metrics_from_ranked(rank_totals(totals))


def merchant_quarterly_metrics(staged: DataFrame) -> DataFrame:
    """The merchant-quarter fact table from staged (or enriched) rows; currency is ignored."""
    return metrics_from_totals(merchant_quarter_totals(staged))


# The same table in DuckDB SQL over a `raw_transactions` view, for tests.
MERCHANT_QUARTERLY_METRICS_SQL = """
WITH q AS (
  SELECT merchant,
         CAST(year(CAST("timestamp" AS DATE)) AS INTEGER) AS transaction_year,
         CAST(quarter(CAST("timestamp" AS DATE)) AS INTEGER) AS transaction_quarter,
         SUM(CAST(round(CAST(amount AS DECIMAL(24,6)), 2) * 100 AS BIGINT)) AS c
  FROM raw_transactions GROUP BY ALL
), r AS (
  SELECT *, RANK() OVER (PARTITION BY transaction_year, transaction_quarter ORDER BY c DESC NULLS LAST) AS rk
  FROM q
), l AS (
  SELECT *,
    LAG(c) OVER (PARTITION BY merchant ORDER BY transaction_year NULLS LAST, transaction_quarter NULLS LAST) AS pc,
    LAG(rk) OVER (PARTITION BY merchant ORDER BY transaction_year NULLS LAST, transaction_quarter NULLS LAST) AS prk
  FROM r
)
SELECT merchant, transaction_quarter, transaction_year,
  CAST(c AS DOUBLE) / 100.0 AS quarter_total_amount,
  CAST(pc AS DOUBLE) / 100.0 AS previous_qtr_total_amount,
  CAST(rk AS INTEGER) AS current_qtr_merchant_rank,
  CAST(prk AS INTEGER) AS previous_qtr_merchant_rank,
  CAST(prk - rk AS INTEGER) AS rank_change,
  CASE WHEN pc <> 0 THEN CAST(c - pc AS DOUBLE) / 100.0 END AS amount_change,
  CASE WHEN prk - rk IS NULL THEN 'Insufficient Data' WHEN prk = rk THEN 'No Change'
       WHEN prk - rk > 0 THEN 'Rank Improved' ELSE 'Rank Declined' END AS rank_change__label,
  CASE WHEN pc = 0 OR pc IS NULL OR c IS NULL THEN 'Insufficient Data' WHEN c = pc THEN 'No Change'
       WHEN c < pc THEN 'Quarter Total Amount Decreased' ELSE 'Quarter Total Amount Increased' END AS amount_change__label
FROM l
"""
