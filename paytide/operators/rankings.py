"""Top-k and distribution reports derived from the fact tables.

A limit here is the feature (top k per period), applied with a rank so that
ties at the cut are kept; it never drops rows to save work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytide import config
from paytide.functions import money
from paytide.operators import merchant_metrics, screens, user_metrics
from paytide.operators.ordering import with_counts_around
from paytide.operators.user_metrics import USER_MONTHLY_METRICS_SQL


def top_merchants_per_quarter(staged: DataFrame, k: int = 5) -> DataFrame:
    """Merchants ranked k or better by quarter spend (rank with gaps, ties kept)."""
    totals = merchant_metrics.merchant_quarter_totals(staged)
    ranked = totals.withColumn("rk", F.rank().over(merchant_metrics.quarter_rank_window()))
    keep = (F.col("rk") <= k) & F.col("transaction_year").isNotNull() & F.col("transaction_quarter").isNotNull() \
        & F.col("total_pennies").isNotNull()
    return ranked.where(keep).select(
        F.col("transaction_year").cast("int"), F.col("transaction_quarter").cast("int"), "merchant",
        money.to_pounds("total_pennies").alias("quarter_total_amount"),
        F.col("rk").cast("int").alias("current_qtr_merchant_rank"))


def _user_month_totals(staged: DataFrame) -> DataFrame:
    return (user_metrics.user_month_totals(staged)
            .where(F.col("user_id").isNotNull() & F.col("transaction_month").isNotNull()
                   & F.col("total_pennies").isNotNull()))


def month_value_histogram(totals: DataFrame) -> DataFrame:
    """Per month and distinct total: how many users have it, how many have less and more, and n.

    Ranks and medians of a month are read from this histogram of distinct
    totals. Users with equal totals are counted before anything is ordered, and
    no task has to hold a whole month.
    """
    hist = totals.groupBy("transaction_month", "total_pennies").agg(F.count(F.lit(1)).alias("users"))
    return with_counts_around(hist, "transaction_month", "total_pennies", "users")


def top_users_per_month(staged: DataFrame, k: int = 10) -> DataFrame:
    """Users ranked k or better by month spend (rank with gaps, ties kept), with their share of the month."""
    totals = _user_month_totals(staged)
    best = Window.partitionBy("transaction_month").orderBy(F.col("total_pennies").desc())
    top = totals.withColumn("user_rank", F.rank().over(best)).where(F.col("user_rank") <= k)
    month_sum = totals.groupBy("transaction_month").agg(F.sum("total_pennies").alias("month_pennies"))
    return top.join(month_sum, "transaction_month").select(
        "transaction_month", "user_id", money.to_pounds("total_pennies").alias("month_total_amount"),
        F.col("user_rank").cast("int"),
        money.share("total_pennies", "month_pennies").alias("share_of_month"))


def user_month_percentile(staged: DataFrame) -> DataFrame:
    """Each user-month total's percent rank (ascending, rank with gaps) and the month's exact median."""
    totals = _user_month_totals(staged)
    hist = month_value_histogram(totals)
    n = F.col("n")
    # The median's two middle positions (equal when n is odd), 1-based in ascending order.
    lo_pos, hi_pos = F.floor((n + 1) / 2), F.floor(n / 2) + 1

    def covers(pos):
        return (F.col("below") < pos) & (F.col("below") + F.col("users") >= pos)

    medians = (hist.groupBy("transaction_month")
               .agg(F.max(F.when(covers(lo_pos), F.col("total_pennies"))).alias("lo"),
                    F.max(F.when(covers(hi_pos), F.col("total_pennies"))).alias("hi")))
    ranks = hist.select("transaction_month", "total_pennies",
                        F.when(n > 1, F.col("below") / (n - 1)).otherwise(F.lit(0.0)).alias("percent_rank"))
    return (totals.join(ranks, ["transaction_month", "total_pennies"]).join(medians, "transaction_month")
            .select("user_id", "transaction_month", money.to_pounds("total_pennies").alias("month_total_amount"),
                    "percent_rank", ((F.col("lo") + F.col("hi")) / F.lit(200.0)).alias("median_month_total")))


def high_value_user_months(staged: DataFrame, threshold: float = config.HIGH_VALUE_THRESHOLD) -> DataFrame:
    """User-months with high-value payments beside the month's total and volatility label."""
    hv = (screens.high_value_screen(staged, threshold)
          .groupBy("user_id", F.trunc("transaction_date", "month").alias("transaction_month"))
          .agg(F.count(F.lit(1)).alias("high_value_payments"),
               money.to_pounds(F.sum(money.pennies("amount"))).alias("high_value_amount")))
    metrics = user_metrics.user_monthly_metrics(staged).select(
        "user_id", "transaction_month", "month_total_amount", "coefficient_of_variation__label")
    return (hv.join(metrics, hv.user_id.eqNullSafe(metrics.user_id)
                    & hv.transaction_month.eqNullSafe(metrics.transaction_month), "inner")
            .select(hv.user_id, hv.transaction_month, "high_value_payments", "high_value_amount",
                    "month_total_amount", "coefficient_of_variation__label"))


# DuckDB SQL of the rankings over a `raw_transactions` view, for tests.
_USER_MONTH_TOTALS_SQL = """
WITH t AS (
  SELECT user_id, CAST(date_trunc('month', CAST("timestamp" AS DATE)) AS DATE) AS transaction_month,
         SUM(CAST(round(CAST(amount AS DECIMAL(24,6)), 2) * 100 AS BIGINT)) AS p
  FROM raw_transactions GROUP BY ALL
), u AS (SELECT * FROM t WHERE user_id IS NOT NULL AND transaction_month IS NOT NULL AND p IS NOT NULL)
"""

TOP_USERS_PER_MONTH_SQL = _USER_MONTH_TOTALS_SQL + """
, r AS (SELECT *, RANK() OVER (PARTITION BY transaction_month ORDER BY p DESC) AS user_rank,
               SUM(p) OVER (PARTITION BY transaction_month) AS mp FROM u)
SELECT transaction_month, user_id, p / 100.0 AS month_total_amount, CAST(user_rank AS INTEGER) AS user_rank,
       CASE WHEN mp <> 0 THEN CAST(p AS DOUBLE) / mp END AS share_of_month
FROM r WHERE user_rank <= 10
"""

USER_MONTH_PERCENTILE_SQL = _USER_MONTH_TOTALS_SQL + """
SELECT user_id, transaction_month, p / 100.0 AS month_total_amount,
       PERCENT_RANK() OVER (PARTITION BY transaction_month ORDER BY p) AS percent_rank,
       MEDIAN(p) OVER (PARTITION BY transaction_month) / 100.0 AS median_month_total
FROM u
"""

TOP_MERCHANTS_PER_QUARTER_SQL = """
WITH q AS (
  SELECT merchant, CAST(year(CAST("timestamp" AS DATE)) AS INTEGER) AS transaction_year,
         CAST(quarter(CAST("timestamp" AS DATE)) AS INTEGER) AS transaction_quarter,
         SUM(CAST(round(CAST(amount AS DECIMAL(24,6)), 2) * 100 AS BIGINT)) AS c
  FROM raw_transactions GROUP BY ALL),
r AS (SELECT *, RANK() OVER (PARTITION BY transaction_year, transaction_quarter ORDER BY c DESC NULLS LAST) AS rk
      FROM q)
SELECT transaction_year, transaction_quarter, merchant, c / 100.0 AS quarter_total_amount,
       CAST(rk AS INTEGER) AS current_qtr_merchant_rank
FROM r WHERE rk <= 5 AND transaction_year IS NOT NULL AND transaction_quarter IS NOT NULL AND c IS NOT NULL
"""

HIGH_VALUE_USER_MONTHS_SQL = USER_MONTHLY_METRICS_SQL.replace("\nSELECT user_id, transaction_month,\n", """
, metrics AS (
SELECT user_id, transaction_month,
""", 1) + """)
, hv AS (
  SELECT user_id, CAST(date_trunc('month', CAST("timestamp" AS DATE)) AS DATE) AS transaction_month,
         COUNT(*) AS high_value_payments,
         SUM(CAST(round(CAST(amount AS DECIMAL(24,6)), 2) * 100 AS BIGINT)) / 100.0 AS high_value_amount
  FROM raw_transactions WHERE amount >= 5000 GROUP BY ALL)
SELECT hv.user_id, hv.transaction_month, high_value_payments, high_value_amount, month_total_amount,
       coefficient_of_variation__label
FROM hv JOIN metrics m ON hv.user_id IS NOT DISTINCT FROM m.user_id
 AND hv.transaction_month IS NOT DISTINCT FROM m.transaction_month
"""
