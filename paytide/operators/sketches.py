"""Approximate aggregates with stated error bounds, and reproducible sampling.

All of them are mergeable partial aggregations (HyperLogLog, Greenwald-Khanna
quantile summaries, frequent-item counters), so they run map-side and their
cost does not depend on how rows are skewed across keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytide.functions import dates
from paytide.session import freeze

# HyperLogLog sketch size: 2^14 registers, relative standard error about 0.8%.
HLL_LG_K = 14

# Quantile summary accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_users_merchant_quarter(raw: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct paying users per merchant and quarter from a mergeable HLL sketch."""
    d = dates.event_date("timestamp")
    rows = raw.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    sketches = (rows.groupBy("merchant", F.year(d).cast("int").alias("transaction_year"),
                             F.quarter(d).cast("int").alias("transaction_quarter"))
                .agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch")))
    return sketches.select("merchant", "transaction_year", "transaction_quarter",
                           F.hll_sketch_estimate("sketch").cast("double").alias("approx_users"))


def approx_amount_quantiles_category_month(staged: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile amounts per category and month (rank error <= n / accuracy)."""
    rows = staged.where(F.col("amount").isNotNull() & F.col("transaction_date").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = (rows.groupBy("merchant_category", dates.month_start("transaction_date").alias("transaction_month"))
           .agg(F.count(F.lit(1)).alias("payments"), q.alias("q")))
    return agg.select("merchant_category", "transaction_month", "payments",
                      F.col("q")[0].alias("amount_p50"), F.col("q")[1].alias("amount_p90"),
                      F.col("q")[2].alias("amount_p99"))


def heavy_hitter_users(raw: DataFrame, share: float = 0.01, support: float = 0.005) -> DataFrame:
    """Users making at least `share` of all payments.

    A frequent-items pass (Karp-Schenker-Papadimitriou counters, at most
    1/support per task) yields a small superset of every user above `support`;
    only those candidates are then counted exactly, so the estimate is exact
    and no per-user count of the whole population is ever built.
    """
    rows = raw.where(F.col("user_id").isNotNull()).select("user_id")
    n = rows.agg(F.count(F.lit(1)).alias("n"))
    candidates = rows.freqItems(["user_id"], support).select(F.explode("user_id_freqItems").alias("user_id"))
    counts = (rows.join(candidates, "user_id", "left_semi").groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("est_payments")))
    total = n.first()["n"]
    return counts.where(F.col("est_payments") >= F.lit(share * total)).select(
        "user_id", F.col("est_payments").cast("long"))


def _on(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def audit_sample(staged: DataFrame, per_stratum: int = 20, seed: int = 7) -> DataFrame:
    """min(per_stratum, stratum size) rows per category and month, uniformly without replacement.

    Equal rows are counted and numbered, so each has a pseudo-random key of its own that depends only on
    content, number and seed. The sample is a stratum's rows with the smallest keys; each task keeps that
    many at most before anything is shuffled.
    """
    strata = ["merchant_category", "transaction_month"]
    counted = staged.groupBy(*staged.columns).agg(F.count(F.lit(1)).alias("copies"))
    rows = counted.select("*", dates.month_start("transaction_date").alias("transaction_month"),
                          F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
    keyed = rows.withColumn("key", F.xxhash64(F.lit(seed), *staged.columns, "copy"))
    pick = F.row_number().over(Window.partitionBy(*strata).orderBy("key", "copy"))
    out = keyed.withColumn("pick", pick).where(F.col("pick") <= per_stratum)
    return out.select("merchant_category", "transaction_month", "transaction_id", "user_id",
                      "transaction_timestamp", "amount", "merchant")
