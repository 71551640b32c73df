"""Running totals kept current as raw rows stream in, late rows included.

Event times carry no zone and arrive up to months late, so no watermark is
set: state keeps one row per group (user-month, merchant-quarter, day), and
every late row updates its group. Each micro-batch emits its updated groups
(update mode) and merges them into the serving table, of which it rewrites
only the hash buckets that hold these groups. Totals are absolute, so a
micro-batch that is replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paytide.functions import dates, money
from paytide.plans.buckets import BucketTable, read, update
from paytide.streaming import common


def _table(batch: DataFrame, root: str, keys: tuple[str, ...]) -> BucketTable:
    """The serving table: the columns of a micro-batch's output, in buckets of its group keys."""
    return BucketTable(f"{root}/serving", keys, batch.drop("batch_id").schema)


def _start(stream: DataFrame, keys: list[Column], aggs: list[Column], root: str, name: str,
           available_now: bool) -> StreamingQuery:
    totals = stream.groupBy(*keys).agg(*aggs)
    names = tuple(totals.columns[: len(keys)])
    values = totals.columns[len(keys) :]

    def sink(batch: DataFrame, batch_id: int) -> None:
        common.write_batch(batch, f"{root}/changes", batch_id)
        changes = batch.sparkSession.read.schema(batch.schema).parquet(common.batch_dir(f"{root}/changes", batch_id))
        update(changes, _table(batch, root, names), lambda before: common.latest_per_key(
            before.withColumn("batch_id", F.lit(0)).unionByName(changes.withColumn("batch_id", F.lit(1))), list(names), values))

    return common.run_foreach_batch(totals, sink, f"{root}/checkpoint", name, available_now, "update")


def start_user_month_totals(raw_stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Per user and month: spend in whole pennies and row count."""
    month = dates.month_start(dates.event_date("timestamp")).alias("transaction_month")
    return _start(raw_stream, [F.col("user_id"), month],
                  [F.sum(money.pennies("amount")).alias("total_pennies"), F.count(F.lit(1)).alias("payments")],
                  root, "user_month_totals", available_now)


def start_merchant_quarter_totals(raw_stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Per merchant and calendar quarter: spend in whole pennies and row count."""
    d = dates.event_date("timestamp")
    return _start(raw_stream, [F.col("merchant"), F.year(d).alias("transaction_year"),
                               F.quarter(d).alias("transaction_quarter")],
                  [F.sum(money.pennies("amount")).alias("total_pennies"), F.count(F.lit(1)).alias("payments")],
                  root, "merchant_quarter_totals", available_now)


def start_daily_spend(raw_stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Per event day: payments, spend, and rows loaded more than a day after it happened."""
    d = dates.event_date("timestamp")
    late = F.datediff(dates.batch_date_of("source_file"), d) > 1
    return _start(raw_stream, [d.alias("transaction_date")],
                  [F.count(F.lit(1)).alias("payments"), F.sum(money.pennies("amount")).alias("total_pennies"),
                   F.count_if(F.coalesce(late, F.lit(False))).alias("late_payments")],
                  root, "daily_spend", available_now)


def _serving(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """The serving table as of the last finished micro-batch."""
    return read(spark, _table(spark.read.parquet(f"{root}/changes"), root, tuple(keys)))


def user_month_totals(spark: SparkSession, root: str) -> DataFrame:
    t = _serving(spark, root, ["user_id", "transaction_month"])
    return t.select("user_id", "transaction_month", money.to_pounds("total_pennies").alias("month_total_amount"),
                    F.col("payments").cast("long"))


def merchant_quarter_totals(spark: SparkSession, root: str) -> DataFrame:
    t = _serving(spark, root, ["merchant", "transaction_year", "transaction_quarter"])
    return t.select("merchant", F.col("transaction_year").cast("int"), F.col("transaction_quarter").cast("int"),
                    money.to_pounds("total_pennies").alias("quarter_total_amount"), F.col("payments").cast("long"))


def daily_spend(spark: SparkSession, root: str) -> DataFrame:
    t = _serving(spark, root, ["transaction_date"])
    return t.select("transaction_date", F.col("payments").cast("long"),
                    money.to_pounds("total_pennies").alias("total_amount"), F.col("late_payments").cast("long"))
