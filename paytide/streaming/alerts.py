"""Alerts raised as raw rows stream in.

High-value alerts are a stateless filter written with the exactly-once file
sink. Rapid-retry alerts need history: a retry's original may arrive in a
later file. The stream's state keeps, for each payment (user, amount, currency,
merchant, category and card) and stretch of a few minutes, the rows seen so
far. A trigger reads its own rows and the state of the stretches they fall
into, and nothing that was written before. Each stretch that changed is
reported whole, so its latest report holds its alerts.

Event times come months late and from broken clocks, so no watermark drops
state. It grows with the number of payments and is therefore kept on disk, in
Spark's RocksDB state store. A query that was begun with another store keeps it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paytide import config
from paytide.functions import dates
from paytide.operators import screens, staging
from paytide.session import settings
from paytide.streaming import common

_ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_ROCKSDB}.changelogCheckpointing.enabled": "true",
    f"{_ROCKSDB}.trackTotalNumberOfRows": "false",
}


def start_high_value_alerts(raw_stream: DataFrame, root: str, threshold: float = config.HIGH_VALUE_THRESHOLD,
                            available_now: bool = True) -> StreamingQuery:
    alerts = screens.high_value_screen(staging.stage_transactions(raw_stream), threshold)
    writer = (alerts.writeStream.queryName("high_value_alerts").format("parquet")
              .option("checkpointLocation", f"{root}/checkpoint").option("path", f"{root}/alerts"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def high_value_alerts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/alerts")


def start_retry_alerts(raw_stream: DataFrame, root: str, min_gap: int = config.RETRY_MIN_GAP,
                       max_gap: int = config.RETRY_MAX_GAP, available_now: bool = True) -> StreamingQuery:
    """Report rows that repeat an earlier payment between min_gap and max_gap seconds later, whatever arrives first.

    Rows in the last max_gap seconds of a stretch are also context for the next one.
    """
    width, secs = 10 * max_gap, F.col("secs")
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in (*screens.RETRY_KEYS, "transaction_timestamp")])
    rows = staging.stage_transactions(raw_stream).where(complete).withColumn("secs", dates.epoch_seconds("transaction_timestamp"))
    here = F.floor(secs / width)
    own = F.struct(here.alias("stretch"), F.lit(True).alias("own"))
    context = F.struct((here + 1).alias("stretch"), F.lit(False).alias("own"))
    places = F.explode(F.when(secs - here * width >= width - max_gap, F.array(own, context)).otherwise(F.array(own)))
    seen = F.collect_list(F.struct("secs", "place.own", "transaction_id", "transaction_timestamp"))
    groups = rows.withColumn("place", places).groupBy(*screens.RETRY_KEYS, F.col("place.stretch").alias("stretch")).agg(seen.alias("seen"))

    def report(batch: DataFrame, batch_id: int) -> None:
        row = batch.select("*", F.explode(F.filter("seen", lambda x: x["own"])).alias("row"))
        earlier = F.array_max(F.filter("seen.secs", lambda x: x.between(F.col("row.secs") - max_gap, F.col("row.secs") - min_gap)))
        alerts = row.withColumn("gap_seconds", F.col("row.secs") - earlier).where("gap_seconds is not null")
        common.write_batch(alerts.select("row.transaction_id", "row.transaction_timestamp", *screens.RETRY_KEYS, "stretch", "gap_seconds"),
                           f"{root}/reports", batch_id)

    with settings(raw_stream.sparkSession, STATE_ON_DISK):
        return common.run_foreach_batch(groups, report, f"{root}/checkpoint", "retry_alerts", available_now, "update")


def retry_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Current alerts: the latest report of each stretch."""
    reports = spark.read.parquet(f"{root}/reports")
    latest = F.max("batch_id").over(Window.partitionBy(*screens.RETRY_KEYS, "stretch"))
    return reports.withColumn("latest", latest).where("batch_id = latest").select(
        "transaction_id", "user_id", "transaction_timestamp", "amount", "currency", "merchant",
        "merchant_category", "card_type", F.col("gap_seconds").cast("long"))
