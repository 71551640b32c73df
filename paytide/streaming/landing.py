"""Streaming jobs over the landing area: ingest, quarantine and monitoring.

The landing area arrives as a stream of object listings (key, size, upload
time, tag); the lines of each object are read from the landed-lines table
when its listing arrives. The scan skips keys outside the micro-batch's range,
and a semi join keeps its own objects' lines, however many arrive at once. Each batch file is judged and loaded whole inside
one micro-batch, so no file is ever partly appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paytide import config
from paytide.functions import dates
from paytide.operators import quality, quarantine
from paytide.plans import load
from paytide.session import freeze
from paytide.sources import landing
from paytide.streaming import common


def start_ingest(objects_stream: DataFrame, landing_lines: DataFrame, store: load.Store, root: str,
                 available_now: bool = True) -> StreamingQuery:
    """Gate and load batch files as their listings arrive, each path once.

    A replayed micro-batch finds its files already in the ledger (or writes
    them anew in place of their rows if the ledger row was not yet written), so restarts add
    no duplicates. Verdicts of every judged file go to `root/verdicts`.
    """
    spark = objects_stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        objects = batch.select("object_key", "size_bytes", "last_modified", "etag")
        ledger = load.read_ledger(spark, store.ledger_path)
        files = load.unloaded_batch_files(objects, ledger).transform(freeze)
        lines = landing.narrow_lines(landing_lines, files)
        plan = load.gate_files(objects, lines, files).transform(freeze)
        common.write_batch(plan, f"{root}/verdicts", batch_id)
        load.load_files(spark, store, lines, plan)

    return common.run_foreach_batch(objects_stream, process, f"{root}/checkpoint", "ingest", available_now)


def start_quarantine(objects_stream: DataFrame, landing_lines: DataFrame, root: str,
                     available_now: bool = True) -> StreamingQuery:
    """Route every data line of arriving batch files that breaks a gate rule to quarantine."""

    def process(batch: DataFrame, batch_id: int) -> None:
        files = landing.batch_files(batch.select("object_key", "size_bytes")).select("object_key").distinct().transform(freeze)
        reasons = quality.line_reasons(landing.narrow_lines(landing_lines, files), files)
        common.write_batch(quarantine.quarantine_rows(reasons), f"{root}/quarantine", batch_id)

    return common.run_foreach_batch(objects_stream, process, f"{root}/checkpoint", "quarantine", available_now)


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/quarantine").select(*quarantine.QUARANTINE_COLUMNS)


def monitor_rows(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per object: batch-file flag and date, upload delay, emptiness and re-upload after loading."""
    key = F.col("object_key")
    is_batch = landing.is_batch_key(key)
    last_load = (ledger.where(F.col("status") == config.STATUS_LOADED)
                 .groupBy(F.col("file_path").alias("object_key")).agg(F.max("loaded_at").alias("last_loaded_at")))
    bd = F.when(is_batch, dates.batch_date_of(key))
    return (objects.join(last_load, "object_key", "left")
            .withColumn("midnight", F.to_timestamp_ntz(F.date_format(bd, "yyyy-MM-dd")))
            .withColumn("delay_us", F.expr("timestampdiff(MICROSECOND, midnight, last_modified)"))
            .select("object_key", is_batch.alias("is_batch_file"), bd.alias("batch_date"),
                    (F.col("delay_us") / F.lit(3.6e9)).alias("delay_hours"),
                    (F.col("size_bytes") == 0).alias("is_empty"),
                    (is_batch & F.coalesce(F.col("last_modified") > F.col("last_loaded_at"), F.lit(False)))
                    .alias("reupload")))


def start_monitor(objects_stream: DataFrame, ledger: DataFrame, root: str,
                  available_now: bool = True) -> StreamingQuery:
    """Flag each arriving object; a stream-static join with the ledger, written by the file sink."""
    writer = (monitor_rows(objects_stream, ledger).writeStream.queryName("landing_monitor").format("parquet")
              .option("checkpointLocation", f"{root}/checkpoint").option("path", f"{root}/monitor"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def monitored(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/monitor")
