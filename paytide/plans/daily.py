"""One day's run and catch-up over a date range.

A daily run gates the day's landed batch files, loads the passing ones once,
audits the raw table, and rebuilds every model. A backfill walks each feed
folder's days in order and loads the days before the first day that is
missing or rejected, so later days never load ahead of a gap.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytide.functions import dates
from paytide.operators import quality
from paytide.plans import load, rawstore, rebuild
from paytide.session import freeze
from paytide.sources import landing


def daily_batch_run(spark: SparkSession, store: load.Store, landing_objects: DataFrame, landing_lines: DataFrame,
                    batch_date: _dt.date | str, work_dir: str) -> DataFrame:
    """Gate, load, audit and rebuild for one batch date; outcome per landed batch file of that date."""
    ledger = load.read_ledger(spark, store.ledger_path)
    files = (landing.batch_files(landing_objects, batch_date)
             .join(load.loaded_paths(ledger).withColumn("was_loaded", F.lit(True)),
                   F.col("object_key") == F.col("file_path"), "left")
             .select("object_key", "feed_folder", "batch_date",
                     F.coalesce("was_loaded", F.lit(False)).alias("was_loaded"))
             .transform(freeze))
    todo = files.where(~F.col("was_loaded"))
    lines = landing.narrow_lines(landing_lines, todo)
    plan = load.gate_files(landing_objects, lines, todo).transform(freeze)
    appended = load.load_files(spark, store, lines, plan)
    appended_counts = (appended.groupBy(F.col("source_file").alias("object_key"))
                       .agg(F.count(F.lit(1)).alias("rows_appended")))
    raw = load.current_raw(spark, store)
    quality.raw_audit(raw).write.mode("append").parquet(f"{work_dir}/raw_source_audit/run={rebuild.new_run_id()}")
    rebuild.rebuild_models(spark, raw, f"{work_dir}/models")
    out = (files.join(plan.select("object_key", "passed", "first_failure"), "object_key", "left")
           .join(appended_counts, "object_key", "left"))
    outcome = (F.when(F.col("was_loaded"), F.lit("skipped"))
               .when(~F.col("passed"), F.lit("rejected")).otherwise(F.lit("loaded")))
    return out.select("object_key", outcome.alias("outcome"),
                      F.when(~F.col("was_loaded") & ~F.col("passed"), F.col("first_failure")).alias("first_failure"),
                      F.when(~F.col("was_loaded") & F.col("passed"), F.coalesce("rows_appended", F.lit(0)))
                      .otherwise(F.lit(0)).cast("long").alias("rows_appended"))


def backfill_range(spark: SparkSession, store: load.Store, landing_objects: DataFrame, landing_lines: DataFrame,
                   work_dir: str, first_date: _dt.date | None = None, last_date: _dt.date | None = None) -> DataFrame:
    """Load each feed folder's not-done days in date order, up to its first missing or rejected day.

    Returns the appended rows; the stopping day per folder is written to a new
    run folder under `work_dir/backfill_stops`.
    """
    ledger = load.read_ledger(spark, store.ledger_path)
    files = landing.batch_files(landing_objects)
    loaded = load.loaded_paths(ledger)
    unloaded = files.join(loaded, files.object_key == F.col("file_path"), "left_anti")
    if first_date is None or last_date is None:
        lo, hi = unloaded.agg(F.min("batch_date"), F.max("batch_date")).first()
        first_date = first_date or lo
        last_date = last_date or hi
    if first_date is None or last_date is None:
        return rawstore.read(spark, store.raw_path).where(F.lit(False))
    done_days = (loaded.where(landing.is_batch_key(F.col("file_path")))
                 .select(dates.folder_of("file_path").alias("feed_folder"), dates.batch_date_of("file_path").alias("batch_date"))
                 .distinct().withColumn("done", F.lit(True)))
    landing_lines = landing.narrow_lines(landing_lines, unloaded)
    verdicts = load.gate_files(landing_objects, landing_lines, unloaded)
    day_status = (verdicts.groupBy("feed_folder", "batch_date")
                  .agg(F.count(F.lit(1)).alias("landed_files"), F.bool_and("passed").alias("all_pass")))
    folders = files.select("feed_folder").distinct()
    days = folders.select("feed_folder", F.explode(F.sequence(F.lit(first_date).cast("date"),
                                                              F.lit(last_date).cast("date"))).alias("batch_date"))
    walk = (days.join(done_days, ["feed_folder", "batch_date"], "left")
            .join(day_status, ["feed_folder", "batch_date"], "left")
            .withColumn("done", F.coalesce("done", F.lit(False))))
    stops = walk.where(~F.col("done") & (F.col("landed_files").isNull() | ~F.col("all_pass")))
    stop_day = stops.groupBy("feed_folder").agg(F.min("batch_date").alias("stop_date"))
    stops_path = f"{work_dir}/backfill_stops/run={rebuild.new_run_id()}"
    stop_day.write.mode("errorifexists").parquet(stops_path)
    stop_day = spark.read.parquet(stops_path)
    to_load = (verdicts.where("passed")
               .where(F.col("batch_date").between(F.lit(first_date).cast("date"), F.lit(last_date).cast("date")))
               .join(done_days, ["feed_folder", "batch_date"], "left_anti")
               .join(stop_day, "feed_folder", "left")
               .where(F.col("stop_date").isNull() | (F.col("batch_date") < F.col("stop_date")))
               .select("object_key", "feed_folder", "batch_date", "data_rows", "passed", "first_failure")
               .transform(freeze))
    return load.load_files(spark, store, landing_lines, to_load)


