"""Loading landed batch files into the raw table exactly once.

A file is identified by its path. The ledger (load history) records every
load attempt; a path with a LOADED row is never loaded again, even if its
content changed. Each run:

1. judges the landed, not yet loaded batch files with the quality gate,
2. freezes that plan with `checkpoint()` (the ledger changes below it),
3. writes the passing files' rows, which then take the place of any rows those
   files had (so a load that stopped before its ledger row is replaced, not doubled),
4. appends one LOADED ledger row per written file.

A crash between steps 3 and 4 leaves the file unrecorded; the next run
writes and records it again, so no rows are duplicated.
Rejected files change no table; their verdicts go to a rejects table.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytide import config
from paytide.operators import quality
from paytide.plans import rawstore
from paytide.session import freeze
from paytide.sources import landing, landing_files, tables


@dataclass(frozen=True)
class Store:
    """Locations of the loader's tables.

    `base_raw`, when given, is a read-only raw table that existed before this
    store: the store's own partitions are written beside it and take the place
    of its rows for every file they hold (see `current_raw`), so adopting an
    existing raw table never copies it.
    """

    raw_path: str
    ledger_path: str
    rejects_path: str
    base_raw: DataFrame | None = field(default=None, compare=False)


def current_raw(spark: SparkSession, store: Store) -> DataFrame:
    """The raw table: rows the store's loads wrote, plus base rows of every file they did not rewrite.

    The anti join is against the files of the store's manifest (one row per
    loaded file), which is broadcast, so that no payment is shuffled.
    """
    written = rawstore.read(spark, store.raw_path)
    if store.base_raw is None:
        return written
    rewritten = rawstore.valid_loads(spark, store.raw_path)
    kept = tables.conform(store.base_raw, tables.RAW_SCHEMA).join(F.broadcast(rewritten), "source_file", "left_anti")
    return written.unionByName(kept.select(*written.columns))


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    return tables.conform(spark.read.parquet(ledger_path), tables.LEDGER_SCHEMA)


def loaded_paths(ledger: DataFrame) -> DataFrame:
    """Distinct paths with a LOADED ledger row: column file_path."""
    return ledger.where(F.col("status") == config.STATUS_LOADED).select("file_path").distinct()


def unloaded_batch_files(landing_objects: DataFrame, ledger: DataFrame,
                         batch_date: _dt.date | str | None = None) -> DataFrame:
    """Landed batch files whose path has no LOADED ledger row."""
    files = landing.batch_files(landing_objects, batch_date)
    return files.join(loaded_paths(ledger), files.object_key == F.col("file_path"), "left_anti")


def gate_files(landing_objects: DataFrame, landing_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Gate verdicts of the given batch files (object_key, feed_folder, batch_date, data_rows, passed, first_failure)."""
    counts = quality.file_check_counts(landing_objects, landing_lines,
                                       files.select("object_key", "feed_folder", "batch_date"))
    return quality.verdicts(counts)


def rows_of_files(landing_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Typed raw rows (loader rules) of every data line of the given files."""
    lines = landing_lines.join(F.broadcast(files.select("object_key")), "object_key", "left_semi")
    return landing.raw_rows(landing.typed_rows(landing.csv_rows(lines)))


def init_store(spark: SparkSession, store: Store, raw: DataFrame | None = None,
               ledger: DataFrame | None = None) -> None:
    """Create the raw table and ledger at the store's paths, from existing tables when given."""
    if raw is not None:
        rawstore.write_files(raw, store.raw_path)
    else:
        rawstore.create_if_absent(spark, store.raw_path)
    led = ledger if ledger is not None else spark.createDataFrame([], tables.LEDGER_SCHEMA)
    tables.conform(led, tables.LEDGER_SCHEMA).write.mode("append").parquet(store.ledger_path)


def append_ledger(spark: SparkSession, store: Store, loaded: DataFrame, loaded_at: _dt.datetime | None) -> None:
    """Append one LOADED row per file of `loaded` (object_key, rows_loaded) with fresh load ids.

    Ids continue from the ledger's current maximum. Numbering runs over the
    files of one load (metadata, one row per file), not over payment rows.
    """
    base = read_ledger(spark, store.ledger_path).agg(F.max("load_id")).first()[0] or 0
    when = F.lit(loaded_at).cast("timestamp_ntz") if loaded_at else F.localtimestamp()
    order = Window.orderBy("object_key")
    rows = loaded.select((F.lit(base) + F.row_number().over(order)).cast("long").alias("load_id"),
                         F.col("object_key").alias("file_path"), when.alias("loaded_at"),
                         F.lit(config.STATUS_LOADED).alias("status"),
                         F.col("rows_loaded").alias("rows_parsed"), F.col("rows_loaded"),
                         F.lit(None).cast("string").alias("first_error"))
    tables.conform(rows, tables.LEDGER_SCHEMA).write.mode("append").parquet(store.ledger_path)


def load_files(spark: SparkSession, store: Store, landing_lines: DataFrame, plan: DataFrame,
               loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Load the passing files of a frozen plan (gate verdicts); return the appended rows.

    `plan` must already be materialised (checkpointed): it is read again after
    the ledger has changed.
    """
    passing = plan.where("passed")
    rejected = plan.where(~F.col("passed"))
    rejected.write.mode("append").parquet(store.rejects_path)
    rows = rows_of_files(landing_lines, passing)
    written = rawstore.write_files(rows, store.raw_path)
    # Every data line of a loaded file becomes one raw row, so the gate's data-row count is the load's size.
    append_ledger(spark, store, passing.select("object_key", F.col("data_rows").alias("rows_loaded")), loaded_at)
    return rawstore.read_load(spark, store.raw_path, written)


def plan_load_once(spark: SparkSession, store: Store, landing_objects: DataFrame, landing_lines: DataFrame,
                   batch_date: _dt.date | str | None = None) -> DataFrame:
    """Gate verdicts of the landed batch files not yet loaded, frozen with a checkpoint."""
    ledger = read_ledger(spark, store.ledger_path)
    files = unloaded_batch_files(landing_objects, ledger, batch_date)
    return gate_files(landing_objects, landing_lines, files).transform(freeze)


def load_once(spark: SparkSession, store: Store, landing_objects: DataFrame, landing_lines: DataFrame,
              loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Append every gated, not yet loaded landed batch file to raw; return the appended rows.

    Usually only the newest landed files are unloaded, so their keys are pushed
    to the lines scan instead of reading every landed line.
    """
    rawstore.create_if_absent(spark, store.raw_path)
    candidates = unloaded_batch_files(landing_objects, read_ledger(spark, store.ledger_path))
    lines = landing.narrow_lines(landing_lines, candidates)
    plan = plan_load_once(spark, store, landing_objects, lines)
    return load_files(spark, store, lines, plan, loaded_at)


def load_folder(spark: SparkSession, store: Store, root: str, prefix: str | None = None,
                loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Load a landing folder's gated, not yet loaded batch files once; return the appended rows.

    Only files that are not loaded yet are opened. `prefix` is what the ledger's paths begin with in place
    of the folder's own path.
    """
    objects = landing_files.listing(spark, root, prefix)
    files = freeze(unloaded_batch_files(objects, read_ledger(spark, store.ledger_path)))
    return load_once(spark, store, objects, landing_files.ordered_lines(spark, root, files, prefix), loaded_at)


# The rows one load appends, in DuckDB SQL over the landing tables and `load_history`, for tests:
# the typed data lines of batch files without a LOADED ledger row that pass the gate.
RAW_LOAD_ONCE_SQL = """
WITH typed AS (""" + landing.LANDING_TYPED_SCAN_SQL + """),
gate AS (""" + quality.LANDING_QUALITY_GATE_SQL + """)
SELECT t.transaction_id, t.user_id, t."timestamp", t.amount, t.currency, t.merchant, t.merchant_category,
       t.card_type, t.source_file
FROM typed t JOIN gate g ON t.source_file = g.object_key
WHERE g.passed AND g.object_key NOT IN (SELECT file_path FROM load_history WHERE status = 'LOADED')
"""
