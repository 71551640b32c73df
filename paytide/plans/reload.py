"""Reloading batch files that were uploaded again after they had been loaded.

A load goes by a file's path, so a corrected upload of a loaded file is never picked up by it. A reload
finds such files, gates their landed version, and puts its rows in the place of the old ones:

1. judge the changed files; report those that fail, whose old rows stay,
2. stage the new rows as a load that no reader sees yet,
3. write the difference between the old and the staged rows,
4. publish the staged load, which swaps all its files at once,
5. record one LOADED ledger row for each file.

A crash before step 4 leaves the old rows, one after it the new rows; either way the next run finds the
file changed still, and brings it to the same state.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytide import config
from paytide.operators import ledger, quality
from paytide.plans import load, rawstore
from paytide.session import freeze
from paytide.sources import landing, tables

CHANGE_COLUMNS = ("change", *config.RAW_COLUMNS, "source_file")


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that turn old into new, as 'added' and 'removed', counting repeated rows.

    Rows compare on all raw columns, nulls equal. Both sides are combined before the shuffle, so a row
    repeated very often travels once.
    """
    columns = [*config.RAW_COLUMNS, "source_file"]
    both = new.select(*columns, F.lit(1).alias("n")).unionByName(old.select(*columns, F.lit(-1).alias("n")))
    surplus = both.groupBy(*columns).agg(F.sum("n").alias("n")).where("n != 0")
    each = surplus.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.abs("n"))))
    return each.select(F.when(F.col("n") > 0, "added").otherwise("removed").alias("change"), *columns)


def reload_changed(spark: SparkSession, store: load.Store, landing_objects: DataFrame, landing_lines: DataFrame,
                   changes_path: str, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Bring raw in line with loaded files that were uploaded again; the rows gained and lost.

    The difference is also written to `changes_path`, which must not exist yet. Files that fail the gate
    are added to the store's rejects. A second run finds no difference.
    """
    rawstore.create_if_absent(spark, store.raw_path)
    changed = freeze(ledger.changed_landed_files(landing_objects, landing_lines, load.read_ledger(spark, store.ledger_path)))
    files = landing.batch_files(landing_objects).join(changed.select("object_key"), "object_key", "left_semi")
    lines = landing.narrow_lines(landing_lines, changed)
    plan = freeze(load.gate_files(landing_objects, lines, files))
    plan.where("not passed").write.mode("append").parquet(store.rejects_path)
    passing = plan.where("passed")

    staged = rawstore.stage_rows(load.rows_of_files(lines, passing), store.raw_path)
    replaced = F.broadcast(passing.select(F.col("object_key").alias("source_file")))
    old = load.current_raw(spark, store).join(replaced, "source_file", "left_semi")
    row_changes(old, rawstore.read_load(spark, store.raw_path, staged)).write.mode("errorifexists").parquet(changes_path)
    rawstore.publish(spark, store.raw_path, staged)
    load.append_ledger(spark, store, passing.select("object_key", F.col("data_rows").alias("rows_loaded")), loaded_at)
    return spark.read.parquet(changes_path)


# The rows a reload gains and loses, in DuckDB SQL over the feed's tables as views, for tests.
CHANGED_BATCH_RELOAD_SQL = """
WITH gate AS (""" + quality.LANDING_QUALITY_GATE_SQL + """),
changed AS (""" + ledger.CHANGED_LANDED_FILES_SQL + """),
files AS (SELECT object_key FROM changed JOIN gate USING (object_key) WHERE passed),
typed AS (""" + landing.LANDING_TYPED_SCAN_SQL + """),
new_rows AS (SELECT """ + ", ".join(f'"{c}"' for c in tables.RAW_SCHEMA.names) + """ FROM typed
             WHERE source_file IN (SELECT object_key FROM files)),
old_rows AS (SELECT """ + ", ".join(f'"{c}"' for c in tables.RAW_SCHEMA.names) + """ FROM raw_transactions
             WHERE source_file IN (SELECT object_key FROM files))
SELECT 'added' AS change, * FROM (SELECT * FROM new_rows EXCEPT ALL SELECT * FROM old_rows)
UNION ALL
SELECT 'removed' AS change, * FROM (SELECT * FROM old_rows EXCEPT ALL SELECT * FROM new_rows)
"""
