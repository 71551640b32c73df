"""A payments table keyed by transaction id, where the latest loaded version wins.

Versions are ordered by the load time of their file (the latest LOADED
ledger time; files never recorded are oldest), then file path, then the
payment's own columns. The merge is the maximum in that order, which is
associative and idempotent: merging files one at a time, in any grouping, or
merging a file twice, gives the same table as one full merge.

A merge into the stored table shuffles each row once, straight to its bucket.
Ids that may take a hundredth of a load or more are combined before that, so
no bucket receives all their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytide import config
from paytide.plans.buckets import BucketTable, deal, read, replace, touched_by
from paytide.sources import tables

UPSERT_COLUMNS = (*config.RAW_COLUMNS, "source_file", "loaded_at")
_ORDER = ("loaded_at", "source_file", "timestamp", "amount", "user_id", "currency", "merchant",
          "merchant_category", "card_type")
_FREQUENT = 0.01


def file_load_times(ledger: DataFrame) -> DataFrame:
    """source_file, loaded_at: the latest LOADED time per file path."""
    return (ledger.where(F.col("status") == config.STATUS_LOADED)
            .groupBy(F.col("file_path").alias("source_file")).agg(F.max("loaded_at").alias("loaded_at")))


def versions(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Raw rows with non-null ids and their file's load time."""
    return (raw.where(F.col("transaction_id").isNotNull())
            .join(F.broadcast(file_load_times(ledger)), "source_file", "left")
            .select(*UPSERT_COLUMNS))


def merge(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge versions into the keyed table: one row per id, the greatest version by load order."""
    return _latest(incoming if existing is None else existing.unionByName(incoming)).select(*UPSERT_COLUMNS)


def _latest(rows: DataFrame, *within: str) -> DataFrame:
    """The greatest version of each id; the order covers all columns but the id, so it is the row itself."""
    return rows.groupBy(*within, "transaction_id").agg(F.max(F.struct(*_ORDER)).alias("r")).select(*within, "transaction_id", "r.*")


def stored_table(path: str, buckets: int = 64) -> BucketTable:
    """Where the keyed table is kept: in buckets of transaction ids."""
    return BucketTable(path, ("transaction_id",), T.StructType([*tables.RAW_SCHEMA.fields, T.StructField("loaded_at", T.TimestampNTZType())]), buckets)


def merge_load(incoming: DataFrame, table: BucketTable) -> list[int]:
    """Merge a load's versions into the stored table; only buckets that hold their ids are rewritten."""
    touched = touched_by(incoming, table)
    if touched:
        frequent = F.col("transaction_id").isin(incoming.freqItems(["transaction_id"], _FREQUENT).first()[0])
        combined = incoming.where(~frequent).unionByName(merge(None, incoming.where(frequent)))
        rows = read(incoming.sparkSession, table, touched).unionByName(combined)
        replace(_latest(deal(rows, table, touched), "bucket"), table, touched)
    return touched


# DuckDB SQL of the full merge over the feed's tables as views, for tests.
TRANSACTIONS_UPSERT_SQL = """
WITH lt AS (SELECT file_path AS source_file, MAX(loaded_at) AS loaded_at FROM load_history
            WHERE status = 'LOADED' GROUP BY ALL),
v AS (SELECT r.*, lt.loaded_at FROM raw_transactions r LEFT JOIN lt USING (source_file)
      WHERE transaction_id IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC NULLS LAST,
        source_file DESC NULLS LAST, "timestamp" DESC NULLS LAST, amount DESC NULLS LAST, user_id DESC NULLS LAST,
        currency DESC NULLS LAST, merchant DESC NULLS LAST, merchant_category DESC NULLS LAST,
        card_type DESC NULLS LAST) AS k FROM v)
SELECT transaction_id, user_id, "timestamp", amount, currency, merchant, merchant_category, card_type,
       source_file, loaded_at
FROM o WHERE k = 1
"""
