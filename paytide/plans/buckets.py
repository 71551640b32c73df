"""Stored tables that take changes: rows are spread over hash buckets, of which a change rewrites only those it touches.

`<path>/rows` holds one folder for each version of a bucket; a version is written once and never changed.
`<path>/manifest` names each bucket's versions, and the latest one is valid. A change writes new versions of
the buckets it touches and then appends a single manifest file, so readers see all of it or nothing, and a
change that stops half-way is never seen.

The manifest has a row for each bucket and change. What passes through the driver is one number for each
bucket. Choose as many buckets as give each a few hundred megabytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST = "bucket int, version string, rows long"


@dataclass(frozen=True)
class BucketTable:
    """A table at a path, with rows of equal key columns in the same bucket."""

    path: str
    keys: tuple[str, ...]
    schema: T.StructType
    buckets: int = 64

    def bucket(self) -> Column:
        """The bucket of a row, from its key columns; null keys have one, too."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")


def versions(spark: SparkSession, table: BucketTable) -> dict[int, tuple[str, int]]:
    """The valid version of each bucket ever written, and its number of rows."""
    try:
        entries = spark.read.schema(_MANIFEST).parquet(f"{table.path}/manifest")
    except AnalysisException:  # nothing was written yet
        return {}
    latest = entries.groupBy("bucket").agg(F.max_by(F.struct("version", "rows"), "version").alias("x"))
    return {r.bucket: (r.version, r.rows) for r in latest.select("bucket", "x.*").collect()}


def read(spark: SparkSession, table: BucketTable, only: list[int] | None = None) -> DataFrame:
    """The table's rows, or those of some buckets; no other bucket's files are opened."""
    valid = versions(spark, table)
    paths = [f"{table.path}/rows/version={v}/bucket={b}" for b, (v, n) in sorted(valid.items()) if n and (only is None or b in only)]
    return spark.read.schema(table.schema).parquet(*paths) if paths else spark.createDataFrame([], table.schema)


def deal(rows: DataFrame, table: BucketTable, touched: list[int]) -> DataFrame:
    """Rows with their `bucket`, all rows of a bucket together: grouping by bucket and keys then shuffles nothing."""
    return rows.withColumn("bucket", table.bucket()).repartition(max(len(touched), 1), "bucket")


def replace(rows: DataFrame, table: BucketTable, touched: list[int]) -> None:
    """Put rows in the place of all that the touched buckets held. All rows must belong to these buckets.

    Rows that `deal` has brought together already, and that kept their `bucket`, are written as they lie.
    """
    spark = rows.sparkSession
    last = max((v for v, _ in versions(spark, table).values()), default="0")
    version = f"{int(last.split('-')[0]) + 1:010d}-{uuid.uuid4().hex[:8]}"
    folder = f"{table.path}/rows/version={version}"
    dealt = rows if "bucket" in rows.columns else deal(rows.select(table.schema.names), table, touched)
    dealt.select(*table.schema.names, "bucket").write.mode("errorifexists").partitionBy("bucket").parquet(folder)
    stored = spark.read.schema("bucket int").parquet(folder).groupBy("bucket").count()
    sizes = {r["bucket"]: r["count"] for r in stored.collect()}
    entries = spark.createDataFrame([(b, version, sizes.get(b, 0)) for b in touched], _MANIFEST)
    entries.coalesce(1).write.mode("append").parquet(f"{table.path}/manifest")


def touched_by(changes: DataFrame, table: BucketTable) -> list[int]:
    """Buckets of the keys that changes holds."""
    return sorted(r.bucket for r in changes.select(table.bucket().alias("bucket")).distinct().collect())


def update(changes: DataFrame, table: BucketTable, merge: Callable[[DataFrame], DataFrame]) -> list[int]:
    """Rewrite the buckets whose keys changes holds as merge(their present rows); return these buckets."""
    touched = touched_by(changes, table)
    if touched:
        replace(merge(read(changes.sparkSession, table, touched)), table, touched)
    return touched
