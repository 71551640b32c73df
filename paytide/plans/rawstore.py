"""The raw table as stored by the loader: one partition per load, and a manifest of valid loads.

`<raw_path>/rows` holds the payments, partitioned by the load that wrote them, with the source path as
a column. A partition is written once and never changed. `<raw_path>/manifest` names, for every file a
load wrote, that load. A file's current rows are those of its latest load in the manifest, so one
appended manifest file swaps all files of a load from their old rows to their new ones at once. A load
that stops before that leaves rows that nobody reads; loading the files again writes a partition of its own.

However many source files there are, a load writes one folder with as many files as it has tasks.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytide import config
from paytide.sources import tables

LOAD = "load"

# Reads always pass the stored layout, so a store whose loads have written no rows yet reads as empty.
_ROWS_SCHEMA = T.StructType([*tables.RAW_SCHEMA.fields, T.StructField(LOAD, T.StringType())])
_MANIFEST_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), T.StructField(LOAD, T.StringType()),
                                 T.StructField("rows", T.LongType())])


def manifest(spark: SparkSession, raw_path: str) -> DataFrame:
    """Every file of every finished load: source_file, load, rows. Loads sort in the order they were made."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{raw_path}/manifest")


def valid_loads(spark: SparkSession, raw_path: str) -> DataFrame:
    """The load that holds each file's current rows: source_file, load."""
    return manifest(spark, raw_path).groupBy("source_file").agg(F.max(LOAD).alias(LOAD))


def stage_rows(rows: DataFrame, raw_path: str) -> str:
    """Write the rows of whole files as a load of their own, which no reader sees yet; return its name.

    Rows are not shuffled: every task writes its share, so a file that holds a third of all rows is
    written by many tasks.
    """
    spark = rows.sparkSession
    create_if_absent(spark, raw_path)
    last = manifest(spark, raw_path).agg(F.max(LOAD)).first()[0]
    load = f"{int(last.split('-')[0]) + 1 if last else 1:010d}-{uuid.uuid4().hex[:8]}"
    rows.select(*config.RAW_COLUMNS, "source_file").write.mode("errorifexists").parquet(f"{raw_path}/rows/{LOAD}={load}")
    return load


def publish(spark: SparkSession, raw_path: str, load: str) -> None:
    """Make a staged load the valid one for all its files.

    The entries, one for each file, go into a single new manifest file, which appears whole or not at all.
    """
    entries = read_load(spark, raw_path, load).groupBy("source_file").agg(F.count("*").alias("rows"))
    entries = entries.select("source_file", F.lit(load).alias(LOAD), "rows")
    entries.repartition(1).write.mode("append").parquet(f"{raw_path}/manifest")


def write_files(rows: DataFrame, raw_path: str) -> str:
    """Write the rows of whole files in place of the rows that these files had; return the load's name."""
    load = stage_rows(rows, raw_path)
    publish(rows.sparkSession, raw_path, load)
    return load


def create_if_absent(spark: SparkSession, raw_path: str) -> None:
    """Create an empty raw table when none exists at the path."""
    try:
        manifest(spark, raw_path)
    except AnalysisException:
        spark.createDataFrame([], _ROWS_SCHEMA).write.mode("append").partitionBy(LOAD).parquet(f"{raw_path}/rows")
        spark.createDataFrame([], _MANIFEST_SCHEMA).write.mode("append").parquet(f"{raw_path}/manifest")


def _scan(spark: SparkSession, raw_path: str) -> DataFrame:
    return spark.read.schema(_ROWS_SCHEMA).parquet(f"{raw_path}/rows")


def read(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw table: the eight payment columns and source_file."""
    valid = _scan(spark, raw_path).join(F.broadcast(valid_loads(spark, raw_path)), ["source_file", LOAD], "left_semi")
    return tables.conform(valid, tables.RAW_SCHEMA)


def read_load(spark: SparkSession, raw_path: str, load: str) -> DataFrame:
    """The rows one load wrote; only its partition is read."""
    return tables.conform(_scan(spark, raw_path).where(F.col(LOAD) == load), tables.RAW_SCHEMA)


def read_files(spark: SparkSession, raw_path: str, files: DataFrame, key: str = "object_key") -> DataFrame:
    """Current rows of the given files only; loads that hold none of them are skipped."""
    wanted = valid_loads(spark, raw_path).join(files.select(F.col(key).alias("source_file")), "source_file", "left_semi")
    return tables.conform(_scan(spark, raw_path).join(wanted, ["source_file", LOAD], "left_semi"), tables.RAW_SCHEMA)
