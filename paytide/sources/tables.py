"""Typed reads of the feed's stored tables.

Each table is a Parquet dataset; readers select the columns in their
documented order and types, so later projections prune the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

LANDING_OBJECTS_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("last_modified", T.TimestampNTZType()),
    T.StructField("etag", T.StringType()),
])

LANDING_LINES_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_parsed", T.LongType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("first_error", T.StringType()),
])

SCHEMAS = {
    "raw_transactions": RAW_SCHEMA,
    "landing_objects": LANDING_OBJECTS_SCHEMA,
    "landing_lines": LANDING_LINES_SCHEMA,
    "load_history": LEDGER_SCHEMA,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select a schema's columns in order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table stored as `<base_dir>/<name>.parquet`, typed when its schema is known."""
    df = spark.read.parquet(table_path(base_dir, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def raw_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_transactions")


def landing_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landing_objects")


def landing_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines are parsed row by row, so a scan in too few splits is spread over the cores."""
    return read_table(spark, base_dir, "landing_lines")


def load_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "load_history")
