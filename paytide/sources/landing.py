"""The landing area: which objects are batch files, and their lines as rows.

The landing area is described by two tables: a listing of objects and the
lines of their text. Batch files are recognised by name alone, so the same
predicate filters both tables without a join; the lines are parsed into
fields with column expressions, one line at a time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytide import config
from paytide.functions import csvtext, dates


def is_batch_key(key: Column) -> Column:
    """A batch file's name contains 'transactions_' and ends in '.csv'."""
    name = dates.file_name(key)
    return name.contains(config.BATCH_NAME_MARKER) & name.endswith(".csv")


def batch_files(landing_objects: DataFrame, batch_date: _dt.date | str | None = None) -> DataFrame:
    """Landed batch files with their feed folder and batch date, optionally for one date.

    Columns: object_key, feed_folder, batch_date, size_bytes.
    """
    key = F.col("object_key")
    out = (landing_objects
           .where(is_batch_key(key))
           .select(key, dates.folder_of(key).alias("feed_folder"),
                   dates.batch_date_of(key).alias("batch_date"), "size_bytes"))
    if batch_date is not None:
        out = out.where(F.col("batch_date") == F.lit(batch_date).cast("date"))
    return out


def batch_lines(landing_lines: DataFrame) -> DataFrame:
    """Lines of batch files only."""
    return landing_lines.where(is_batch_key(F.col("object_key")))


def narrow_lines(landing_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of the given files: a semi join, after the scan has skipped keys outside their range.

    The list of files, one name each, goes to the lines, so that no line is shuffled to find its file.
    """
    first, last = files.agg(F.min("object_key"), F.max("object_key")).first()
    within = landing_lines.where(F.col("object_key").between(F.lit(first), F.lit(last)))
    return within.join(F.broadcast(files.select("object_key")), "object_key", "left_semi")


def with_fields(lines: DataFrame) -> DataFrame:
    """Add `fields`, the unquoted field texts of each line."""
    return lines.withColumn("fields", csvtext.fields_of(F.col("line")))


def csv_rows(landing_lines: DataFrame) -> DataFrame:
    """Data lines of every batch file as untyped text rows, fields bound by position.

    Columns: object_key, line_no, field_count, then the eight payment columns as
    strings. Empty fields stay empty strings; missing trailing fields are null.
    """
    parsed = with_fields(batch_lines(landing_lines).where(F.col("line_no") >= 1))
    return parsed.select(
        "object_key", "line_no",
        F.size("fields").cast("int").alias("field_count"),
        *[csvtext.field(F.col("fields"), i + 1).alias(c) for i, c in enumerate(config.RAW_COLUMNS)],
    )


def typed_rows(csv: DataFrame) -> DataFrame:
    """Text rows typed with the loader's rules, marking the first value that does not parse.

    Nulls are only the empty field, a quoted empty field and NULL. Columns:
    source_file, line_no, the eight payment columns typed, bad_field.
    """
    v = {c: csvtext.loader_value(F.col(c)) for c in config.RAW_COLUMNS}
    ts = csvtext.parse_timestamp(v["timestamp"])
    amount = csvtext.parse_amount(v["amount"])
    bad_ts = v["timestamp"].isNotNull() & ts.isNull()
    bad_amount = v["amount"].isNotNull() & amount.isNull()
    bad_field = (F.when(bad_ts, F.lit("timestamp"))
                 .when(bad_amount, F.lit("amount")))
    return csv.select(
        F.col("object_key").alias("source_file"), "line_no",
        v["transaction_id"].alias("transaction_id"),
        v["user_id"].alias("user_id"),
        ts.alias("timestamp"),
        amount.alias("amount"),
        v["currency"].alias("currency"),
        v["merchant"].alias("merchant"),
        v["merchant_category"].alias("merchant_category"),
        v["card_type"].alias("card_type"),
        bad_field.alias("bad_field"),
    )


def raw_rows(typed: DataFrame) -> DataFrame:
    """Typed rows in the raw table's column order (source_file last)."""
    return typed.select(*config.RAW_COLUMNS, "source_file")


# The untyped scan in DuckDB SQL over `landing_objects` and `landing_lines` views, for tests. A field
# is a run of "-quoted sections or characters other than comma and quote, so commas inside quotes
# stay in their field; each field then loses its enclosing quotes and has "" undone.
LANDING_CSV_SCAN_SQL = """
WITH b AS (
  SELECT object_key FROM landing_objects
  WHERE regexp_extract(object_key, '([^/]*)$', 1) LIKE '%transactions\\_%' ESCAPE '\\'
    AND regexp_extract(object_key, '([^/]*)$', 1) LIKE '%.csv'),
s AS (
  SELECT l.object_key, l.line_no,
         regexp_extract_all(regexp_replace(l.line, '\\r$', ''), '(?:^|,)((?:"[^"]*"|[^,"])*)', 1) AS raw
  FROM landing_lines l JOIN b ON l.object_key = b.object_key
  WHERE l.line_no >= 1),
f AS (
  SELECT object_key, line_no,
         list_transform(raw, lambda x: CASE WHEN length(x) >= 2 AND x LIKE '"%"'
                                      THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS v
  FROM s)
SELECT object_key, line_no, CAST(len(v) AS INTEGER) AS field_count,
       v[1] AS transaction_id, v[2] AS user_id, v[3] AS "timestamp", v[4] AS amount, v[5] AS currency,
       v[6] AS merchant, v[7] AS merchant_category, v[8] AS card_type
FROM f
"""

# The typed scan in DuckDB SQL, on top of the untyped scan's statement, for tests. Only the empty
# field, a quoted empty field and NULL are missing; a value that does not parse becomes null.
LANDING_TYPED_SCAN_SQL = """
WITH scan AS (""" + LANDING_CSV_SCAN_SQL + """),
v AS (
  SELECT object_key, line_no, """ + ", ".join(
    f"CASE WHEN {c} IN ('', 'NULL') THEN NULL ELSE {c} END AS {c}"
    for c in ("transaction_id", "user_id", '"timestamp"', "amount", "currency", "merchant",
              "merchant_category", "card_type")) + """
  FROM scan),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
              AND substr("timestamp", 1, 4) >= '0001'
         THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN regexp_full_match(amount, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?')
         THEN TRY_CAST(amount AS DOUBLE) END AS amt
  FROM v)
SELECT object_key AS source_file, line_no, transaction_id, user_id, ts AS "timestamp", amt AS amount,
       currency, merchant, merchant_category, card_type,
       CASE WHEN "timestamp" IS NOT NULL AND ts IS NULL THEN 'timestamp'
            WHEN amount IS NOT NULL AND amt IS NULL THEN 'amount' END AS bad_field
FROM t
"""
