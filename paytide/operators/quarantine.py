"""Splitting landed lines into loadable rows and quarantined rows.

Every data line of the chosen files goes to exactly one of two tables: the
quarantine (with the first rule it breaks and its text) or the clean staging
table (typed with the loader's rules). No line is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytide import config
from paytide.functions import csvtext
from paytide.operators import quality
from paytide.session import freeze
from paytide.sources import landing

QUARANTINE_COLUMNS = ("source_file", "line_no", "reason", "line")


def quarantine_rows(reasons: DataFrame) -> DataFrame:
    """Lines that break a rule: source_file, line_no, reason, line."""
    return reasons.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def clean_rows(reasons: DataFrame) -> DataFrame:
    """Lines that break nothing, typed as the loader types them."""
    clean = reasons.where(F.col("reason").isNull())
    csv = clean.select(F.col("source_file").alias("object_key"), "line_no",
                       *[csvtext.field(F.col("fields"), i + 1).alias(c) for i, c in enumerate(config.RAW_COLUMNS)])
    return landing.typed_rows(csv).drop("bad_field")


def split_lines(spark: SparkSession, landing_lines: DataFrame, files: DataFrame,
                quarantine_path: str, clean_path: str) -> DataFrame:
    """Write both tables for the given files and return the quarantine table."""
    reasons = quality.line_reasons(landing_lines, files).transform(freeze)
    quarantine_rows(reasons).write.mode("append").parquet(quarantine_path)
    clean_rows(reasons).write.mode("append").parquet(clean_path)
    return spark.read.parquet(quarantine_path)


# The quarantine in DuckDB SQL over `landing_objects`, `landing_lines` and `load_history` views, for
# tests: data lines of unloaded batch files with the first gate rule each breaks.
QUARANTINE_BAD_ROWS_SQL = """
WITH b AS (
  SELECT object_key FROM landing_objects
  WHERE regexp_extract(object_key, '([^/]*)$', 1) LIKE '%transactions\\_%' ESCAPE '\\'
    AND regexp_extract(object_key, '([^/]*)$', 1) LIKE '%.csv'
    AND object_key NOT IN (SELECT file_path FROM load_history WHERE status = 'LOADED')),
scan AS (""" + landing.LANDING_CSV_SCAN_SQL + """),
h AS (
  SELECT object_key,
         list_transform(regexp_extract_all(regexp_replace(line, '\\r$', ''), '(?:^|,)((?:"[^"]*"|[^,"])*)', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND x LIKE '"%"'
                                       THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END)
           = [""" + quality.sql_text_list(config.RAW_COLUMNS) + """] AS header_ok
  FROM landing_lines WHERE line_no = 0),
d AS (
  SELECT s.*, regexp_replace(l.line, '\\r$', '') AS text, COALESCE(h.header_ok, false) AS header_ok,
    regexp_full_match(s.amount, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?') AS amount_number,
    regexp_full_match(s."timestamp", '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
      AND try_strptime(s."timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL AND substr(s."timestamp", 1, 4) >= '0001'
      AS time_valid
  FROM scan s JOIN b ON s.object_key = b.object_key
  JOIN landing_lines l ON s.object_key = l.object_key AND s.line_no = l.line_no
  LEFT JOIN h ON s.object_key = h.object_key),
r AS (
  SELECT object_key, line_no, text,
    CASE WHEN NOT header_ok THEN 'check_header'
         WHEN """ + " OR ".join(quality.sql_gate_null(c) for c in ("transaction_id", "user_id", '"timestamp"',
                                                                  "amount", "currency", "merchant")) + """
           THEN 'check_mandatory'
         WHEN NOT """ + quality.sql_gate_null("amount") + """ AND NOT amount_number THEN 'check_numeric'
         WHEN NOT """ + quality.sql_gate_null('"timestamp"') + """ AND NOT time_valid THEN 'check_timestamp'
         WHEN amount_number AND TRY_CAST(amount AS DOUBLE) = 0 THEN 'check_non_zero'
         WHEN card_type IS NULL OR card_type NOT IN (""" + quality.sql_text_list(config.CARD_TYPES) + """)
           THEN 'check_card_type'
         WHEN merchant_category IS NULL OR merchant_category NOT IN (""" + quality.sql_text_list(config.CATEGORIES) + """)
           THEN 'check_category'
    END AS reason
  FROM d)
SELECT object_key AS source_file, line_no, reason, text AS line FROM r WHERE reason IS NOT NULL
"""
