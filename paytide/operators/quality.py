"""Data-quality checks: the pre-load gate over landed batch files, and the
audit of the raw table after loading.

The gate judges a whole file: one bad row rejects it. Every check is a
counter over the file's lines, so all eight checks are one partial
aggregation per file (map-side combine), and a file holding a third of all
lines costs no more than many small ones. Only per-file counters are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytide import config
from paytide.functions import csvtext
from paytide.sources import landing


def _header() -> Column:
    """The header a batch file must carry, field by field."""
    return F.array(*[F.lit(c) for c in config.RAW_COLUMNS])


_LINE_RULES = config.GATE_CHECKS[2:]


def _line_flags(v: dict[str, Column]) -> dict[str, Column]:
    """Per data line: the number of missing mandatory fields, and one flag per later rule.

    `v` maps each payment column to its field text; `v["g_<column>"]`, when
    present, is that field's precomputed gate-null flag.
    """
    g = {c: v.get(f"g_{c}", csvtext.is_gate_null(v[c])) for c in config.RAW_COLUMNS}
    numeric = csvtext.is_number(v["amount"])
    return {
        "check_mandatory": reduce(lambda a, b: a + b, [g[c].cast("int") for c in config.MANDATORY_COLUMNS]),
        "check_numeric": (~g["amount"] & ~numeric).cast("int"),
        "check_timestamp": (~g["timestamp"] & ~csvtext.is_valid_timestamp(v["timestamp"])).cast("int"),
        "check_non_zero": (~g["amount"] & numeric & (v["amount"].try_cast("double") == 0)).cast("int"),
        "check_card_type": (g["card_type"] | ~v["card_type"].isin(*config.CARD_TYPES)).cast("int"),
        "check_category": (g["merchant_category"] | ~v["merchant_category"].isin(*config.CATEGORIES)).cast("int"),
    }


def _line_flag_columns(lines: DataFrame) -> DataFrame:
    """Lines with `fields` parsed, reduced to key, line number, header match and one column per rule."""
    fields = lines.select("object_key", "line_no", "fields",
                          *[csvtext.field(F.col("fields"), i + 1).alias(c) for i, c in enumerate(config.RAW_COLUMNS)])
    nulls = fields.select("*", *[csvtext.is_gate_null(F.col(c)).alias(f"g_{c}") for c in config.RAW_COLUMNS])
    v = {c: F.col(c) for c in config.RAW_COLUMNS}
    v.update({f"g_{c}": F.col(f"g_{c}") for c in config.RAW_COLUMNS})
    flags = _line_flags(v)
    data = F.col("line_no") >= 1
    return nulls.select("object_key", "line_no",
                        F.when(F.col("line_no") == 0, F.col("fields") == _header()).alias("header_match"),
                        *[F.when(data, flags[r]).otherwise(0).alias(r) for r in _LINE_RULES])


def _fields_by_name(fields: Column) -> dict[str, Column]:
    return {c: csvtext.field(fields, i + 1) for i, c in enumerate(config.RAW_COLUMNS)}


def file_check_counts(landing_objects: DataFrame, landing_lines: DataFrame,
                      files: DataFrame | None = None) -> DataFrame:
    """Per batch file: object_key, feed_folder, batch_date, and the violation count of each check.

    `files` restricts the work to some batch files (object_key, feed_folder,
    batch_date); by default every landed batch file is judged, empty ones included.
    """
    lines = landing.with_fields(landing.batch_lines(landing_lines))
    if files is None:
        files = landing.batch_files(landing_objects).select("object_key", "feed_folder", "batch_date")
    else:
        lines = lines.join(F.broadcast(files.select("object_key")), "object_key", "left_semi")
    counts = (_line_flag_columns(lines).groupBy("object_key").agg(
        F.count_if(F.col("line_no") >= 1).alias("data_rows"),
        F.coalesce(F.bool_or("header_match"), F.lit(False)).alias("header_ok"),
        *[F.sum(r).alias(r) for r in _LINE_RULES],
    ))
    joined = files.join(counts, "object_key", "left")
    return joined.select(
        "object_key", "feed_folder", "batch_date",
        F.when(F.coalesce(F.col("data_rows"), F.lit(0)) == 0, 1).otherwise(0).cast("long").alias("check_non_empty"),
        F.when(F.coalesce(F.col("header_ok"), F.lit(False)), 0).otherwise(1).cast("long").alias("check_header"),
        *[F.coalesce(F.col(r), F.lit(0)).cast("long").alias(r) for r in _LINE_RULES],
        F.coalesce(F.col("data_rows"), F.lit(0)).cast("long").alias("data_rows"),
    )


def first_failure(counts: DataFrame) -> Column:
    """Name of the first check with violations, in gate order; null when all pass."""
    return F.coalesce(*[F.when(F.col(c) > 0, F.lit(c)) for c in config.GATE_CHECKS])


def verdicts(counts: DataFrame) -> DataFrame:
    """object_key, feed_folder, batch_date, data_rows, passed, first_failure from file_check_counts."""
    ff = first_failure(counts)
    return counts.select("object_key", "feed_folder", "batch_date", "data_rows",
                         ff.isNull().alias("passed"), ff.alias("first_failure"))


def quality_gate(landing_objects: DataFrame, landing_lines: DataFrame) -> DataFrame:
    """Verdict per landed batch file: object_key, batch_date, passed, first_failure."""
    v = verdicts(file_check_counts(landing_objects, landing_lines))
    return v.select("object_key", "batch_date", "passed", "first_failure")


def quality_report(landing_objects: DataFrame, landing_lines: DataFrame) -> DataFrame:
    """Every check's violation count per landed batch file: 8 rows per file."""
    counts = file_check_counts(landing_objects, landing_lines)
    stacked = ", ".join(f"'{c}', {i + 1}, `{c}`" for i, c in enumerate(config.GATE_CHECKS))
    long = counts.selectExpr("object_key", f"stack({len(config.GATE_CHECKS)}, {stacked}) "
                                           "as (check_name, check_order, violations)")
    return long.select("object_key", "check_name", F.col("check_order").cast("int").alias("check_order"),
                       F.col("violations").cast("long").alias("violations"),
                       (F.col("violations") == 0).alias("passed"))


def line_reasons(landing_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every data line of the given batch files with the first rule it breaks.

    A file whose header fails quarantines all its data lines under
    check_header. Columns: source_file, line_no, reason (null when clean),
    line (without its trailing carriage return), fields.
    """
    lines = landing.with_fields(landing.batch_lines(landing_lines).join(
        files.select("object_key"), "object_key", "left_semi"))
    headers = (lines.where(F.col("line_no") == 0)
               .select("object_key", (F.col("fields") == _header()).alias("header_ok")))
    data = lines.where(F.col("line_no") >= 1).join(headers, "object_key", "left")
    flags = _line_flags(_fields_by_name(F.col("fields")))
    reason = F.coalesce(
        F.when(~F.coalesce(F.col("header_ok"), F.lit(False)), F.lit("check_header")),
        *[F.when(flags[r] > 0, F.lit(r)) for r in _LINE_RULES],
    )
    return data.select(F.col("object_key").alias("source_file"), "line_no", reason.alias("reason"),
                       csvtext.strip_cr(F.col("line")).alias("line"), "fields")


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Rows whose non-null `column` value may occur more than once, found by shuffling 64-bit hashes.

    Mostly-unique keys barely shrink under partial aggregation, so counting
    them directly shuffles every key. Counting their hashes shuffles 8 bytes
    per row; only rows whose hash repeats (true repeats plus rare collisions)
    are passed on, and callers then count the real values among them exactly.
    """
    present = df.where(F.col(column).isNotNull()).withColumn("_h", F.xxhash64(column))
    hot = present.groupBy("_h").count().where("count > 1").select("_h")
    return present.join(hot, "_h", "left_semi").drop("_h")


def raw_audit(raw: DataFrame) -> DataFrame:
    """Ten checks over the whole raw table: not-null per column, accepted card types, unique ids.

    Columns: check_name, column_name, violations, passed.
    """
    nulls = raw.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in config.RAW_COLUMNS],
        F.count_if(F.col("card_type").isNotNull() & ~F.col("card_type").isin(*config.CARD_TYPES))
        .alias("accepted"),
    )
    repeated = (repeated_values(raw, "transaction_id").groupBy("transaction_id").count().where("count > 1")
                .agg(F.count(F.lit(1)).alias("unique_violations")))
    pairs = ", ".join([f"'not_null', '{c}', `{c}`" for c in config.RAW_COLUMNS]
                      + ["'accepted_values', 'card_type', accepted"])
    long = nulls.selectExpr(f"stack({len(config.RAW_COLUMNS) + 1}, {pairs}) as (check_name, column_name, violations)")
    unique = repeated.select(F.lit("unique").alias("check_name"), F.lit("transaction_id").alias("column_name"),
                             F.col("unique_violations").alias("violations"))
    out = long.unionByName(unique)
    return out.select("check_name", "column_name", F.col("violations").cast("long").alias("violations"),
                      (F.col("violations") == 0).alias("passed"))


# DuckDB SQL of the raw audit over a `raw_transactions` view, for tests.
RAW_SOURCE_AUDIT_SQL = """
SELECT 'not_null' AS check_name, c AS column_name, v AS violations, v = 0 AS passed
FROM (UNPIVOT (SELECT COUNT(*) FILTER (WHERE transaction_id IS NULL) AS transaction_id,
                      COUNT(*) FILTER (WHERE user_id IS NULL) AS user_id,
                      COUNT(*) FILTER (WHERE "timestamp" IS NULL) AS "timestamp",
                      COUNT(*) FILTER (WHERE amount IS NULL) AS amount,
                      COUNT(*) FILTER (WHERE currency IS NULL) AS currency,
                      COUNT(*) FILTER (WHERE merchant IS NULL) AS merchant,
                      COUNT(*) FILTER (WHERE merchant_category IS NULL) AS merchant_category,
                      COUNT(*) FILTER (WHERE card_type IS NULL) AS card_type
               FROM raw_transactions) ON COLUMNS(*) INTO NAME c VALUE v)
UNION ALL
SELECT 'accepted_values', 'card_type', COUNT(*), COUNT(*) = 0 FROM raw_transactions
WHERE card_type IS NOT NULL AND card_type NOT IN ('Visa', 'Mastercard', 'Amex')
UNION ALL
SELECT 'unique', 'transaction_id', COUNT(*), COUNT(*) = 0 FROM (
  SELECT transaction_id FROM raw_transactions WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
"""


def sql_text_list(values) -> str:
    """A SQL list of quoted text literals, for the test statements below."""
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def sql_gate_null(col: str) -> str:
    """SQL predicate: the gate reads the column's text as missing."""
    return f'({col} IS NULL OR {col} IN ({sql_text_list(config.GATE_NULL_TOKENS)}))'


# Per-file counters of the eight gate checks in DuckDB SQL over `landing_objects` and `landing_lines`
# views, for tests; built on the untyped scan's statement. The header is split like the data lines.
_GATE_COUNTS_SQL = """
WITH b AS (
  SELECT object_key,
         TRY_CAST(regexp_extract(regexp_extract(object_key, '([^/]*)$', 1), '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE)
           AS batch_date
  FROM landing_objects
  WHERE regexp_extract(object_key, '([^/]*)$', 1) LIKE '%transactions\\_%' ESCAPE '\\'
    AND regexp_extract(object_key, '([^/]*)$', 1) LIKE '%.csv'),
scan AS (""" + landing.LANDING_CSV_SCAN_SQL + """),
h AS (
  SELECT object_key,
         list_transform(regexp_extract_all(regexp_replace(line, '\\r$', ''), '(?:^|,)((?:"[^"]*"|[^,"])*)', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND x LIKE '"%"'
                                       THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS names
  FROM landing_lines WHERE line_no = 0),
n AS (
  SELECT *,
    """ + " + ".join(f"CAST({sql_gate_null(c)} AS INTEGER)" for c in config.RAW_COLUMNS[:6]) + """ AS missing,
    """ + sql_gate_null("amount") + """ AS amount_null,
    """ + sql_gate_null('"timestamp"') + """ AS time_null,
    regexp_full_match(amount, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?') AS amount_number,
    regexp_full_match("timestamp", '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
      AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL AND substr("timestamp", 1, 4) >= '0001'
      AS time_valid
  FROM scan),
c AS (
  SELECT object_key, COUNT(*) AS data_rows, SUM(missing) AS mandatory,
    COUNT(*) FILTER (WHERE NOT amount_null AND NOT amount_number) AS numeric,
    COUNT(*) FILTER (WHERE NOT time_null AND NOT time_valid) AS times,
    COUNT(*) FILTER (WHERE NOT amount_null AND amount_number AND TRY_CAST(amount AS DOUBLE) = 0) AS zeros,
    COUNT(*) FILTER (WHERE card_type IS NULL OR card_type NOT IN (""" + sql_text_list(config.CARD_TYPES) + """)) AS cards,
    COUNT(*) FILTER (WHERE merchant_category IS NULL
                       OR merchant_category NOT IN (""" + sql_text_list(config.CATEGORIES) + """)) AS cats
  FROM n GROUP BY object_key),
counts AS (
  SELECT b.object_key, b.batch_date,
    CASE WHEN COALESCE(c.data_rows, 0) = 0 THEN 1 ELSE 0 END AS check_non_empty,
    CASE WHEN h.names IS NOT DISTINCT FROM [""" + sql_text_list(config.RAW_COLUMNS) + """] THEN 0 ELSE 1 END
      AS check_header,
    COALESCE(c.mandatory, 0) AS check_mandatory, COALESCE(c.numeric, 0) AS check_numeric,
    COALESCE(c.times, 0) AS check_timestamp, COALESCE(c.zeros, 0) AS check_non_zero,
    COALESCE(c.cards, 0) AS check_card_type, COALESCE(c.cats, 0) AS check_category
  FROM b LEFT JOIN c ON b.object_key = c.object_key LEFT JOIN h ON b.object_key = h.object_key)
"""

# The gate's verdict per batch file, from those counters.
LANDING_QUALITY_GATE_SQL = _GATE_COUNTS_SQL + """
SELECT object_key, batch_date, first_failure IS NULL AS passed, first_failure
FROM (SELECT object_key, batch_date,
        CASE """ + " ".join(f"WHEN {c} > 0 THEN '{c}'" for c in config.GATE_CHECKS) + """ END AS first_failure
      FROM counts)
"""

# Every check's violation count per batch file, from those counters.
LANDING_QUALITY_REPORT_SQL = _GATE_COUNTS_SQL + """
SELECT object_key, check_name,
       CAST(list_position([""" + sql_text_list(config.GATE_CHECKS) + """], check_name) AS INTEGER) AS check_order,
       CAST(violations AS BIGINT) AS violations, violations = 0 AS passed
FROM (UNPIVOT (SELECT object_key, """ + ", ".join(config.GATE_CHECKS) + """ FROM counts)
      ON """ + ", ".join(config.GATE_CHECKS) + """ INTO NAME check_name VALUE violations)
"""
