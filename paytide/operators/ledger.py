"""Audits that relate the raw table, the load ledger and the landing area."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytide import config
from paytide.functions import dates
from paytide.operators import quality
from paytide.sources import landing


def _row() -> list:
    """The eight payment columns."""
    return [F.col(c) for c in config.RAW_COLUMNS]



def _loaded(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("status") == config.STATUS_LOADED)


def duplicate_transaction_ids(raw: DataFrame) -> DataFrame:
    """Ids in more than one raw row: occurrences, distinct rows and files."""
    rows = (quality.repeated_values(raw, "transaction_id")
            .groupBy(*config.RAW_COLUMNS, "source_file").count())
    return (rows.groupBy("transaction_id")
            .agg(F.sum("count").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_distinct("source_file").alias("file_count"))
            .where(F.col("occurrences") > 1)
            .select("transaction_id", F.col("occurrences").cast("long"), F.col("distinct_rows").cast("long"),
                    F.col("file_count").cast("long")))


def raw_dedup_snapshot(raw: DataFrame) -> DataFrame:
    """One row per distinct payment row (source file ignored, null equal to null) with its copy count."""
    return raw.groupBy(*config.RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def file_fingerprints(raw: DataFrame) -> DataFrame:
    """Per source file: a fingerprint of its set of distinct payment rows.

    Each row is reduced to two independent 64-bit hashes of its eight payment
    columns (nulls included), so only 24 bytes per row are shuffled to remove
    repeats; the fingerprint is the number of distinct rows with both hashes
    XOR-ed over them. Equal sets always agree; unequal sets collide with
    negligible probability. No file's rows are collected.
    """
    content = [*_row(), *(c.isNull() for c in _row())]  # the hash alone skips nulls
    h1 = F.xxhash64(*content)
    h2 = F.xxhash64(F.lit("second"), *content)
    distinct = raw.select("source_file", h1.alias("h1"), h2.alias("h2")).distinct()
    return (distinct.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("n"), F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))
            .select("source_file", F.struct("n", "h1", "h2").alias("fingerprint")))


def duplicate_batch_files(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files loaded more than once, by path or as a copy with the same content."""
    raw_rows = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("raw_rows"))
    twins = file_fingerprints(raw).withColumn(
        "twin_files", F.count(F.lit(1)).over(Window.partitionBy("fingerprint")) - 1)
    times = (_loaded(ledger).groupBy(F.col("file_path").alias("source_file"))
             .agg(F.count_distinct("load_id").alias("loaded_times")))
    out = (raw_rows.join(twins, "source_file").join(times, "source_file", "left")
           .select("source_file", F.col("raw_rows").cast("long"),
                   F.coalesce("loaded_times", F.lit(0)).cast("long").alias("loaded_times"),
                   F.col("twin_files").cast("long")))
    return out.where((F.col("loaded_times") > 1) | (F.col("twin_files") > 0))


def ledger_reconciliation(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per file path: rows the ledger says were loaded against rows present in raw."""
    distinct = ledger.distinct()
    per_file = (distinct.groupBy("file_path").agg(
        F.coalesce(F.sum(F.when(F.col("status") == config.STATUS_LOADED, F.col("rows_loaded"))), F.lit(0))
        .alias("ledger_rows"),
        F.count_distinct(F.when(F.col("status") == config.STATUS_FAILED, F.col("load_id"))).alias("failed_attempts")))
    raw_rows = raw.groupBy(F.col("source_file").alias("file_path")).agg(F.count(F.lit(1)).alias("raw_rows"))
    out = per_file.join(raw_rows, "file_path", "full_outer")
    return out.select("file_path", F.coalesce("ledger_rows", F.lit(0)).cast("long").alias("ledger_rows"),
                      F.coalesce("raw_rows", F.lit(0)).cast("long").alias("raw_rows"),
                      F.coalesce("failed_attempts", F.lit(0)).cast("long").alias("failed_attempts"),
                      (F.coalesce("ledger_rows", F.lit(0)) == F.coalesce("raw_rows", F.lit(0))).alias("matched"))


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Per raw source file: rows on time, late, future-dated and without time, and the largest lag."""
    bd = dates.batch_date_of("source_file")
    lag = F.datediff(F.col("batch_date"), dates.event_date("timestamp"))
    return (raw.select("source_file", bd.alias("batch_date"), "timestamp")
            .withColumn("lag", lag)
            .groupBy("source_file", "batch_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("lag").between(0, 1)).alias("on_time_rows"),
                 F.count_if(F.col("lag") > 1).alias("late_rows"),
                 F.count_if(F.col("lag") < 0).alias("future_rows"),
                 F.count_if(F.col("timestamp").isNull()).alias("null_time_rows"),
                 F.max("lag").cast("int").alias("max_lag_days")))


def landed_data_rows(landing_lines: DataFrame) -> DataFrame:
    """Data lines (after line 0) per object key: object_key, landed_rows."""
    return (landing_lines.groupBy("object_key")
            .agg(F.count_if(F.col("line_no") >= 1).alias("landed_rows")))


def interrupted_loads(raw: DataFrame, ledger: DataFrame, landing_objects: DataFrame,
                      landing_lines: DataFrame) -> DataFrame:
    """Raw source files without a LOADED ledger row, and whether their file can be reloaded."""
    files = (raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("raw_rows"))
             .join(_loaded(ledger).select(F.col("file_path").alias("source_file")).distinct(),
                   "source_file", "left_anti"))
    objects = landing_objects.select(F.col("object_key").alias("source_file"))
    landed = files.join(objects.withColumn("landed", F.lit(True)), "source_file", "left")
    landing_lines = landing.narrow_lines(landing_lines, files.select(F.col("source_file").alias("object_key")))
    rows = landed_data_rows(landing_lines)
    candidates = landed.where(F.col("landed")).select(
        F.col("source_file").alias("object_key"), dates.folder_of("source_file").alias("feed_folder"),
        dates.batch_date_of("source_file").alias("batch_date"))
    verdict = quality.verdicts(quality.file_check_counts(landing_objects, landing_lines, candidates)).select(
        F.col("object_key").alias("source_file"), "passed")
    out = (landed.join(rows.withColumnRenamed("object_key", "source_file"), "source_file", "left")
           .join(verdict, "source_file", "left"))
    is_landed = F.coalesce("landed", F.lit(False))
    return out.select("source_file", F.col("raw_rows").cast("long"), is_landed.alias("landed"),
                      F.when(is_landed, F.coalesce("landed_rows", F.lit(0))).cast("long").alias("landed_rows"),
                      (is_landed & F.coalesce("passed", F.lit(False))).alias("reloadable"))


def changed_landed_files(landing_objects: DataFrame, landing_lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Loaded batch files uploaded again afterwards or whose line count differs from the load."""
    latest = (_loaded(ledger).groupBy("file_path")
              .agg(F.max_by(F.struct("loaded_at", "rows_loaded"), F.struct("loaded_at", "load_id")).alias("x"))
              .select(F.col("file_path").alias("object_key"), F.col("x.loaded_at").alias("loaded_at"),
                      F.col("x.rows_loaded").alias("loaded_rows")))
    files = landing.batch_files(landing_objects).join(landing_objects.select("object_key", "last_modified"),
                                                      "object_key")
    loaded = files.join(latest, "object_key")
    rows = landed_data_rows(landing.batch_lines(landing_lines).join(F.broadcast(loaded.select("object_key")), "object_key",
                                                                    "left_semi"))
    out = loaded.join(rows, "object_key", "left").withColumn("landed_rows", F.coalesce("landed_rows", F.lit(0)))
    return (out.where((F.col("last_modified") > F.col("loaded_at"))
                      | ~F.col("landed_rows").eqNullSafe(F.col("loaded_rows")))
            .select("object_key", "loaded_at", "last_modified", F.col("loaded_rows").cast("long"),
                    F.col("landed_rows").cast("long")))


def batch_completeness(landing_objects: DataFrame, landing_lines: DataFrame, ledger: DataFrame,
                       first_date: str = "2025-01-01", last_date: str = "2026-12-31") -> DataFrame:
    """Per feed folder and day: whether the batch file landed, its data rows, and whether it is loaded."""
    files = landing.batch_files(landing_objects)
    ledger_folders = ledger.select(dates.folder_of("file_path").alias("feed_folder"))
    folders = files.select("feed_folder").unionByName(ledger_folders).distinct()
    days = folders.select("feed_folder", F.explode(F.sequence(F.to_date(F.lit(first_date)),
                                                              F.to_date(F.lit(last_date)))).alias("batch_date"))
    rows = landed_data_rows(landing.batch_lines(landing_lines))
    landed = (files.join(rows, "object_key", "left")
              .groupBy("feed_folder", "batch_date")
              .agg(F.sum(F.coalesce("landed_rows", F.lit(0))).alias("row_count")))
    expected_name = F.concat(F.col("feed_folder"), F.lit(config.BATCH_FILE_PREFIX),
                             F.date_format("batch_date", "yyyy-MM-dd"), F.lit(".csv"))
    loaded = _loaded(ledger).select(F.col("file_path")).distinct()
    out = (days.join(landed, ["feed_folder", "batch_date"], "left")
           .join(loaded, expected_name == F.col("file_path"), "left"))
    return out.select("feed_folder", "batch_date", F.col("row_count").isNotNull().alias("present"),
                      F.col("row_count").cast("long").alias("row_count"),
                      F.col("file_path").isNotNull().alias("loaded"))


# DuckDB SQL of the audits over the feed's tables as views, for tests.
DUPLICATE_TRANSACTION_IDS_SQL = """
WITH r AS (SELECT transaction_id, user_id, "timestamp", amount, currency, merchant, merchant_category, card_type,
                  source_file, COUNT(*) AS c
           FROM raw_transactions WHERE transaction_id IS NOT NULL GROUP BY ALL)
SELECT transaction_id, SUM(c)::BIGINT AS occurrences, COUNT(*) AS distinct_rows,
       COUNT(DISTINCT source_file) AS file_count
FROM r GROUP BY transaction_id HAVING SUM(c) > 1
"""

RAW_DEDUP_SNAPSHOT_SQL = """
SELECT transaction_id, user_id, "timestamp", amount, currency, merchant, merchant_category, card_type,
       COUNT(*) AS copies
FROM raw_transactions GROUP BY ALL
"""

LEDGER_RECONCILIATION_SQL = """
WITH l AS (SELECT DISTINCT * FROM load_history),
f AS (SELECT file_path, COALESCE(SUM(rows_loaded) FILTER (WHERE status = 'LOADED'), 0) AS ledger_rows,
             COUNT(DISTINCT load_id) FILTER (WHERE status = 'LOAD_FAILED') AS failed_attempts
      FROM l GROUP BY file_path),
r AS (SELECT source_file AS file_path, COUNT(*) AS raw_rows FROM raw_transactions GROUP BY ALL)
SELECT COALESCE(f.file_path, r.file_path) AS file_path, COALESCE(ledger_rows, 0)::BIGINT AS ledger_rows,
       COALESCE(raw_rows, 0) AS raw_rows, COALESCE(failed_attempts, 0) AS failed_attempts,
       COALESCE(ledger_rows, 0) = COALESCE(raw_rows, 0) AS matched
FROM f FULL OUTER JOIN r ON f.file_path = r.file_path
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (
  SELECT source_file,
         TRY_CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE)
           AS batch_date, "timestamp"
  FROM raw_transactions),
g AS (SELECT *, datediff('day', CAST("timestamp" AS DATE), batch_date) AS lag FROM r)
SELECT source_file, batch_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE lag BETWEEN 0 AND 1) AS on_time_rows, COUNT(*) FILTER (WHERE lag > 1) AS late_rows,
       COUNT(*) FILTER (WHERE lag < 0) AS future_rows, COUNT(*) FILTER (WHERE "timestamp" IS NULL) AS null_time_rows,
       CAST(MAX(lag) AS INTEGER) AS max_lag_days
FROM g GROUP BY source_file, batch_date
"""

CHANGED_LANDED_FILES_SQL = """
WITH lat AS (SELECT file_path, arg_max(loaded_at, (loaded_at, load_id)) AS loaded_at,
                    arg_max(rows_loaded, (loaded_at, load_id)) AS loaded_rows
             FROM load_history WHERE status = 'LOADED' GROUP BY file_path),
b AS (SELECT * FROM landing_objects
      WHERE regexp_extract(object_key, '([^/]*)$', 1) LIKE '%transactions\\_%' ESCAPE '\\'
        AND regexp_extract(object_key, '([^/]*)$', 1) LIKE '%.csv'),
n AS (SELECT object_key, COUNT(*) FILTER (WHERE line_no >= 1) AS landed_rows FROM landing_lines GROUP BY ALL)
SELECT b.object_key, lat.loaded_at, b.last_modified, lat.loaded_rows, COALESCE(n.landed_rows, 0) AS landed_rows
FROM b JOIN lat ON b.object_key = lat.file_path LEFT JOIN n ON b.object_key = n.object_key
WHERE b.last_modified > lat.loaded_at OR COALESCE(n.landed_rows, 0) IS DISTINCT FROM lat.loaded_rows
"""

BATCH_COMPLETENESS_SQL = """
WITH b AS (
  SELECT object_key, regexp_extract(object_key, '^(.*/)', 1) AS feed_folder,
         TRY_CAST(regexp_extract(regexp_extract(object_key, '([^/]*)$', 1), '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE)
           AS batch_date
  FROM landing_objects
  WHERE regexp_extract(object_key, '([^/]*)$', 1) LIKE '%transactions\\_%' ESCAPE '\\'
    AND regexp_extract(object_key, '([^/]*)$', 1) LIKE '%.csv'),
folders AS (SELECT feed_folder FROM b UNION SELECT regexp_extract(file_path, '^(.*/)', 1) FROM load_history),
days AS (SELECT feed_folder, CAST(d AS DATE) AS batch_date
         FROM folders, generate_series(DATE '2025-01-01', DATE '2026-12-31', INTERVAL 1 DAY) t(d)),
n AS (SELECT object_key, COUNT(*) FILTER (WHERE line_no >= 1) AS c FROM landing_lines GROUP BY ALL),
landed AS (SELECT feed_folder, batch_date, SUM(COALESCE(c, 0)) AS row_count
           FROM b LEFT JOIN n USING (object_key) GROUP BY ALL),
loaded AS (SELECT DISTINCT file_path FROM load_history WHERE status = 'LOADED')
SELECT d.feed_folder, d.batch_date, l.row_count IS NOT NULL AS present, CAST(l.row_count AS BIGINT) AS row_count,
       EXISTS (SELECT 1 FROM loaded WHERE file_path = d.feed_folder || 'generated_transactions_'
               || strftime(d.batch_date, '%Y-%m-%d') || '.csv') AS loaded
FROM days d LEFT JOIN landed l ON d.feed_folder = l.feed_folder AND d.batch_date = l.batch_date
"""

DUPLICATE_BATCH_FILES_SQL = """
WITH d AS (SELECT DISTINCT source_file, transaction_id, user_id, "timestamp", amount, currency, merchant,
                  merchant_category, card_type FROM raw_transactions),
s AS (SELECT source_file, list_sort(list(hash(struct_pack(transaction_id, user_id, "timestamp", amount, currency,
                  merchant, merchant_category, card_type)))) AS rowset
      FROM d GROUP BY source_file),
t AS (SELECT a.source_file, COUNT(b.source_file) AS twin_files
      FROM s a LEFT JOIN s b ON a.rowset = b.rowset AND a.source_file <> b.source_file GROUP BY a.source_file),
lt AS (SELECT file_path AS source_file, COUNT(DISTINCT load_id) AS loaded_times FROM load_history
       WHERE status = 'LOADED' GROUP BY ALL),
rr AS (SELECT source_file, COUNT(*) AS raw_rows FROM raw_transactions GROUP BY ALL)
SELECT rr.source_file, raw_rows, COALESCE(loaded_times, 0) AS loaded_times, twin_files
FROM rr JOIN t USING (source_file) LEFT JOIN lt USING (source_file)
WHERE COALESCE(loaded_times, 0) > 1 OR twin_files > 0
"""

# Interrupted loads in DuckDB SQL over the raw, ledger and landing tables, for tests; a file is
# reloadable when it is landed and passes the gate's statement.
INTERRUPTED_LOADS_SQL = """
WITH gate AS (""" + quality.LANDING_QUALITY_GATE_SQL + """),
r AS (SELECT source_file, COUNT(*) AS raw_rows FROM raw_transactions
      WHERE source_file NOT IN (SELECT file_path FROM load_history WHERE status = 'LOADED')
      GROUP BY source_file),
n AS (SELECT object_key, COUNT(*) FILTER (WHERE line_no >= 1) AS c FROM landing_lines GROUP BY object_key)
SELECT r.source_file, r.raw_rows, o.object_key IS NOT NULL AS landed,
       CASE WHEN o.object_key IS NOT NULL THEN COALESCE(n.c, 0) END AS landed_rows,
       COALESCE(o.object_key IS NOT NULL AND g.passed, false) AS reloadable
FROM r LEFT JOIN landing_objects o ON o.object_key = r.source_file
LEFT JOIN n ON n.object_key = r.source_file LEFT JOIN gate g ON g.object_key = r.source_file
"""
