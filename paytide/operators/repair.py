"""Repairing the raw table's history, so that the audit of the raw table passes on what is left.

Rows loaded before the quality gate existed break its rules, files were loaded twice, and some ids belong
to several payments. Three stages, each on what the one before left, decide which rows are held back:

1. a row whose values break a rule of the gate is held with the rule's name,
2. of rows equal in all payment columns, whatever their files, one stays; the others are held as `repeated_payment`,
3. payments that still share an id are all held as `shared_id`, since nothing tells which of them owns it.

Rows whose id occurs nowhere else stay as they are. The others are set aside, counted, and only they are
compared with each other. Equal rows are counted before they are shuffled, so a row loaded a million times
costs one row, and a single id that a third of all payments share is no burden.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytide import config
from paytide.functions import csvtext
from paytide.operators import quality
from paytide.session import freeze, new_workspace
from paytide.sources import tables

PAYMENT = list(config.RAW_COLUMNS)
REPEATED, SHARED = "repeated_payment", "shared_id"


def broken_rule(row: dict[str, Column]) -> Column:
    """Name of the first gate rule that a stored row's values break; null if they keep all.

    Values that passed the loader are numbers and times already, so only what they hold is checked. The
    texts that the gate reads as missing count as missing here, and so does an amount that is no number.
    """
    missing = {c: row[c].isNull() if c == "timestamp" else csvtext.is_gate_null(row[c]) for c in PAYMENT if c != "amount"}
    missing["amount"] = row["amount"].isNull() | F.isnan(row["amount"])
    mandatory = reduce(lambda a, b: a | b, [missing[c] for c in config.MANDATORY_COLUMNS])
    return (F.when(mandatory, "check_mandatory").when(row["amount"] == 0, "check_non_zero")
            .when(missing["card_type"] | ~row["card_type"].isin(*config.CARD_TYPES), "check_card_type")
            .when(missing["merchant_category"] | ~row["merchant_category"].isin(*config.CATEGORIES), "check_category"))


def repeated_ids(rows: DataFrame) -> DataFrame:
    """Hashes of the transaction ids found in several rows (id_hash).

    Hashes are shorter than ids; if two ids share one, their rows are compared needlessly. The list is written to the
    run's own folder, so it is worked out once and the planner knows its size: joins broadcast it only while it is small.
    """
    spark = rows.sparkSession
    path = f"{new_workspace(spark, 'repeated_ids')}/ids"
    found = rows.groupBy(F.xxhash64("transaction_id").alias("id_hash")).count().where("count > 1").select("id_hash")
    found.write.mode("errorifexists").parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def judged_history(raw: DataFrame) -> DataFrame:
    """Every raw row with the reason it is held for; null if it stays: the raw columns, then reason."""
    columns = [*PAYMENT, "source_file"]
    rows = tables.conform(raw, tables.RAW_SCHEMA)
    screened = rows.withColumn("reason", broken_rule({c: F.col(c) for c in PAYMENT}))
    again = repeated_ids(rows)
    sound = F.col("reason").isNull()

    # Refused rows are not looked up. Their hash is of the whole row, so that those without an id don't meet in one task.
    id_hash = F.when(sound, F.xxhash64("transaction_id")).otherwise(F.xxhash64(*columns))
    settled = (screened.withColumn("looked_up", id_hash)
               .join(again, sound & (F.col("looked_up") == F.col("id_hash")), "left_anti").select(*columns, "reason"))

    set_aside = screened.where(sound).withColumn("id_hash", F.xxhash64("transaction_id")).join(again, "id_hash", "left_semi")
    copies = freeze(set_aside.groupBy(*columns).agg(F.count("*").alias("copies")))
    payments = copies.groupBy(*PAYMENT).agg(F.min("source_file").alias("first_file"))
    owners = payments.groupBy("transaction_id").agg((F.count("*") > 1).alias("shared"))
    found = copies.join(payments.join(owners, "transaction_id"), PAYMENT, "left")
    one = F.when(F.col("shared"), F.lit(SHARED))
    first = F.coalesce(F.col("source_file") == F.col("first_file"), F.lit(True))
    each = found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    compared = each.select(*columns, F.when(first & (F.col("copy") == 1), one).otherwise(REPEATED).alias("reason"))
    return settled.unionByName(compared)


# The repaired table in DuckDB SQL over a `raw_transactions` view, for tests.
RAW_HISTORY_REPAIR_SQL = """
WITH sound AS (
  SELECT * FROM raw_transactions
  WHERE """ + " AND ".join(f"NOT {quality.sql_gate_null(c)}" for c in ("transaction_id", "user_id", "currency", "merchant")) + """
    AND "timestamp" IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount) AND amount <> 0
    AND card_type IN (""" + quality.sql_text_list(config.CARD_TYPES) + """)
    AND merchant_category IN (""" + quality.sql_text_list(config.CATEGORIES) + """)),
payments AS (
  SELECT transaction_id, user_id, "timestamp", amount, currency, merchant, merchant_category, card_type,
         MIN(source_file) AS source_file
  FROM sound GROUP BY ALL)
SELECT * FROM payments QUALIFY COUNT(*) OVER (PARTITION BY transaction_id) = 1
"""
