"""Incremental maintenance of the fact tables after a load.

Only the entities a load touches are recomputed:

* user-month metrics depend on one user's months only, so the users of the
  new (or replaced) rows are recomputed from the raw table and every other
  user's rows are kept as stored;
* merchant-quarter metrics: a new row changes its quarter's ranks for every
  merchant in that quarter, and each such merchant's previous-quarter values
  in its next active quarter. The affected quarters are re-aggregated and
  re-ranked; merchants present in them get their lag columns recomputed from
  stored totals; all other merchants' rows are kept as stored.

The tables are stored in hash buckets of their entities, and buckets without an affected entity keep their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytide.functions import money
from paytide.operators import merchant_metrics, staging, user_metrics
from paytide.plans import load
from paytide.plans.buckets import BucketTable, read, update
from paytide.session import freeze

_Q = ["transaction_year", "transaction_quarter"]


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def changed_users(new_rows: DataFrame, removed_rows: DataFrame | None = None) -> DataFrame:
    """Distinct user ids (null included) of the rows a load adds or replaces."""
    users = new_rows.select("user_id")
    if removed_rows is not None:
        users = users.unionByName(removed_rows.select("user_id"))
    return users.distinct()


def update_user_monthly_metrics(before: DataFrame, raw_after: DataFrame, users: DataFrame) -> DataFrame:
    """The user-month table after a load: affected users recomputed, all others kept."""
    affected_raw = raw_after.join(users, _null_safe_keys(raw_after, users, ["user_id"]), "left_semi")
    recomputed = user_metrics.user_monthly_metrics(staging.stage_transactions(affected_raw))
    kept = before.join(users, _null_safe_keys(before, users, ["user_id"]), "left_anti")
    return kept.unionByName(recomputed.select(*before.columns))


def affected_user_months(before: DataFrame, after: DataFrame, users: DataFrame) -> DataFrame:
    """Rows of the user-month table a load adds ('new'), alters ('changed') or drops ('removed')."""
    keys = ["user_id", "transaction_month"]
    b = before.join(users, _null_safe_keys(before, users, ["user_id"]), "left_semi")
    a = after.join(users, _null_safe_keys(after, users, ["user_id"]), "left_semi")
    values = [c for c in before.columns if c not in keys]
    b = b.select(F.col("user_id").alias("b_user"), F.col("transaction_month").alias("b_month"),
                 F.struct(*values).alias("b"))
    a = a.select(F.col("user_id").alias("a_user"), F.col("transaction_month").alias("a_month"),
                 F.struct(*values).alias("a"))
    on = F.col("a_user").eqNullSafe(F.col("b_user")) & F.col("a_month").eqNullSafe(F.col("b_month"))
    j = a.join(b, on, "full_outer")
    kind = (F.when(F.col("b").isNull(), F.lit("new")).when(F.col("a").isNull(), F.lit("removed"))
            .when(~F.col("a").eqNullSafe(F.col("b")), F.lit("changed")))
    present_a = F.col("a").isNotNull()
    return (j.select(F.when(present_a, F.col("a_user")).otherwise(F.col("b_user")).alias("user_id"),
                     F.when(present_a, F.col("a_month")).otherwise(F.col("b_month")).alias("transaction_month"),
                     kind.alias("change_kind"))
            .where(F.col("change_kind").isNotNull()))


def changed_quarters(new_rows: DataFrame, removed_rows: DataFrame | None = None) -> DataFrame:
    """Distinct (year, quarter) of the event dates of added or replaced rows."""
    rows = new_rows.select("timestamp")
    if removed_rows is not None:
        rows = rows.unionByName(removed_rows.select("timestamp"))
    d = F.col("timestamp").cast("date")
    return rows.select(F.year(d).alias("transaction_year"), F.quarter(d).alias("transaction_quarter")).distinct()


def _merchant_changes(before: DataFrame, raw_after: DataFrame, quarters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The merchants active in the affected quarters before or after the load, and all their new rows."""
    stored = before.select("merchant", *_Q,
                           F.round(F.col("quarter_total_amount") * 100).cast(money.PENNIES).alias("total_pennies"),
                           F.col("current_qtr_merchant_rank").alias("rk"))
    staged = staging.stage_transactions(raw_after)
    d = F.col("transaction_date")
    in_quarters = staged.withColumn("transaction_year", F.year(d)).withColumn("transaction_quarter", F.quarter(d))
    in_quarters = in_quarters.join(quarters, _null_safe_keys(in_quarters, quarters, _Q), "left_semi")
    reranked = merchant_metrics.rank_totals(merchant_metrics.merchant_quarter_totals(in_quarters))
    kept_quarters = stored.join(quarters, _null_safe_keys(stored, quarters, _Q), "left_anti")
    totals = kept_quarters.unionByName(reranked.select(*kept_quarters.columns))
    merchants = (reranked.select("merchant")
                 .unionByName(stored.join(quarters, _null_safe_keys(stored, quarters, _Q), "left_semi")
                              .select("merchant"))
                 .distinct())
    touched = totals.join(merchants, _null_safe_keys(totals, merchants, ["merchant"]), "left_semi")
    return merchants, merchant_metrics.metrics_from_ranked(touched).select(*before.columns)


def update_merchant_quarterly_metrics(before: DataFrame, raw_after: DataFrame, quarters: DataFrame) -> DataFrame:
    """The merchant-quarter table after a load, recomputing only affected quarters and merchants."""
    merchants, recomputed = _merchant_changes(before, raw_after, quarters)
    kept = before.join(merchants, _null_safe_keys(before, merchants, ["merchant"]), "left_anti")
    return kept.unionByName(recomputed)


def merge_user_months(facts: BucketTable, raw_after: DataFrame, users: DataFrame) -> list[int]:
    """Bring the stored user-month table up to date; only buckets of affected users are read and rewritten."""
    users = freeze(users)
    return update(users, facts, lambda before: update_user_monthly_metrics(before, raw_after, users))


def merge_merchant_quarters(spark: SparkSession, facts: BucketTable, raw_after: DataFrame, quarters: DataFrame) -> list[int]:
    """Bring the stored merchant-quarter table up to date; only buckets of affected merchants are rewritten."""
    merchants, recomputed = _merchant_changes(read(spark, facts), raw_after, freeze(quarters))
    merchants = freeze(merchants)
    return update(merchants, facts, lambda before: before.join(
        merchants, _null_safe_keys(before, merchants, ["merchant"]), "left_anti").unionByName(recomputed))


# The rows a pending load changes, in DuckDB SQL for tests: the user-month table over raw before the
# load and over raw as the load leaves it (rows of the files it loads replaced by their new rows),
# compared row by row.
_AFTER_LOAD_SQL = """
WITH appended AS (""" + load.RAW_LOAD_ONCE_SQL + """),
after_raw AS (
  SELECT * FROM raw_transactions WHERE source_file NOT IN (SELECT source_file FROM appended)
  UNION ALL SELECT * FROM appended)"""


def _over_loaded_raw(sql: str) -> str:
    """A statement over `raw_transactions` rewritten to read raw as the pending load leaves it."""
    return _AFTER_LOAD_SQL + ", m AS (" + sql.replace("FROM raw_transactions", "FROM after_raw") + ") SELECT * FROM m"


# Both fact tables after the load, which the incremental updates must equal row for row.
INCREMENTAL_USER_MONTHLY_METRICS_SQL = _over_loaded_raw(user_metrics.USER_MONTHLY_METRICS_SQL)
INCREMENTAL_MERCHANT_QUARTERLY_METRICS_SQL = _over_loaded_raw(merchant_metrics.MERCHANT_QUARTERLY_METRICS_SQL)

AFFECTED_USER_MONTHS_SQL = _AFTER_LOAD_SQL + """,
before AS (""" + user_metrics.USER_MONTHLY_METRICS_SQL + """),
after AS (""" + user_metrics.USER_MONTHLY_METRICS_SQL.replace("FROM raw_transactions", "FROM after_raw") + """),
j AS (
  SELECT a.user_id AS a_user, a.transaction_month AS a_month, b.user_id AS b_user, b.transaction_month AS b_month,
         a.present AS a_present, b.present AS b_present,
         (""" + ", ".join(f"a.{c}" for c in user_metrics.USER_MONTHLY_COLUMNS) + """)
           IS DISTINCT FROM (""" + ", ".join(f"b.{c}" for c in user_metrics.USER_MONTHLY_COLUMNS) + """) AS differs
  FROM (SELECT *, true AS present FROM after) a
  FULL JOIN (SELECT *, true AS present FROM before) b
    ON a.user_id IS NOT DISTINCT FROM b.user_id AND a.transaction_month IS NOT DISTINCT FROM b.transaction_month)
SELECT CASE WHEN a_present THEN a_user ELSE b_user END AS user_id,
       CASE WHEN a_present THEN a_month ELSE b_month END AS transaction_month,
       CASE WHEN b_present IS NULL THEN 'new' WHEN a_present IS NULL THEN 'removed' ELSE 'changed' END AS change_kind
FROM j WHERE a_present IS NULL OR b_present IS NULL OR differs
"""
