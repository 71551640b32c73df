"""Runnable jobs: each takes a SparkSession and the folder holding the feed's
tables (`<base_dir>/<table>.parquet`) and returns the job's result DataFrame.

Jobs that write tables put them in a fresh folder under the session's shared
checkpoint folder (`spark.checkpoint.dir`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytide import session
from paytide.operators import (cases, dimensions, enrich, ledger, merchant_metrics, quality, quarantine, rankings,
                               repair, reports, screens, staging, user_metrics)
from paytide.operators import modeling, names, sketches
from paytide.plans import buckets, daily, incremental, load, rebuild, reload, upsert
from paytide.sources import csv_files, landing, landing_files, tables


def _staged(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.stage_transactions(tables.raw_transactions(spark, base_dir))


def _enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.enrich_transactions(_staged(spark, base_dir))


def staged_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw payments in model column order with the event date, published as the view `staged_transactions`."""
    staged = _staged(spark, base_dir)
    staged.createOrReplaceTempView("staged_transactions")
    return staged


def enriched_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged payments with tax year, reportability band and discretionary flag; writes the table."""
    return _publish(spark, _enriched(spark, base_dir), "enriched_transactions")


def user_monthly_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """User-month spend, running total, rolling mean and volatility, rank and labels; writes the table."""
    return _publish(spark, user_metrics.user_monthly_metrics(_staged(spark, base_dir)), "user_monthly_metrics")


def merchant_quarterly_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchant-quarter spend, rank and change against the previous active quarter; writes the table."""
    metrics = merchant_metrics.merchant_quarterly_metrics(_staged(spark, base_dir))
    return _publish(spark, metrics, "merchant_quarterly_metrics")


# ---------------------------------------------------------------- landing area

def landing_folder_gate(spark: SparkSession, folder: str, prefix: str | None = None) -> DataFrame:
    """Judge every batch file of a folder of real files; writes the verdict report.

    `prefix` is what the reported keys begin with in place of the folder's own path.
    """
    objects = landing_files.listing(spark, folder, prefix)
    lines = landing_files.ordered_lines(spark, folder, landing.batch_files(objects), prefix)
    return _publish(spark, quality.quality_gate(objects, lines), "landing_folder_gate")


def landing_batch_select(spark: SparkSession, base_dir: str, batch_date=None) -> DataFrame:
    """Landed objects that are batch files, optionally for one batch date."""
    return landing.batch_files(tables.landing_objects(spark, base_dir), batch_date)


def _listed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of the batch files that the landing area lists."""
    listed = landing.batch_files(tables.landing_objects(spark, base_dir)).select("object_key")
    return tables.landing_lines(spark, base_dir).join(listed, "object_key", "left_semi")


def landing_csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every data line of every landed batch file as untyped text fields."""
    return landing.csv_rows(_listed_lines(spark, base_dir))


def landing_typed_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every data line typed with the loader's rules, with the first unparsable field."""
    return landing.typed_rows(landing.csv_rows(_listed_lines(spark, base_dir)))


def landing_quality_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate verdict per landed batch file; writes the verdict report."""
    gate = quality.quality_gate(tables.landing_objects(spark, base_dir), tables.landing_lines(spark, base_dir))
    return _publish(spark, gate, "landing_quality_gate")


def landing_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violation count of every check for every landed batch file; writes the report."""
    report = quality.quality_report(tables.landing_objects(spark, base_dir), tables.landing_lines(spark, base_dir))
    return _publish(spark, report, "landing_quality_report")


def quarantine_bad_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined lines of unloaded landed files; the clean lines go to a typed staging table."""
    ws = session.new_workspace(spark, "quarantine")
    objects = tables.landing_objects(spark, base_dir)
    lines = tables.landing_lines(spark, base_dir)
    files = load.unloaded_batch_files(objects, tables.load_history(spark, base_dir))
    return quarantine.split_lines(spark, lines, files, f"{ws}/quarantine", f"{ws}/clean")


def raw_source_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten audit checks over the whole raw table; writes the audit report."""
    return _publish(spark, quality.raw_audit(tables.raw_transactions(spark, base_dir)), "raw_source_audit")


def dim_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct user id in raw (exact text; null kept as one row)."""
    return _publish(spark, dimensions.dim_users(_staged(spark, base_dir)), "dim_users")


# ---------------------------------------------------------------- loading

def _store(spark: SparkSession, base_dir: str, name: str) -> load.Store:
    """A fresh loader store over the given raw table (adopted read-only, not copied) and a copy of the ledger."""
    ws = session.new_workspace(spark, name)
    store = load.Store(f"{ws}/raw", f"{ws}/ledger", f"{ws}/rejects",
                       base_raw=tables.raw_transactions(spark, base_dir))
    load.init_store(spark, store, None, tables.load_history(spark, base_dir))
    return store


def raw_load_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every gated, not yet loaded landed batch file once; the appended rows."""
    store = _store(spark, base_dir, "raw_load_once")
    return load.load_once(spark, store, tables.landing_objects(spark, base_dir),
                          tables.landing_lines(spark, base_dir))


def changed_batch_reload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reload files uploaded again after they were loaded; the rows that raw gained and lost."""
    store = _store(spark, base_dir, "changed_batch_reload")
    changes = f"{store.raw_path.rsplit('/', 1)[0]}/changes"
    return reload.reload_changed(spark, store, tables.landing_objects(spark, base_dir),
                                 tables.landing_lines(spark, base_dir), changes)


def raw_history_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the raw rows that keep every audit rule, and the others to quarantine with a reason; the former."""
    ws = session.new_workspace(spark, "raw_history_repair")
    judged = repair.judged_history(tables.raw_transactions(spark, base_dir)).withColumn("held", F.col("reason").isNotNull())
    judged.write.mode("errorifexists").partitionBy("held").parquet(f"{ws}/judged")
    rows = spark.read.schema(judged.schema).parquet(f"{ws}/judged")
    return rows.where("not held").select(*tables.RAW_SCHEMA.names)


def _publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a report table to a fresh workspace folder and return it read back."""
    path = f"{session.new_workspace(spark, name)}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- raw table and ledger audits

def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.raw_transactions(spark, base_dir)


def duplicate_transaction_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction ids found in more than one raw row."""
    return ledger.duplicate_transaction_ids(_raw(spark, base_dir))


def raw_dedup_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct payment rows of raw with their copy counts; writes the deduplicated table."""
    return _publish(spark, ledger.raw_dedup_snapshot(_raw(spark, base_dir)), "raw_dedup_snapshot")


def duplicate_batch_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files loaded more than once, by path or as a same-content copy."""
    return ledger.duplicate_batch_files(_raw(spark, base_dir), tables.load_history(spark, base_dir))


def ledger_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger row counts against raw row counts per file."""
    return ledger.ledger_reconciliation(_raw(spark, base_dir), tables.load_history(spark, base_dir))


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per loaded file: lag of event dates behind the batch date."""
    return ledger.late_arrival_report(_raw(spark, base_dir))


def interrupted_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw files without a ledger row, and whether they can be reloaded."""
    return ledger.interrupted_loads(_raw(spark, base_dir), tables.load_history(spark, base_dir),
                                    tables.landing_objects(spark, base_dir), tables.landing_lines(spark, base_dir))


def changed_landed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded batch files uploaded again or with a different line count."""
    return ledger.changed_landed_files(tables.landing_objects(spark, base_dir), tables.landing_lines(spark, base_dir),
                                       tables.load_history(spark, base_dir))


def batch_completeness(spark: SparkSession, base_dir: str, first_date: str = "2025-01-01",
                       last_date: str = "2026-12-31") -> DataFrame:
    """Per feed folder and day: landed, data rows, loaded."""
    return ledger.batch_completeness(tables.landing_objects(spark, base_dir), tables.landing_lines(spark, base_dir),
                                     tables.load_history(spark, base_dir), first_date, last_date)


# ---------------------------------------------------------------- screens

def high_value_screen(spark: SparkSession, base_dir: str, threshold: float = 5000) -> DataFrame:
    """Staged payments at or above the threshold."""
    return screens.high_value_screen(_staged(spark, base_dir), threshold)


def rapid_retry_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments repeating an earlier identical payment 5 to 30 seconds later."""
    return screens.rapid_retry_screen(_staged(spark, base_dir))


def retry_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chains of payments linked by rapid retries."""
    return screens.retry_chains(_staged(spark, base_dir))


def suspicious_activity_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """One compliance case per user with the payments that any screen flags."""
    return cases.suspicious_activity_cases(_raw(spark, base_dir))


def split_payment_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sub-threshold payments reaching the reporting threshold within 24 hours."""
    return screens.split_payment_windows(_raw(spark, base_dir))


def user_trailing_30d_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payment's user spend and count over the trailing 30 days."""
    return screens.user_trailing_30d_spend(_raw(spark, base_dir))


def user_amount_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments more than three standard deviations above the user's mean."""
    return screens.user_amount_outliers(_raw(spark, base_dir))


def structuring_band_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and tax year with structuring-band payments: band counts and totals."""
    return reports.structuring_band_users(_enriched(spark, base_dir))


# ---------------------------------------------------------------- reports

def user_activity_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: first and last payment, payments, active months, lifetime spend."""
    return reports.user_activity_span(_raw(spark, base_dir))


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly cohorts and their activity in later months."""
    return reports.cohort_retention(_raw(spark, base_dir))


def user_idle_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months without payments inside each user's active span."""
    return reports.user_idle_months(_raw(spark, base_dir))


def user_tax_year_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and tax year: spend, payments and discretionary share."""
    return reports.user_tax_year_totals(_enriched(spark, base_dir))


def user_category_month_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, month and category: spend and payments."""
    return reports.user_category_month_spend(_staged(spark, base_dir))


def user_month_category_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per user and month with spend per category."""
    return reports.user_month_category_pivot(_staged(spark, base_dir))


def discretionary_share_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month: discretionary against essential spend."""
    return reports.discretionary_share_monthly(_enriched(spark, base_dir))


def merchant_category_quarter_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category and quarter: spend, payments, users and rank."""
    return reports.merchant_category_quarter_totals(_staged(spark, base_dir))


def reportability_band_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tax year and reportability band: payments, users and amount."""
    return reports.reportability_band_summary(_enriched(spark, base_dir))


def daily_spend_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily spend over the calendar with zero-activity days present."""
    return reports.daily_spend_calendar(spark, _staged(spark, base_dir))


def weekly_spend_iso(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend per ISO week."""
    return reports.weekly_spend_iso(_staged(spark, base_dir))


def monthly_spend_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: payments, users, spend, mean payment and refunds."""
    return reports.monthly_spend_summary(_staged(spark, base_dir))


def card_type_mix_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month and card type: payments, spend and payment share."""
    return reports.card_type_mix_monthly(_staged(spark, base_dir))


def currency_mix_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month and currency code: payments and amount."""
    return reports.currency_mix_report(_staged(spark, base_dir))


def refund_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per merchant and month with refunds: refunds against purchases."""
    return reports.refund_totals(_staged(spark, base_dir))


def top_merchants_per_quarter(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k largest merchants per quarter, ties kept."""
    return rankings.top_merchants_per_quarter(_staged(spark, base_dir), k)


def top_users_per_month(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k highest-spending users per month, ties kept."""
    return rankings.top_users_per_month(_staged(spark, base_dir), k)


def high_value_user_months(spark: SparkSession, base_dir: str, threshold: float = 5000) -> DataFrame:
    """User-months with high-value payments beside their metrics."""
    return rankings.high_value_user_months(_staged(spark, base_dir), threshold)


def user_merchant_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and merchant: share of wallet and rank."""
    return reports.user_merchant_share(_raw(spark, base_dir))


def merchant_quarter_user_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per merchant and quarter: distinct users and new users."""
    return reports.merchant_quarter_user_reach(_raw(spark, base_dir))


def user_month_percentile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user-month total's percent rank and the month's median."""
    return rankings.user_month_percentile(_staged(spark, base_dir))


def retry_rate_by_merchant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per merchant and quarter: rapid retries and retry rate."""
    return reports.retry_rate_by_merchant(_staged(spark, base_dir))


# ---------------------------------------------------------------- runs, rebuilds and incremental updates

def model_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild all seven models from raw; one row per model with its row count."""
    ws = session.new_workspace(spark, "model_rebuild")
    return rebuild.rebuild_models(spark, _raw(spark, base_dir), f"{ws}/models")


def _first_unloaded_date(spark: SparkSession, base_dir: str):
    files = load.unloaded_batch_files(tables.landing_objects(spark, base_dir), tables.load_history(spark, base_dir))
    return files.agg(F.min("batch_date")).first()[0]


def daily_batch_run(spark: SparkSession, base_dir: str, batch_date=None) -> DataFrame:
    """One day's run (by default the earliest date with an unloaded landed file): outcome per file."""
    day = batch_date or _first_unloaded_date(spark, base_dir)
    objects = tables.landing_objects(spark, base_dir)
    if day is None:  # every dated file is loaded: nothing is due
        objects = objects.limit(0)
    store = _store(spark, base_dir, "daily_batch_run")
    work = store.raw_path.rsplit("/", 1)[0]
    return daily.daily_batch_run(spark, store, objects,
                                 tables.landing_lines(spark, base_dir), day, work)


def backfill_range(spark: SparkSession, base_dir: str, first_date=None, last_date=None) -> DataFrame:
    """Catch up unloaded days in date order up to the first missing or rejected day; the appended rows."""
    store = _store(spark, base_dir, "backfill_range")
    work = store.raw_path.rsplit("/", 1)[0]
    return daily.backfill_range(spark, store, tables.landing_objects(spark, base_dir),
                                tables.landing_lines(spark, base_dir), work, first_date, last_date)


def transactions_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The payments table keyed by id, latest loaded version winning: earlier loads, then the last one merged in."""
    table = upsert.stored_table(f"{session.new_workspace(spark, 'transactions_upsert')}/transactions")
    versions = upsert.versions(_raw(spark, base_dir), tables.load_history(spark, base_dir))
    newest = versions.agg(F.max("loaded_at")).first()[0]
    last_load = F.coalesce(F.col("loaded_at") == F.lit(newest), F.lit(False))
    upsert.merge_load(versions.where(~last_load), table)
    upsert.merge_load(versions.where(last_load), table)
    return buckets.read(spark, table)


def _load_for_increment(spark: SparkSession, base_dir: str, name: str):
    """Run a load on a seeded store; return (raw before, raw after, appended rows, replaced rows, workspace)."""
    store = _store(spark, base_dir, name)
    before = _raw(spark, base_dir)
    appended = load.load_once(spark, store, tables.landing_objects(spark, base_dir),
                              tables.landing_lines(spark, base_dir))
    replaced = before.join(appended.select("source_file").distinct(), "source_file", "left_semi")
    after = load.current_raw(spark, store)
    return before, after, appended, replaced, store.raw_path.rsplit("/", 1)[0]


def incremental_user_monthly_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """User-month metrics brought up to date after a load, recomputing only affected users."""
    before_raw, after_raw, appended, replaced, ws = _load_for_increment(spark, base_dir, "incremental_users")
    before = user_metrics.user_monthly_metrics(staging.stage_transactions(before_raw))
    facts = buckets.BucketTable(f"{ws}/facts", ("user_id",), before.schema)
    buckets.replace(before, facts, list(range(facts.buckets)))
    incremental.merge_user_months(facts, after_raw, incremental.changed_users(appended, replaced))
    return buckets.read(spark, facts)


def incremental_merchant_quarterly_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchant-quarter metrics brought up to date after a load, recomputing affected quarters and merchants."""
    before_raw, after_raw, appended, replaced, ws = _load_for_increment(spark, base_dir, "incremental_merchants")
    before = merchant_metrics.merchant_quarterly_metrics(staging.stage_transactions(before_raw))
    facts = buckets.BucketTable(f"{ws}/facts", ("merchant",), before.schema)
    buckets.replace(before, facts, list(range(facts.buckets)))
    incremental.merge_merchant_quarters(spark, facts, after_raw, incremental.changed_quarters(appended, replaced))
    return buckets.read(spark, facts)


def affected_user_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """User-month rows a pending load would add, change or remove."""
    before_raw, after_raw, appended, replaced, ws = _load_for_increment(spark, base_dir, "affected_user_months")
    users = incremental.changed_users(appended, replaced)
    before = user_metrics.user_monthly_metrics(staging.stage_transactions(before_raw))
    after = incremental.update_user_monthly_metrics(before, after_raw, users)
    return incremental.affected_user_months(before, after, users)


def landing_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write raw rows back out as dated CSV batches and read them back."""
    ws = session.new_workspace(spark, "landing_csv_export")
    csv_files.write_batches(spark, _raw(spark, base_dir), f"{ws}/landing", f"{ws}/by_date")
    return csv_files.read_batches(spark, f"{ws}/landing")


def merchant_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchant texts that differ only in case, spacing or Unicode form."""
    return names.merchant_name_variants(_raw(spark, base_dir))


# ---------------------------------------------------------------- sketches and models

def approx_distinct_users_merchant_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users per merchant and quarter (HLL, about 0.8% error)."""
    return sketches.approx_distinct_users_merchant_quarter(_raw(spark, base_dir))


def approx_amount_quantiles_category_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate amount quantiles per category and month with bounded rank error."""
    return sketches.approx_amount_quantiles_category_month(_staged(spark, base_dir))


def heavy_hitter_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users making at least 1% of all payments."""
    return sketches.heavy_hitter_users(_raw(spark, base_dir))


def audit_sample(spark: SparkSession, base_dir: str, per_stratum: int = 20, seed: int = 7) -> DataFrame:
    """Reproducible stratified sample per category and month."""
    return sketches.audit_sample(_staged(spark, base_dir), per_stratum, seed)


def _days(spark: SparkSession, base_dir: str) -> tuple[_dt.date, _dt.date]:
    return modeling.loaded_days(_raw(spark, base_dir)) or (_dt.date.today(), _dt.date.today())


def user_spend_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-month spend forecast per user from the monthly history."""
    return modeling.user_spend_forecast(_staged(spark, base_dir), _days(spark, base_dir))


def merchant_quarter_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-quarter spend and rank forecast per merchant."""
    return modeling.merchant_quarter_forecast(_staged(spark, base_dir), _days(spark, base_dir))


def user_spend_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """User segments by category mix, spend level and volatility (k-means)."""
    return modeling.user_spend_segments(_staged(spark, base_dir))


def transaction_anomaly_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """An unusualness score for every payment against user and merchant behaviour."""
    return modeling.transaction_anomaly_model(_staged(spark, base_dir))


def user_forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy of the user spend forecast on the last month, against simple baselines."""
    return modeling.user_forecast_backtest(_staged(spark, base_dir), _days(spark, base_dir))


def merchant_forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy of the merchant forecast on the last quarter, against the previous quarter."""
    return modeling.merchant_forecast_backtest(_staged(spark, base_dir), _days(spark, base_dir))
