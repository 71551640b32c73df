"""Physical plan shapes: shuffle counts, pushed filters, pruned columns, no Python UDFs."""

import pytest

from paytide import jobs
from paytide.operators import repair
from paytide.plans import load, upsert
from paytide.session import freeze
from paytide.sources import landing, tables
from tests.helpers import raw_rows


@pytest.fixture()
def static_plans(spark, monkeypatch):
    """Plans without runtime changes, as they are before a job writes its table."""
    monkeypatch.setattr(jobs, "_publish", lambda spark, df, name: df)
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", previous)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(plan):
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning") \
        + plan.count("Exchange SinglePartition") + plan.count("Exchange RoundRobin")


@pytest.mark.parametrize("name,shuffles", [
    ("user_monthly_metrics", 2),
    ("merchant_quarterly_metrics", 3),
    ("enriched_transactions", 0),
    ("staged_transactions", 0),
    ("high_value_screen", 0),
])
def test_shuffle_counts(static_plans, sf001, name, shuffles):
    plan = _plan(getattr(jobs, name)(static_plans, sf001))
    assert _shuffles(plan) == shuffles
    assert "Join" not in plan


def test_filters_and_columns_reach_the_scan(static_plans, sf001):
    hv = _plan(jobs.high_value_screen(static_plans, sf001))
    assert "GreaterThanOrEqual(amount,5000.0)" in hv
    facts = _plan(jobs.user_monthly_metrics(static_plans, sf001))
    assert "ReadSchema: struct<user_id:string,timestamp:timestamp_ntz,amount:double>" in facts


@pytest.mark.parametrize("name", ["user_monthly_metrics", "merchant_quarterly_metrics", "rapid_retry_screen",
                                  "user_trailing_30d_spend", "split_payment_windows", "landing_csv_scan",
                                  "landing_typed_scan", "user_month_percentile", "transaction_anomaly_model", "user_amount_outliers",
                                  "retry_chains", "suspicious_activity_cases"])
def test_no_python_in_hot_paths(static_plans, sf001, name):
    assert "EvalPython" not in _plan(getattr(jobs, name)(static_plans, sf001))


@pytest.fixture()
def planned_without_sizes(spark, monkeypatch):
    """Static plans in which only joins that ask for it are broadcast, as if all tables were large."""
    previous = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    for k, v in previous.items():
        spark.conf.set(k, v)


def test_a_merge_shuffles_each_payment_once(planned_without_sizes, scratch, monkeypatch):
    written = []
    monkeypatch.setattr(upsert, "replace", lambda rows, *_: written.append(rows))
    same = [("often", f"u{i}", None, float(i), "GBP", "M", "Home", "Visa") for i in range(50)]
    loaded = raw_rows(planned_without_sizes, [*same, ("once", "u", None, 1.0, "GBP", "M", "Home", "Visa")])
    ledger = planned_without_sizes.createDataFrame([], tables.LEDGER_SCHEMA)
    upsert.merge_load(upsert.versions(loaded, ledger), upsert.stored_table(f"{scratch}/t", 4))
    assert {r.transaction_id: r.amount for r in written[0].collect()} == {"often": 49, "once": 1}
    shuffled = [x.split("hashpartitioning(")[1].split("#")[0] for x in _plan(written[0]).splitlines() if "Exchange hashpartitioning" in x]
    # Besides, the ledger is grouped by file path for each side, and ids with many rows are combined on their own.
    assert shuffled.count("bucket") == 1 and shuffled.count("transaction_id") == 1 and "source_file" not in shuffled


@pytest.mark.parametrize("name,shuffles", [
    ("split_payment_windows", 4),  # seconds, buckets, and both sides of the join to the payments
    ("user_trailing_30d_spend", 7),  # besides: totals of days, days of a user, and the join to them
    ("suspicious_activity_cases", 7),  # those of split payments, retries, flagged payments and users
])
def test_trailing_sums_take_one_pass_over_a_bucket(planned_without_sizes, sf001, name, shuffles):
    plan = _plan(getattr(jobs, name)(planned_without_sizes, sf001))
    assert _shuffles(plan) == shuffles


def test_lines_and_payments_are_not_shuffled_to_find_their_files(planned_without_sizes, sf001, scratch):
    spark = planned_without_sizes
    lines, raw = tables.landing_lines(spark, sf001), tables.raw_transactions(spark, sf001)
    files = landing.batch_files(tables.landing_objects(spark, sf001))
    store = load.Store(f"{scratch}/raw", f"{scratch}/ledger", f"{scratch}/rejects", base_raw=raw)
    load.init_store(spark, store)
    for found in (landing.narrow_lines(lines, files), load.rows_of_files(lines, files)):
        assert _shuffles(_plan(found)) == 0
    assert "SortMergeJoin" not in _plan(load.current_raw(spark, store))


def test_repair_compares_only_payments_whose_id_occurs_again(spark, sf001, monkeypatch):
    frozen = []
    monkeypatch.setattr(repair, "freeze", lambda rows: frozen.append(freeze(rows)) or frozen[-1])
    raw = tables.raw_transactions(spark, sf001)
    judged = repair.judged_history(raw)
    again = raw.groupBy("transaction_id").count().where("count > 1")
    assert 0 < frozen[0].count() and frozen[0].join(again, "transaction_id", "left_anti").count() == 0
    assert judged.count() == raw.count()


def test_repair_reads_settled_rows_in_one_scan(planned_without_sizes, sf001):
    judged = repair.judged_history(tables.raw_transactions(planned_without_sizes, sf001))
    scans = [x for x in _plan(judged).splitlines() if "FileScan parquet" in x and "raw_transactions.parquet" in x]
    assert len(scans) == 1
