"""Reloading changed files and repairing the raw table's history, on rows made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paytide.operators import quality, repair
from paytide.plans import load, rawstore, reload
from paytide.sources import landing, tables
from tests.helpers import bag, raw_rows, ts
from tests.test_landing import GOOD, HEADER, _landing

DAYS = {d: f"generated_transactions_2026-01-{d:02d}.csv" for d in (1, 2, 3)}


def _row(i, amount=42.5):
    return GOOD.replace("t1", f"t{i}").replace("42.5", str(amount))


@pytest.fixture()
def loaded(spark, scratch):
    """A store with three loaded files, and a landing area in which the first two were uploaded again:
    one with a corrected amount and a repeated row, one with a row that the gate refuses."""
    store = load.Store(f"{scratch}/raw", f"{scratch}/ledger", f"{scratch}/rejects")
    load.init_store(spark, store)
    files = {name: [HEADER, *(_row(10 * d + i) for i in range(3))] for d, name in DAYS.items()}
    load.load_once(spark, store, *_landing(spark, files), dt.datetime(2026, 1, 3))
    files[DAYS[1]] = [HEADER, _row(12), _row(11, 9), _row(10), _row(10)]
    files[DAYS[2]] = [HEADER, _row(20).replace("Visa", "visa")]
    return store, *_landing(spark, files)


def _changes(df):
    return sorted((r.change, r.transaction_id, r.amount) for r in df.collect())


def test_reload_swaps_changed_files_once(spark, scratch, loaded):
    store, objects, lines = loaded
    found = reload.reload_changed(spark, store, objects, lines, f"{scratch}/c1")
    assert _changes(found) == [("added", "t10", 42.5), ("added", "t11", 9.0), ("removed", "t11", 42.5)]
    rows = load.current_raw(spark, store)
    new = landing.raw_rows(landing.typed_rows(landing.csv_rows(lines.where(F.col("object_key").endswith(DAYS[1])))))
    assert bag(rows.where(F.col("source_file").endswith(DAYS[1]))) == bag(new)
    assert rows.count() == 4 + 3 + 3  # the refused upload left its file's old rows
    assert [r.first_failure for r in spark.read.parquet(store.rejects_path).collect()] == ["check_card_type"]
    assert reload.reload_changed(spark, store, objects, lines, f"{scratch}/c2").count() == 0
    assert bag(load.current_raw(spark, store)) == bag(rows)


@pytest.mark.parametrize("step", ["publish", "append_ledger"])
def test_reload_that_stops_between_steps_leaves_old_or_new_rows(spark, scratch, loaded, monkeypatch, step):
    store, objects, lines = loaded
    before = bag(load.current_raw(spark, store))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(rawstore if step == "publish" else load, step, stop)
        reload.reload_changed(spark, store, objects, lines, f"{scratch}/c1")
    stopped = bag(load.current_raw(spark, store))
    again = reload.reload_changed(spark, store, objects, lines, f"{scratch}/c2")
    after = bag(load.current_raw(spark, store))
    assert (stopped, again.count()) == ((before, 3) if step == "publish" else (after, 0))
    assert before != after and sum(after.values()) == 10


def test_reads_skip_other_loads(spark, scratch):
    path = f"{scratch}/raw"
    one, two = (rawstore.write_files(raw_rows(spark, [(x, "u", None, 1.0, "GBP", "M", "Home", "Visa", x)]), path) for x in "ab")
    rawstore.stage_rows(raw_rows(spark, [("c", "u", None, 1.0, "GBP", "M", "Home", "Visa", "a")]), path)  # never published
    assert one < two and {r.transaction_id for r in rawstore.read(spark, path).collect()} == {"a", "b"}
    plan = rawstore.read_load(spark, path, two)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(load" in plan and f"= {two})]" in plan


def test_repaired_history_passes_the_audit(spark):
    t = ts("2026-01-01 10:00:00")
    good = ("a", "u", t, 5.0, "GBP", "M", "Home", "Visa")
    change = lambda i, x: tuple(x if k == i else v for k, v in enumerate(good))
    rows = [(*good, f) for f in ("f2", "f1", "f1", "f3")]
    rows += [(*change(0, "b"), "f1"), (*change(0, "b")[:3], 6.0, *good[4:], "f1"), (*change(0, "b"), "f2")]
    rows += [(*change(0, "c")[:5], "m", *good[6:], "f1"), (*change(0, "d")[:5], " m", *good[6:], "f1")]
    rows += [(*change(i, x), "f4") for i in range(8) for x in [None]]
    rows += [(*change(0, "NA"), "f4"), (*change(3, 0.0), "f4"), (*change(3, float("nan")), "f4"),
             (*change(6, "Travel"), "f4"), (*change(7, "visa"), "f4")]
    raw = spark.createDataFrame(rows, tables.RAW_SCHEMA)
    judged = repair.judged_history(raw)
    assert bag(judged.drop("reason")) == bag(raw)  # nothing is lost or made up
    reasons = {}
    for r in judged.collect():
        reasons.setdefault(r.reason, []).append((r.transaction_id, r.source_file))
    assert sorted(reasons.pop(None)) == [("a", "f1"), ("c", "f1"), ("d", "f1")]
    assert sorted(reasons.pop("repeated_payment")) == [("a", "f1"), ("a", "f2"), ("a", "f3"), ("b", "f2")]
    assert sorted(reasons.pop("shared_id")) == [("b", "f1"), ("b", "f1")]
    assert {k: len(v) for k, v in reasons.items()} == {"check_mandatory": 8, "check_non_zero": 1, "check_card_type": 2, "check_category": 2}
    kept = judged.where("reason is null").drop("reason")
    assert all(r.passed for r in quality.raw_audit(kept).collect())
    assert repair.judged_history(kept).where("reason is not null").count() == 0
    assert repair.judged_history(raw.limit(0)).count() == 0


def test_repair_keeps_a_payment_whose_id_only_refused_rows_share(spark):
    t = ts("2026-01-01 10:00:00")  # made-up payments
    pay = lambda name, amount, file="f1": (name, "u", t, amount, "GBP", "M", "Home", "Visa", file)
    rows = [pay("a", 5.0), pay("a", 0.0), pay("a", 0.0), pay("b", 0.0), pay(None, 5.0), pay(None, 5.0), pay("c", 5.0), pay("c", 5.0, "f2")]
    judged = repair.judged_history(spark.createDataFrame(rows, tables.RAW_SCHEMA))
    assert sorted((str(r.transaction_id), r.amount, str(r.reason)) for r in judged.collect()) == [
        ("None", 5.0, "check_mandatory"), ("None", 5.0, "check_mandatory"), ("a", 0.0, "check_non_zero"), ("a", 0.0, "check_non_zero"),
        ("a", 5.0, "None"), ("b", 0.0, "check_non_zero"), ("c", 5.0, "None"), ("c", 5.0, "repeated_payment")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_history_passes_the_audit_after_repair(spark, data_root, folder):
    raw = tables.raw_transactions(spark, f"{data_root}/{folder}")
    kept = repair.judged_history(raw).where("reason is null").drop("reason")
    assert all(r.passed for r in quality.raw_audit(kept).collect())
