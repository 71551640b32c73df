"""Loading exactly once, reruns, interrupted loads, backfill, daily runs, upserts and increments."""

import datetime as dt

from pyspark.sql import functions as F

from paytide import config
from paytide.operators import ledger
from paytide.plans import daily, load, rawstore, rebuild, upsert
from paytide.sources import tables
from tests.helpers import bag, raw_rows, ts
from tests.test_landing import GOOD, HEADER, _landing

FOLDER = "s3://bucket/feed/"


def _name(day):
    return f"{FOLDER}generated_transactions_2026-01-{day:02d}.csv"


def _file(day, n=3, bad=False):
    """A made-up batch file's lines; with bad=True its last row carries a deliberate defect."""
    rows = [GOOD.replace("t1", f"d{day}r{i}").replace("42.5", str(10 + i)) for i in range(n)]
    if bad:
        rows[-1] = rows[-1].replace("Visa", "visa")
    return [HEADER] + rows


def _store(spark, scratch, raw=None, ledger_rows=()):
    store = load.Store(f"{scratch}/raw", f"{scratch}/ledger", f"{scratch}/rejects")
    led = spark.createDataFrame(list(ledger_rows), tables.LEDGER_SCHEMA)
    load.init_store(spark, store, raw, led)
    return store


def test_load_once_and_rerun(spark, scratch):
    objects, lines = _landing(spark, {"generated_transactions_2026-01-01.csv": _file(1),
                                      "generated_transactions_2026-01-02.csv": _file(2, bad=True),
                                      "generated_transactions_2026-01-03.csv": _file(3, n=2)})
    # A load of day 3 stopped before its ledger row: one stale row is in raw.
    stale = raw_rows(spark, [("old", "u", ts("2026-01-02 00:00:00"), 1.0, "GBP", "M", "Home", "Visa", _name(3))])
    store = _store(spark, scratch, stale)
    appended = load.load_once(spark, store, objects, lines)
    assert sorted(r.source_file for r in appended.select("source_file").distinct().collect()) == [_name(1), _name(3)]
    assert appended.count() == 5
    raw = rawstore.read(spark, store.raw_path)
    assert raw.count() == 5 and raw.where("transaction_id = 'old'").count() == 0
    led = load.read_ledger(spark, store.ledger_path)
    assert {(r.file_path, r.rows_loaded) for r in led.collect()} == {(_name(1), 3), (_name(3), 2)}
    again = load.load_once(spark, store, objects, lines)
    assert again.count() == 0 and rawstore.read(spark, store.raw_path).count() == 5


def test_crash_between_write_and_ledger_adds_no_duplicates(spark, scratch):
    objects, lines = _landing(spark, {"generated_transactions_2026-01-01.csv": _file(1)})
    store = _store(spark, scratch)
    plan = load.plan_load_once(spark, store, objects, lines)
    rawstore.write_files(load.rows_of_files(lines, plan.where("passed")), store.raw_path)  # then the job dies
    load.load_once(spark, store, objects, lines)
    assert rawstore.read(spark, store.raw_path).count() == 3


def test_backfill_stops_at_missing_day(spark, scratch):
    objects, lines = _landing(spark, {f"generated_transactions_2026-01-0{d}.csv": _file(d) for d in (1, 2, 4)})
    store = _store(spark, scratch)
    appended = daily.backfill_range(spark, store, objects, lines, scratch)
    assert {r.source_file for r in appended.collect()} == {_name(1), _name(2)}
    stops = spark.read.parquet(f"{scratch}/backfill_stops").collect()
    assert len({r.run for r in stops}) == 1
    assert [(r.feed_folder, r.stop_date) for r in stops] == [(FOLDER, dt.date(2026, 1, 3))]
    assert daily.backfill_range(spark, store, objects, lines, scratch,
                                dt.date(2026, 1, 1), dt.date(2026, 1, 2)).count() == 0


def test_daily_run_outcomes_and_rerun(spark, scratch):
    objects, lines = _landing(spark, {"generated_transactions_2026-01-05.csv": _file(5),
                                      "x/generated_transactions_2026-01-05.csv": _file(5, bad=True)})
    store = _store(spark, scratch)
    first = {r.object_key.rsplit("/", 2)[-2]: r for r in
             daily.daily_batch_run(spark, store, objects, lines, "2026-01-05", f"{scratch}/w1").collect()}
    assert (first["feed"].outcome, first["feed"].rows_appended) == ("loaded", 3)
    assert (first["x"].outcome, first["x"].first_failure) == ("rejected", "check_card_type")
    second = {r.outcome for r in daily.daily_batch_run(spark, store, objects, lines, "2026-01-05",
                                                       f"{scratch}/w2").collect()}
    assert second == {"skipped", "rejected"}
    models = rebuild.read_model(spark, f"{scratch}/w2/models", "user_monthly_metrics")
    assert models.count() == 1


def test_batch_completeness(spark):
    objects, lines = _landing(spark, {"generated_transactions_2026-01-01.csv": _file(1),
                                      "generated_transactions_2026-01-02.csv": None})
    led = spark.createDataFrame([(1, _name(1), dt.datetime(2026, 1, 1, 5), config.STATUS_LOADED, 3, 3, None)],
                                tables.LEDGER_SCHEMA)
    rows = {r.batch_date.day: r for r in
            ledger.batch_completeness(objects, lines, led, "2026-01-01", "2026-01-03").collect()}
    assert (rows[1].present, rows[1].row_count, rows[1].loaded) == (True, 3, True)
    assert (rows[2].present, rows[2].row_count, rows[2].loaded) == (True, 0, False)
    assert (rows[3].present, rows[3].row_count, rows[3].loaded) == (False, None, False)


def test_upsert_is_order_independent_and_idempotent(spark):
    t = ts("2026-01-01 10:00:00")
    raw = raw_rows(spark, [
        ("a", "u", t, 1.0, "GBP", "M", "Home", "Visa", "f1"),
        ("a", "u", t, 2.0, "GBP", "M", "Home", "Visa", "f2"),
        ("b", "u", None, 3.0, "GBP", "M", "Home", "Visa", "f1"),
        ("b", "u", t, 4.0, "GBP", "M", "Home", "Visa", "f1"),
        ("c", "u", t, 5.0, "GBP", "M", "Home", "Visa", "f3"),
    ])
    led = spark.createDataFrame([(1, "f1", dt.datetime(2026, 1, 2), "LOADED", 3, 3, None),
                                 (2, "f2", dt.datetime(2026, 1, 1), "LOADED", 1, 1, None)], tables.LEDGER_SCHEMA)
    v = upsert.versions(raw, led)
    full = upsert.merge(None, v)
    got = {r.transaction_id: (r.amount, r.source_file) for r in full.collect()}
    assert got == {"a": (1.0, "f1"), "b": (4.0, "f1"), "c": (5.0, "f3")}
    stepwise = None
    for f in ("f3", "f2", "f1", "f1"):
        stepwise = upsert.merge(stepwise, v.where(F.col("source_file") == f))
    assert bag(stepwise) == bag(full)


def test_adopted_base_equals_a_seeded_copy(spark, scratch, sf001):
    raw = tables.raw_transactions(spark, sf001)
    ledger_rows = tables.load_history(spark, sf001).collect()
    objects, lines = tables.landing_objects(spark, sf001), tables.landing_lines(spark, sf001)
    seeded = _store(spark, f"{scratch}/a", raw, ledger_rows)
    load.load_once(spark, seeded, objects, lines)
    adopted = load.Store(f"{scratch}/b/raw", f"{scratch}/b/ledger", f"{scratch}/b/rejects", base_raw=raw)
    load.init_store(spark, adopted, None, spark.createDataFrame(ledger_rows, tables.LEDGER_SCHEMA))
    appended = load.load_once(spark, adopted, objects, lines)
    assert appended.count() > 0
    assert bag(load.current_raw(spark, adopted)) == bag(rawstore.read(spark, seeded.raw_path))


def test_rebuild_versions_replace_for_readers_without_deleting(spark, scratch, sf001):
    import os
    raw = tables.raw_transactions(spark, sf001)
    first = {r.model: r.row_count for r in rebuild.rebuild_models(spark, raw, f"{scratch}/m").collect()}
    assert first["dim_date"] == 11322 and first["staged_transactions"] == raw.count()
    assert rebuild.read_model(spark, f"{scratch}/m", "user_monthly_metrics").count() == first["user_monthly_metrics"]
    rebuild.rebuild_models(spark, raw.limit(0), f"{scratch}/m")
    # the newest published rebuild is empty, and readers see exactly that
    assert rebuild.read_model(spark, f"{scratch}/m", "user_monthly_metrics").count() == 0
    assert len([d for d in os.listdir(f"{scratch}/m/user_monthly_metrics") if d.startswith("run=")]) == 2
