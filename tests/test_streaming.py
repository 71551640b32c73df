"""Streaming jobs resume from their checkpoints without repeating or losing output."""

import datetime as dt
import os
from paytide.plans import load, rawstore
from paytide.sources import tables
from paytide.streaming import alerts, landing, totals
from tests.helpers import bag, raw_rows, ts
from tests.test_landing import _landing
from tests.test_loads import _file


def _payments(spark, start, n, user="u"):
    base = ts(start)
    rows = []
    for i in range(n):
        t = base + dt.timedelta(days=i % 40, seconds=i * 7)
        rows.append((f"{start}-{i}", f"{user}{i % 3}", t, float(4000 + 700 * (i % 5)), "GBP", "M", "Home", "Visa",
                     f"s3://b/f/generated_transactions_{start[:10]}.csv"))
        if i % 4 == 0:  # a retry 12 seconds later
            rows.append((f"{start}-{i}r", f"{user}{i % 3}", t + dt.timedelta(seconds=12), rows[-1][3], "GBP", "M",
                         "Home", "Visa", rows[-1][8]))
    return raw_rows(spark, rows)


def test_ingest_resumes_and_loads_each_file_once(spark, scratch):
    objects, lines = _landing(spark, {f"generated_transactions_2026-01-0{d}.csv": _file(d, bad=(d == 2))
                                      for d in (1, 2, 3)})
    store = load.Store(f"{scratch}/raw", f"{scratch}/ledger", f"{scratch}/rejects")
    load.init_store(spark, store, None, spark.createDataFrame([], tables.LEDGER_SCHEMA))
    feed = f"{scratch}/objects"
    rows = objects.orderBy("object_key").collect()

    def stream():
        return spark.readStream.schema(tables.LANDING_OBJECTS_SCHEMA).parquet(feed)

    spark.createDataFrame(rows[:2], tables.LANDING_OBJECTS_SCHEMA).write.mode("append").parquet(feed)
    landing.start_ingest(stream(), lines, store, f"{scratch}/job").awaitTermination()
    spark.createDataFrame(rows[1:], tables.LANDING_OBJECTS_SCHEMA).write.mode("append").parquet(feed)
    landing.start_ingest(stream(), lines, store, f"{scratch}/job").awaitTermination()
    raw = rawstore.read(spark, store.raw_path)
    assert raw.count() == 6
    assert {r.file_path for r in load.read_ledger(spark, store.ledger_path).collect()} == {
        "s3://bucket/feed/generated_transactions_2026-01-01.csv",
        "s3://bucket/feed/generated_transactions_2026-01-03.csv"}


def test_a_retry_whose_original_arrives_later_is_reported(spark, scratch):
    feed, t = f"{scratch}/feed", ts("2026-01-01 08:04:50")
    row = lambda i, after: (i, "u", t + dt.timedelta(seconds=after), 5.0, "GBP", "M", "Home", "Visa")
    arrivals = [[row("b", 20), row("b", 20)], [row("a", 0)], [row("c", 12), row("x", 600)]]
    seen = []
    for rows in arrivals:
        raw_rows(spark, rows).write.mode("append").parquet(feed)
        alerts.start_retry_alerts(spark.readStream.schema(tables.RAW_SCHEMA).parquet(feed), f"{scratch}/job").awaitTermination()
        seen.append(sorted((r.transaction_id, r.gap_seconds) for r in alerts.retry_alerts(spark, f"{scratch}/job").collect()))
    assert seen == [[], [("b", 20), ("b", 20)], [("b", 8), ("b", 8), ("c", 12)]]


def test_totals_rewrite_only_the_buckets_of_new_rows(spark, scratch):
    feed, root = f"{scratch}/feed", f"{scratch}/job"
    files = lambda: {f"{folder}/{x}" for folder, _, names in os.walk(f"{root}/serving/rows") for x in names if x.endswith(".parquet")}
    counts = []
    for users in ([f"u{i}" for i in range(50)], ["u7"]):
        raw_rows(spark, [("t", u, ts("2026-01-01 08:00:00"), 5.0, "GBP", "M", "Home", "Visa") for u in users]).write.mode("append").parquet(feed)
        totals.start_user_month_totals(spark.readStream.schema(tables.RAW_SCHEMA).parquet(feed), root).awaitTermination()
        counts.append(len(files()))
    assert counts[1] == counts[0] + 1
    assert {r.user_id: r.month_total_amount for r in totals.user_month_totals(spark, root).collect()} == {f"u{i}": 10 if i == 7 else 5 for i in range(50)}


def test_monitor_and_quarantine_resume(spark, scratch):
    objects, lines = _landing(spark, {f"generated_transactions_2026-01-0{d}.csv": _file(d, bad=d < 3) for d in (1, 2, 3)})
    ledger = spark.createDataFrame([], tables.LEDGER_SCHEMA)
    rows, feed = objects.orderBy("object_key").collect(), f"{scratch}/objects"
    for part in (rows[:1], rows[1:], []):
        if part:
            spark.createDataFrame(part, tables.LANDING_OBJECTS_SCHEMA).write.mode("append").parquet(feed)
        stream = lambda: spark.readStream.schema(tables.LANDING_OBJECTS_SCHEMA).parquet(feed)
        landing.start_monitor(stream(), ledger, f"{scratch}/monitor").awaitTermination()
        landing.start_quarantine(stream(), lines, f"{scratch}/quarantine").awaitTermination()
    assert bag(landing.monitored(spark, f"{scratch}/monitor")) == bag(landing.monitor_rows(objects, ledger))
    held = landing.quarantined(spark, f"{scratch}/quarantine").collect()
    assert len(held) == 2 and all("visa" in r.line for r in held)


def test_retry_history_is_kept_on_disk(spark, scratch):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    raw_rows(spark, [("a", "u", ts("2026-01-01 08:00:00"), 5.0, "GBP", "M", "Home", "Visa")]).write.parquet(f"{scratch}/feed")
    query = alerts.start_retry_alerts(spark.readStream.schema(tables.RAW_SCHEMA).parquet(f"{scratch}/feed"), f"{scratch}/job")
    query.awaitTermination()
    assert any("rocksdb" in name.lower() for name in query.lastProgress.stateOperators[0].customMetrics)
    assert spark.conf.get(provider) == before
