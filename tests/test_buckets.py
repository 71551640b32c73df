"""Tables in hash buckets: changes rewrite only the buckets they touch."""

import os

import pytest
from pyspark.sql import functions as F
from paytide.plans import buckets, upsert
from tests.helpers import bag, raw_rows, ts


def _files(path):
    """Data files of the rows by bucket."""
    found = {}
    for folder, _, names in os.walk(f"{path}/rows"):
        for name in names:
            if name.endswith(".parquet"):
                found.setdefault(int(folder.rsplit("=", 1)[1]), set()).add(f"{folder}/{name}")
    return found


def _rows(spark, users, amount=1.0):
    t = ts("2026-01-01 10:00:00")
    return raw_rows(spark, [(f"t{u}", u, t, amount, "GBP", "M", "Home", "Visa") for u in users])


def test_a_change_that_stops_is_never_seen(spark, scratch, monkeypatch):
    table = upsert.stored_table(f"{scratch}/t", 4)
    first = _rows(spark, ["a", "b", "c"]).withColumn("loaded_at", F.lit("2026-01-01").cast("timestamp_ntz"))
    upsert.merge_load(first, table)
    before = bag(buckets.read(spark, table))
    later = _rows(spark, ["b", "d"], 2.0).withColumn("loaded_at", F.lit("2026-01-02").cast("timestamp_ntz"))
    with monkeypatch.context() as patched, pytest.raises(Exception):
        patched.setattr(buckets, "_MANIFEST", "no schema at all")  # rows are written, then the manifest fails
        patched.setattr(buckets, "versions", lambda *_: {0: ("0000000001-x", 1)})
        buckets.replace(later, table, [0, 1, 2, 3])
    assert len([x for x in os.listdir(f"{table.path}/rows") if x.startswith("version")]) == 2
    assert bag(buckets.read(spark, table)) == before
    upsert.merge_load(later, table)
    upsert.merge_load(later, table)  # again changes nothing
    assert {r.transaction_id: r.amount for r in buckets.read(spark, table).collect()} == {"ta": 1, "tb": 2, "tc": 1, "td": 2}


def test_a_bucket_can_become_empty(spark, scratch):
    table = buckets.BucketTable(f"{scratch}/t", ("k",), spark.createDataFrame([], "k long").schema, 2)
    assert buckets.read(spark, table).count() == 0
    buckets.replace(spark.range(10).select(F.col("id").alias("k")), table, [0, 1])
    buckets.update(spark.range(10).select(F.col("id").alias("k")), table, lambda rows: rows.where("k < 0"))
    assert buckets.read(spark, table).count() == 0
