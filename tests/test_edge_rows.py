"""Rows at the edges of the rules: stray carriage returns, nulls in other places, idle users, equal rows."""

import datetime as dt

from pyspark.sql import functions as F

from paytide.functions import csvtext
from paytide.operators import ledger, sketches, staging
from tests.helpers import raw_rows, ts


def row(user="u1", day="2026-01-05 10:00:00", amount=10.0, merchant="Shop", currency="GBP"):
    return ("id", user, ts(day), amount, currency, merchant, "Home", "Visa")


def test_one_carriage_return_is_dropped(spark):
    lines = spark.createDataFrame([("a\r\r",), ("a\r",), ("a",)], "line string")
    assert [x[0] for x in lines.select(csvtext.strip_cr(F.col("line"))).collect()] == ["a\r", "a", "a"]
    assert not spark.range(1).select(csvtext.is_number(F.lit("5\r"))).first()[0]


def test_files_with_nulls_in_other_places_are_no_twins(spark):
    rows = raw_rows(spark, [(*row(merchant=None), "a.csv"), (*row(currency=None, merchant="GBP"), "b.csv")])
    prints = [x.fingerprint for x in ledger.file_fingerprints(rows).collect()]
    assert prints[0] != prints[1]


def test_a_stratum_of_equal_rows_is_sampled_in_full(spark):
    staged = staging.stage_transactions(raw_rows(spark, [row()] * 500))
    assert sketches.audit_sample(staged, per_stratum=20).count() == 20
