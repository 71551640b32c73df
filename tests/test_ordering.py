"""Positions within groups whose rows are spread over many parts."""

import random

from pyspark.sql import functions as F

from paytide.operators.ordering import with_counts_around


def test_counts_around_values_of_one_large_group(spark):
    rng = random.Random(4)
    rows = {(g, rng.randrange(10**6)): rng.randint(1, 9) for g in [1] * 900 + [2] * 50 + [None] * 5}
    table = spark.createDataFrame([(g, v, w) for (g, v), w in rows.items() if g], "g int, v long, w int")
    found = with_counts_around(table, "g", "v", "w")
    for r in found.collect():
        own = {v: w for (g, v), w in rows.items() if g == r.g}
        assert (r.below, r.above, r.n) == (sum(w for v, w in own.items() if v < r.v), sum(w for v, w in own.items() if v > r.v), sum(own.values()))
    assert found.count() == table.count() and with_counts_around(table.where(F.lit(False)), "g", "v", "w").count() == 0
