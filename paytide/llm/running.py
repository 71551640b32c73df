"""Running sums over tables whose largest key may hold a third of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def earlier_sum(rows: DataFrame, key: str, order: list[str], value: str, name: str) -> DataFrame:
    """rows with the sum of value over the rows of the same key that come before, as column name.

    The order within a key is fixed but arbitrary: by a hash bucket of the order columns, then by these
    columns. There are about as many buckets as rows in one, so neither the sums inside a bucket nor
    the sums over buckets gather a whole key. rows is read three times and should be a stored table.
    key must not be null.
    """
    buckets = int(rows.count() ** 0.5) + 1
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    inside = Window.partitionBy(key, "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy(key, "bucket").agg(F.sum(value).alias("total")).select(key, "bucket", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    summed = dealt.withColumn("within", F.coalesce(F.sum(value).over(inside), F.lit(0))).join(totals, [key, "bucket"])
    return summed.select(*rows.columns, (F.col("before") + F.col("within")).alias(name))
