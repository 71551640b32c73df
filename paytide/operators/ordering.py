"""Positions within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytide.session import freeze


def with_counts_around(values: DataFrame, group: str, value: str, weight: str) -> DataFrame:
    """values with below, above and n: the weights of its group's smaller values, larger values, and all.

    A group has each value once. The rows are range-partitioned by group and value; each part adds up its own
    weights, and one row for each part carries the sums on. So no task holds a group that fills several parts.
    """
    ranged = freeze(values.repartitionByRange(group, value).withColumn("part", F.spark_partition_id()))
    whole = Window.partitionBy(group)
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(group, "part").agg(F.sum(weight).alias("own")).select(
        group, "part", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("offset"), F.sum("own").over(whole).alias("n"))
    inside = Window.partitionBy(group, "part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("within", F.coalesce(F.sum(weight).over(inside), F.lit(0))).join(parts, [group, "part"])
    below = F.col("offset") + F.col("within")
    return placed.select(*values.columns, below.alias("below"), (F.col("n") - below - F.col(weight)).alias("above"), "n")
