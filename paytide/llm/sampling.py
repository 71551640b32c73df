"""Which documents a model may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that the rows of one label are ranked in.
SPREAD = 256


def held_out(id_col: str) -> Column:
    """Whether a document is kept for testing: a fifth of all, by the checksum of the id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(labels: DataFrame, id_col: str, label_col: str, most: int) -> DataFrame:
    """Up to most rows of each label that may be learned from, as (learn_id, learn_label).

    The ones with the smallest hashed ids, so reruns agree. Rows without an id or a label are left out.
    A label may have a third of all rows: its rows are first cut down in SPREAD parts, whose best meet.
    """
    known = labels.select(F.col(id_col).alias("learn_id"), F.col(label_col).alias("learn_label")).dropna().where(~held_out("learn_id"))
    known = known.withColumn("rank", F.xxhash64("learn_id")).withColumn("part", F.pmod(F.hash("learn_id"), F.lit(SPREAD)))
    for keys in (["learn_label", "part"], ["learn_label"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("rank", "learn_id"))
        known = known.withColumn("place", place).where(F.col("place") <= most)
    return known.select("learn_id", "learn_label")
