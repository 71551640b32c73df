"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's output to its own folder, replacing it when the batch is replayed."""
    df.write.mode("overwrite").parquet(batch_dir(root, batch_id))


def run_foreach_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                      name: str, available_now: bool = True, mode: str = "append") -> StreamingQuery:
    """Start a foreachBatch query; with available_now, process what is there and stop."""
    writer = stream.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_per_key(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The value columns of each key's row from the highest batch id (a serving view of upserts)."""
    best = F.max_by(F.struct(*values), F.col("batch_id"))
    return changes.groupBy(*keys).agg(best.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
