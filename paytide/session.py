"""Session settings and the shared working folder for written tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; applied only where the session leaves them unset.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


# Settings for large clusters: adaptive execution sizes shuffle partitions from measured data
# (start high, coalesce to ~256 MB), converts joins to broadcast only when a side measures small,
# and splits skewed partitions; scans read ~256 MB splits.
CLUSTER_CONF = {
    **RECOMMENDED_CONF,
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def apply_conf(spark: SparkSession, conf: dict[str, str]) -> None:
    """Set runtime SQL options on a running session (for example CLUSTER_CONF)."""
    for k, v in conf.items():
        spark.conf.set(k, v)


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Hold SQL options at these values for a while; a streaming query keeps those it was started with."""
    before = {k: spark.conf.get(k, None) for k in conf}
    apply_conf(spark, conf)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "paytide") -> SparkSession:
    """A local session for development and tests (UI off, UTC, AQE on)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "8g"))
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from `spark.checkpoint.dir` or the context.

    Written tables and checkpoints must go to storage every executor can reach.
    On a cluster the setting is required. In local mode the machine is the
    whole cluster, so a fresh local folder is used when nothing is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for the jobs' working tables")
        root = tempfile.mkdtemp(prefix="paytide-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run's written tables, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/paytide/{name}-{uuid.uuid4().hex[:12]}"


def freeze(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder and cut its lineage.

    Used where a plan must not be re-evaluated after the tables it reads change
    (a load plan read again after the ledger is appended) and in iterative jobs.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
