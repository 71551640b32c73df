"""Full rebuild of the seven models from the raw table.

Staging models are published as temporary views; the date dimension, user
dimension, enriched table and both fact tables are written as Parquet
tables. Each rebuild writes a new version folder `<model>/run=<id>` (ids
sort by time) and, once every model is written, publishes its id in
`_versions`; readers take the newest published run, so a rebuild replaces the
earlier version for readers atomically and without deleting anything. The enriched table is written
first and both facts read it back, so the enrichment runs once.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paytide.operators import calendar, dimensions, enrich, merchant_metrics, staging, user_metrics

MODEL_ORDER = (
    "calendar_spine", "dim_date", "staged_transactions", "dim_users", "enriched_transactions",
    "user_monthly_metrics", "merchant_quarterly_metrics",
)

_RESULT_SCHEMA = T.StructType([T.StructField("model", T.StringType()), T.StructField("row_count", T.LongType())])


def new_run_id() -> str:
    """A version id that sorts by creation time."""
    return f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"


def model_path(models_dir: str, name: str, run_id: str) -> str:
    return f"{models_dir}/{name}/run={run_id}"


def read_model(spark: SparkSession, models_dir: str, name: str) -> DataFrame:
    """A stored model as of the newest published rebuild."""
    newest = spark.read.parquet(f"{models_dir}/_versions").agg({"run": "max"}).first()[0]
    return spark.read.parquet(model_path(models_dir, name, newest))


def rebuild_models(spark: SparkSession, raw: DataFrame, models_dir: str) -> DataFrame:
    """Rebuild every model as a new version under `models_dir/<model>`; return (model, row_count) per model."""
    run_id = new_run_id()

    def _write(df: DataFrame, name: str) -> None:
        df.write.mode("errorifexists").parquet(model_path(models_dir, name, run_id))

    cal = calendar.calendar_spine(spark)
    cal.createOrReplaceTempView("calendar_spine")
    staged = staging.stage_transactions(raw)
    staged.createOrReplaceTempView("staged_transactions")
    _write(calendar.dim_date(spark), "dim_date")
    _write(dimensions.dim_users(staged), "dim_users")
    _write(enrich.enrich_transactions(staged), "enriched_transactions")
    enriched = spark.read.parquet(model_path(models_dir, "enriched_transactions", run_id))
    _write(user_metrics.user_monthly_metrics(enriched), "user_monthly_metrics")
    _write(merchant_metrics.merchant_quarterly_metrics(enriched), "merchant_quarterly_metrics")
    counts = {
        "calendar_spine": spark.table("calendar_spine").count(),
        "staged_transactions": spark.table("staged_transactions").count(),
    }
    for name in MODEL_ORDER:
        if name not in counts:
            counts[name] = spark.read.parquet(model_path(models_dir, name, run_id)).count()
    # Publish the run only once every model is written: readers never see a partial rebuild.
    spark.createDataFrame([(run_id,)], "run string").write.mode("append").parquet(f"{models_dir}/_versions")
    return spark.createDataFrame([(m, counts[m]) for m in MODEL_ORDER], _RESULT_SCHEMA)
