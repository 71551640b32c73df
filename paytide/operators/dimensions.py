"""Dimension tables derived from payments."""

from __future__ import annotations

from pyspark.sql import DataFrame


def dim_users(staged: DataFrame) -> DataFrame:
    """One row per distinct user_id, compared exactly; a null id is one row."""
    return staged.select("user_id").distinct()
