"""Reconciling merchant names that differ only in case, spacing or Unicode form.

The match key needs Unicode NFC normalisation and full case folding, which
Spark has no built-in for, so it is computed by a vectorised pandas UDF over
the *distinct* merchant texts only (after a partial aggregation), never per
payment row.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_SPACES = re.compile(r"\s+")

# Ship this module's functions to Python workers by value, so workers need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def match_key_text(text: str | None) -> str | None:
    """NFC form, outer white space removed, inner runs made one space, case folded."""
    if text is None:
        return None
    return _SPACES.sub(" ", unicodedata.normalize("NFC", text).strip()).casefold()


@pandas_udf(StringType())
def match_key(texts: pd.Series) -> pd.Series:
    return texts.map(match_key_text, na_action="ignore")


def merchant_name_variants(raw: DataFrame) -> DataFrame:
    """Distinct merchant texts sharing a match key with another text, with row counts."""
    texts = raw.where(F.col("merchant").isNotNull()).groupBy("merchant").agg(F.count(F.lit(1)).alias("rows"))
    keyed = texts.withColumn("match_key", match_key(F.col("merchant")))
    count = F.count(F.lit(1)).over(Window.partitionBy("match_key"))
    return (keyed.withColumn("variant_count", count).where(F.col("variant_count") > 1)
            .select("merchant", "match_key", F.col("variant_count").cast("long"), F.col("rows").cast("long")))


# DuckDB SQL of the name variants over a `raw_transactions` view, for tests (lower-casing stands in
# for case folding, which agrees on the feed's merchant texts).
MERCHANT_NAME_VARIANTS_SQL = """
WITH t AS (SELECT merchant, COUNT(*) AS rows FROM raw_transactions WHERE merchant IS NOT NULL GROUP BY ALL),
k AS (SELECT *, lower(regexp_replace(trim(nfc_normalize(merchant), ' \t\n\r'), '\\s+', ' ', 'g')) AS match_key
      FROM t)
SELECT merchant, match_key, COUNT(*) OVER (PARTITION BY match_key) AS variant_count, rows
FROM k QUALIFY COUNT(*) OVER (PARTITION BY match_key) > 1
"""
