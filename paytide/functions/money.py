"""Exact money arithmetic.

Amounts are stored as doubles in pounds. Sums, ranks and label thresholds are
computed on whole pennies, in decimals wide enough for any sum, so that equal
totals compare equal and boundaries such as a volatility of exactly 0.15 are
labelled the same way on every engine. A penny value is converted back to a double only
for output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Type of penny values and their sums.
PENNIES = "decimal(38,0)"


def pennies(amount: Column | str) -> Column:
    """Pounds as whole pennies, rounded half away from zero on the decimal text of the amount.

    An amount that is infinite, no number, or of 1e24 pounds or more has no penny value and gives null, so
    sums skip it as they skip a missing amount.
    """
    col = F.col(amount) if isinstance(amount, str) else amount
    return (F.round(col.try_cast("decimal(30,6)"), 2) * 100).cast(PENNIES)


def to_pounds(penny_total: Column | str) -> Column:
    """Whole pennies back to pounds as a double (one correctly rounded division)."""
    col = F.col(penny_total) if isinstance(penny_total, str) else penny_total
    return (col.cast("double") / F.lit(100.0)).cast("double")


def share(part: Column | str, whole: Column | str) -> Column:
    """part of whole penny values as a double; null if whole is 0 or null."""
    part, whole = (F.col(x) if isinstance(x, str) else x for x in (part, whole))
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))
