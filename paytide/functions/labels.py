"""Classifiers that turn amounts and metrics into report labels.

Branches are evaluated in the order written; the last branch also catches
nulls, as in the feed's reporting rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paytide import config


def reportability_status(amount: Column,
                         reportable: float = config.REPORTABLE_THRESHOLD,
                         structuring: float = config.STRUCTURING_THRESHOLD) -> Column:
    """Regulatory band of a single payment, tested on the stored amount."""
    return (F.when(amount >= F.lit(float(reportable)), F.lit(config.REPORTABLE_LABEL))
            .when(amount >= F.lit(float(structuring)), F.lit(config.STRUCTURING_LABEL))
            .otherwise(F.lit(config.BELOW_THRESHOLD_LABEL)))


def is_discretionary(category: Column, essential: tuple[str, ...] = config.ESSENTIAL_CATEGORIES) -> Column:
    """False for the essential categories (exact text); true otherwise, null included."""
    return F.when(category.isin(*essential), F.lit(False)).otherwise(F.lit(True))


def month_delta_label(delta_sign: Column) -> Column:
    """Label of a month's deviation from its rolling mean, given the sign of the exact difference."""
    return (F.when(delta_sign > 0, F.lit("Above Average"))
            .when(delta_sign == 0, F.lit("On Average"))
            .otherwise(F.lit("Below Average")))


def volatility_label(n: Column, s: Column, v: Column,
                     low: tuple[int, int] = config.CV_LOW,
                     high: tuple[int, int] = config.CV_HIGH) -> Column:
    """Label of the coefficient of variation of a rolling frame, tested exactly.

    For a frame of n penny totals with sum s and n*sum(c^2) - s^2 = v, the
    squared coefficient of variation is n*v / ((n-1)*s^2). The CV is null when
    n < 2 or s = 0 and negative when s < 0, so negative CVs are low. With s and v as
    decimals the test is exact.
    """
    lo_num, lo_den = low
    hi_num, hi_den = high
    n_d = n.cast("decimal(38,0)")
    s2 = s * s
    cv_null = (n < 2) | s.isNull() | (s == 0)
    low_test = F.lit(lo_den * lo_den) * n_d * v <= F.lit(lo_num * lo_num) * (n_d - 1) * s2
    high_test = F.lit(hi_den * hi_den) * n_d * v >= F.lit(hi_num * hi_num) * (n_d - 1) * s2
    return (F.when(cv_null, F.lit("Insufficient Data"))
            .when(v == 0, F.lit("No Volatility"))
            .when((s < 0) | low_test, F.lit("Low Volatility"))
            .when(~high_test, F.lit("Med Volatility"))
            .otherwise(F.lit("High Volatility")))


def rank_change_label(rank_change: Column) -> Column:
    """Label of a merchant's rank movement; positive means it moved up."""
    return (F.when(rank_change.isNull(), F.lit("Insufficient Data"))
            .when(rank_change == 0, F.lit("No Change"))
            .when(rank_change > 0, F.lit("Rank Improved"))
            .otherwise(F.lit("Rank Declined")))


def amount_change_label(amount_change: Column) -> Column:
    """Label of a merchant's change in quarter total."""
    return (F.when(amount_change.isNull(), F.lit("Insufficient Data"))
            .when(amount_change == 0, F.lit("No Change"))
            .when(amount_change < 0, F.lit("Quarter Total Amount Decreased"))
            .otherwise(F.lit("Quarter Total Amount Increased")))
