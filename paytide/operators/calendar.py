"""The date dimension: one row per calendar day with day, week, month, quarter
and prior-year attributes, and the UK tax year.

The spine is generated with `spark.range`, so it is computed on the executors
and its size is fixed by the date range (11,322 days by default).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytide import config
from paytide.functions import dates


def date_spine(spark: SparkSession, start: _dt.date = config.CALENDAR_START,
               end: _dt.date = config.CALENDAR_END) -> DataFrame:
    """One row per day from start (inclusive) to end (exclusive), column date_day."""
    days = (end - start).days
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))


def _week_columns(d: Column, prefix: str) -> list[Column]:
    week_start = F.date_sub(d, F.dayofweek(d) - 1)
    iso_start = F.trunc(d, "week")
    week_of_year = F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7).cast("int") + 1
    return [
        week_start.alias(f"{prefix}week_start_date"),
        F.date_add(week_start, 6).alias(f"{prefix}week_end_date"),
        week_of_year.alias(f"{prefix}week_of_year"),
        iso_start.alias(f"{prefix}iso_week_start_date"),
        F.date_add(iso_start, 6).alias(f"{prefix}iso_week_end_date"),
        F.weekofyear(d).alias(f"{prefix}iso_week_of_year"),
    ]


def calendar_attributes(spine: DataFrame) -> DataFrame:
    """Day, week, month, quarter and prior-year attributes of each date_day."""
    d = F.col("date_day")
    prior_yoy = F.date_sub(d, 364)
    prior_year = F.add_months(d, -12)
    quarter_start = F.trunc(d, "quarter")
    return spine.select(
        d,
        F.date_sub(d, 1).alias("prior_date_day"),
        F.date_add(d, 1).alias("next_date_day"),
        prior_year.alias("prior_year_date_day"),
        prior_yoy.alias("prior_year_over_year_date_day"),
        F.dayofweek(d).alias("day_of_week"),
        (F.weekday(d) + 1).alias("day_of_week_iso"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.date_format(d, "EEE").alias("day_of_week_name_short"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        *_week_columns(d, ""),
        *_week_columns(prior_yoy, "prior_year_"),
        F.month(d).alias("month_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.trunc(prior_year, "month").alias("prior_year_month_start_date"),
        F.last_day(prior_year).alias("prior_year_month_end_date"),
        F.quarter(d).alias("quarter_of_year"),
        quarter_start.alias("quarter_start_date"),
        F.last_day(F.add_months(quarter_start, 2)).alias("quarter_end_date"),
        F.year(d).alias("year_number"),
    )


def calendar_spine(spark: SparkSession, start: _dt.date = config.CALENDAR_START,
                   end: _dt.date = config.CALENDAR_END) -> DataFrame:
    """Spine plus calendar attributes."""
    return calendar_attributes(date_spine(spark, start, end))


def dim_date(spark: SparkSession, start: _dt.date = config.CALENDAR_START,
             end: _dt.date = config.CALENDAR_END) -> DataFrame:
    """Calendar attributes plus uk_tax_year."""
    cal = calendar_spine(spark, start, end)
    return cal.withColumn("uk_tax_year", dates.uk_tax_year("date_day"))
