"""Calendar helpers on dates and zone-less timestamps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from paytide import config

def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def event_date(ts: Column | str) -> Column:
    """Date part of a zone-less timestamp; no zone conversion."""
    return _c(ts).cast("date")


def month_start(d: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_c(d), "month")


def iso_week_start(d: Column | str) -> Column:
    """Monday of the date's ISO week."""
    return F.trunc(_c(d), "week")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zone-less timestamp (no zone applied)."""
    ts = _c(ts)
    return (F.unix_date(ts.cast("date")).cast("long") * 86400
            + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("long")


def uk_tax_year(d: Column | str, start_month: int = config.TAX_YEAR_START[0],
                start_day: int = config.TAX_YEAR_START[1]) -> Column:
    """Tax year that a date falls in: the calendar year from 6 April on, else the year before."""
    d = _c(d)
    before_start = (F.month(d) < start_month) | ((F.month(d) == start_month) & (F.dayofmonth(d) < start_day))
    return (F.year(d) - F.when(before_start, 1).otherwise(0)).cast("int")


def in_calendar(d: Column | str, start: _dt.date = config.CALENDAR_START,
                end: _dt.date = config.CALENDAR_END) -> Column:
    """True when the date lies in the calendar range [start, end)."""
    d = _c(d)
    return (d >= F.lit(start)) & (d < F.lit(end))


def calendar_tax_year(d: Column | str, start: _dt.date = config.CALENDAR_START,
                      end: _dt.date = config.CALENDAR_END) -> Column:
    """Tax year of dates inside the calendar range, null outside it or for null dates.

    Equal to a left join on the date dimension's uk_tax_year, without the join.
    """
    return F.when(in_calendar(d, start, end), uk_tax_year(d))


def batch_date_of(path: Column | str) -> Column:
    """The first yyyy-MM-dd in a path's file name, as a date (null if none or invalid)."""
    text = F.regexp_extract(file_name(path), r"(\d{4}-\d{2}-\d{2})", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def file_name(path: Column | str) -> Column:
    """Text after the last '/' (the whole text when there is none)."""
    return F.substring_index(_c(path), "/", -1)


def folder_of(path: Column | str) -> Column:
    """Text up to and including the last '/' ('' when there is none)."""
    return F.regexp_extract(_c(path), r"^(.*/)", 1)
