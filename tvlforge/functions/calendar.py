"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(day: Column) -> Column:
    """Midnight UTC of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(86_400))


def iso_utc_midnight(day: Column) -> Column:
    """ISO-8601 text of midnight UTC of a date: ``yyyy-MM-ddT00:00:00+00:00``."""
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T00:00:00+00:00"))


def time_id(day: Column) -> Column:
    """The ``yyyyMMdd`` integer key of a date."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def calendar_attributes(day: Column) -> list[Column]:
    """The calendar dimension's columns for a date column.

    Day of week counts Sunday as 0; the week is the ISO week while the year is
    the calendar year (2021-01-03 is year 2021, week 53).  Names are the full
    English names.
    """
    return [
        time_id(day).alias("time_id"),
        day.alias("date"),
        F.year(day).cast("smallint").alias("year"),
        F.month(day).cast("smallint").alias("month"),
        F.dayofmonth(day).cast("smallint").alias("day"),
        (F.dayofweek(day) - 1).cast("smallint").alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.quarter(day).cast("smallint").alias("quarter"),
        F.weekofyear(day).cast("smallint").alias("week_of_year"),
    ]
