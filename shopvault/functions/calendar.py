"""Calendar helpers: day series, calendar parts and ISO 8601 weeks.

ISO weeks start on Monday and week 1 is the week holding the year's first
Thursday, so near New Year the week-numbering year differs from the calendar year
(2024-12-30 is 2025 week 1). Never pair ``year`` with ``weekofyear``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_year(d: str | Column) -> Column:
    """ISO week-numbering year."""
    return F.extract(F.lit("YEAROFWEEK"), _col(d)).cast("int")


def iso_week(d: str | Column) -> Column:
    """ISO week number, 1..53."""
    return F.weekofyear(_col(d)).cast("int")


def iso_weekday(d: str | Column) -> Column:
    """ISO weekday: Monday 1 .. Sunday 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def week_start(d: str | Column) -> Column:
    """Monday of the ISO week holding ``d``."""
    return F.date_sub(_col(d), F.weekday(_col(d)))


def week_end(d: str | Column) -> Column:
    """Sunday of the ISO week holding ``d``."""
    return F.date_add(week_start(d), 6)


def utc_date(ts: str | Column, session_time_zone: str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone is.

    ``to_date`` on a timestamp uses the session zone; the wall-clock time in that zone
    is converted back to UTC before taking the date.
    """
    wall = _col(ts).cast("timestamp_ntz")
    return F.to_date(F.convert_timezone(F.lit(session_time_zone), F.lit("UTC"), wall))


def as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_series(spark: SparkSession, start, end, name: str = "full_date") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; none for a null or inverted range."""
    start, end = as_date(start), as_date(end)
    if start is None or end is None or start > end:
        return spark.range(0).select(F.lit(None).cast("date").alias(name))
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name))


def days_between(bounds: DataFrame, start_col: str = "min_date", end_col: str = "max_date", name: str = "full_date") -> DataFrame:
    """Explode each row's inclusive day range; null or inverted ranges give no rows."""
    valid = bounds.where(F.col(start_col).isNotNull() & F.col(end_col).isNotNull() & (F.col(start_col) <= F.col(end_col)))
    return valid.select(F.explode(F.sequence(F.col(start_col), F.col(end_col))).alias(name))


def with_calendar_parts(df: DataFrame, d: str = "full_date") -> DataFrame:
    return df.withColumns(
        {
            "year": F.year(d).cast("int"),
            "month": F.month(d).cast("int"),
            "day": F.dayofmonth(d).cast("int"),
        }
    )


def with_iso_parts(df: DataFrame, d: str = "full_date") -> DataFrame:
    return df.withColumns({"iso_year": iso_year(d), "iso_week": iso_week(d), "iso_weekday": iso_weekday(d)})
