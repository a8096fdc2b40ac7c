"""Holiday calendar and the holiday flag of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.functions.calendar import holiday_dates, is_holiday


def distinct_years(readings: DataFrame, ts: str = "ts") -> DataFrame:
    """The calendar years present in the readings, as a DataFrame (never collected)."""
    return readings.select(F.year(ts).alias("year")).distinct()


def holiday_calendar(years: DataFrame, year: str = "year") -> DataFrame:
    """Public holidays of each year: one row per distinct date (holiday_date, year)."""
    return (
        years.select(F.col(year).cast("int").alias("year"))
        .select(F.explode(holiday_dates("year")).alias("holiday_date"))
        .distinct()
        .select("holiday_date", F.year("holiday_date").alias("year"))
    )


def holiday_flag(
    readings: DataFrame,
    calendar: DataFrame | None = None,
    ts: str = "ts",
    date_col: str = "holiday_date",
    broadcast_calendar: bool = True,
) -> DataFrame:
    """Add ``is_holiday``: true when the calendar date of ``ts`` is a holiday, never NULL.

    Without a calendar the rules are evaluated on each row's own year, a pure expression that
    needs no join and gives the same answer as joining the calendar of the readings' years (a
    date's status depends only on its own year).  With a caller's calendar, its distinct dates
    are joined, so a date listed twice cannot multiply readings; a calendar holds a few dates per
    year and is broadcast unless the caller opts out.
    """
    if calendar is None:
        return readings.withColumn("is_holiday", is_holiday(F.to_date(F.col(ts))))
    days = calendar.select(F.col(date_col).cast("date").alias("_holiday")).distinct()
    days = F.broadcast(days) if broadcast_calendar else days
    joined = readings.join(days, F.to_date(F.col(ts)) == F.col("_holiday"), "left")
    return joined.withColumn("is_holiday", F.col("_holiday").isNotNull()).drop("_holiday")


def calendar_parts(readings: DataFrame, ts: str = "ts") -> DataFrame:
    """Month and year of the wall-clock time, and its day key ``yyyy-MM-dd``."""
    return readings.withColumns(
        {
            "month": F.month(ts).cast("int"),
            "year": F.year(ts).cast("int"),
            "day": F.date_format(ts, "yyyy-MM-dd"),
        }
    )
