"""Calendar fields and the public-holiday rules of the service's country (Peru).

The holiday calendar is computed from rules, year by year, with integer column arithmetic, so it
covers whatever years the readings contain, including years of clock faults.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-date public holidays as (month, day, first year in force): New Year, Labour Day,
# Saint Peter and Saint Paul, Independence (two days), Santa Rosa de Lima, Battle of Angamos,
# All Saints, Immaculate Conception, Christmas; from 2022 also the Battle of Junin (6 August)
# and the Battle of Ayacucho (9 December).
FIXED_HOLIDAYS = [
    (1, 1, None),
    (5, 1, None),
    (6, 29, None),
    (7, 28, None),
    (7, 29, None),
    (8, 30, None),
    (10, 8, None),
    (11, 1, None),
    (12, 8, None),
    (12, 25, None),
    (8, 6, 2022),
    (12, 9, 2022),
]

# Movable holidays as day offsets from Easter Sunday: Maundy Thursday, Good Friday, Easter.
EASTER_OFFSETS = [-3, -2, 0]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def easter_sunday(year: str | Column) -> Column:
    """Gregorian Easter Sunday of an integer year column, as a date (anonymous computus)."""
    y = _col(year).cast("int")
    a = F.pmod(y, F.lit(19))
    b = F.floor(y / 100).cast("int")
    c = F.pmod(y, F.lit(100))
    d = F.floor(b / 4).cast("int")
    e = F.pmod(b, F.lit(4))
    f = F.floor((b + 8) / 25).cast("int")
    g = F.floor((b - f + 1) / 3).cast("int")
    h = F.pmod(19 * a + b - d - g + 15, F.lit(30))
    i = F.floor(c / 4).cast("int")
    k = F.pmod(c, F.lit(4))
    ll = F.pmod(32 + 2 * e + 2 * i - h - k, F.lit(7))
    m = F.floor((a + 11 * h + 22 * ll) / 451).cast("int")
    month = F.floor((h + ll - 7 * m + 114) / 31).cast("int")
    day = F.pmod(h + ll - 7 * m + 114, F.lit(31)) + 1
    return F.make_date(y, month, day)


def holiday_slots(year: str | Column) -> Column:
    """Array with one slot per holiday rule of an integer year column; NULL where not in force.

    Built only from generated-code expressions, so a per-row flag stays inside whole-stage
    codegen, where the repeated Easter subexpressions are evaluated once per row.
    """
    y = _col(year).cast("int")
    dates = []
    for month, day, since in FIXED_HOLIDAYS:
        d = F.make_date(y, F.lit(month), F.lit(day))
        dates.append(d if since is None else F.when(y >= since, d))
    easter = easter_sunday(y)
    dates.extend(F.date_add(easter, off) for off in EASTER_OFFSETS)
    return F.array(*dates)


def holiday_dates(year: str | Column) -> Column:
    """Array of the holiday dates of an integer year column."""
    return F.filter(holiday_slots(year), lambda x: x.isNotNull())


def is_holiday(day: str | Column) -> Column:
    """True when a date is a public holiday of its own year, never NULL."""
    d = _col(day)
    return F.coalesce(F.array_contains(holiday_slots(F.year(d)), d), F.lit(False))


def day_key(c: str | Column) -> Column:
    """Calendar day of a timestamp or date as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def wall_micros(c: str | Column) -> Column:
    """Wall-clock microseconds since 1970 of a time without zone, whatever the session's time zone."""
    t = _col(c)
    minutes = F.datediff(F.to_date(t), F.lit("1970-01-01")).cast("long") * 1440 + F.hour(t) * 60 + F.minute(t)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")
