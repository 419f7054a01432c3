"""Date, month and time-of-day expressions.

Parsing uses ``try_*`` functions plus shape checks, so malformed text gives NULL
under ANSI mode instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_multi(c: Column | str) -> Column:
    """Ten-character dates, year first or day first, separated by ``-``, ``.`` or ``/``.

    Both separators must be the same.  Impossible calendar dates give NULL.
    """
    s = _col(c)
    unified = F.translate(s, "./", "--")
    year_first = s.rlike(r"^[0-9]{4}([-./])[0-9]{2}\1[0-9]{2}$")
    day_first = s.rlike(r"^[0-9]{2}([-./])[0-9]{2}\1[0-9]{4}$")
    return (F.when(year_first, F.try_to_date(unified, "yyyy-MM-dd"))
            .when(day_first, F.try_to_date(unified, "dd-MM-yyyy")))


def is_calendar_date_text(c: Column | str) -> Column:
    """True when the text is a ten-character date that :func:`parse_date_multi` accepts."""
    return parse_date_multi(c).isNotNull()


def month_end(year: Column | str, month: Column | str) -> Column:
    """Last day of the given year and month; NULL for a month outside 1-12."""
    y, m = _col(year), _col(month)
    valid = m.between(1, 12) & y.between(1, 9999)
    return F.when(valid, F.last_day(F.make_date(y, m, F.lit(1))))


def year_month_text(year: Column | str, month: Column | str) -> Column:
    """Six-digit ``yyyyMM`` text."""
    return F.format_string("%04d%02d", _col(year), _col(month))


def shift_year_month(c: Column | str, months: int | Column) -> Column:
    """Shift ``yyyyMM`` text by a signed number of months with calendar arithmetic."""
    n = months if isinstance(months, Column) else F.lit(months)
    start = F.try_to_date(_col(c), "yyyyMM")
    return F.date_format(F.add_months(start, n), "yyyyMM")


def february_days(year: Column | str) -> Column:
    """Length of February in a Gregorian year (28 or 29)."""
    return F.dayofmonth(F.last_day(F.make_date(_col(year), F.lit(2), F.lit(1))))


def is_leap_year(year: Column | str) -> Column:
    """Gregorian leap-year flag: divisible by 4, except centuries not divisible by 400."""
    return february_days(year) == 29


def trimester_label(d: Column | str) -> Column:
    """``1T`` to ``4T`` by calendar quarter; NULL for a NULL date."""
    return F.concat(F.quarter(_col(d)).cast("string"), F.lit("T"))


def weekday_name(d: Column | str) -> Column:
    """English weekday name, Monday first."""
    return F.date_format(_col(d), "EEEE")


# Dashboard labels for the parts of the day, by hour of the movement:
# 06-10 morning, 11-14 midday, 15-19 afternoon, any other hour night.
DAY_PARTS = (("1. Manhã", 6, 10), ("2. Meio dia", 11, 14), ("3. Tarde", 15, 19))
NIGHT = "4. Noite"


def day_part(hhmmss: Column | str) -> Column:
    """Part of the day of an ``HH:mm:ss`` time; NULL when the time is missing or invalid."""
    hour = F.when(is_time_text(hhmmss), F.substring(_col(hhmmss), 1, 2).try_cast("int"))
    out = F.when(hour.isNull(), F.lit(None))
    for label, lo, hi in DAY_PARTS:
        out = out.when(hour.between(lo, hi), F.lit(label))
    return out.otherwise(F.lit(NIGHT))


def is_time_text(c: Column | str) -> Column:
    """True for a valid ``HH:mm:ss`` time of day."""
    return F.coalesce(_col(c).rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"), F.lit(False))


def seconds_of_day(c: Column | str) -> Column:
    """Seconds since midnight of an ``HH:mm:ss`` text; NULL when invalid."""
    s = _col(c)
    value = (F.substring(s, 1, 2).try_cast("int") * 3600 + F.substring(s, 4, 2).try_cast("int") * 60
             + F.substring(s, 7, 2).try_cast("int"))
    return F.when(is_time_text(s), value)


def minutes_between_times(t0: Column | str, t1: Column | str) -> Column:
    """Minutes from ``t0`` to ``t1`` (``HH:mm:ss``) wrapping past midnight: 0 <= m < 1440."""
    delta = seconds_of_day(t1) - seconds_of_day(t0)
    return F.pmod(delta, F.lit(86400)) / F.lit(60.0)


def years_between(start: Column | str, end: Column | str) -> Column:
    """Age in years as days / 365."""
    return F.datediff(_col(end), _col(start)) / F.lit(365.0)


def period_bounds(d: Column | str) -> dict[str, Column]:
    """Month start and end, quarter end, the cohort range (months -12 to -1) and a yyyyMMdd stamp."""
    col = _col(d)
    month_start = F.trunc(col, "month")
    return {
        "month_start": month_start,
        "month_end": F.last_day(col),
        "quarter_end": F.last_day(F.add_months(F.trunc(col, "quarter"), 2)),
        "cohort_start": F.add_months(month_start, -12),
        "cohort_end": F.last_day(F.add_months(month_start, -1)),
        "stamp": F.date_format(col, "yyyyMMdd"),
    }


LOCAL_OFFSET = "-03:00"


def local_time(ts: Column | str, offset: str = LOCAL_OFFSET) -> Column:
    """A UTC instant shown in a fixed local offset (audit times)."""
    return F.from_utc_timestamp(_col(ts), offset)
