"""Date and time functions on zoneless timestamps and dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_datetime(col: Column, to_day: bool = False) -> Column:
    """Text to a zoneless timestamp (NULL when unparsable), optionally cut to the date."""
    ts = col.try_cast("timestamp_ntz")
    return F.to_date(ts) if to_day else ts


def date_parts(col: Column, parts: Sequence[str]) -> dict[str, Column]:
    """Named calendar parts.

    ``dow_sql`` numbers Sunday 0 .. Saturday 6; ``weekday`` numbers Monday 0 ..
    Sunday 6.
    """
    fns = {
        "year": F.year, "month": F.month, "day": F.dayofmonth, "hour": F.hour, "minute": F.minute,
        "dow_sql": lambda c: F.dayofweek(c) - 1, "weekday": F.weekday,
    }
    return {p: fns[p](col).cast("int") for p in parts}


def date_bucket(col: Column, unit: str = "month", anchor: str | None = None,
                days: int = 7) -> Column:
    """Start of the month or Monday week, or of the ``days``-long period counted from ``anchor``."""
    if anchor is not None:
        d = F.to_date(col)
        return F.date_sub(d, F.pmod(F.datediff(d, F.lit(anchor).cast("date")), F.lit(days)))
    return F.to_date(F.date_trunc(unit, col))


def date_shift(col: Column, days: int = 0, months: int = 0) -> Column:
    """Add (or subtract) days and months to a date."""
    out = col
    if months:
        out = F.add_months(out, months)
    if days:
        out = F.date_add(out, days)
    return out


def elapsed(start: Column, end: Column, unit: str = "MINUTE") -> Column:
    """Whole seconds or minutes between timestamps, or calendar days (``unit='DAY_DATE'``)."""
    if unit == "DAY_DATE":
        return F.datediff(F.to_date(end), F.to_date(start))
    return F.timestamp_diff(unit, start, end)


def whole_months(start: Column, end: Column) -> Column:
    """Completed months from ``start`` to ``end``, as calendar ``age`` counts them."""
    raw = (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))
    return raw - F.when(F.dayofmonth(end) < F.dayofmonth(start), 1).otherwise(0)


def month_series(start: Column, n: Column) -> Column:
    """Array of the monthly anniversaries 0..n of ``start``; empty when n < 0.

    An anniversary falls on the same day of month, or the month's last day.
    """
    ks = F.when(n >= 0, F.sequence(F.lit(0), n.cast("int"))).otherwise(F.array().cast("array<int>"))
    return F.transform(ks, lambda k: F.add_months(start, k))
