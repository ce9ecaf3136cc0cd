"""Date and time column expressions.

Event times are zone-free timestamps (TIMESTAMP_NTZ); every expression here stays zone-free so that
the session time zone can never move an event to another day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.0)?\z"
MICROS_PER_DAY = 86_400_000_000
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December")


def midnight(day: dt.date) -> Column:
    """A zone-free timestamp literal at midnight of ``day``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def day_of(ts: Column | str) -> Column:
    return F.to_date(_col(ts))


def in_window(ts: Column | str, start: dt.date | None, end: dt.date | None) -> Column:
    """``start <= ts < end`` with both bounds at midnight; either bound may be left open.

    A null timestamp never passes.
    """
    c = _col(ts)
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= midnight(start))
    if end is not None:
        cond = cond & (c < midnight(end))
    return cond


def parse_iso_date(text: Column | str) -> Column:
    """The date written exactly as ``yyyy-MM-dd`` and valid on the calendar, else null.

    Sentinels such as ``0000-00-00``, impossible days, other separators and spaces give null.
    """
    c = _col(text)
    return F.when(c.rlike(ISO_DATE), _try_cast(c, "date"))


def parse_response_time(text: Column | str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text with an optional ``.0`` read as a zone-free timestamp."""
    c = _col(text)
    return F.when(c.rlike(ISO_DATETIME), _try_cast(c, "timestamp_ntz"))


def response_days(event_ts: Column | str, response_ts: Column | str) -> Column:
    """Absolute elapsed time between two timestamps in days, rounded up; null if either is null."""
    micros = F.timestamp_diff("MICROSECOND", _col(event_ts), _col(response_ts))
    return F.ceil(F.abs(micros) / F.lit(MICROS_PER_DAY)).cast("bigint")


def month_index(ts: Column | str) -> Column:
    """Months since year 0: ``12 * year + month``."""
    c = _col(ts)
    return F.year(c) * 12 + F.month(c)


def offset_in_month(ts: Column | str) -> Column:
    """Microseconds since the start of the timestamp's month (orders day of month, then time)."""
    c = _col(ts)
    start = F.trunc(F.to_date(c), "month").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", start, c)


def whole_months(start: Column | str, end: Column | str) -> Column:
    """Completed calendar months from ``start`` to ``end``; negative when ``end`` is earlier.

    ``12 * year difference + month difference``, less one when ``end``'s day of month and time
    precede ``start``'s. When ``end`` is earlier the months are counted from ``end`` to ``start``
    and negated. 2017-01-31 to 2017-02-28 is 0; 01-15 to 02-15 is 1; 01-15 to 04-14 is 2.
    """
    a, b = _col(start), _col(end)

    def forward(x: Column, y: Column) -> Column:
        raw = month_index(y) - month_index(x)
        return raw - F.when(offset_in_month(y) < offset_in_month(x), 1).otherwise(0)

    return F.when(b >= a, forward(a, b)).otherwise(-forward(b, a))


def month_name(d: Column | str) -> Column:
    """English month name of a date."""
    return F.date_format(_col(d), "MMMM")


def month_key(d: Column | str) -> Column:
    """``yyyyMM`` text of a date."""
    return F.date_format(_col(d), "yyyyMM")


def first_of_month(day: dt.date) -> dt.date:
    return day.replace(day=1)


def add_months(day: dt.date, n: int) -> dt.date:
    """First-of-month arithmetic on Python dates (for building literal bounds)."""
    idx = day.year * 12 + (day.month - 1) + n
    return dt.date(idx // 12, idx % 12 + 1, 1)


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
