"""Date handling for claim and patient feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column) -> Column:
    """Parse text that is exactly ``yyyy-MM-dd`` and names a real day; anything else is NULL.

    ``try_to_date`` rejects unpadded parts (``2024-3-7``), appended times,
    impossible days (``2023-02-30``) and words (``NA``) without raising,
    whatever the session's ANSI setting.  It would accept a signed year of more
    digits (``+12024-01-05``), so the length is checked too.
    """
    return F.when(F.length(_c(c)) == len(DATE_FORMAT), F.try_to_date(_c(c), DATE_FORMAT))


def completed_years(born: str | Column, on: str | Column) -> Column:
    """Whole years from ``born`` to ``on``; a 29 February birthday counts from 1 March in other years."""
    b, d = _c(born), _c(on)
    before_birthday = (F.month(d) < F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return (F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def fixed_window_start(d: str | Column, days: int = 30) -> Column:
    """First day of the fixed ``days``-long window holding ``d``.

    Windows start on the days whose number since 1970-01-01 is divisible by
    ``days``; the arithmetic is on dates, so the session time zone plays no part.
    """
    day = _c(d)
    return F.date_sub(day, F.pmod(F.unix_date(day), F.lit(days)).cast("int"))


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / F.lit(86400)).cast("int"))
