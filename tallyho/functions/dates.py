"""Date helpers for text-encoded dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY_RE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_iso_date(text: Column) -> Column:
    """``text`` as a date when it is exactly ``yyyy-MM-dd`` and a real calendar day, else NULL."""
    return F.when(text.rlike(ISO_DAY_RE), F.try_to_date(text, "yyyy-MM-dd"))


def day_prefix(text: Column) -> Column:
    """The ``yyyy-MM-dd`` date written in the first 10 characters, or NULL.

    Order exports store ``yyyy-MM-dd HH:mm:ss.0``; null, short or malformed values give NULL.
    """
    return strict_iso_date(F.substring(text, 1, 10))


def month_start(day: Column) -> Column:
    """First day of the calendar month (year kept)."""
    return F.trunc(day, "month")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch (floor), as bigint."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microsecond fractions kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def utc_floor(ts: Column, unit_seconds: int) -> Column:
    """``ts`` truncated to a multiple of ``unit_seconds`` since the epoch (UTC hour,
    minute, ...), independent of the session time zone."""
    us = F.unix_micros(ts)
    step = F.lit(unit_seconds * 1_000_000)
    return F.timestamp_micros(us - F.pmod(us, step))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``, independent of the session time zone."""
    us = F.unix_micros(ts)
    day = F.lit(86_400 * 1_000_000)
    return F.date_from_unix_date(((us - F.pmod(us, day)) / day).cast("int"))
