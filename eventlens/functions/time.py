"""Epoch-based time expressions.

Event times arrive as epoch seconds or milliseconds.  Window bounds, dates and
minute labels are computed with integer arithmetic on those epochs, so results
never depend on the session time zone and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_S = 1000
S_PER_DAY = 86400


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(c: str | Column, size: int) -> Column:
    """Start of the epoch-aligned bucket of width ``size`` holding ``c``."""
    c = col_(c).cast("long")
    return c - F.pmod(c, F.lit(size).cast("long"))


def seconds_ts(c: str | Column) -> Column:
    """Epoch seconds as a UTC timestamp."""
    return F.timestamp_seconds(col_(c))


def millis_ts(c: str | Column) -> Column:
    """Epoch milliseconds as a UTC timestamp."""
    return F.timestamp_millis(col_(c))


def epoch_seconds(c: str | Column) -> Column:
    """Whole epoch seconds of a timestamp (floor)."""
    return F.floor(F.unix_micros(col_(c)) / F.lit(1_000_000)).cast("long")


def epoch_millis(c: str | Column) -> Column:
    """Epoch milliseconds of a timestamp (floor)."""
    return F.floor(F.unix_micros(col_(c)) / F.lit(1000)).cast("long")


def utc_date(seconds: str | Column) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(col_(seconds) / F.lit(S_PER_DAY)).cast("int"))


def utc_minute_label(seconds: str | Column) -> Column:
    """'HH:mm' of an epoch-seconds value in UTC."""
    sec_of_day = F.pmod(col_(seconds), F.lit(S_PER_DAY))
    return F.format_string("%02d:%02d", (sec_of_day / 3600).cast("int"),
                           ((sec_of_day % 3600) / 60).cast("int"))


def parse_utc(text: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]") -> Column:
    """Parse local-time text as UTC; text that does not parse gives null."""
    return F.try_to_timestamp(F.concat(col_(text), F.lit("Z")), F.lit(pattern + "X"))
