"""Zone-free arithmetic on TIMESTAMP_NTZ values (wall-clock times without zone)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000
DAY_US = 86_400_000_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_us(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ."""
    return diff_us(ts, epoch())


def from_epoch_us(us: Column) -> Column:
    return F.timestamp_add("MICROSECOND", us, epoch())


def floor_ts(ts: Column | str, unit_us: int) -> Column:
    """``ts`` truncated to a multiple of ``unit_us`` since the epoch (hour, minute, 5 minutes ...)."""
    return from_epoch_us(F.floor(epoch_us(ts) / F.lit(unit_us)) * F.lit(unit_us))


def diff_us(later: Column | str, earlier: Column | str) -> Column:
    """Microseconds between two TIMESTAMP_NTZ values, the same in every session time zone."""
    seconds = (_c(later) - _c(earlier)).cast("interval second").cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def time_of_day(ts: Column | str) -> Column:
    """``HH:mm:ss,SSS`` of a TIMESTAMP_NTZ, the same in every session time zone."""
    clock = F.substring_index(_c(ts).cast("string"), " ", -1)
    return F.concat(F.substring(clock, 1, 8), F.lit(","), F.rpad(F.substring(clock, 10, 3), 3, "0"))
