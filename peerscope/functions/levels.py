"""Severity levels of the console logger and their rank order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six severities, lowest first: TRACE < DEBUG < INFO < WARN < ERROR < FATAL.
LEVELS = ("TRACE", "DEBUG", "INFO", "WARN", "ERROR", "FATAL")

# Thresholds a logger accepts: ALL keeps every level, OFF keeps none.
THRESHOLDS = ("ALL",) + LEVELS + ("OFF",)

ERROR_LEVELS = ("ERROR", "FATAL")


def threshold_rank(min_level: str) -> int:
    """Rank of a threshold name: ALL=0, TRACE=1 ... FATAL=6, OFF=7.

    Names are matched exactly (upper case); anything else raises ValueError.
    """
    if not isinstance(min_level, str) or min_level not in THRESHOLDS:
        raise ValueError(
            f"unknown level threshold {min_level!r}; expected one of {', '.join(THRESHOLDS)}"
        )
    return THRESHOLDS.index(min_level)


def level_rank(level: Column | str) -> Column:
    """1..6 for an exact level name, null for null, other case, padding or unknown names."""
    col = F.col(level) if isinstance(level, str) else level
    expr = F.when(col == LEVELS[0], F.lit(1))
    for i, name in enumerate(LEVELS[1:], start=2):
        expr = expr.when(col == name, F.lit(i))
    return expr


def level_name(rank: Column | str) -> Column:
    """The level of a rank from 1 to 6; null for null."""
    col = F.col(rank) if isinstance(rank, str) else rank
    expr = F.when(col == 1, F.lit(LEVELS[0]))
    for i, name in enumerate(LEVELS[1:], start=2):
        expr = expr.when(col == i, F.lit(name))
    return expr


def is_valid_level(level: Column | str) -> Column:
    col = F.col(level) if isinstance(level, str) else level
    return col.isin(*LEVELS) & col.isNotNull()


def at_or_above(level: Column | str, min_level: str) -> Column:
    """True when ``level`` is one of the six names and ranks at or above ``min_level``.

    Comparison is by rank, never by text (``ERROR`` sorts before ``INFO`` as text).
    The predicate is an ``IN`` list so it can reach a Parquet scan as a pushed filter.
    """
    rank = threshold_rank(min_level)
    kept = [name for i, name in enumerate(LEVELS, start=1) if i >= rank]
    col = F.col(level) if isinstance(level, str) else level
    if not kept:
        return F.lit(False)
    return col.isin(*kept)


def canonical_level(level: Column | str) -> Column:
    """The standard level a raw value plausibly means: trimmed and upper-cased, if that is one of the six."""
    col = F.col(level) if isinstance(level, str) else level
    norm = F.upper(F.trim(col))
    return F.when(norm.isin(*LEVELS), norm)
