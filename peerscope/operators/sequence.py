"""Ordered scans that stay parallel when one run, peer or ensemble is huge.

A window partitioned only by run or peer puts all of that key's rows in one
task; one hot key would then bound the whole job. These helpers cut every key
into blocks (fixed spans of line positions or of time), do the ordered work
inside each block with a window, and carry what crosses a block boundary
through a small per-block summary. The summary has one row per (key, block),
so its size follows the span of positions or time, not the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerscope.functions.timeutil import epoch_us

# Rows of one key that share a block: line positions per block.
LINE_BLOCK = 65536

_UNBOUNDED = Window.unboundedPreceding


def line_block(pos: str = "line_pos", size: int = LINE_BLOCK) -> Column:
    return F.floor(F.col(pos) / F.lit(size))


def time_block(ts: str, width_us: int) -> Column:
    return F.floor(epoch_us(ts) / F.lit(width_us))


def previous_match(
    df: DataFrame,
    group: Sequence[str],
    order: str | Sequence[str],
    values: Sequence[str],
    keep: Column,
    block: Column | None = None,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each of ``values``: its value at the closest earlier
    row of the same ``group`` (by ``order``, strictly smaller) where ``keep`` holds.

    ``order`` (a column or a list) must be unique within a group, and
    ``block`` non-decreasing along it. Rows with no such earlier row get nulls.
    """
    group = list(group)
    order = [order] if isinstance(order, str) else list(order)
    blk = block if block is not None else line_block(order[0])
    packed = F.struct(*[F.col(c) for c in values])
    d = df.withColumn("_blk", blk).withColumn("_keep", F.coalesce(keep, F.lit(False)))
    w_local = Window.partitionBy(*group, "_blk").orderBy(*order).rowsBetween(_UNBOUNDED, -1)
    d = d.withColumn("_local", F.last(F.when(F.col("_keep"), packed), ignorenulls=True).over(w_local))

    position = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    last_in_block = d.groupBy(*group, "_blk").agg(
        F.max_by(F.when(F.col("_keep"), packed), F.when(F.col("_keep"), position)).alias("_last")
    )
    w_blocks = Window.partitionBy(*group).orderBy("_blk").rowsBetween(_UNBOUNDED, -1)
    carry = last_in_block.select(
        *group, "_blk", F.last("_last", ignorenulls=True).over(w_blocks).alias("_carry")
    )
    d = d.join(carry, on=[*group, "_blk"], how="left")
    prev = F.coalesce(F.col("_local"), F.col("_carry"))
    return d.select(
        *df.columns, *[prev.getField(c).alias(prefix + c) for c in values]
    )


def running_sum(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
    block: Column,
) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``value`` within ``group`` in ``order``.

    ``block`` must be non-decreasing along ``order`` (a floor of the first order column).
    """
    group = list(group)
    order = list(order)
    d = df.withColumn("_blk", block).withColumn("_v", F.coalesce(value, F.lit(0)))
    w_local = Window.partitionBy(*group, "_blk").orderBy(*order).rowsBetween(_UNBOUNDED, 0)
    d = d.withColumn("_local", F.sum("_v").over(w_local))
    totals = d.groupBy(*group, "_blk").agg(F.sum("_v").alias("_tot"))
    w_blocks = Window.partitionBy(*group).orderBy("_blk").rowsBetween(_UNBOUNDED, -1)
    offsets = totals.select(
        *group, "_blk", F.coalesce(F.sum("_tot").over(w_blocks), F.lit(0)).alias("_off")
    )
    d = d.join(offsets, on=[*group, "_blk"], how="left")
    return d.select(*df.columns, (F.col("_local") + F.col("_off")).alias(out))


def row_numbers(df: DataFrame, group: Sequence[str], order: Sequence[str], out: str, block: Column) -> DataFrame:
    """Add ``out`` = 1, 2, 3 ... within ``group`` in ``order`` (gap-free), block by block."""
    return running_sum(df, group, order, F.lit(1).cast("long"), out, block)


def bucket_summaries(
    df: DataFrame, group: Sequence[str], ts: str, gap_us: int, measures: dict[str, Column] | None = None
) -> DataFrame:
    """One row per (group, gap-wide time bucket): ``_bucket``, least ``_lo`` and greatest ``_hi`` ts, measures."""
    measures = measures or {}
    return df.groupBy(*group, time_block(ts, gap_us).alias("_bucket")).agg(
        F.min(ts).alias("_lo"), F.max(ts).alias("_hi"), *[c.alias(n) for n, c in measures.items()]
    )


def sessions_from_buckets(
    buckets: DataFrame, group: Sequence[str], gap_us: int, merges: dict[str, str] | None = None
) -> DataFrame:
    """Cut bucket summaries into sessions; see :func:`gap_sessions`.

    ``merges`` names every measure column and how it combines across the
    buckets of a session: 'sum', 'min', 'max' or 'union' (arrays: distinct
    union, sorted).
    """
    group = list(group)
    merges = merges or {}
    w = Window.partitionBy(*group).orderBy("_bucket")
    prev_hi = F.lag("_hi").over(w)
    starts = buckets.withColumn(
        "_new",
        F.when(prev_hi.isNull() | (epoch_us("_lo") - epoch_us(prev_hi) > F.lit(gap_us)), 1).otherwise(0),
    ).withColumn("_session", F.sum("_new").over(w.rowsBetween(_UNBOUNDED, 0)))

    def merge(name: str) -> Column:
        how = merges[name]
        if how == "sum":
            return F.sum(name)
        if how == "min":
            return F.min(name)
        if how == "max":
            return F.max(name)
        if how == "union":
            return F.array_sort(F.array_distinct(F.flatten(F.collect_list(name))))
        raise ValueError(f"unknown merge {how!r}")

    return starts.groupBy(*group, "_session").agg(
        F.min("_lo").alias("session_start"),
        F.max("_hi").alias("session_end"),
        *[merge(n).alias(n) for n in merges],
    ).drop("_session")


def gap_sessions(
    df: DataFrame,
    group: Sequence[str],
    ts: str,
    gap_us: int,
    measures: dict[str, Column] | None = None,
    merges: dict[str, str] | None = None,
) -> DataFrame:
    """Sessions per ``group``: a new one starts when ``ts`` is more than ``gap_us`` after the previous row's.

    Rows are first bucketed into spans of ``gap_us``; two rows in one bucket are
    less than the gap apart, so splits only fall between buckets. The ordered
    pass then runs over one summary row per (group, bucket), whose count
    follows the time span, not the row count, so a hot key costs nothing extra.

    ``measures`` are per-bucket aggregate columns, merged per ``merges``
    (default 'sum'). Returns ``group``, ``session_start``, ``session_end`` and
    the merged measures.
    """
    measures = measures or {}
    merges = {n: (merges or {}).get(n, "sum") for n in measures}
    return sessions_from_buckets(bucket_summaries(df, group, ts, gap_us, measures), group, gap_us, merges)
