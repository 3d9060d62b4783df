"""Interval overlap joins without comparing every pair of a key.

Each interval ``[start, end)`` is spread over the fixed time buckets it
touches; two intervals can only overlap inside a bucket both touch, so an
equi-join on (key, bucket) finds every overlapping pair. A pair is kept only
in the bucket holding its overlap start, so it is reported once, with no
distinct. A key with many runs is spread over its buckets, not one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscope.functions.timeutil import HOUR_US, epoch_us


def interval_buckets(iv: DataFrame, start: str, end: str, bucket_us: int) -> DataFrame:
    """Rows of ``iv`` with positive length, once per bucket they touch (column ``_bucket``)."""
    first = F.floor(epoch_us(start) / F.lit(bucket_us))
    last = F.floor((epoch_us(end) - 1) / F.lit(bucket_us))
    return iv.where(F.col(end) > F.col(start)).withColumn("_bucket", F.explode(F.sequence(first, last)))


def overlapping_pairs(
    iv: DataFrame,
    keys: Sequence[str],
    id_col: str,
    start: str = "started_at",
    end: str = "stopped_at",
    carry: Sequence[str] = (),
    bucket_us: int = HOUR_US,
) -> DataFrame:
    """Unordered pairs of intervals with equal ``keys`` that share positive time.

    Returns ``keys``, ``a_<id>``, ``b_<id>`` (a < b), ``a_``/``b_`` copies of
    ``carry``, ``overlap_start`` and ``overlap_end``.
    """
    keys = list(keys)
    cols = [id_col, start, end, *carry]
    b = interval_buckets(iv.select(*keys, *cols), start, end, bucket_us)
    left = b.select(*keys, "_bucket", *[F.col(c).alias(f"a_{c}") for c in cols])
    right = b.select(*keys, "_bucket", *[F.col(c).alias(f"b_{c}") for c in cols])
    j = left.join(right, on=[*keys, "_bucket"]).where(F.col(f"a_{id_col}") < F.col(f"b_{id_col}"))
    lo = F.greatest(F.col(f"a_{start}"), F.col(f"b_{start}"))
    hi = F.least(F.col(f"a_{end}"), F.col(f"b_{end}"))
    j = j.where(lo < hi).where(F.col("_bucket") == F.floor(epoch_us(lo) / F.lit(bucket_us)))
    return j.select(
        *keys,
        F.col(f"a_{id_col}"),
        F.col(f"b_{id_col}"),
        *[F.col(f"a_{c}") for c in carry],
        *[F.col(f"b_{c}") for c in carry],
        lo.alias("overlap_start"),
        hi.alias("overlap_end"),
    )
