"""Exact duplicates by merging runs of text digests in rounds.

The rows are dealt to runs by their ids. Each run reduces its rows to distinct
digests, each with the id to keep and a count. Neighbouring runs are then merged
``fan_in`` at a time, round after round, until one run is left, which lies
spread over the cluster by digest. Every round keeps one row for a digest and
run, and the result returns to the rows by way of the first runs, so a text that
a third of all rows share never piles up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest", runs: int = 256, fan_in: int = 16
) -> DataFrame:
    """Group rows whose texts are identical after lower-casing A-Z.

    Returns for each row of ``docs`` its ``id_col``, ``keep_id`` (the smallest
    or largest id of the group), ``group_size``, ``kept`` and ``text_sha256``
    of the lower-cased text. A null text counts as empty. Rows repeated with
    the same id are alike: all of them carry the id to keep. A null id is kept
    only in a group that has no other. Other columns are not read.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    text = lower_ascii(F.coalesce(F.col(text_col), F.lit("")))
    digests = docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("size"))
    digests = digests.withColumn("run", F.pmod(F.xxhash64("id"), F.lit(runs)))

    same = ["digest", "size"]  # the length also verifies the digest
    merged = first = digests.groupBy(*same, "run").agg(best("id").alias("keep_id"), F.count("*").alias("group_size"))
    while runs > 1:
        runs = -(-runs // fan_in)
        keys = [*same, F.floor(F.col("run") / fan_in).alias("run")] if runs > 1 else same
        merged = merged.groupBy(*keys).agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))

    results = first.select(*same, "run").join(merged, same)
    return digests.join(results, [*same, "run"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
