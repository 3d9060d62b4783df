"""Parquet tables merged batch by batch, which rewrite at most the partitions a batch touches.

Layout::

    <root>/<part>=<p>/v=<n>/part-*.parquet    rows of partition p as of version n
    <root>/_attempts/<n>                      marker: a merge has begun to write version n
    <root>/_commits/<n>                       marker: version n is complete
    <root>/_bases/<n>                         marker: version n holds all rows of its partitions

A merge computes the new rows of the partitions its batch touches, writes
them as version ``n``, and then writes the commit marker. Readers use,
for every partition, its newest version that is marked complete. Every merge
takes a number that no other has begun, so what a dead merge left behind stays
invisible for good, and the merge is simply run again. Untouched partitions
are never rewritten, so a batch of recent days costs those days, not the
table.

Two ways to read a partition:

* ``snapshot``: the newest committed version holds the whole partition;
* ``log``: every committed version holds the rows of one merge, and the
  partition is their union. Merges only append; whoever reads decides which
  row of a key counts, and :func:`compact` puts a partition's versions together
  now and then.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def by_folder(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with those of each folder in as few tasks as their size asks for.

    Every task writes a file of its own into each folder it has rows for. Dealt
    out like this, the files grow with the rows, not with tasks times folders,
    and a folder that gets very many rows is still spread.
    """
    return rows.hint("rebalance", *columns)


def _numbers(spark: SparkSession, folder: str) -> set[int]:
    fs, p, _ = _fs(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return {int(n) for n in names if n.isdigit()}


def commits(spark: SparkSession, root: str) -> set[int]:
    """Numbers of all complete versions."""
    return _numbers(spark, f"{root.rstrip('/')}/_commits")


def committed(spark: SparkSession, root: str) -> int:
    """The newest committed version number (0 for a table without commits)."""
    return max(commits(spark, root), default=0)


def begin(spark: SparkSession, root: str) -> int:
    """Take the next version number that no merge has begun to write."""
    attempts = f"{root.rstrip('/')}/_attempts"
    version = max(commits(spark, root) | _numbers(spark, attempts), default=0) + 1
    fs, p, _ = _fs(spark, f"{attempts}/{version}")
    fs.create(p, False).close()
    return version


def _partition_paths(spark: SparkSession, root: str, part: str, values, complete: set[int], mode: str) -> list[str]:
    root = root.rstrip("/")
    prefix = f"{part}="
    bases = _numbers(spark, f"{root}/_bases") if mode == "log" else set()
    wanted = None if values is None else {str(v) for v in values}
    paths = []
    for name in list_folders(spark, root):
        if not name.startswith(prefix) or (wanted is not None and name[len(prefix):] not in wanted):
            continue
        versions = sorted(
            int(m.group(1)) for m in (_VERSION.match(v) for v in list_folders(spark, f"{root}/{name}")) if m
        )
        versions = [v for v in versions if v in complete]
        if not versions:
            continue
        base = max((v for v in versions if v in bases), default=0)
        chosen = versions[-1:] if mode == "snapshot" else [v for v in versions if v >= base]
        paths += [f"{root}/{name}/v={v}" for v in chosen]
    return paths


def read(
    spark: SparkSession,
    root: str,
    part: str,
    values=None,
    mode: str = "snapshot",
    schema=None,
    complete: set[int] | None = None,
    keep_version: bool = False,
) -> DataFrame | None:
    """Committed rows of the partitions ``values`` of ``part`` (all when None), or None if there are none.

    ``complete`` names the versions to trust when another table holds the markers.
    With ``keep_version``, the column ``v`` tells which version a row is from.
    """
    complete = commits(spark, root) if complete is None else complete
    paths = _partition_paths(spark, root, part, values, complete, mode)
    if not paths:
        return None
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    rows = reader.parquet(*paths)
    return rows if keep_version else rows.drop("v")


def append(df: DataFrame, root: str, part: str) -> int:
    """Add the rows of ``df`` as a version of their own; no existing file is read or written."""
    version = begin(df.sparkSession, root)
    write_version(df, root, part, version)
    commit(df.sparkSession, root, version)
    return version


def compact(spark: SparkSession, root: str, part: str, resolve: Callable[[DataFrame], DataFrame]) -> int | None:
    """Put the versions of each partition that has several together as one, after ``resolve``.

    Readers see the old versions or the new one, never both. Old files stay
    for readers that are still at them. Merges must not run at the same time.
    Returns the new version, or None if there was nothing to do.
    """
    complete = commits(spark, root)
    values = [name.split("=", 1)[1] for name in list_folders(spark, root) if name.startswith(f"{part}=")]
    several = [v for v in values if len(_partition_paths(spark, root, part, [v], complete, "log")) > 1]
    if not several:
        return None
    version = begin(spark, root)
    write_version(resolve(read(spark, root, part, several, "log", complete=complete, keep_version=True)), root, part, version)
    fs, p, _ = _fs(spark, f"{root.rstrip('/')}/_bases/{version}")
    fs.create(p, True).close()
    commit(spark, root, version)
    return version


def partitions_of(batch: DataFrame, part: str) -> list:
    """Distinct partition values a batch touches (a short list: days, buckets)."""
    return [r[0] for r in batch.select(part).distinct().collect()]


def write_version(df: DataFrame, root: str, part: str, version: int) -> None:
    """Write ``df`` as version ``version`` of the partitions it holds (rerun-safe)."""
    (
        df.withColumn("v", F.lit(version))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part, "v")
        .parquet(root)
    )


def commit(spark: SparkSession, root: str, version: int) -> None:
    """Mark ``version`` complete: from now on readers see it."""
    fs, p, jvm = _fs(spark, f"{root.rstrip('/')}/_commits/{version}")
    fs.create(p, True).close()
