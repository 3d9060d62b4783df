"""Puts the many small text files of a continuous export together in few large ones.

Layout::

    <path>/peer_id=<n>/...                                      files as the export wrote them
    <path>/_compacted/run=<i>/peer_id=<n>/piece=<k>/part-*      lines of several small files
    <path>/_compacted/replaced/run=<i>/                         the files that run i stands for
    <path>/_compacted/_commits/<i>                              marker: run i is complete

A run only adds files, all out of sight of plain readers of ``path``, which keep
seeing the old ones. :func:`read_compacted` reads the new files of complete
runs in place of those they replace. What an interrupted run left behind is
never read. Replaced files may be removed by whoever owns them once no reader
is at them; :func:`replaced_files` names them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerscope.plans.common import small
from peerscope.plans.export import EXPORT_PEER_LOGS_SQL
from peerscope.session import small_file_session, work_root
from peerscope.sources.keyed_table import begin, commit, commits

TARGET_SIZE = 128 * 1024 * 1024
# Most files that a reader opens by name; their names pass through the driver.
NAMED_FILES = 10_000


def _area(path: str) -> str:
    return f"{path.rstrip('/')}/_compacted"


def _folders(path: str, runs: set[int]) -> list[str]:
    return [path, *(f"{_area(path)}/run={i}" for i in sorted(runs))]


def _scan(spark: SparkSession, places: list[str], source: str) -> DataFrame:
    """All files at or below ``places``, whatever folders lie below those of the peers."""
    return spark.read.format(source).option("recursiveFileLookup", "true").option("lineSep", "\n").load(places)


def _file() -> Column:
    """A file by its place from the peer's folder on, which stays the same if the export moves."""
    return F.regexp_extract("_metadata.file_path", "/(peer_id=.*)", 1).alias("file")


def _peer(file: str = "file") -> Column:
    return F.regexp_extract(file, "^peer_id=([^/]*)", 1).try_cast("int").alias("peer_id")


def replaced_files(spark: SparkSession, path: str, runs: set[int] | None = None) -> DataFrame:
    """``file, piece``: files whose lines complete runs took over, below ``path`` or an earlier run's folder."""
    runs = commits(spark, _area(path)) if runs is None else runs
    if not runs:
        return spark.createDataFrame([], "file string, piece long")
    return spark.read.schema("file string, piece long").parquet(*(f"{_area(path)}/replaced/run={i}" for i in sorted(runs)))


def _left(spark: SparkSession, path: str, runs: set[int]) -> list[str]:
    """What to read for the files that ``runs`` have not replaced: their names if they are few, else all folders."""
    work_root(spark)
    spark = small_file_session(spark)
    files = _scan(spark, _folders(path, runs), "binaryFile").select(_file(), "path")
    files = files.join(small(replaced_files(spark, path, runs)), "file", "left_anti").checkpoint()
    if not 0 < files.count() <= NAMED_FILES:
        return _folders(path, runs)
    return [re.sub(r"([\\\[\]{}*?])", r"\\\1", row["path"]) for row in files.collect()]


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """Every physical line of the export as ``peer_id, line``, from old or new files, never both.

    Lines end at LF only. Files that arrived since the last run are read as they are.
    Replaced files are not opened, unless very many others are left.
    """
    runs = commits(spark, _area(path))
    places = _left(spark, path, runs) if runs else [path]
    lines = _scan(spark, places, "text").select(_file(), F.col("value").alias("line"))
    if runs:
        lines = lines.join(small(replaced_files(spark, path, runs)), "file", "left_anti")
    return lines.where("file != ''").select(_peer(), "line")


def _lines_of_file() -> Column:
    """A whole file's text as the text reader sees it: without a byte order mark and without its last LF."""
    text = F.col("content")
    text = F.when(F.startswith(text, F.lit(b"\xef\xbb\xbf")), F.substring(text, 4, 1 << 30)).otherwise(text)
    return F.when(F.endswith(text, F.lit(b"\n")), F.substring(text, F.lit(1), F.octet_length(text) - 1)).otherwise(text).cast("string")


def compact_peer_logs(spark: SparkSession, path: str, target_size: int = TARGET_SIZE) -> int | None:
    """Rewrite each peer's small files into files of about ``target_size`` bytes.

    Files of half that size or more stay. The others are laid end to end and cut
    where a multiple of ``target_size`` is passed, so that all pieces but a
    peer's last reach half of it and none exceeds one and a half. Returns the
    run's number, or None if no peer has two small files. Two runs over one
    folder must not overlap in time.
    """
    work_root(spark)
    spark = small_file_session(spark)
    area = _area(path)
    runs = commits(spark, area)
    size = F.col("_metadata.file_size")
    found = _scan(spark, _folders(path, runs), "binaryFile").where(size * 2 < target_size)
    files = found.select(_file(), size.alias("size")).where("file != ''")
    files = files.join(small(replaced_files(spark, path, runs)), "file", "left_anti").withColumn("peer_id", _peer())
    before = F.sum("size").over(Window.partitionBy("peer_id").orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    pieces = files.withColumn("piece", F.floor(F.coalesce(before, F.lit(0)) / target_size))
    together = F.count(F.lit(1)).over(Window.partitionBy("peer_id", "piece"))
    chosen = pieces.withColumn("together", together).where("together > 1").select("file", "piece").checkpoint()
    if chosen.isEmpty():
        return None

    run = begin(spark, area)
    chosen.write.parquet(f"{area}/replaced/run={run}")
    # The text reader takes several times as long to open a file, but only it unpacks compressed ones.
    if chosen.where("file NOT LIKE '%.txt'").isEmpty():
        lines = found.where("length > 0").select(_file(), _lines_of_file().alias("value"))
    else:
        lines = _scan(spark, _folders(path, runs), "text").where(size * 2 < target_size).select(_file(), "value")
    lines = lines.join(small(chosen), "file").select(_peer(), "piece", "value").repartition("peer_id", "piece")
    lines.write.partitionBy("peer_id", "piece").option("lineSep", "\n").text(f"{area}/run={run}")
    commit(spark, area, run)
    return run


# Expected lines (DuckDB) of a compacted export, used by the tests.
COMPACTED_LINES_SQL = f"SELECT peer_id, unnest(string_split(line, chr(10))) AS line FROM ({EXPORT_PEER_LOGS_SQL})"
