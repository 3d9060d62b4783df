"""Text folders with one sub-folder per peer: the console sink and its reader.

Layout: ``<path>/peer_id=<n>/part-*.txt``, UTF-8, LF line endings. Readers
split only at LF and strip one CR before it, so CRLF captures read the same
as LF ones and a lone CR inside a line never splits it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerscope.functions.layout import strip_cr
from peerscope.session import work_root
from peerscope.sources.keyed_table import list_folders, path_exists

# Most scan splits of captured files whose offsets are sent to every task, at some 200 bytes each.
BROADCAST_SPLITS = 500_000

SAVE_MODES = ("errorifexists", "error", "overwrite", "append", "ignore")


def log_write(lines: DataFrame, path: str, mode: str = "errorifexists", partition_cols=("peer_id",)) -> None:
    """Write ``line`` as text under ``peer_id=<n>`` folders with the given save mode.

    No repartition by peer: each task writes its own files into every peer
    folder it holds, so a hot peer is spread over all tasks instead of one.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {', '.join(SAVE_MODES)}")
    (
        lines.select(*partition_cols, "line")
        .write.mode(mode)
        .partitionBy(*partition_cols)
        .option("lineSep", "\n")
        .option("encoding", "UTF-8")
        .text(path)
    )


def read_text_folder(spark: SparkSession, path: str, partitions: T.StructType | None = None) -> DataFrame:
    """Physical lines of every file under ``path`` split at LF, with partition columns.

    ``partitions`` declares the partition columns (default ``peer_id INT``) so
    they are typed without inference. A folder without any partition, as is left
    when there was nothing to write, is an empty table.
    """
    parts = partitions or T.StructType([T.StructField("peer_id", T.IntegerType())])
    schema = T.StructType([T.StructField("value", T.StringType())] + list(parts.fields))
    if path_exists(spark, path) and not list_folders(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("lineSep", "\n").text(path)


def log_read(spark: SparkSession, path: str) -> DataFrame:
    """All peers' output as one table ``(peer_id, line)``; LF or CRLF files, no trailing CR."""
    df = read_text_folder(spark, path)
    return df.select("peer_id", strip_cr(F.col("value")).alias("line"))


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Captured stdout stored one file per run under ``peer_id=<n>/run_id=<r>/``.

    Returns ``run_id, peer_id, line_pos, line`` with ``line_pos`` the 1-based
    position of the line in its file and one trailing CR removed.

    A text scan gives no line numbers, so positions are rebuilt from file
    offsets: each scan split (file, block start) yields its lines in file
    order and in one task, so ``monotonically_increasing_id`` counts them from
    the split's first line, and a running count over the splits of a file gives the
    offset. Only the splits' summaries are shuffled, unless there are very many,
    and a huge capture is numbered by many tasks.
    """
    parts = T.StructType(
        [T.StructField("peer_id", T.IntegerType()), T.StructField("run_id", T.LongType())]
    )
    lines = read_text_folder(spark, path, parts)
    if path_exists(spark, path) and not list_folders(spark, path):
        return lines.select("run_id", "peer_id", F.lit(0).alias("line_pos"), F.col("value").alias("line"))
    raw = lines.select(
        "peer_id",
        "run_id",
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    splits = raw.groupBy("_file", "_split").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_seq").alias("_first"))
    before = F.sum("_cnt").over(
        Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    )
    work_root(spark)
    offsets = splits.select("_file", "_split", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_off")).checkpoint()
    offsets = F.broadcast(offsets) if offsets.count() <= BROADCAST_SPLITS else offsets
    return raw.join(offsets, ["_file", "_split"]).select(
        "run_id",
        "peer_id",
        (F.col("_off") + F.col("_seq")).cast("int").alias("line_pos"),
        strip_cr(F.col("value")).alias("line"),
    )
