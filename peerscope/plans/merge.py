"""Merging batches into persistent tables keyed by line or event identity.

Lines and events are only appended: a merge costs what its batch costs and
leaves existing files alone. Which row of a key counts is settled when the table
is read, so merging a batch twice changes nothing. Compaction is a job of its own
(see :mod:`peerscope.sources.keyed_table`).

* parsed lines are partitioned by peer;
* collector events are partitioned by event day; copies of an event share
  its time, so they always meet in one partition;
* the hourly rollup and its set of counted ids are partitioned by day too. Its
  counts are rewritten for the days that a batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.functions.levels import LEVELS
from peerscope.functions.timeutil import HOUR_US, floor_ts
from peerscope.operators.core import distinct_events, first_arrivals, log_parse
from peerscope.schema import LOG_EVENTS, PARSED_COLUMNS, PARSED_LINES
from peerscope.sources import keyed_table

LINE_KEY = ("run_id", "line_pos")


def merge_parsed_lines(batch_lines: DataFrame, root: str) -> int:
    """Parse a batch of captured lines and append it; of lines with one (run_id, line_pos) the newest counts."""
    new = log_parse(keyed_table.by_folder(batch_lines, "peer_id"), keep=["run_id", "line_pos", "peer_id"]).select(*PARSED_COLUMNS)
    return keyed_table.append(new, root, "peer_id")


def newest_lines(lines: DataFrame) -> DataFrame:
    """The row of the latest merge for each line."""
    others = [c for c in PARSED_COLUMNS if c not in LINE_KEY]
    rows = lines.groupBy(*LINE_KEY).agg(F.max_by(F.struct(*others), "v").alias("_row"))
    return rows.select(*LINE_KEY, "_row.*").select(*PARSED_COLUMNS)


def read_parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    lines = keyed_table.read(spark, root, "peer_id", mode="log", keep_version=True)
    return newest_lines(lines) if lines is not None else spark.createDataFrame([], PARSED_LINES)


def compact_parsed_lines(spark: SparkSession, root: str) -> int | None:
    """Put what merges have appended together, one row for each line."""
    return keyed_table.compact(spark, root, "peer_id", newest_lines)


def merge_log_events(batch: DataFrame, root: str) -> int:
    """Append a delivery of collector rows; of rows with one event_id the earliest arrival counts."""
    rows = batch.select(*LOG_EVENTS.fieldNames()).withColumn("day", F.to_date("ts"))
    return keyed_table.append(rows, root, "day")


def read_log_events(spark: SparkSession, root: str) -> DataFrame:
    rows = keyed_table.read(spark, root, "day", mode="log")
    rows = spark.createDataFrame([], LOG_EVENTS) if rows is None else rows
    return first_arrivals(rows.select(*LOG_EVENTS.fieldNames()))


def compact_log_events(spark: SparkSession, root: str) -> int | None:
    """Put what merges have appended together, one row for each event."""
    return keyed_table.compact(spark, root, "day", lambda rows: first_arrivals(rows.drop("v")))


def merge_hourly_rollup(batch: DataFrame, root: str) -> int:
    """Add a delivery batch to the hourly per-peer, per-level event counts.

    Event ids already counted live in ``<root>/seen``, one folder of newly
    counted ids per merge and day; a redelivered or rerun event matches
    there and adds nothing. Both tables move to the same version and one
    commit marker (under the rollup) makes them visible together.
    """
    spark = batch.sparkSession
    rollup_root, seen_root = f"{root}/rollup", f"{root}/seen"
    done = keyed_table.commits(spark, rollup_root)

    events = distinct_events(batch, ["peer_id", "ts", "level"], known_levels=True).withColumn("day", F.to_date("ts"))
    touched = keyed_table.partitions_of(events, "day")
    seen = keyed_table.read(spark, seen_root, "day", touched, mode="log", complete=done)
    fresh = events if seen is None else events.join(seen.select("event_id"), "event_id", "left_anti")
    counts = (
        fresh.where(F.col("level").isin(*LEVELS))
        .groupBy("peer_id", floor_ts("ts", HOUR_US).alias("hour"), "level")
        .agg(F.count(F.lit(1)).alias("n_events"))
        .withColumn("day", F.to_date("hour"))
    )
    current = keyed_table.read(spark, rollup_root, "day", touched, complete=done)
    if current is not None:
        counts = current.unionByName(counts).groupBy("peer_id", "hour", "level", "day").agg(
            F.sum("n_events").alias("n_events")
        )
    version = keyed_table.begin(spark, rollup_root)
    keyed_table.write_version(fresh.select("event_id", "day"), seen_root, "day", version)
    keyed_table.write_version(counts, rollup_root, "day", version)
    keyed_table.commit(spark, rollup_root, version)
    return version


def read_hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    table = keyed_table.read(spark, f"{root}/rollup", "day")
    if table is None:
        return spark.createDataFrame([], "peer_id INT, hour TIMESTAMP_NTZ, level STRING, n_events BIGINT")
    return table.select("peer_id", "hour", "level", "n_events")
