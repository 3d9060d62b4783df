"""Jobs that hold what was logged against the threshold set in each peer's logging properties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerscope.functions.levels import level_name, level_rank
from peerscope.functions.properties import (
    CONSOLE_THRESHOLD_KEY,
    DEFAULT_ROOT_LEVEL,
    ROOT_LOGGER_KEY,
    is_property_line,
    property_key,
    property_value,
)
from peerscope.operators.core import distinct_events, log_parse
from peerscope.plans.common import DISTINCT_EVENTS_SQL, parsed_lines_sql
from peerscope.plans.config import EFFECTIVE_LEVEL_RANK_SQL, level_setting
from peerscope.sources import tables


def effective_levels(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """``by`` columns and ``effective_level``: the threshold in force in each properties file.

    ``lines`` holds the lines (``line_no``, ``text``) of many files; ``by``
    names the columns that tell the files apart. One aggregation reads each
    line once, so a file costs one row after the map side.
    """
    key = F.when(is_property_line("text"), property_key("text"))
    settings = lines.select(*by, "line_no", key.alias("key"), property_value("text").alias("value"))

    def last_value(name: str) -> Column:
        return F.max_by("value", F.when(F.col("key") == name, F.col("line_no")))

    files = settings.groupBy(*by).agg(
        last_value(ROOT_LOGGER_KEY).alias("root"), last_value(CONSOLE_THRESHOLD_KEY).alias("console")
    )
    console = F.when(F.col("console").isNotNull(), level_rank(level_setting(F.col("console"))))
    rank = F.greatest(level_rank(level_setting(F.col("root"))), console)
    return files.select(*by, level_name(rank).alias("effective_level"))


def peer_level_drift(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots of a peer's properties whose effective level is not that of the peer's snapshot before."""
    files = effective_levels(tables.peer_conf_snapshots(spark, root), ["peer_id", "taken_at"])
    before = Window.partitionBy("peer_id").orderBy("taken_at")
    return (
        files.withColumn("previous_taken_at", F.lag("taken_at").over(before))
        .withColumn("old_level", F.lag("effective_level").over(before))
        .where(F.col("old_level") != F.col("effective_level"))
        .select("peer_id", "taken_at", "previous_taken_at", "old_level", F.col("effective_level").alias("new_level"))
    )


def runs_with_threshold(spark: SparkSession, root: str) -> DataFrame:
    """``run_id, peer_id, threshold`` of every run, by its peer's current properties file."""
    levels = effective_levels(tables.peer_conf_lines(spark, root), ["peer_id"])
    runs = tables.peer_runs(spark, root).select("run_id", "peer_id")
    threshold = F.coalesce("effective_level", F.lit(DEFAULT_ROOT_LEVEL)).alias("threshold")
    return runs.join(levels, "peer_id", "left").select("run_id", "peer_id", threshold)


def run_log_volume_vs_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Per mirrored run: lines printed and records received at or above its peer's threshold.

    Both sources are first counted by run and level, at most seven rows a run,
    and only those counts meet the thresholds.
    """
    printed = log_parse(tables.mirror_lines(spark, root)).groupBy("run_id", "level").agg(F.count(F.lit(1)).alias("n"))
    received = distinct_events(tables.log_events(spark, root), ["run_id", "level"], known_levels=True)
    received = received.where("run_id IS NOT NULL").groupBy("run_id", "level").agg(F.count(F.lit(1)).alias("n"))
    counts = printed.withColumn("printed", F.lit(True)).union(received.withColumn("printed", F.lit(False)))

    counted = F.when(level_rank("level") >= level_rank("threshold"), F.col("n"))
    per_run = counts.join(runs_with_threshold(spark, root), "run_id").groupBy("run_id", "peer_id", "threshold").agg(
        F.coalesce(F.sum(F.when(F.col("printed"), counted)), F.lit(0)).alias("n_printed"),
        F.coalesce(F.sum(F.when(~F.col("printed"), counted)), F.lit(0)).alias("n_received"),
        F.max("printed").alias("mirrored"),
    )
    return per_run.where("mirrored").drop("mirrored")


def stale_threshold_runs(spark: SparkSession, root: str) -> DataFrame:
    """Mirrored runs that print below their peer's threshold, or leave out levels that it lets through.

    ``file_taken_at`` is the latest snapshot of the peer's properties with the
    level at which the run prints: probably the file that it still uses.
    """
    printed = log_parse(tables.mirror_lines(spark, root)).where("parsed")
    printed = printed.groupBy("run_id").agg(F.min(level_rank("level")).alias("lowest"))
    received = tables.log_events(spark, root).groupBy("run_id").agg(F.collect_set(level_rank("level")).alias("received"))
    files = effective_levels(tables.peer_conf_snapshots(spark, root), ["peer_id", "taken_at"])
    files = files.groupBy("peer_id", F.col("effective_level").alias("printed_level")).agg(F.max("taken_at").alias("file_taken_at"))

    runs = runs_with_threshold(spark, root).join(printed, "run_id").join(received, "run_id", "left")
    runs = runs.withColumn("configured", level_rank("threshold"))
    skipped = F.array_min(F.filter("received", lambda rank: (rank >= F.col("configured")) & (rank < F.col("lowest"))))
    runs = runs.withColumn("skipped", skipped).where("lowest < configured OR skipped IS NOT NULL")
    return runs.withColumn("printed_level", level_name("lowest")).join(files, ["peer_id", "printed_level"], "left").select(
        "run_id",
        "peer_id",
        F.col("threshold").alias("configured_level"),
        "printed_level",
        level_name("skipped").alias("skipped_level"),
        "file_taken_at",
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the jobs above, used by the tests.
# ---------------------------------------------------------------------------

_NAMES = "['TRACE', 'DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL']"
_SNAPSHOT_RANKS_SQL = EFFECTIVE_LEVEL_RANK_SQL.format(table="peer_conf_snapshots", by="peer_id, taken_at")

PEER_LEVEL_DRIFT_SQL = f"""
WITH f AS (SELECT *, lag(taken_at) OVER w AS previous_taken_at, lag(rank) OVER w AS old
           FROM ({_SNAPSHOT_RANKS_SQL}) WINDOW w AS (PARTITION BY peer_id ORDER BY taken_at))
SELECT peer_id, taken_at, previous_taken_at, {_NAMES}[old] AS old_level, {_NAMES}[rank] AS new_level
FROM f WHERE old <> rank
"""

_THRESHOLDS_SQL = f"""
SELECT run_id, r.peer_id, coalesce(c.rank, 2) AS threshold
FROM peer_runs r LEFT JOIN ({EFFECTIVE_LEVEL_RANK_SQL.format(table="peer_conf_lines", by="peer_id")}) c USING (peer_id)
"""

_MIRROR_SQL = f"SELECT *, list_position({_NAMES}, level) AS rank FROM ({parsed_lines_sql('mirror_lines')})"

RUN_LOG_VOLUME_VS_THRESHOLD_SQL = f"""
SELECT t.run_id, t.peer_id, {_NAMES}[threshold] AS threshold,
  (SELECT count(*) FROM ({_MIRROR_SQL}) m WHERE m.run_id = t.run_id AND m.rank >= threshold) AS n_printed,
  (SELECT count(*) FROM ({DISTINCT_EVENTS_SQL}) e
   WHERE e.run_id = t.run_id AND list_position({_NAMES}, e.level) >= threshold) AS n_received
FROM ({_THRESHOLDS_SQL}) t WHERE run_id IN (SELECT run_id FROM mirror_lines)
"""

STALE_THRESHOLD_RUNS_SQL = f"""
WITH p AS (SELECT run_id, min(rank) AS printed FROM ({_MIRROR_SQL}) WHERE parsed GROUP BY run_id),
s AS (SELECT t.run_id, t.peer_id, threshold, printed,
        (SELECT min(list_position({_NAMES}, level)) FROM log_events e
         WHERE e.run_id = t.run_id AND list_position({_NAMES}, level) >= threshold
           AND list_position({_NAMES}, level) < printed) AS skipped
      FROM ({_THRESHOLDS_SQL}) t JOIN p USING (run_id))
SELECT run_id, peer_id, {_NAMES}[threshold] AS configured_level, {_NAMES}[printed] AS printed_level,
  {_NAMES}[skipped] AS skipped_level,
  (SELECT max(taken_at) FROM ({_SNAPSHOT_RANKS_SQL}) f WHERE f.peer_id = s.peer_id AND f.rank = printed) AS file_taken_at
FROM s WHERE printed < threshold OR skipped IS NOT NULL
"""
