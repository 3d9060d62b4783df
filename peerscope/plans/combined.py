"""Jobs that bring captured output and collector records together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.functions.layout import logger_short_name, render_line
from peerscope.operators.core import first_arrivals, log_parse
from peerscope.plans.captured import dated_records, dated_records_sql
from peerscope.plans.common import DISTINCT_EVENTS_SQL, RENDER_SQL, parsed_lines_sql, small
from peerscope.session import fresh_dir
from peerscope.sources import tables

#: Length of the level in its brackets, as captured record lines have it.
LEVEL_LENGTH = 7

UNIFIED_COLUMNS = (
    "source", "id", "pos", "peer_id", "run_id", "ts", "ts_utc", "level", "thread", "logger", "full_logger", "line_no", "message",
)


def unified_records(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """Record lines of captured output and distinct collector records, dated and with UTC times.

    ``source`` is 'stdout' or 'collector'; ``id`` and ``pos`` are the run and
    line position, or the event and 0. ``ts_utc`` is null where the time, the
    peer or its clock's offset is unknown.
    """
    printed = dated_records(spark, root, parsed, unknown_runs=True).select(
        F.lit("stdout").alias("source"), F.col("run_id").alias("id"), F.col("line_pos").alias("pos"), "peer_id", "run_id", "ts",
        "level", "thread", "logger", F.lit(None).cast("string").alias("full_logger"), "line_no", "message",
    )
    received = first_arrivals(tables.log_events(spark, root)).select(
        F.lit("collector").alias("source"), F.col("event_id").alias("id"), F.lit(0).alias("pos"), "peer_id", "run_id", "ts",
        "level", "thread", logger_short_name("logger").alias("logger"), F.col("logger").alias("full_logger"), "line_no", "message",
    )
    offsets = small(tables.peer_hosts(spark, root).select("peer_id", "utc_offset_min"))
    utc = F.timestamp_add("MINUTE", -F.col("utc_offset_min"), F.col("ts"))
    return printed.union(received).join(offsets, "peer_id", "left").withColumn("ts_utc", utc).select(*UNIFIED_COLUMNS)


def unified_log_table(spark: SparkSession, root: str, out: str | None = None, parsed: DataFrame | None = None) -> DataFrame:
    """Store the records of both sources as one table in ``out`` and read it back."""
    path = out or fresh_dir(spark, "unified-log")
    records = unified_records(spark, root, parsed)
    records.write.mode("errorifexists").partitionBy("source").parquet(path)
    return spark.read.schema(records.schema).parquet(path).select(*UNIFIED_COLUMNS)


def text_after_level(line: Column) -> Column:
    """What a printed record says after its level, up to the first line break and without CRs at the end.

    The collector may garble levels, so records are recognised by the rest.
    """
    rest = F.substring(line, LEVEL_LENGTH + 1, 1 << 30)
    return F.rtrim(F.substring_index(rest, "\n", 1), F.lit("\r"))


def records_lost_by_collector(spark: SparkSession, root: str) -> DataFrame:
    """Record lines that a run printed and the collector never received.

    The text takes part in the join key, so the lines of a busy run are spread
    over all tasks.
    """
    printed = log_parse(tables.mirror_lines(spark, root)).where("parsed").withColumn("text", text_after_level(F.col("line")))
    received = tables.log_events(spark, root).where("run_id IS NOT NULL")
    received = received.select("run_id", text_after_level(render_line(level=F.lit("INFO"))).alias("text"))
    return printed.join(received, ["run_id", "text"], "left_anti").select(
        "run_id", "line_pos", "peer_id", "level", "time_of_day", "thread", "logger", "line_no", "message"
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the jobs above, used by the tests.
# ---------------------------------------------------------------------------

UNIFIED_LOG_TABLE_SQL = f"""
SELECT r.*, ts - to_minutes(utc_offset_min) AS ts_utc FROM (
  SELECT 'stdout' AS source, run_id AS id, line_pos AS pos, peer_id, run_id, ts, level, thread, logger,
         NULL AS full_logger, line_no, message FROM ({dated_records_sql('LEFT JOIN')})
  UNION ALL
  SELECT 'collector', event_id, 0, peer_id, run_id, ts, level, thread, string_split(logger, '.')[-1], logger, line_no, message
  FROM ({DISTINCT_EVENTS_SQL})
) r LEFT JOIN peer_hosts USING (peer_id)
"""

RECORDS_LOST_BY_COLLECTOR_SQL = f"""
WITH e AS (SELECT run_id, rtrim(split_part(substr(l, strpos(l, ']') + 1), chr(10), 1), chr(13)) AS text
           FROM (SELECT run_id, {RENDER_SQL} AS l FROM log_events WHERE run_id IS NOT NULL))
SELECT run_id, line_pos, peer_id, level, time_of_day, thread, logger, line_no, message
FROM ({parsed_lines_sql('mirror_lines')}) m
WHERE parsed AND NOT EXISTS (FROM e WHERE e.run_id = m.run_id AND e.text = rtrim(substr(m.line, 8), chr(13)))
"""
