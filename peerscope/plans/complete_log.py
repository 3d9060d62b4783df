"""One complete log: what the collector received, and what only captured output has until it does.

The log is a table that is only appended to (see :mod:`peerscope.sources.keyed_table`).
Captured record lines go in once, with their date; each delivery of the
collector is added as it comes. Every row carries a digest of its text, and when
the log is read, a captured line counts only if no delivery has its text. So a
record that arrives late takes the place of its captured line, in whatever
batches it comes, and adding a delivery again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.functions.layout import render_line
from peerscope.operators.core import first_arrivals
from peerscope.plans.captured import dated_records, dated_records_sql
from peerscope.plans.combined import RECORDS_LOST_BY_COLLECTOR_SQL, text_after_level
from peerscope.plans.common import DISTINCT_EVENTS_SQL, RENDER_SQL, parsed_captures, parsed_lines_sql
from peerscope.sources import keyed_table, tables

RECORD_COLUMNS = ("peer_id", "run_id", "ts", "level", "thread", "logger", "line_no", "message")
COMPLETE_COLUMNS = ("source", "id", "pos", *RECORD_COLUMNS)
STORED = (
    "source STRING, id BIGINT, pos INT, peer_id INT, run_id BIGINT, ts TIMESTAMP_NTZ, level STRING, thread STRING, "
    "logger STRING, line_no INT, message STRING, ingest_ts TIMESTAMP_NTZ, text BINARY"
)


def digest(line: Column) -> Column:
    """Digest of what a rendered record says after its level."""
    return F.unhex(F.md5(text_after_level(line)))


def add_captured(spark: SparkSession, root: str, log: str) -> int:
    """Add the record lines of all mirrored runs to the log."""
    parsed = parsed_captures(tables.mirror_lines(spark, root))
    dated = dated_records(spark, root, parsed, unknown_runs=True, keep=["line"])
    rows = dated.select(
        F.lit("recovered").alias("source"), F.col("run_id").alias("id"), F.col("line_pos").alias("pos"), *RECORD_COLUMNS,
        F.lit(None).cast("timestamp_ntz").alias("ingest_ts"), digest(F.col("line")).alias("text"),
    )
    return keyed_table.append(rows, log, "source")


def add_delivery(events: DataFrame, log: str) -> int:
    """Add a batch of collector rows to the log."""
    rows = events.select(
        F.lit("collector").alias("source"), F.col("event_id").alias("id"), F.lit(0).alias("pos"), *RECORD_COLUMNS,
        "ingest_ts", digest(render_line(level=F.lit("INFO"))).alias("text"),
    )
    return keyed_table.append(rows, log, "source")


def read_complete_log(spark: SparkSession, log: str) -> DataFrame:
    """Each event as it first arrived, and the captured records that no delivery has.

    A delivery without a run counts for every run of its peer.
    """
    rows = keyed_table.read(spark, log, "source", mode="log")
    rows = spark.createDataFrame([], STORED) if rows is None else rows
    received = rows.where("source = 'collector'")
    first = first_arrivals(received.drop("text").withColumnRenamed("id", "event_id")).withColumnRenamed("event_id", "id")
    recovered = rows.where("source = 'recovered'")
    recovered = recovered.join(received.where("run_id IS NOT NULL").select("run_id", "text"), ["run_id", "text"], "left_anti")
    recovered = recovered.join(received.where("run_id IS NULL").select("peer_id", "text"), ["peer_id", "text"], "left_anti")
    return first.select(*COMPLETE_COLUMNS).union(recovered.select(*COMPLETE_COLUMNS))


# Expected result (DuckDB) for the whole of both tables, used by the tests.
COMPLETE_EVENT_LOG_SQL = f"""
SELECT 'collector' AS source, event_id AS id, 0 AS pos, peer_id, run_id, ts, level, thread, logger, line_no, message
FROM ({DISTINCT_EVENTS_SQL})
UNION ALL
SELECT 'recovered', run_id, line_pos, d.peer_id, run_id, d.ts, d.level, d.thread, d.logger, d.line_no, d.message
FROM ({dated_records_sql('LEFT JOIN', 'mirror_lines')}) d
JOIN ({RECORDS_LOST_BY_COLLECTOR_SQL}) l USING (run_id, line_pos)
JOIN ({parsed_lines_sql('mirror_lines')}) m USING (run_id, line_pos)
WHERE NOT EXISTS (
  FROM (SELECT peer_id, {RENDER_SQL} AS text FROM log_events WHERE run_id IS NULL) e
  WHERE e.peer_id = d.peer_id
    AND rtrim(split_part(substr(e.text, strpos(e.text, ']') + 1), chr(10), 1), chr(13)) = rtrim(substr(m.line, 8), chr(13))
)
"""
