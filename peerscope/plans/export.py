"""Batch exports and ingests: rendered lines to text folders, captured text to typed tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerscope.functions.layout import render_line
from peerscope.functions.levels import LEVELS, at_or_above, threshold_rank
from peerscope.operators.core import distinct_events, first_arrivals, log_format, log_parse
from peerscope.schema import PARSED_COLUMNS, PARSED_LINES
from peerscope.session import fresh_dir
from peerscope.plans.captured import dated_records
from peerscope.plans.common import DISTINCT_EVENTS_SQL, PARSED_LINES_SQL, RENDER_SQL
from peerscope.sources import tables
from peerscope.sources.keyed_table import by_folder
from peerscope.sources.text import log_write as write_lines, read_captures, read_text_folder

_RENDER_COLS = ["peer_id", "ts", "level", "thread", "logger", "line_no", "message"]


@dataclass
class ExportResult:
    lines: DataFrame
    path: str
    quarantine_path: str
    quarantined: int


def export_lines(events: DataFrame, min_level: str = "INFO") -> DataFrame:
    """One rendered line per distinct event with a valid level at or above ``min_level``."""
    threshold_rank(min_level)
    kept = distinct_events(events, _RENDER_COLS, at_or_above("level", min_level))
    return kept.select("peer_id", F.to_date("ts").alias("day"), render_line().alias("line"))


def invalid_level_events(events: DataFrame) -> DataFrame:
    """Distinct events whose level is null or not exactly one of the six names."""
    return first_arrivals(events).where(F.col("level").isNull() | ~F.col("level").isin(*LEVELS))


def write_peer_logs(events: DataFrame, path: str, min_level: str = "INFO", overwrite: bool = False) -> ExportResult:
    """Write rendered lines as UTF-8 text under ``<path>/peer_id=<n>/`` and set invalid-level events aside.

    Refuses an existing target unless ``overwrite``. Quarantined events go to
    ``<path>/_quarantine`` (Parquet; hidden from text readers of ``path``).
    """
    mode = "overwrite" if overwrite else "errorifexists"
    lines = export_lines(events, min_level).select("peer_id", "line")
    write_lines(lines, path, mode=mode)
    quarantine = f"{path.rstrip('/')}/_quarantine"
    bad = invalid_level_events(events)
    bad.write.mode("overwrite").parquet(quarantine)
    n_bad = events.sparkSession.read.parquet(quarantine).count()
    return ExportResult(lines, path, quarantine, n_bad)


def write_peer_logs_by_day(events: DataFrame, path: str, min_level: str = "INFO") -> DataFrame:
    """Write rendered lines under ``<path>/peer_id=<n>/day=<date>/``, replacing only the days written.

    Dynamic partition overwrite keeps every day folder the input does not touch.
    """
    lines = export_lines(events, min_level)
    (
        by_folder(lines, "peer_id", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("peer_id", "day")
        .option("lineSep", "\n")
        .text(path)
    )
    return lines


def read_by_day(spark: SparkSession, path: str) -> DataFrame:
    parts = T.StructType([T.StructField("peer_id", T.IntegerType()), T.StructField("day", T.DateType())])
    return read_text_folder(spark, path, parts).select("peer_id", "day", F.col("value").alias("line"))


def write_rendered(events: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Render every row of ``events`` and write the lines per peer (no filter, copies kept)."""
    write_lines(log_format(events), path, mode=mode)


def ingest_table(parsed: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Store parsed lines as Parquet partitioned by peer and return the unparsed-line count per peer."""
    parsed.select(*[c for c in PARSED_COLUMNS if c in parsed.columns]).write.mode(mode).partitionBy("peer_id").parquet(path)
    stored = parsed.sparkSession.read.schema(PARSED_LINES).parquet(path)
    return stored.groupBy("peer_id").agg(F.count(F.when(~F.col("parsed"), 1)).alias("n_unparsed"))


def ingest_captures(spark: SparkSession, text_path: str, table_path: str, mode: str = "errorifexists") -> DataFrame:
    """Read every peer's captured stdout (one file per run), parse it and store the typed table.

    Returns the per-peer count of unparsed lines; the table is at ``table_path``.
    """
    parsed = log_parse(read_captures(spark, text_path), keep=["run_id", "line_pos", "peer_id"])
    return ingest_table(parsed, table_path, mode)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(PARSED_LINES).parquet(table_path).select(*PARSED_COLUMNS)


def rebuild_records_table(
    spark: SparkSession, root: str, path: str, mode: str = "errorifexists", parsed: DataFrame | None = None
) -> DataFrame:
    """Write the dated records rebuilt from captured output, partitioned by peer, and read them back."""
    dated = dated_records(spark, root, parsed)
    dated.write.mode(mode).partitionBy("peer_id").parquet(path)
    return spark.read.schema(dated.schema).parquet(path).select(*dated.columns)


def export_peer_logs(spark: SparkSession, root: str, out: str | None = None, min_level: str = "INFO") -> DataFrame:
    """Export the collector table's lines to ``out`` (default: a fresh work folder); one row per kept event."""
    path = out or fresh_dir(spark, "export")
    return write_peer_logs(tables.log_events(spark, root), path, min_level).lines


def export_peer_logs_by_day(spark: SparkSession, root: str, out: str | None = None, min_level: str = "INFO") -> DataFrame:
    path = out or fresh_dir(spark, "export-by-day")
    return write_peer_logs_by_day(tables.log_events(spark, root), path, min_level)


def log_write(spark: SparkSession, root: str, mode: str = "errorifexists", out: str | None = None) -> DataFrame:
    """Render every collector row, write the lines per peer with ``mode`` and read the files back."""
    path = out or fresh_dir(spark, "rendered")
    write_rendered(tables.log_events(spark, root), path, mode)
    return read_text_folder(spark, path).select("peer_id", F.col("value").alias("line"))


def rebuild_records_from_output(
    spark: SparkSession, root: str, out: str | None = None, parsed: DataFrame | None = None
) -> DataFrame:
    return rebuild_records_table(spark, root, out or fresh_dir(spark, "rebuilt"), parsed=parsed)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the jobs above, used by the tests.
# ---------------------------------------------------------------------------

_INFO_UP = "('INFO', 'WARN', 'ERROR', 'FATAL')"

EXPORT_PEER_LOGS_SQL = f"""
SELECT peer_id, {RENDER_SQL} AS line FROM ({DISTINCT_EVENTS_SQL}) WHERE level IN {_INFO_UP}
"""

EXPORT_PEER_LOGS_BY_DAY_SQL = f"""
SELECT peer_id, CAST(ts AS DATE) AS day, {RENDER_SQL} AS line FROM ({DISTINCT_EVENTS_SQL}) WHERE level IN {_INFO_UP}
"""

# Written files read back split at LF: a line with LF inside gives several rows.
LOG_WRITE_SQL = f"SELECT peer_id, unnest(string_split({RENDER_SQL}, chr(10))) AS line FROM log_events"

LOG_READ_SQL = "SELECT peer_id, regexp_replace(line, '\\r$', '') AS line FROM peer_lines"

STREAMED_CAPTURES_SQL = f"""
SELECT peer_id, line, parsed, level, time_of_day, thread, logger, line_no, message FROM ({PARSED_LINES_SQL})
"""

# Rendered lines at INFO or above, every copy kept (the stateless stream).
LEVEL_LINES_SQL = f"SELECT peer_id, {RENDER_SQL} AS line FROM log_events WHERE level IN {_INFO_UP}"

FIRST_ARRIVALS_SQL = DISTINCT_EVENTS_SQL

HOURLY_LEVEL_ROLLUP_SQL = f"""
SELECT peer_id, date_trunc('hour', ts) AS hour, level, count(*) AS n_events
FROM ({DISTINCT_EVENTS_SQL}) WHERE level IN ('TRACE', 'DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL')
GROUP BY peer_id, date_trunc('hour', ts), level
"""
