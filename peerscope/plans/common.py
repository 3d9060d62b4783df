"""Pieces shared by the jobs: parsed captures, line kinds, size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.functions.layout import CLASSPATH_SUFFIX, RECORD_LINE_PATTERN
from peerscope.operators.core import log_parse
from peerscope.sources import tables

# Largest side, by Catalyst's size estimate, that a job broadcasts on its own.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# A Java-style class name: dot-separated parts of letters, digits, '_' and '$',
# ending in Exception or Error.
EXCEPTION_NAME = r"(?:[A-Za-z0-9_$]+\.)*[A-Za-z0-9_$]*(?:Exception|Error)"
CAUSED_BY = "Caused by: "


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of a plan (no job runs); None when the session cannot tell."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast only when the estimated size is known and under ``limit``.

    Otherwise the join stays a shuffle join (AQE may still switch it at run
    time from measured sizes).
    """
    size = estimated_bytes(df)
    return F.broadcast(df) if size is not None and size <= limit else df


def parsed_captures(lines: DataFrame) -> DataFrame:
    """Captured lines split into typed fields; ``ended_cr`` tells whether ``line`` lost a trailing CR."""
    lines = lines.withColumn("ended_cr", F.col("line").endswith("\r"))
    return log_parse(lines, keep=["run_id", "line_pos", "peer_id", "ended_cr"])


def parsed_peer_lines(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """``parsed``, the stored table of parsed lines, or without one peer_lines parsed on the spot."""
    return parsed_captures(tables.peer_lines(spark, root)) if parsed is None else parsed


def record_lines(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    return parsed_peer_lines(spark, root, parsed).where("parsed")


def exception_head(line: Column) -> Column:
    """Exception class named by a line, or null: the text before the first ': ' (or the whole line)."""
    head = F.substring_index(line, ": ", 1)
    return F.when(head.rlike(rf"\A{EXCEPTION_NAME}\z"), head)


def caused_by_name(line: Column) -> Column:
    """Class named after 'Caused by: ', up to the next ': '."""
    rest = F.substring(line, len(CAUSED_BY) + 1, 1 << 30)
    return F.when(line.startswith(CAUSED_BY), F.substring_index(rest, ": ", 1))


def classpath_line(clean: Column, parsed: Column) -> Column:
    return clean.endswith(CLASSPATH_SUFFIX) & ~parsed


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over the tables registered as views under
# their names. Tests run it next to the Spark jobs; it states each result
# directly with whole-partition windows and joins.
# ---------------------------------------------------------------------------

_RE = RECORD_LINE_PATTERN

def parsed_lines_sql(table: str) -> str:
    """Captured lines with one trailing CR removed, the record flag and the six fields."""
    return f"""
SELECT run_id, line_pos, peer_id, line, parsed,
  CASE WHEN parsed THEN rtrim(regexp_extract(line, '{_RE}', 1)) END AS level,
  CASE WHEN parsed THEN regexp_extract(line, '{_RE}', 2) END AS time_of_day,
  CASE WHEN parsed THEN regexp_extract(line, '{_RE}', 3) END AS thread,
  CASE WHEN parsed THEN regexp_extract(line, '{_RE}', 4) END AS logger,
  CASE WHEN parsed THEN TRY_CAST(regexp_extract(line, '{_RE}', 5) AS INTEGER) END AS line_no,
  CASE WHEN parsed THEN regexp_extract(line, '{_RE}', 6) END AS message
FROM (
  SELECT run_id, line_pos, peer_id, l AS line, regexp_matches(l, '{_RE}') AS parsed
  FROM (SELECT run_id, line_pos, peer_id, regexp_replace(line, '\\r$', '') AS l FROM {table})
)
"""


PARSED_LINES_SQL = parsed_lines_sql("peer_lines")

# One row per event_id: the values of its earliest delivery.
DISTINCT_EVENTS_SQL = """
SELECT event_id, arg_min_null(peer_id, ingest_ts) AS peer_id, arg_min_null(run_id, ingest_ts) AS run_id,
  arg_min_null(ts, ingest_ts) AS ts, arg_min_null(level, ingest_ts) AS level,
  arg_min_null(thread, ingest_ts) AS thread, arg_min_null(logger, ingest_ts) AS logger,
  arg_min_null(line_no, ingest_ts) AS line_no, arg_min_null(message, ingest_ts) AS message,
  min(ingest_ts) AS ingest_ts
FROM log_events GROUP BY event_id
"""

# The console layout as a SQL expression over level, ts, thread, logger, line_no, message.
RENDER_SQL = (
    "('[' || coalesce(level, '') || repeat(' ', greatest(0, 5 - length(coalesce(level, '')))) || ']'"
    " || strftime(ts, '%H:%M:%S,%g') || ', [' || coalesce(thread, '') || ':'"
    " || coalesce(string_split(logger, '.')[-1], '') || '@' || coalesce(CAST(line_no AS VARCHAR), '?')"
    " || '], ' || coalesce(message, ''))"
)

TEMPLATE_SQL = (
    "regexp_replace(regexp_replace(message, '0x[0-9a-fA-F]+', '<hex>', 'g'), '[0-9]+', '<num>', 'g')"
)

EXCEPTION_HEAD_SQL = (
    f"CASE WHEN regexp_matches(split_part(line, ': ', 1), '^{EXCEPTION_NAME}$') "
    "THEN split_part(line, ': ', 1) END"
)
