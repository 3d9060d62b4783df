"""The streaming jobs run over a table folder: the collector table read as a stream.

Each call writes into a fresh folder under the session's work root (the
shared ``spark.checkpoint.dir``) and returns the job's result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerscope.session import fresh_dir
from peerscope.plans.common import DISTINCT_EVENTS_SQL, TEMPLATE_SQL
from peerscope.sources.tables import table_path
from peerscope.streaming import runs


def _events(root: str) -> str:
    """The collector table as a stream's source, one file or a folder of files.

    A file stream takes a single file only from a pattern, so the name is
    written as one that nothing else matches.
    """
    return table_path(root, "{log_events}")


def log_stream(spark: SparkSession, root: str, min_level: str = "INFO") -> DataFrame:
    return runs.run_log_stream(spark, _events(root), fresh_dir(spark, "log-stream"), min_level)


def stream_export_peer_logs(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_export_stream(spark, _events(root), fresh_dir(spark, "export-stream"))


def stream_dedupe_events(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_dedupe_stream(spark, _events(root), fresh_dir(spark, "dedupe-stream"))


def stream_late_events_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_late_quarantine(spark, _events(root), fresh_dir(spark, "late-stream"))


def stream_error_counts_per_minute(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_error_counts(spark, _events(root), fresh_dir(spark, "error-count-stream"))


def stream_peer_last_seen(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_peer_last_seen(spark, _events(root), fresh_dir(spark, "last-seen-stream"))


def stream_ingest_lag_monitor(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_ingest_lag_monitor(spark, _events(root), fresh_dir(spark, "lag-stream"))


def stream_error_alerts(spark: SparkSession, root: str, threshold: int = 5) -> DataFrame:
    return runs.run_error_alerts(spark, _events(root), fresh_dir(spark, "alert-stream"), threshold)


def stream_first_seen_templates(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_first_seen_templates(spark, _events(root), fresh_dir(spark, "template-stream"))


def stream_activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_activity_sessions(spark, _events(root), fresh_dir(spark, "session-stream"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the final results of the jobs above.
# ---------------------------------------------------------------------------

_EV = f"({DISTINCT_EVENTS_SQL})"

LATE_EVENTS_SQL = """
SELECT event_id, peer_id, ts, ingest_ts, level, message,
       date_diff('microsecond', ts, ingest_ts) > 3600000000 AS late
FROM log_events
"""

ERROR_COUNTS_PER_MINUTE_SQL = f"""
SELECT peer_id, date_trunc('minute', ts) AS minute, count(*) AS n_errors
FROM {_EV} WHERE level IN ('ERROR', 'FATAL') GROUP BY peer_id, date_trunc('minute', ts)
"""

ERROR_ALERTS_SQL = f"SELECT * FROM ({ERROR_COUNTS_PER_MINUTE_SQL}) WHERE n_errors >= 5"

FIRST_SEEN_TEMPLATES_SQL = f"""
SELECT template, arg_min(ingest_ts, (ingest_ts, event_id)) AS first_ingest,
       arg_min(event_id, (ingest_ts, event_id)) AS first_event_id,
       arg_min(peer_id, (ingest_ts, event_id)) AS peer_id
FROM (SELECT {TEMPLATE_SQL} AS template, ingest_ts, event_id, peer_id FROM log_events WHERE message IS NOT NULL)
GROUP BY template
"""

PEER_LAST_SEEN_SQL = f"""
SELECT peer_id, max(ts) AS last_ts, arg_max(event_id, (ts, event_id)) AS last_event_id,
       arg_max(level, (ts, event_id)) AS last_level, count(*) AS n_events
FROM {_EV} GROUP BY peer_id
"""

INGEST_LAG_MONITOR_SQL = """
SELECT date_trunc('minute', ingest_ts) AS arrival_minute, count(*) AS n_rows,
       count(*) FILTER (WHERE date_diff('microsecond', ts, ingest_ts) > 3600000000) AS n_late,
       max(date_diff('microsecond', ts, ingest_ts)) AS max_lag_us
FROM log_events GROUP BY date_trunc('minute', ingest_ts)
"""
