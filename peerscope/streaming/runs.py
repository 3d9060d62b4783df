"""Run a streaming job over whatever input is available and read its result.

Every runner takes the input folder, an output folder that holds both the
job's outputs and its checkpoints, and optional ``glob`` /
``max_files_per_trigger`` for the file source. Calling a runner again with
the same ``out`` resumes from the checkpoints and processes only new files,
which is how a stopped job is restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.functions.timeutil import MINUTE_US
from peerscope.operators.sequence import sessions_from_buckets
from peerscope.schema import LOG_EVENTS
from peerscope.sources.keyed_table import path_exists
from peerscope.streaming import jobs
from peerscope.streaming.changelog import latest
from peerscope.streaming.sources import capture_stream, event_stream


def _await(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _events(spark, source, glob, max_files):
    return event_stream(spark, source, glob=glob, max_files_per_trigger=max_files)


def _result(spark: SparkSession, path: str, schema) -> DataFrame:
    """A stream's Parquet output; empty if nothing has been written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


LINES = "line STRING, peer_id INT"


def run_log_stream(spark: SparkSession, source: str, out: str, min_level: str = "INFO", glob=None, max_files=None) -> DataFrame:
    """Rendered lines at ``min_level`` written as text under ``out/text``; returns one row per record."""
    _await(jobs.log_stream(_events(spark, source, glob, max_files), f"{out}/text", f"{out}/_checkpoints",
                           min_level, available_now=True, record_path=f"{out}/records"))
    return _result(spark, f"{out}/records", LINES).select("peer_id", "line")


def run_export_stream(spark: SparkSession, source: str, out: str, min_level: str = "INFO", glob=None, max_files=None) -> DataFrame:
    _await(jobs.export_stream(_events(spark, source, glob, max_files), f"{out}/text", f"{out}/_checkpoint",
                              min_level, available_now=True, record_path=f"{out}/records"))
    return _result(spark, f"{out}/records", LINES).select("peer_id", "line")


def read_text_output(spark: SparkSession, out: str) -> DataFrame:
    """The text lines a log stream committed, split at LF (``_spark_metadata`` decides what is visible).

    A file sink's folder is read through its commit log, which discovers the
    ``peer_id=<n>`` partitions itself, so the partition type is cast here.
    """
    df = spark.read.option("lineSep", "\n").text(f"{out}/text")
    return df.select(F.col("peer_id").cast("int").alias("peer_id"), F.col("value").alias("line"))


def run_ingest_stream(spark: SparkSession, source: str, out: str, max_files=None) -> DataFrame:
    _await(jobs.ingest_stream(capture_stream(spark, source, max_files), f"{out}/table", f"{out}/_checkpoint",
                              available_now=True))
    schema = (
        "peer_id INT, line STRING, parsed BOOLEAN, level STRING, time_of_day STRING, "
        "thread STRING, logger STRING, line_no INT, message STRING"
    )
    return _result(spark, f"{out}/table", schema).select(*(field.split()[0] for field in schema.split(", ")))


def run_dedupe_stream(spark: SparkSession, source: str, out: str, glob=None, max_files=None) -> DataFrame:
    _await(jobs.dedupe_stream(_events(spark, source, glob, max_files), f"{out}/events", f"{out}/_checkpoint",
                              available_now=True))
    return _result(spark, f"{out}/events", LOG_EVENTS).select(*LOG_EVENTS.fieldNames())


def run_late_quarantine(spark: SparkSession, source: str, out: str, glob=None, max_files=None) -> DataFrame:
    _await(jobs.late_events_quarantine(_events(spark, source, glob, max_files), f"{out}/main", f"{out}/quarantine",
                                       f"{out}/_checkpoints", available_now=True))
    main = spark.read.parquet(f"{out}/main").withColumn("late", F.lit(False))
    late = spark.read.parquet(f"{out}/quarantine").withColumn("late", F.lit(True))
    return main.unionByName(late).select("event_id", "peer_id", "ts", "ingest_ts", "level", "message", "late")


def run_error_counts(spark: SparkSession, source: str, out: str, glob=None, max_files=None) -> DataFrame:
    _await(jobs.error_counts_per_minute(_events(spark, source, glob, max_files), f"{out}/counts",
                                        f"{out}/_checkpoint", available_now=True))
    return latest(spark, f"{out}/counts", ["peer_id", "minute"]).select("peer_id", "minute", "n_errors")


def run_peer_last_seen(spark: SparkSession, source: str, out: str, glob=None, max_files=None) -> DataFrame:
    _await(jobs.peer_last_seen(_events(spark, source, glob, max_files), f"{out}/peers", f"{out}/_checkpoint",
                               available_now=True))
    return latest(spark, f"{out}/peers", ["peer_id"]).select(
        "peer_id", "last_ts", "last_event_id", "last_level", "n_events"
    )


def run_ingest_lag_monitor(spark: SparkSession, source: str, out: str, glob=None, max_files=None) -> DataFrame:
    _await(jobs.ingest_lag_monitor(_events(spark, source, glob, max_files), f"{out}/minutes", f"{out}/_checkpoint",
                                   available_now=True))
    return latest(spark, f"{out}/minutes", ["arrival_minute"]).select(
        "arrival_minute", "n_rows", "n_late", "max_lag_us"
    )


def run_error_alerts(spark: SparkSession, source: str, out: str, threshold: int = 5, glob=None, max_files=None) -> DataFrame:
    _await(jobs.error_alerts(_events(spark, source, glob, max_files), f"{out}/counts", f"{out}/alerts",
                             f"{out}/_checkpoint", threshold, available_now=True))
    counts = latest(spark, f"{out}/counts", ["peer_id", "minute"])
    schema = "peer_id INT, minute TIMESTAMP_NTZ, batch BIGINT"
    alerts = _result(spark, f"{out}/alerts", schema).select("peer_id", "minute")
    return alerts.join(counts, ["peer_id", "minute"]).select("peer_id", "minute", "n_errors")


def run_first_seen_templates(spark: SparkSession, source: str, out: str, glob=None, max_files=None) -> DataFrame:
    _await(jobs.first_seen_templates(_events(spark, source, glob, max_files), f"{out}/templates",
                                     f"{out}/_checkpoint", available_now=True))
    schema = "template STRING, first_ingest TIMESTAMP_NTZ, first_event_id BIGINT, peer_id INT"
    return _result(spark, f"{out}/templates", schema).select("template", "first_ingest", "first_event_id", "peer_id")


def run_activity_sessions(
    spark: SparkSession, source: str, out: str, gap_us: int = 30 * MINUTE_US, glob=None, max_files=None
) -> DataFrame:
    _await(jobs.activity_buckets(_events(spark, source, glob, max_files), f"{out}/buckets", f"{out}/_checkpoint",
                                 gap_us, available_now=True))
    buckets = latest(spark, f"{out}/buckets", ["peer_id", "_bucket"])
    return sessions_from_buckets(buckets, ["peer_id"], gap_us, {"n_events": "sum"}).select(
        "peer_id", "session_start", "session_end", "n_events"
    )
