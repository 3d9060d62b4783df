"""Declared schemas of the log tables and of the frames the operators exchange.

Sources are read with these schemas instead of inferring them, so a stream
and a batch job over the same folder agree on types.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOG_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("peer_id", T.IntegerType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("level", T.StringType()),
        T.StructField("thread", T.StringType()),
        T.StructField("logger", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("message", T.StringType()),
        T.StructField("ingest_ts", T.TimestampNTZType()),
    ]
)

PEER_LINES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("peer_id", T.IntegerType()),
        T.StructField("line_pos", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

PEER_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("peer_id", T.IntegerType()),
        T.StructField("launch_arg", T.IntegerType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("stopped_at", T.TimestampNTZType()),
        T.StructField("exit_code", T.IntegerType()),
        T.StructField("line_sep", T.StringType()),
        T.StructField("sink", T.StringType()),
    ]
)

PEER_HOSTS = T.StructType(
    [
        T.StructField("peer_id", T.IntegerType()),
        T.StructField("ensemble", T.StringType()),
        T.StructField("folder", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("utc_offset_min", T.IntegerType()),
        T.StructField("added_at", T.TimestampNTZType()),
    ]
)

PEER_CONF_LINES = T.StructType(
    [
        T.StructField("peer_id", T.IntegerType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)

PEER_CONF_SNAPSHOTS = T.StructType(
    [
        T.StructField("peer_id", T.IntegerType()),
        T.StructField("taken_at", T.TimestampNTZType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)

TABLES = {
    "log_events": LOG_EVENTS,
    "peer_lines": PEER_LINES,
    "peer_runs": PEER_RUNS,
    "peer_hosts": PEER_HOSTS,
    "peer_conf_lines": PEER_CONF_LINES,
    "peer_conf_snapshots": PEER_CONF_SNAPSHOTS,
    "mirror_lines": PEER_LINES,
}

# Rendered lines, one per record: what the console sink writes.
LINES = T.StructType([T.StructField("peer_id", T.IntegerType()), T.StructField("line", T.StringType())])

# Captured lines split into typed fields.
PARSED_LINES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("line_pos", T.IntegerType()),
        T.StructField("peer_id", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("parsed", T.BooleanType()),
        T.StructField("level", T.StringType()),
        T.StructField("time_of_day", T.StringType()),
        T.StructField("thread", T.StringType()),
        T.StructField("logger", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("message", T.StringType()),
    ]
)
PARSED_COLUMNS = tuple(PARSED_LINES.fieldNames())
