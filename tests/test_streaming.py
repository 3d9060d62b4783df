"""Streaming jobs on small made-up files: first arrivals inside one batch, restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from peerscope.plans import streams
from peerscope.schema import LOG_EVENTS
from peerscope.streaming import runs


def _event(eid, ingest_s, level="INFO", message="m", peer=1):
    ts = dt.datetime(2026, 3, 2, 10, 0, 0)
    return (eid, peer, 5, ts, level, "t", "a.B", 1, message, ts + dt.timedelta(seconds=ingest_s))


def _stage(spark, folder, name, rows):
    spark.createDataFrame(rows, LOG_EVENTS).coalesce(1).write.parquet(os.path.join(folder, name))


def test_dedupe_keeps_earliest_copy_within_and_across_batches(spark, scratch):
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    # Made-up deliveries: event 1 twice in the first file (later copy first), again later.
    _stage(spark, source, "slice-0", [_event(1, 30, message="late copy"), _event(1, 10, message="first"), _event(2, 12)])
    runs.run_dedupe_stream(spark, os.path.join(source, "slice-*"), out, max_files=1)
    _stage(spark, source, "slice-1", [_event(1, 5000, message="again"), _event(3, 6000)])
    result = runs.run_dedupe_stream(spark, os.path.join(source, "slice-*"), out, max_files=1)
    got = {r["event_id"]: r["message"] for r in result.collect()}
    assert got == {1: "first", 2: "m", 3: "m"}


def test_log_stream_keeps_every_copy_and_survives_restart(spark, scratch):
    source, out = os.path.join(scratch, "in2"), os.path.join(scratch, "out2")
    _stage(spark, source, "slice-0", [_event(1, 1), _event(1, 2), _event(2, 3, level="DEBUG")])
    runs.run_log_stream(spark, os.path.join(source, "slice-*"), out, max_files=1)
    _stage(spark, source, "slice-1", [_event(3, 4, level="ERROR", message="two\nlines")])
    lines = sorted(r["line"] for r in runs.run_log_stream(spark, os.path.join(source, "slice-*"), out, max_files=1).collect())
    assert lines == [
        "[ERROR]10:00:00,000, [t:B@1], two\nlines",
        "[INFO ]10:00:00,000, [t:B@1], m",
        "[INFO ]10:00:00,000, [t:B@1], m",
    ]
    text = sorted(r["line"] for r in runs.read_text_output(spark, out).collect())
    assert text == ["[ERROR]10:00:00,000, [t:B@1], two", "[INFO ]10:00:00,000, [t:B@1], m",
                    "[INFO ]10:00:00,000, [t:B@1], m", "lines"]


def test_export_stream_writes_each_event_once(spark, scratch):
    source, out = os.path.join(scratch, "in3"), os.path.join(scratch, "out3")
    _stage(spark, source, "slice-0", [_event(1, 1), _event(2, 2, level="WARNING")])
    runs.run_export_stream(spark, os.path.join(source, "slice-*"), out, max_files=1)
    _stage(spark, source, "slice-1", [_event(1, 7200), _event(4, 7300, level="FATAL", peer=2)])
    rows = sorted((r["peer_id"], r["line"]) for r in runs.run_export_stream(spark, os.path.join(source, "slice-*"), out, max_files=1).collect())
    assert rows == [(1, "[INFO ]10:00:00,000, [t:B@1], m"), (2, "[FATAL]10:00:00,000, [t:B@1], m")]


def test_export_stream_writes_few_files(spark, scratch):
    source, out = os.path.join(scratch, "in7"), os.path.join(scratch, "out7")
    _stage(spark, source, "slice-0", [_event(i, i, peer=i % 3) for i in range(60)])
    assert runs.run_export_stream(spark, os.path.join(source, "slice-*"), out).count() == 60
    for peer in range(3):
        files = os.listdir(os.path.join(out, "text", f"peer_id={peer}", "batch=0"))
        assert len([f for f in files if f.startswith("part-")]) == 1


def test_restart_with_an_earlier_clock_loses_nothing(spark, scratch):
    source, out = os.path.join(scratch, "in4"), os.path.join(scratch, "out4")
    _stage(spark, source, "slice-0", [_event(1, 7200), _event(2, 7200)])
    runs.run_dedupe_stream(spark, os.path.join(source, "slice-*"), out, max_files=1)
    _stage(spark, source, "slice-1", [_event(3, 1), _event(2, 7300)])
    assert os.listdir(os.path.join(out, "_checkpoint"))
    assert not os.path.exists(os.path.join(out, "_checkpoint", "state"))  # nothing that a watermark could expire
    result = runs.run_dedupe_stream(spark, os.path.join(source, "slice-*"), out, max_files=1)
    assert sorted(r["event_id"] for r in result.collect()) == [1, 2, 3]


def test_alerts_after_a_batch_without_any(spark, scratch):
    source, out = os.path.join(scratch, "in5"), os.path.join(scratch, "out5")
    _stage(spark, source, "slice-0", [_event(1, 1)])
    assert runs.run_error_alerts(spark, os.path.join(source, "slice-*"), out, max_files=1).count() == 0
    _stage(spark, source, "slice-1", [_event(i, i, level="ERROR") for i in range(2, 8)])
    alerts = runs.run_error_alerts(spark, os.path.join(source, "slice-*"), out, max_files=1).collect()
    assert [r["n_errors"] for r in alerts] == [6]


def test_log_stream_at_off_keeps_nothing(spark, scratch):
    source, out = os.path.join(scratch, "in6"), os.path.join(scratch, "out6")
    _stage(spark, source, "slice-0", [_event(1, 1, level="FATAL")])
    assert runs.run_log_stream(spark, os.path.join(source, "slice-*"), out, min_level="OFF").count() == 0


TEN = dt.datetime(2026, 3, 2, 10, 0, 0)
FOLDER_JOBS = {
    "stream_activity_sessions": [(1, TEN, TEN, 5)],
    "stream_error_alerts": [(1, TEN, 5)],
    "stream_ingest_lag_monitor": [(TEN, 5, 0, 5_000_000), (TEN.replace(hour=12), 1, 1, 7_200_000_000)],
    "stream_late_events_quarantine": [
        (1, 1, TEN, TEN.replace(second=1), "ERROR", "m", False),
        (1, 1, TEN, TEN.replace(hour=12), "ERROR", "m", True),
        *[(i, 1, TEN, TEN.replace(second=i), "ERROR", "m", False) for i in range(2, 6)],
    ],
    "stream_peer_last_seen": [(1, TEN, 5, "ERROR", 5)],
}


@pytest.mark.parametrize("name", FOLDER_JOBS)
def test_table_kept_as_a_folder_of_files(spark, scratch, name):
    # Made-up deliveries: five errors, the first of them again two hours later.
    _stage(spark, scratch, "log_events.parquet", [_event(i, i, level="ERROR") for i in range(1, 6)] + [_event(1, 7200, level="ERROR")])
    assert sorted(tuple(r) for r in getattr(streams, name)(spark, scratch).collect()) == FOLDER_JOBS[name]


def test_long_captures_are_dealt_to_several_tasks(spark, scratch):
    source = os.path.join(scratch, "captures")
    for run in range(64):
        os.makedirs(os.path.join(source, f"peer_id=1/run_id={run}"))
        with open(os.path.join(source, f"peer_id=1/run_id={run}/part-0.txt"), "w") as f:
            f.write(("x" * 99 + "\n") * (10_000 if run % 16 == 0 else 1))
    lines = runs.run_ingest_stream(spark, source, os.path.join(scratch, "ingested"))
    by_task = [r["count"] for r in lines.groupBy(F.input_file_name()).count().collect()]
    assert sum(by_task) == 40_060 and max(by_task) < 20_000
