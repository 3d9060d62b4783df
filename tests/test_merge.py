"""Keyed merges: reruns change nothing, and only touched partitions are rewritten."""

import datetime as dt
import os

from pyspark.sql import functions as F

from peerscope.plans import merge
from peerscope.schema import LOG_EVENTS
from peerscope.sources import keyed_table


def _event(eid, day, ingest_delay_s, level="INFO", message="m"):
    ts = dt.datetime(2026, 3, day, 12, 0, 0)
    return (eid, 1, 9, ts, level, "t", "a.B", 3, message, ts + dt.timedelta(seconds=ingest_delay_s))


def test_event_merge_keeps_first_arrival_and_touches_only_its_days(spark, scratch):
    root = os.path.join(scratch, "events")
    first = spark.createDataFrame([_event(1, 2, 5), _event(2, 3, 1), _event(3, 4, 1)], LOG_EVENTS)
    merge.merge_log_events(first, root)
    # A later batch: a copy of event 1 that arrives later, and a new event on day 3.
    later = spark.createDataFrame([_event(1, 2, 900, message="m"), _event(4, 3, 2)], LOG_EVENTS)
    merge.merge_log_events(later, root)
    merge.merge_log_events(later, root)
    rows = {r["event_id"]: r for r in merge.read_log_events(spark, root).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[1]["ingest_ts"] == dt.datetime(2026, 3, 2, 12, 0, 5)
    versions = {
        d: sorted(os.listdir(os.path.join(root, d)))
        for d in os.listdir(root)
        if d.startswith("day=")
    }
    assert [v for v in versions["day=2026-03-04"] if v.startswith("v=")] == ["v=1"]
    assert keyed_table.committed(spark, root) == 3


def test_uncommitted_version_is_invisible(spark, scratch):
    root = os.path.join(scratch, "events2")
    merge.merge_log_events(spark.createDataFrame([_event(1, 2, 1)], LOG_EVENTS), root)
    extra = spark.createDataFrame([_event(2, 2, 1)], LOG_EVENTS).withColumn("day", F.to_date("ts"))
    keyed_table.write_version(extra, root, "day", 2)
    assert [r["event_id"] for r in merge.read_log_events(spark, root).collect()] == [1]


def test_rollup_counts_redeliveries_once(spark, scratch):
    root = os.path.join(scratch, "rollup")
    a = spark.createDataFrame([_event(1, 2, 1, "ERROR"), _event(2, 2, 1, "ERROR"), _event(3, 2, 1, "bad")], LOG_EVENTS)
    b = spark.createDataFrame([_event(1, 2, 5000, "ERROR"), _event(4, 5, 1, "WARN")], LOG_EVENTS)
    merge.merge_hourly_rollup(a, root)
    merge.merge_hourly_rollup(b, root)
    merge.merge_hourly_rollup(b, root)
    got = sorted((r["level"], r["n_events"]) for r in merge.read_hourly_rollup(spark, root).collect())
    assert got == [("ERROR", 2), ("WARN", 1)]


def test_dead_merge_leaves_no_trace(spark, scratch, monkeypatch):
    root = os.path.join(scratch, "rollup2")
    a = spark.createDataFrame([_event(1, 2, 1, "ERROR"), _event(2, 2, 1, "ERROR")], LOG_EVENTS)
    b = spark.createDataFrame([_event(3, 2, 1, "WARN")], LOG_EVENTS)
    write = keyed_table.write_version

    def dies_at_the_counts(df, folder, part, version):
        if folder.endswith("rollup"):
            raise OSError("executor lost")
        write(df, folder, part, version)

    monkeypatch.setattr(keyed_table, "write_version", dies_at_the_counts)
    try:
        merge.merge_hourly_rollup(a, root)
    except OSError:
        pass
    monkeypatch.setattr(keyed_table, "write_version", write)
    merge.merge_hourly_rollup(b, root)
    merge.merge_hourly_rollup(a, root)
    got = sorted((r["level"], r["n_events"]) for r in merge.read_hourly_rollup(spark, root).collect())
    assert got == [("ERROR", 2), ("WARN", 1)]


def _files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_a_small_batch_leaves_existing_files_alone(spark, scratch):
    root = os.path.join(scratch, "lines")
    schema = "run_id BIGINT, peer_id INT, line_pos INT, line STRING"
    assert merge.read_parsed_lines(spark, root).count() == 0
    merge.merge_parsed_lines(spark.createDataFrame([(7, 1, 1, "a"), (7, 1, 2, "b\r"), (8, 2, 1, "c")], schema), root)
    before = {f: os.stat(f).st_mtime_ns for f in _files(root)}
    again = spark.createDataFrame([(7, 1, 2, "new"), (7, 1, 2, "new"), (7, 1, 3, "d")], schema)
    merge.merge_parsed_lines(again, root)
    merge.merge_parsed_lines(again, root)
    assert {f: os.stat(f).st_mtime_ns for f in before} == before
    expected = [(7, 1, "a"), (7, 2, "new"), (7, 3, "d"), (8, 1, "c")]
    lines = lambda: sorted((r["run_id"], r["line_pos"], r["line"]) for r in merge.read_parsed_lines(spark, root).collect())
    assert lines() == expected

    merge.compact_parsed_lines(spark, root)
    assert lines() == expected
    live = keyed_table.read(spark, root, "peer_id", mode="log")
    assert live.count() == 4 and merge.compact_parsed_lines(spark, root) is None
    merge.merge_parsed_lines(spark.createDataFrame([(8, 2, 1, "last")], schema), root)
    assert lines()[-1] == (8, 1, "last")


def test_compacted_events_keep_first_arrivals(spark, scratch):
    root = os.path.join(scratch, "compacted")
    assert merge.read_log_events(spark, root).count() == 0
    for delay in (50, 5, 900):
        merge.merge_log_events(spark.createDataFrame([_event(1, 2, delay), _event(delay, 3, delay)], LOG_EVENTS), root)
    rows = sorted(merge.read_log_events(spark, root).collect())
    merge.compact_log_events(spark, root)
    assert sorted(merge.read_log_events(spark, root).collect()) == rows
    assert rows[0]["ingest_ts"].second == 5 and len(rows) == 4


def test_line_merge_writes_one_file_for_each_peer(spark, scratch):
    lines = [(run, pos, run % 3, f"line {pos}") for run in range(6) for pos in range(1, 9)]
    batch = spark.createDataFrame(lines, "run_id long, line_pos int, peer_id int, line string").repartition(4)
    version = merge.merge_parsed_lines(batch, scratch)
    for peer in range(3):
        files = os.listdir(os.path.join(scratch, f"peer_id={peer}", f"v={version}"))
        assert len([f for f in files if f.startswith("part-")]) == 1
    assert merge.read_parsed_lines(spark, scratch).count() == 48
