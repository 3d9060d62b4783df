"""Batch exports: folders per peer and day, save modes, quarantine."""

import datetime as dt
import glob
import os

import pytest

from peerscope.plans.export import read_by_day, write_peer_logs, write_peer_logs_by_day
from peerscope.schema import LOG_EVENTS


def _event(eid, day, level="INFO", message="m", peer=1, ingest_s=1):
    ts = dt.datetime(2026, 3, day, 8, 30, 15, 123456)
    return (eid, peer, 1, ts, level, "w:1", "x.y.Z", 7, message, ts + dt.timedelta(seconds=ingest_s))


def test_export_quarantines_invalid_levels_and_refuses_existing(spark, scratch):
    path = os.path.join(scratch, "export")
    # Made-up records: one valid event delivered twice, one below threshold, two invalid levels.
    events = spark.createDataFrame(
        [_event(1, 2), _event(1, 2, ingest_s=90), _event(2, 2, "DEBUG"), _event(3, 2, "info"), _event(4, 2, None)],
        LOG_EVENTS,
    )
    result = write_peer_logs(events, path)
    assert [r["line"] for r in result.lines.collect()] == ["[INFO ]08:30:15,123, [w:1:Z@7], m"]
    assert result.quarantined == 2
    with pytest.raises(Exception):
        write_peer_logs(events, path)
    assert write_peer_logs(events, path, overwrite=True).quarantined == 2


def test_export_by_day_replaces_only_days_written(spark, scratch):
    path = os.path.join(scratch, "by-day")
    first = spark.createDataFrame([_event(1, 2), _event(2, 3, message="a\nb")], LOG_EVENTS)
    write_peer_logs_by_day(first, path)
    back = sorted((r["peer_id"], str(r["day"]), r["line"]) for r in read_by_day(spark, path).collect())
    assert back == [
        (1, "2026-03-02", "[INFO ]08:30:15,123, [w:1:Z@7], m"),
        (1, "2026-03-03", "[INFO ]08:30:15,123, [w:1:Z@7], a"),
        (1, "2026-03-03", "b"),
    ]
    write_peer_logs_by_day(spark.createDataFrame([_event(5, 3, message="new")], LOG_EVENTS), path)
    back = sorted((str(r["day"]), r["line"]) for r in read_by_day(spark, path).collect())
    assert back == [("2026-03-02", "[INFO ]08:30:15,123, [w:1:Z@7], m"), ("2026-03-03", "[INFO ]08:30:15,123, [w:1:Z@7], new")]


def test_export_by_day_writes_few_files(spark, scratch):
    """A day's lines go to one file, however many tasks held them."""
    events = [_event(i, 2 + i % 2, peer=i % 3) for i in range(60)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as if there were too many lines for one task
    try:
        write_peer_logs_by_day(spark.createDataFrame(events, LOG_EVENTS), scratch)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    folders = glob.glob(os.path.join(scratch, "peer_id=*", "day=*"))
    assert [len(glob.glob(os.path.join(folder, "part-*"))) for folder in folders] == [1] * 6
