"""Text folders per peer: writing with save modes, reading LF and CRLF files."""

import os

import pytest

from peerscope.operators.core import log_parse
from peerscope.sources.text import log_read, log_write, read_captures

CLASSPATH = ";lib\\a.jar;conf"
STARTED = "[INFO ]09:15:02,007, [main:App@42], started"
FAILED = "[ERROR]23:59:59,999, [pool[id=1]/0:0:0:1:Worker@?], failed"
FRAME = "\tat app.Worker.run(Worker.java:10)"


def _write(path, text: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(text)


@pytest.fixture()
def captured(scratch):
    """Three peers' stdout: CRLF, LF, and LF without a final line ending (made up for the test)."""
    root = os.path.join(scratch, "out")
    _write(os.path.join(root, "peer_id=1", "out.txt"), f"{CLASSPATH}\r\n{STARTED}\r\n".encode())
    _write(os.path.join(root, "peer_id=2", "out.txt"), f"{CLASSPATH}\n{FAILED}\n{FRAME}\n".encode())
    _write(os.path.join(root, "peer_id=3", "out.txt"), f"{CLASSPATH}\n{STARTED}\n{STARTED}".encode())
    return root


def test_log_read_accepts_lf_and_crlf(spark, captured):
    rows = log_read(spark, captured).collect()
    assert len(rows) == 8
    by_peer = {}
    for r in rows:
        by_peer.setdefault(r["peer_id"], []).append(r["line"])
    assert {k: len(v) for k, v in by_peer.items()} == {1: 2, 2: 3, 3: 3}
    assert all(not line.endswith("\r") for line in (r["line"] for r in rows))
    assert by_peer[3].count(STARTED) == 2
    parsed = log_parse(log_read(spark, captured)).groupBy("parsed").count().collect()
    assert {r["parsed"]: r["count"] for r in parsed} == {True: 4, False: 4}


def test_lone_cr_does_not_split(spark, scratch):
    root = os.path.join(scratch, "cr")
    _write(os.path.join(root, "peer_id=1", "out.txt"), b"a\rb\nc\n")
    assert sorted(r["line"] for r in log_read(spark, root).collect()) == ["a\rb", "c"]


def test_log_write_modes(spark, scratch):
    path = os.path.join(scratch, "w")
    lines = spark.createDataFrame([(1, "one"), (2, "two\nlines"), (2, "é")], "peer_id int, line string")
    log_write(lines, path)
    assert sorted(n for n in os.listdir(path) if not n.startswith(".")) == ["_SUCCESS", "peer_id=1", "peer_id=2"]
    back = sorted((r["peer_id"], r["line"]) for r in log_read(spark, path).collect())
    assert back == [(1, "one"), (2, "lines"), (2, "two"), (2, "é")]
    with pytest.raises(Exception):
        log_write(lines, path)
    log_write(lines, path, mode="append")
    assert log_read(spark, path).count() == 8
    log_write(lines.where("peer_id = 1"), path, mode="overwrite")
    assert [(r["peer_id"], r["line"]) for r in log_read(spark, path).collect()] == [(1, "one")]
    with pytest.raises(ValueError):
        log_write(lines, path, mode="upsert")


def test_written_files_are_utf8_lf(spark, scratch):
    path = os.path.join(scratch, "enc")
    log_write(spark.createDataFrame([(1, "é x")], "peer_id int, line string"), path)
    files = [f for f in os.listdir(os.path.join(path, "peer_id=1")) if f.endswith(".txt")]
    data = b"".join(open(os.path.join(path, "peer_id=1", f), "rb").read() for f in files)
    assert data == "é x\n".encode("utf-8")


def test_read_captures_recovers_positions(spark, scratch):
    root = os.path.join(scratch, "caps")
    lines = [f"line {i}" for i in range(1, 2001)]
    _write(os.path.join(root, "peer_id=4", "run_id=77", "part-0.txt"), ("\r\n".join(lines) + "\r\n").encode())
    _write(os.path.join(root, "peer_id=5", "run_id=78", "part-0.txt"), b"only\n\nblank above")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_captures(spark, root).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {(r["run_id"], r["line_pos"]): (r["peer_id"], r["line"]) for r in rows}
    assert len(got) == len(rows) == 2003
    for i, text in enumerate(lines, start=1):
        assert got[(77, i)] == (4, text)
    assert [got[(78, i)][1] for i in (1, 2, 3)] == ["only", "", "blank above"]


def test_captured_lines_are_numbered_where_they_are_read(spark, scratch):
    runs = os.path.join(scratch, "runs")
    _write(os.path.join(runs, "peer_id=4", "run_id=77", "part-0.txt"), f"{CLASSPATH}\n{STARTED}\n".encode())
    plan = read_captures(spark, runs)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "hashpartitioning" not in plan


def test_a_folder_without_lines_is_an_empty_table(spark, scratch):
    path = os.path.join(scratch, "nothing")
    nothing = spark.createDataFrame([], "peer_id INT, line STRING")
    log_write(nothing, path)
    assert log_read(spark, path).collect() == [] and log_read(spark, path).columns == ["peer_id", "line"]
    assert read_captures(spark, path).collect() == []
