"""Blocked ordered scans agree with a plain per-key scan, also across block edges."""

import datetime as dt
import random

from pyspark.sql import functions as F

from peerscope.operators.intervals import overlapping_pairs
from peerscope.operators.sequence import gap_sessions, previous_match, row_numbers, running_sum


def _rows(n_keys=3, n=400, seed=3):
    rnd = random.Random(seed)
    out = []
    for k in range(n_keys):
        pos = rnd.sample(range(1, 5000), n)
        for p in pos:
            out.append((k, p, rnd.randrange(10), rnd.random() < 0.3))
    return out


def test_previous_match_across_blocks(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k int, pos int, v int, keep boolean")
    got = previous_match(df, ["k"], "pos", ["v", "pos"], F.col("keep"), block=F.floor(F.col("pos") / 37))
    got = {(r["k"], r["pos"]): (r["prev_v"], r["prev_pos"]) for r in got.collect()}
    for k in {r[0] for r in rows}:
        last = (None, None)
        for _, pos, v, keep in sorted(r for r in rows if r[0] == k):
            assert got[(k, pos)] == last
            if keep:
                last = (v, pos)


def test_running_sum_and_row_numbers(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k int, pos int, v int, keep boolean")
    blk = F.floor(F.col("pos") / 53)
    sums = {(r["k"], r["pos"]): r["s"] for r in running_sum(df, ["k"], ["pos"], F.col("v"), "s", blk).collect()}
    nums = {(r["k"], r["pos"]): r["n"] for r in row_numbers(df, ["k"], ["pos"], "n", blk).collect()}
    for k in {r[0] for r in rows}:
        acc = 0
        for i, (_, pos, v, _) in enumerate(sorted(r for r in rows if r[0] == k), start=1):
            acc += v
            assert sums[(k, pos)] == acc
            assert nums[(k, pos)] == i


def test_gap_sessions_match_brute_force(spark):
    rnd = random.Random(11)
    base = dt.datetime(2026, 3, 2)
    rows = []
    for k in range(3):
        t = 0
        for _ in range(300):
            t += rnd.choice([1, 5, 60, 599, 600, 601, 1200, 3600]) * 1_000_000
            rows.append((k, base + dt.timedelta(microseconds=t)))
            if rnd.random() < 0.1:
                rows.append((k, base + dt.timedelta(microseconds=t)))
    df = spark.createDataFrame(rows, "k int, ts timestamp_ntz")
    gap = 600_000_000
    got = sorted(
        (r["k"], r["session_start"], r["session_end"], r["n"])
        for r in gap_sessions(df, ["k"], "ts", gap, {"n": F.count(F.lit(1))}).collect()
    )
    expected = []
    for k in range(3):
        times = sorted(t for kk, t in rows if kk == k)
        start = prev = times[0]
        n = 0
        for t in times:
            if (t - prev).total_seconds() * 1e6 > gap:
                expected.append((k, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        expected.append((k, start, prev, n))
    assert got == sorted(expected)


def test_overlapping_pairs_match_brute_force(spark):
    rnd = random.Random(5)
    base = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(120):
        s = base + dt.timedelta(minutes=rnd.randrange(0, 3000))
        e = s + dt.timedelta(minutes=rnd.choice([-5, 0, 1, 30, 200, 900]))
        rows.append((rnd.randrange(3), i, s, e if rnd.random() > 0.1 else None))
    df = spark.createDataFrame(rows, "k int, id int, s timestamp_ntz, e timestamp_ntz")
    got = sorted(
        (r["k"], r["a_id"], r["b_id"], r["overlap_start"], r["overlap_end"])
        for r in overlapping_pairs(df, ["k"], "id", "s", "e", bucket_us=3_600_000_000).collect()
    )
    valid = [r for r in rows if r[3] is not None and r[3] >= r[2]]
    expected = []
    for a in valid:
        for b in valid:
            if a[0] == b[0] and a[1] < b[1]:
                lo, hi = max(a[2], b[2]), min(a[3], b[3])
                if lo < hi:
                    expected.append((a[0], a[1], b[1], lo, hi))
    assert got == sorted(expected)


def test_dated_records_across_blocks(spark, data_dir, monkeypatch):
    """Small blocks force wraps at block edges; the result must not change."""
    import os

    from compare import diff, duck
    from peerscope.plans import captured

    monkeypatch.setattr(captured, "line_block", lambda pos="line_pos", size=7: F.floor(F.col(pos) / F.lit(size)))
    root = os.path.join(data_dir, "sf0.01")
    assert diff(captured.dated_records(spark, root), duck(root), captured.DATED_RECORDS_SQL) is None


def test_repeated_lines_across_blocks(spark, data_dir, monkeypatch):
    """Small blocks put stretches across block edges; the result must not change."""
    import os

    from compare import diff, duck
    from peerscope.plans import captured

    monkeypatch.setattr(captured, "line_block", lambda pos="line_pos", size=3: F.floor(F.col(pos) / F.lit(size)))
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_dir, folder)
        assert diff(captured.repeated_line_collapse(spark, root), duck(root), captured.REPEATED_LINE_COLLAPSE_SQL) is None
