"""Rendering and parsing the console layout."""

import datetime as dt
import random


from peerscope.functions.layout import render_line
from peerscope.operators.core import log_format, log_parse
from peerscope.schema import LOG_EVENTS

LS = "\N{LINE SEPARATOR}"

# Made-up captured lines: five records and five lines that are not records.
PARSED_CASES = [
    ("[INFO ]09:15:02,007, [main:App@42], started", ("INFO", "09:15:02,007", "main", "App", 42, "started")),
    (
        "[ERROR]23:59:59,999, [pool[id=1]/0:0:0:1:Worker@?], failed",
        ("ERROR", "23:59:59,999", "pool[id=1]/0:0:0:1", "Worker", None, "failed"),
    ),
    (
        "[WARN ]00:00:00,000, [main:App@7], saw [t:X@1], again",
        ("WARN", "00:00:00,000", "main", "App", 7, "saw [t:X@1], again"),
    ),
    ("[DEBUG]12:00:00,500, [main:App$Inner@9], ", ("DEBUG", "12:00:00,500", "main", "App$Inner", 9, "")),
    (f"[INFO ]09:15:02,007, [main:App@42], a{LS}b", ("INFO", "09:15:02,007", "main", "App", 42, f"a{LS}b")),
    ("[FATAL]01:02:03,004, [t:L@1], multi\nline\r", ("FATAL", "01:02:03,004", "t", "L", 1, "multi\nline")),
]
UNPARSED_CASES = [
    ";lib\\a.jar;conf",
    "\tat app.Worker.run(Worker.java:10)",
    "[INFO ]25:00:00,000, [main:App@1], bad hour",
    "[INFO]09:15:02,007, [main:App@42], no pad",
    "",
    "[INFO ]09:15:02,007, [main:App@1234567890], line number too long",
]


def test_parse_record_lines(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(PARSED_CASES)], "id int, line string")
    rows = {r["id"]: r for r in log_parse(df).collect()}
    for i, (_, expected) in enumerate(PARSED_CASES):
        r = rows[i]
        assert r["parsed"] is True
        assert (r["level"], r["time_of_day"], r["thread"], r["logger"], r["line_no"], r["message"]) == expected


def test_parse_keeps_other_lines_with_null_fields(spark):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(UNPARSED_CASES)], "id int, line string")
    out = log_parse(df).collect()
    assert len(out) == len(UNPARSED_CASES)
    for r in out:
        assert r["parsed"] is False
        assert all(r[c] is None for c in ("level", "time_of_day", "thread", "logger", "line_no", "message"))
        assert r["line"] == UNPARSED_CASES[r["id"]]


def test_one_trailing_cr_removed(spark):
    df = spark.createDataFrame([("x\r\r",), ("y\r",), ("z",)], "line string")
    assert sorted(r["line"] for r in log_parse(df).collect()) == ["x\r", "y", "z"]


def _records(spark, rows):
    return spark.createDataFrame(rows, LOG_EVENTS)


def test_render_edge_cases(spark):
    ts = dt.datetime(2026, 3, 2, 23, 59, 59, 999999)
    rows = [
        (1, 1, 1, ts, "INFO", "main", "a.b.App", 3, None, ts),
        (2, 1, 1, ts, "WARNING", "t:1", "NoDots", None, "m", ts),
        (3, 1, 1, ts, None, "t", "x.y", 5, "", ts),
        (4, 1, 1, dt.datetime(2026, 3, 2, 0, 0, 0, 1500), "ERROR", "t", "z.", 6, "tail\n", ts),
    ]
    out = {r["event_id"]: r["line"] for r in log_format(_records(spark, rows), keep=("event_id",)).collect()}
    assert out[1] == "[INFO ]23:59:59,999, [main:App@3], "
    assert out[2] == "[WARNING]23:59:59,999, [t:1:NoDots@?], m"
    assert out[3] == "[     ]23:59:59,999, [t:y@5], "
    assert out[4] == "[ERROR]00:00:00,001, [t:@6], tail\n"


def test_round_trip_on_generated_records(spark):
    rnd = random.Random(7)
    levels = ["TRACE", "DEBUG", "INFO", "WARN", "ERROR", "FATAL"]
    words = ["a", "b:c", "x[y]", "é", "0x1f", "", " ", "[t:X@1], ", LS]
    rows = []
    for i in range(300):
        ts = dt.datetime(2026, 3, 1) + dt.timedelta(microseconds=rnd.randrange(86_400_000_000))
        thread = "".join(rnd.choice(["w", "1", "-", "(p)"]) for _ in range(rnd.randrange(1, 5)))
        logger = ".".join(rnd.choice(["node", "App", "x$Y"]) for _ in range(rnd.randrange(1, 4)))
        msg = None if i % 17 == 0 else "".join(rnd.choice(words) for _ in range(rnd.randrange(0, 6)))
        rows.append((i, 1, 1, ts, rnd.choice(levels), thread, logger, rnd.choice([None, rnd.randrange(1, 9999)]), msg, ts))
    df = _records(spark, rows)
    lines = log_format(df, keep=("event_id",))
    parsed = {r["event_id"]: r for r in log_parse(lines).collect()}
    for row in rows:
        p = parsed[row[0]]
        assert p["parsed"], row
        assert p["level"] == row[4]
        assert p["time_of_day"] == row[3].strftime("%H:%M:%S,") + f"{row[3].microsecond // 1000:03d}"
        assert p["thread"] == row[5]
        assert p["logger"] == row[6].split(".")[-1]
        assert p["line_no"] == row[7]
        assert p["message"] == (row[8] or "")


def test_render_is_jvm_side(spark):
    df = spark.createDataFrame([], LOG_EVENTS).select(render_line().alias("line"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
