"""Jobs over process runs (``peer_runs``), alone or joined with their records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.functions.levels import ERROR_LEVELS, LEVELS
from peerscope.functions.timeutil import MINUTE_US, diff_us
from peerscope.operators.core import distinct_events
from peerscope.operators.intervals import overlapping_pairs
from peerscope.operators.sequence import gap_sessions, previous_match, running_sum, time_block
from peerscope.plans.common import DISTINCT_EVENTS_SQL, parsed_peer_lines, small
from peerscope.sources import tables

# Reporting period of the daily health sheet (first and last day, inclusive).
PERIOD_START = dt.date(2026, 3, 2)
PERIOD_END = dt.date(2026, 3, 31)


def abnormal(exit_code: str = "exit_code") -> F.Column:
    return F.col(exit_code).isNotNull() & (F.col(exit_code) != 0)


def has_interval() -> F.Column:
    return F.col("stopped_at").isNotNull() & (F.col("stopped_at") >= F.col("started_at"))


def run_error_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per collector run with events: counts by exact level, invalid ones, and how it ended."""
    ev = distinct_events(tables.log_events(spark, root), ["run_id", "level"], F.col("run_id").isNotNull(), known_levels=True)
    counts = ev.groupBy("run_id").agg(
        *[F.count(F.when(F.col("level") == name, 1)).alias(f"n_{name.lower()}") for name in LEVELS],
        F.count(F.when(~F.col("level").isin(*LEVELS) | F.col("level").isNull(), 1)).alias("n_invalid"),
    )
    runs = tables.peer_runs(spark, root).select("run_id", "peer_id", "exit_code")
    failed = F.when(F.col("exit_code").isNull(), F.lit(None).cast("boolean")).otherwise(F.col("exit_code") != 0)
    return counts.join(runs, "run_id").select(
        "run_id",
        "peer_id",
        *[f"n_{name.lower()}" for name in LEVELS],
        "n_invalid",
        "exit_code",
        failed.alias("failed"),
    )


def events_outside_run(spark: SparkSession, root: str) -> DataFrame:
    """Events whose time falls before their run's start or after its recorded stop."""
    ev = distinct_events(tables.log_events(spark, root), ["run_id", "ts"], F.col("run_id").isNotNull())
    runs = tables.peer_runs(spark, root).select("run_id", "started_at", "stopped_at")
    before = F.col("ts") < F.col("started_at")
    after = F.col("stopped_at").isNotNull() & (F.col("ts") > F.col("stopped_at"))
    return ev.join(small(runs), "run_id").where(before | after).select(
        "event_id", "run_id", "ts", "started_at", "stopped_at", before.alias("before_start")
    )


def peer_health_daily(
    spark: SparkSession, root: str, first_day: dt.date = PERIOD_START, last_day: dt.date = PERIOD_END
) -> DataFrame:
    """Per peer of peer_hosts and day of the period: starts, abnormal ends, events, errors (zeros kept)."""
    hosts = tables.peer_hosts(spark, root).select("peer_id")
    grid = hosts.select(
        "peer_id", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")
    )
    runs = tables.peer_runs(spark, root)
    starts = runs.groupBy("peer_id", F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_starts"), F.count(F.when(abnormal(), 1)).alias("n_abnormal")
    )
    ev = distinct_events(tables.log_events(spark, root), ["peer_id", "ts", "level"], known_levels=True)
    events = ev.groupBy("peer_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("level").isin(*ERROR_LEVELS), 1)).alias("n_errors"),
    )
    out = grid.join(starts, ["peer_id", "day"], "left").join(events, ["peer_id", "day"], "left")
    return out.select(
        "peer_id",
        "day",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_starts", "n_abnormal", "n_events", "n_errors")],
    )


def peer_restarts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Starts per peer and day, with abnormal and unrecorded endings."""
    runs = tables.peer_runs(spark, root)
    return runs.groupBy("peer_id", F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_starts"),
        F.count(F.when(abnormal(), 1)).alias("n_abnormal"),
        F.count(F.when(F.col("exit_code").isNull(), 1)).alias("n_unknown"),
    )


def crash_loop_detection(
    spark: SparkSession, root: str, gap_us: int = 30 * MINUTE_US, min_crashes: int = 3
) -> DataFrame:
    """Episodes of at least ``min_crashes`` crashes, each starting within ``gap_us`` of the previous."""
    crashes = tables.peer_runs(spark, root).where(abnormal())
    sessions = gap_sessions(
        crashes,
        ["peer_id"],
        "started_at",
        gap_us,
        {"n_crashes": F.count(F.lit(1)), "_last": F.max(F.struct("started_at", "run_id", "exit_code"))},
        {"n_crashes": "sum", "_last": "max"},
    )
    return sessions.where(F.col("n_crashes") >= min_crashes).select(
        "peer_id",
        F.col("session_start").alias("first_start"),
        F.col("session_end").alias("last_start"),
        "n_crashes",
        F.col("_last.exit_code").alias("last_exit_code"),
    )


def peer_uptime(spark: SparkSession, root: str) -> DataFrame:
    """Per peer: time covered by at least one run (overlaps once), all runs, runs without an interval.

    A sweep over start (+1) and stop (-1) points: a running count over time
    (blocked by day) says where at least one run is alive, and each stretch
    between consecutive points adds its length when the count is positive.
    """
    runs = tables.peer_runs(spark, root)
    counts = runs.groupBy("peer_id").agg(
        F.count(F.lit(1)).alias("n_runs"), F.count(F.when(~has_interval(), 1)).alias("n_open")
    )
    iv = runs.where(has_interval())
    points = iv.select("peer_id", F.col("started_at").alias("t"), F.lit(1).alias("d")).unionByName(
        iv.select("peer_id", F.col("stopped_at").alias("t"), F.lit(-1).alias("d"))
    )
    points = points.groupBy("peer_id", "t").agg(F.sum("d").alias("d"))
    day = time_block("t", 86_400_000_000)
    alive = running_sum(points, ["peer_id"], ["t"], F.col("d"), "alive", day)
    prev = previous_match(alive, ["peer_id"], "t", ["t", "alive"], F.lit(True), block=day)
    covered = prev.where(F.col("prev_alive") > 0).groupBy("peer_id").agg(
        F.sum(diff_us("t", "prev_t")).alias("uptime_us")
    )
    return counts.join(covered, "peer_id", "left").select(
        "peer_id", F.coalesce(F.col("uptime_us"), F.lit(0)).cast("long").alias("uptime_us"), "n_runs", "n_open"
    )


def overlapping_runs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of runs of one peer alive at the same time."""
    runs = tables.peer_runs(spark, root).select("peer_id", "run_id", "started_at", "stopped_at")
    pairs = overlapping_pairs(runs, ["peer_id"], "run_id")
    return pairs.select(
        "peer_id", F.col("a_run_id").alias("run_a"), F.col("b_run_id").alias("run_b"), "overlap_start", "overlap_end"
    )


def folder_number(folder: str = "folder") -> F.Column:
    return F.regexp_extract(F.col(folder), r"peer(\d+)", 1).try_cast("int")


def launch_arg_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose launch number differs from the number of the folder that launched them."""
    hosts = small(tables.peer_hosts(spark, root).select("peer_id", "folder"))
    runs = tables.peer_runs(spark, root).select("run_id", "peer_id", "launch_arg", "started_at")
    return (
        runs.join(hosts, "peer_id")
        .where(~folder_number().eqNullSafe(F.col("launch_arg")))
        .select("run_id", "peer_id", "folder", "launch_arg", "started_at")
    )


def duplicate_identity_windows(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping runs of two different peers of one ensemble that got the same launch number."""
    hosts = small(tables.peer_hosts(spark, root).select("peer_id", "ensemble"))
    runs = tables.peer_runs(spark, root).select("run_id", "peer_id", "launch_arg", "started_at", "stopped_at")
    runs = runs.join(hosts, "peer_id")
    pairs = overlapping_pairs(runs, ["ensemble", "launch_arg"], "run_id", carry=["peer_id"])
    return pairs.where(F.col("a_peer_id") != F.col("b_peer_id")).select(
        "ensemble",
        "launch_arg",
        F.col("a_run_id").alias("run_a"),
        F.col("b_run_id").alias("run_b"),
        "overlap_start",
        "overlap_end",
    )


def time_to_first_error(spark: SparkSession, root: str) -> DataFrame:
    """Per run: first ERROR/FATAL event time and its delay after the run started."""
    ev = distinct_events(
        tables.log_events(spark, root),
        ["run_id", "ts"],
        F.col("level").isin(*ERROR_LEVELS) & F.col("run_id").isNotNull(),
    )
    first = ev.groupBy("run_id").agg(F.min("ts").alias("first_error_ts"))
    runs = tables.peer_runs(spark, root).select("run_id", "peer_id", "started_at", "exit_code")
    return first.join(runs, "run_id").select(
        "run_id", "peer_id", "first_error_ts", diff_us("first_error_ts", "started_at").alias("delay_us"), "exit_code"
    )


def reference_integrity(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """Rows whose peer or run reference points nowhere, at another peer's run, or at a run of the other sink."""
    hosts = tables.peer_hosts(spark, root).select("peer_id")
    runs = tables.peer_runs(spark, root).select("run_id", F.col("peer_id").alias("r_peer"), "sink")

    unknown_peer = runs.join(hosts, runs.r_peer == hosts.peer_id, "left_anti").select(
        F.lit("run_unknown_peer").alias("check"), F.col("run_id").alias("ref_id"), F.lit(1).cast("long").alias("n_rows")
    )

    per_run = parsed_peer_lines(spark, root, parsed).groupBy("run_id", "peer_id").agg(F.count(F.lit(1)).alias("n"))
    lr = per_run.join(runs, "run_id", "left")
    line_checks = lr.select(
        "run_id",
        "n",
        F.when(F.col("r_peer").isNull() & F.col("sink").isNull(), "line_unknown_run").alias("c1"),
        F.when(F.col("sink").isNotNull() & (F.col("r_peer") != F.col("peer_id")), "line_peer_mismatch").alias("c2"),
        F.when(F.col("sink").isNotNull() & (F.col("sink") != "stdout"), "line_wrong_sink").alias("c3"),
    )
    line_rows = (
        line_checks.select("run_id", "n", F.explode(F.array_compact(F.array("c1", "c2", "c3"))).alias("check"))
        .groupBy("check", F.col("run_id").alias("ref_id"))
        .agg(F.sum("n").alias("n_rows"))
    )

    per_event = tables.log_events(spark, root).groupBy("event_id", "run_id", "peer_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    er = per_event.join(small(runs), "run_id", "left")
    known = F.col("sink").isNotNull()
    event_checks = er.select(
        "event_id",
        "n",
        F.when(F.col("run_id").isNull(), "event_null_run").alias("c0"),
        F.when(F.col("run_id").isNotNull() & ~known, "event_unknown_run").alias("c1"),
        F.when(known & (F.col("r_peer") != F.col("peer_id")), "event_peer_mismatch").alias("c2"),
        F.when(known & (F.col("sink") != "collector"), "event_wrong_sink").alias("c3"),
    )
    event_rows = (
        event_checks.select("event_id", "n", F.explode(F.array_compact(F.array("c0", "c1", "c2", "c3"))).alias("check"))
        .groupBy("check", F.col("event_id").alias("ref_id"))
        .agg(F.sum("n").alias("n_rows"))
    )
    return unknown_peer.unionByName(line_rows).unionByName(event_rows)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the jobs above, used by the tests.
# ---------------------------------------------------------------------------

_EV = f"({DISTINCT_EVENTS_SQL})"
_IV = "stopped_at IS NOT NULL AND stopped_at >= started_at"

RUN_ERROR_PROFILE_SQL = f"""
SELECT e.run_id, r.peer_id,
  count(*) FILTER (WHERE level = 'TRACE') AS n_trace, count(*) FILTER (WHERE level = 'DEBUG') AS n_debug,
  count(*) FILTER (WHERE level = 'INFO') AS n_info, count(*) FILTER (WHERE level = 'WARN') AS n_warn,
  count(*) FILTER (WHERE level = 'ERROR') AS n_error, count(*) FILTER (WHERE level = 'FATAL') AS n_fatal,
  count(*) FILTER (WHERE level IS NULL OR level NOT IN ('TRACE', 'DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL')) AS n_invalid,
  r.exit_code, CASE WHEN r.exit_code IS NULL THEN NULL ELSE r.exit_code <> 0 END AS failed
FROM {_EV} e JOIN peer_runs r USING (run_id) GROUP BY e.run_id, r.peer_id, r.exit_code
"""

EVENTS_OUTSIDE_RUN_SQL = f"""
SELECT e.event_id, e.run_id, e.ts, r.started_at, r.stopped_at, e.ts < r.started_at AS before_start
FROM {_EV} e JOIN peer_runs r USING (run_id)
WHERE e.ts < r.started_at OR (r.stopped_at IS NOT NULL AND e.ts > r.stopped_at)
"""

PEER_HEALTH_DAILY_SQL = f"""
WITH days AS (SELECT h.peer_id, CAST(d AS DATE) AS day
              FROM peer_hosts h, generate_series(DATE '2026-03-02', DATE '2026-03-31', INTERVAL 1 DAY) g(d)),
s AS (SELECT peer_id, CAST(started_at AS DATE) AS day, count(*) AS n_starts,
             count(*) FILTER (WHERE exit_code IS NOT NULL AND exit_code <> 0) AS n_abnormal
      FROM peer_runs GROUP BY ALL),
e AS (SELECT peer_id, CAST(ts AS DATE) AS day, count(*) AS n_events,
             count(*) FILTER (WHERE level IN ('ERROR', 'FATAL')) AS n_errors FROM {_EV} GROUP BY ALL)
SELECT days.peer_id, days.day, coalesce(n_starts, 0) AS n_starts, coalesce(n_abnormal, 0) AS n_abnormal,
       coalesce(n_events, 0) AS n_events, coalesce(n_errors, 0) AS n_errors
FROM days LEFT JOIN s USING (peer_id, day) LEFT JOIN e USING (peer_id, day)
"""

PEER_RESTARTS_DAILY_SQL = """
SELECT peer_id, CAST(started_at AS DATE) AS day, count(*) AS n_starts,
       count(*) FILTER (WHERE exit_code IS NOT NULL AND exit_code <> 0) AS n_abnormal,
       count(*) FILTER (WHERE exit_code IS NULL) AS n_unknown
FROM peer_runs GROUP BY ALL
"""

CRASH_LOOP_DETECTION_SQL = """
WITH c AS (SELECT *, CASE WHEN lag(started_at) OVER w IS NULL
                  OR date_diff('microsecond', lag(started_at) OVER w, started_at) > 1800000000 THEN 1 ELSE 0 END AS st
           FROM peer_runs WHERE exit_code IS NOT NULL AND exit_code <> 0
           WINDOW w AS (PARTITION BY peer_id ORDER BY started_at, run_id)),
g AS (SELECT *, sum(st) OVER (PARTITION BY peer_id ORDER BY started_at, run_id ROWS UNBOUNDED PRECEDING) AS ep FROM c)
SELECT peer_id, min(started_at) AS first_start, max(started_at) AS last_start, count(*) AS n_crashes,
       arg_max(exit_code, (started_at, run_id)) AS last_exit_code
FROM g GROUP BY peer_id, ep HAVING count(*) >= 3
"""

PEER_UPTIME_SQL = f"""
WITH iv AS (SELECT peer_id, run_id, started_at, stopped_at FROM peer_runs WHERE {_IV} AND stopped_at > started_at),
m AS (SELECT *, max(stopped_at) OVER (PARTITION BY peer_id ORDER BY started_at, run_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM iv),
g AS (SELECT *, sum(CASE WHEN reach IS NULL OR started_at > reach THEN 1 ELSE 0 END)
                  OVER (PARTITION BY peer_id ORDER BY started_at, run_id ROWS UNBOUNDED PRECEDING) AS grp FROM m),
u AS (SELECT peer_id, sum(date_diff('microsecond', s, e)) AS up
      FROM (SELECT peer_id, grp, min(started_at) AS s, max(stopped_at) AS e FROM g GROUP BY peer_id, grp)
      GROUP BY peer_id),
n AS (SELECT peer_id, count(*) AS n_runs, count(*) FILTER (WHERE NOT ({_IV})) AS n_open FROM peer_runs GROUP BY peer_id)
SELECT n.peer_id, CAST(coalesce(u.up, 0) AS BIGINT) AS uptime_us, n_runs, n_open FROM n LEFT JOIN u USING (peer_id)
"""

OVERLAPPING_RUNS_SQL = f"""
SELECT a.peer_id, a.run_id AS run_a, b.run_id AS run_b,
       greatest(a.started_at, b.started_at) AS overlap_start, least(a.stopped_at, b.stopped_at) AS overlap_end
FROM peer_runs a JOIN peer_runs b ON a.peer_id = b.peer_id AND a.run_id < b.run_id
WHERE a.stopped_at IS NOT NULL AND a.stopped_at >= a.started_at
  AND b.stopped_at IS NOT NULL AND b.stopped_at >= b.started_at
  AND greatest(a.started_at, b.started_at) < least(a.stopped_at, b.stopped_at)
"""

LAUNCH_ARG_MISMATCH_SQL = """
SELECT r.run_id, r.peer_id, h.folder, r.launch_arg, r.started_at
FROM peer_runs r JOIN peer_hosts h USING (peer_id)
WHERE TRY_CAST(regexp_extract(h.folder, 'peer([0-9]+)', 1) AS INTEGER) IS DISTINCT FROM r.launch_arg
"""

DUPLICATE_IDENTITY_WINDOWS_SQL = """
WITH r AS (SELECT r.*, h.ensemble FROM peer_runs r JOIN peer_hosts h USING (peer_id)
           WHERE stopped_at IS NOT NULL AND stopped_at >= started_at)
SELECT a.ensemble, a.launch_arg, a.run_id AS run_a, b.run_id AS run_b,
       greatest(a.started_at, b.started_at) AS overlap_start, least(a.stopped_at, b.stopped_at) AS overlap_end
FROM r a JOIN r b ON a.ensemble = b.ensemble AND a.launch_arg = b.launch_arg AND a.run_id < b.run_id
WHERE a.peer_id <> b.peer_id AND greatest(a.started_at, b.started_at) < least(a.stopped_at, b.stopped_at)
"""

TIME_TO_FIRST_ERROR_SQL = f"""
SELECT r.run_id, r.peer_id, f.first_error_ts, date_diff('microsecond', r.started_at, f.first_error_ts) AS delay_us,
       r.exit_code
FROM (SELECT run_id, min(ts) AS first_error_ts FROM {_EV} WHERE level IN ('ERROR', 'FATAL') GROUP BY run_id) f
JOIN peer_runs r USING (run_id)
"""

REFERENCE_INTEGRITY_SQL = """
SELECT 'run_unknown_peer' AS "check", run_id AS ref_id, CAST(1 AS BIGINT) AS n_rows
FROM peer_runs WHERE peer_id NOT IN (SELECT peer_id FROM peer_hosts)
UNION ALL
SELECT 'line_unknown_run', l.run_id, count(*) FROM peer_lines l
WHERE l.run_id NOT IN (SELECT run_id FROM peer_runs) GROUP BY l.run_id
UNION ALL
SELECT 'line_peer_mismatch', l.run_id, count(*) FROM peer_lines l JOIN peer_runs r USING (run_id)
WHERE l.peer_id <> r.peer_id GROUP BY l.run_id
UNION ALL
SELECT 'line_wrong_sink', l.run_id, count(*) FROM peer_lines l JOIN peer_runs r USING (run_id)
WHERE r.sink <> 'stdout' GROUP BY l.run_id
UNION ALL
SELECT 'event_unknown_run', e.event_id, count(*) FROM log_events e
WHERE e.run_id IS NOT NULL AND e.run_id NOT IN (SELECT run_id FROM peer_runs) GROUP BY e.event_id
UNION ALL
SELECT 'event_peer_mismatch', e.event_id, count(*) FROM log_events e JOIN peer_runs r USING (run_id)
WHERE e.peer_id <> r.peer_id GROUP BY e.event_id
UNION ALL
SELECT 'event_wrong_sink', e.event_id, count(*) FROM log_events e JOIN peer_runs r USING (run_id)
WHERE r.sink <> 'collector' GROUP BY e.event_id
UNION ALL
SELECT 'event_null_run', e.event_id, count(*) FROM log_events e WHERE e.run_id IS NULL GROUP BY e.event_id
"""
