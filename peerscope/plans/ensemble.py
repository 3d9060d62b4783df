"""Jobs that look across the peers of one ensemble."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.functions.levels import ERROR_LEVELS
from peerscope.functions.timeutil import HOUR_US, MINUTE_US, epoch_us, floor_ts
from peerscope.operators.core import distinct_events
from peerscope.operators.sequence import gap_sessions, previous_match, row_numbers, running_sum, time_block
from peerscope.plans.common import DISTINCT_EVENTS_SQL, small
from peerscope.session import work_root
from peerscope.sources import tables

# Hours the anomaly baseline covers: the month starting at this hour.
ANOMALY_START = dt.datetime(2026, 3, 2, 0, 0)
ANOMALY_HOURS = 720


def _hosts(spark: SparkSession, root: str) -> DataFrame:
    return small(tables.peer_hosts(spark, root).select("peer_id", "ensemble"))


def _errors_with_ensemble(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    ev = distinct_events(tables.log_events(spark, root), [*cols, "level"], F.col("level").isin(*ERROR_LEVELS), known_levels=True)
    return ev.join(_hosts(spark, root), "peer_id")


def cross_peer_timeline_merge(spark: SparkSession, root: str) -> DataFrame:
    """WARN, ERROR and FATAL events of each ensemble in one order (ts, peer, event id), numbered."""
    ev = distinct_events(
        tables.log_events(spark, root),
        ["peer_id", "ts", "level", "logger", "message"],
        F.col("level").isin("WARN", *ERROR_LEVELS),
    ).join(_hosts(spark, root), "peer_id")
    numbered = row_numbers(ev, ["ensemble"], ["ts", "peer_id", "event_id"], "seq", time_block("ts", MINUTE_US))
    return numbered.select("ensemble", "seq", "ts", "peer_id", "event_id", "level", "logger", "message")


def ensemble_concurrent_errors(spark: SparkSession, root: str) -> DataFrame:
    """Minutes in which two or more peers of an ensemble logged errors."""
    ev = _errors_with_ensemble(spark, root, ["peer_id", "ts"])
    return (
        ev.groupBy("ensemble", floor_ts("ts", MINUTE_US).alias("minute"))
        .agg(
            F.countDistinct("peer_id").alias("n_peers"),
            F.count(F.lit(1)).alias("n_events"),
            F.array_sort(F.collect_set("peer_id")).alias("peers"),
        )
        .where(F.col("n_peers") >= 2)
    )


def incident_grouping(spark: SparkSession, root: str, gap_us: int = 60_000_000) -> DataFrame:
    """Error bursts per ensemble separated by more than ``gap_us`` of quiet."""
    ev = _errors_with_ensemble(spark, root, ["peer_id", "ts"])
    sessions = gap_sessions(
        ev,
        ["ensemble"],
        "ts",
        gap_us,
        {
            "n_events": F.count(F.lit(1)),
            "_peers": F.collect_set("peer_id"),
            "_first": F.min(F.struct("ts", "event_id")),
        },
        {"n_events": "sum", "_peers": "union", "_first": "min"},
    )
    return sessions.select(
        "ensemble",
        F.col("session_start").alias("start_ts"),
        F.col("session_end").alias("end_ts"),
        "n_events",
        F.size("_peers").cast("long").alias("n_peers"),
        F.col("_first.event_id").alias("first_event_id"),
    )


def error_rate_anomaly(
    spark: SparkSession,
    root: str,
    start: dt.datetime = ANOMALY_START,
    hours: int = ANOMALY_HOURS,
    min_z: float = 3.0,
) -> DataFrame:
    """Peer-hours whose error count is ``min_z`` population deviations above the peer's hourly mean.

    Mean and deviation cover all ``hours`` hours of each peer of peer_hosts,
    silent hours included, but only hours with errors are materialised: a
    silent hour has z <= 0. Sums are exact integers, so the deviation is
    sqrt(hours * S2 - S1^2) / hours with no cancellation.
    """
    begin = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    end = F.lit((start + dt.timedelta(hours=hours)).isoformat(sep=" ")).cast("timestamp_ntz")
    ev = distinct_events(
        tables.log_events(spark, root),
        ["peer_id", "ts"],
        F.col("level").isin(*ERROR_LEVELS) & (F.col("ts") >= begin) & (F.col("ts") < end),
    )
    hosts = small(tables.peer_hosts(spark, root).select("peer_id"))
    hourly = (
        ev.join(hosts, "peer_id", "left_semi")
        .groupBy("peer_id", floor_ts("ts", HOUR_US).alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_errors"))
    )
    stats = hourly.groupBy("peer_id").agg(
        F.sum("n_errors").alias("s1"), F.sum(F.col("n_errors") * F.col("n_errors")).alias("s2")
    )
    mean = F.col("s1") / F.lit(float(hours))
    spread = F.lit(hours) * F.col("s2") - F.col("s1") * F.col("s1")
    std = F.sqrt(spread.cast("double")) / F.lit(float(hours))
    z = F.when(spread > 0, (F.lit(hours) * F.col("n_errors") - F.col("s1")) / F.sqrt(spread.cast("double")))
    return (
        hourly.join(stats, "peer_id")
        .select("peer_id", "hour", "n_errors", mean.alias("mean"), std.alias("std"), z.alias("z"))
        .where(F.col("z") >= min_z)
    )


def error_cascade_components(spark: SparkSession, root: str, window_us: int = 2_000_000) -> DataFrame:
    """Cascades: errors of different peers of one ensemble within ``window_us``, closed transitively.

    No pairs are enumerated. In time order a cascade is a contiguous run of
    an ensemble's errors: every error inside the time span of a link is
    itself linked to one of its ends. So it suffices to decide, for each gap
    between consecutive errors, whether some pair of different peers within
    the window spans it. The tightest such pair uses the errors next to the
    gap or, when both belong to one peer, the nearest error of another peer
    on either side: the ends of the neighbouring same-peer stretches.
    Every step is a blocked ordered scan or an aggregation, so a busy
    ensemble is spread over many tasks. Returns one row per error in a
    cascade of two or more: ``event_id, component_id`` (smallest event id)
    and ``size``.
    """
    nodes = _errors_with_ensemble(spark, root, ["peer_id", "ts"]).select("ensemble", "event_id", "peer_id", "ts")
    # The error nodes feed several ordered scans; a reliable checkpoint (shared
    # checkpoint folder) keeps the redelivery collapse over all events from
    # running once per branch, and cuts the lineage.
    work_root(spark)
    nodes = nodes.checkpoint(eager=True)
    order = ["ts", "event_id"]
    blk = time_block("ts", MINUTE_US)
    prev = previous_match(nodes, ["ensemble"], order, ["peer_id", "ts"], F.lit(True), block=blk)
    starts = F.when(F.col("prev_peer_id").isNull() | (F.col("prev_peer_id") != F.col("peer_id")), 1).otherwise(0)
    stretched = running_sum(prev.withColumn("_s", starts), ["ensemble"], order, F.col("_s"), "_run", blk)
    stretches = stretched.groupBy("ensemble", "_run").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    before = stretches.select("ensemble", (F.col("_run") + 1).alias("_run"), F.col("_last").alias("_before_last"))
    after = stretches.select("ensemble", (F.col("_run") - 1).alias("_run"), F.col("_first").alias("_after_first"))
    j = stretched.join(before, ["ensemble", "_run"], "left").join(after, ["ensemble", "_run"], "left")

    def us(later: str, earlier: str) -> F.Column:
        return epoch_us(later) - epoch_us(earlier)

    other_peer = us("ts", "prev_ts")
    same_peer = F.least(us("ts", "_before_last"), us("_after_first", "prev_ts"))
    span = F.when(F.col("prev_peer_id") != F.col("peer_id"), other_peer).otherwise(same_peer)
    new = F.when(F.col("prev_ts").isNull() | span.isNull() | (span > window_us), 1).otherwise(0)
    numbered = running_sum(j.withColumn("_new", new), ["ensemble"], order, F.col("_new"), "_comp", blk)
    comps = numbered.groupBy("ensemble", "_comp").agg(
        F.min("event_id").alias("component_id"), F.count(F.lit(1)).alias("size")
    ).where(F.col("size") >= 2)
    return numbered.join(comps, ["ensemble", "_comp"]).select("event_id", "component_id", "size")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the jobs above, used by the tests.
# ---------------------------------------------------------------------------

_EV = f"({DISTINCT_EVENTS_SQL})"
_ERRS = f"(SELECT e.*, h.ensemble FROM {_EV} e JOIN peer_hosts h USING (peer_id) WHERE level IN ('ERROR', 'FATAL'))"

CROSS_PEER_TIMELINE_MERGE_SQL = f"""
SELECT h.ensemble, row_number() OVER (PARTITION BY h.ensemble ORDER BY ts, e.peer_id, event_id) AS seq,
       ts, e.peer_id, event_id, level, logger, message
FROM {_EV} e JOIN peer_hosts h USING (peer_id) WHERE level IN ('WARN', 'ERROR', 'FATAL')
"""

ENSEMBLE_CONCURRENT_ERRORS_SQL = f"""
SELECT ensemble, date_trunc('minute', ts) AS minute, count(DISTINCT peer_id) AS n_peers, count(*) AS n_events,
       list_sort(list(DISTINCT peer_id)) AS peers
FROM {_ERRS} GROUP BY ensemble, date_trunc('minute', ts) HAVING count(DISTINCT peer_id) >= 2
"""

INCIDENT_GROUPING_SQL = f"""
WITH e AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                  OR date_diff('microsecond', lag(ts) OVER w, ts) > 60000000 THEN 1 ELSE 0 END AS st
           FROM {_ERRS} WINDOW w AS (PARTITION BY ensemble ORDER BY ts, event_id)),
g AS (SELECT *, sum(st) OVER (PARTITION BY ensemble ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS grp FROM e)
SELECT ensemble, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_events, count(DISTINCT peer_id) AS n_peers,
       arg_min(event_id, (ts, event_id)) AS first_event_id
FROM g GROUP BY ensemble, grp
"""

ERROR_RATE_ANOMALY_SQL = f"""
WITH hours AS (SELECT h.peer_id, g.hr AS hour FROM peer_hosts h,
               generate_series(TIMESTAMP '2026-03-02 00:00:00', TIMESTAMP '2026-03-31 23:00:00', INTERVAL 1 HOUR) g(hr)),
c AS (SELECT peer_id, date_trunc('hour', ts) AS hour, count(*) AS n FROM {_EV}
      WHERE level IN ('ERROR', 'FATAL') GROUP BY ALL),
grid AS (SELECT hours.peer_id, hours.hour, coalesce(c.n, 0) AS n_errors FROM hours LEFT JOIN c USING (peer_id, hour)),
s AS (SELECT *, avg(n_errors) OVER (PARTITION BY peer_id) AS mean,
             stddev_pop(n_errors) OVER (PARTITION BY peer_id) AS std FROM grid)
SELECT peer_id, hour, n_errors, mean, std, CASE WHEN std > 0 THEN (n_errors - mean) / std END AS z
FROM s WHERE std > 0 AND (n_errors - mean) / std >= 3
"""

ERROR_CASCADE_COMPONENTS_SQL = f"""
WITH RECURSIVE nodes AS (SELECT event_id, peer_id, ts, ensemble FROM {_ERRS}),
edges AS (
  SELECT a.event_id AS x, b.event_id AS y FROM nodes a JOIN nodes b
    ON a.ensemble = b.ensemble AND a.peer_id <> b.peer_id
   AND abs(date_diff('microsecond', a.ts, b.ts)) <= 2000000
),
reach(node, comp) AS (
  SELECT event_id, event_id FROM nodes
  UNION
  SELECT e.y, r.comp FROM reach r JOIN edges e ON e.x = r.node
),
c AS (SELECT node AS event_id, min(comp) AS component_id FROM reach GROUP BY node)
SELECT event_id, component_id, count(*) OVER (PARTITION BY component_id) AS size FROM c
QUALIFY count(*) OVER (PARTITION BY component_id) >= 2
"""
