"""Jobs over collector records (``log_events``).

The collector delivers at least once: rows sharing an ``event_id`` are one
event. Every job that counts events first collapses copies with
:func:`distinct_events`, carrying only the columns it needs, and applies
stored-column filters (level, message null) before that shuffle so they reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerscope.functions.layout import logger_short_name, render_line
from peerscope.functions.levels import (
    ERROR_LEVELS,
    LEVELS,
    THRESHOLDS,
    at_or_above,
    canonical_level,
    threshold_rank,
    is_valid_level,
    level_rank,
)
from peerscope.functions.templates import message_template
from peerscope.functions.timeutil import DAY_US, HOUR_US, MINUTE_US, diff_us, floor_ts, time_of_day
from peerscope.operators.core import distinct_events, first_arrivals, log_format, log_level_filter, parse_lines
from peerscope.operators.sequence import gap_sessions, previous_match, running_sum, time_block
from peerscope.plans.common import DISTINCT_EVENTS_SQL, RENDER_SQL, TEMPLATE_SQL
from peerscope.functions.layout import RECORD_LINE_PATTERN
from peerscope.sources import tables

LATE_LIMIT_US = HOUR_US


def level_filter(spark: SparkSession, root: str, min_level: str = "INFO") -> DataFrame:
    """Collector rows at or above ``min_level``, copies kept, columns unchanged."""
    return log_level_filter(tables.log_events(spark, root), min_level)


def rendered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every collector row rendered in the console layout: ``event_id, peer_id, line``."""
    return log_format(tables.log_events(spark, root), keep=("event_id", "peer_id"))


def errors_per_peer_hour(spark: SparkSession, root: str) -> DataFrame:
    """ERROR and FATAL events per peer and hour of event time."""
    ev = distinct_events(tables.log_events(spark, root), ["peer_id", "ts", "level"], F.col("level").isin(*ERROR_LEVELS), known_levels=True)
    return ev.groupBy("peer_id", floor_ts("ts", HOUR_US).alias("hour")).agg(
        F.count(F.when(F.col("level") == "ERROR", 1)).alias("n_error"),
        F.count(F.when(F.col("level") == "FATAL", 1)).alias("n_fatal"),
    )


def top_loggers_by_volume(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` full logger names with the most events (ties by name)."""
    counts = (
        distinct_events(tables.log_events(spark, root), ["logger"])
        .groupBy("logger")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    top = counts.orderBy(F.desc("n_events"), F.asc("logger")).limit(k)
    w = Window.orderBy(F.desc("n_events"), F.asc("logger"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "logger", "n_events")


def level_mix_by_logger(spark: SparkSession, root: str) -> DataFrame:
    """Per logger and valid level: events and their share of the logger's valid events."""
    ev = distinct_events(tables.log_events(spark, root), ["logger", "level"], F.col("level").isin(*LEVELS))
    counts = ev.groupBy("logger", "level").agg(
        F.count(F.lit(1)).alias("n_events")
    )
    total = F.sum("n_events").over(Window.partitionBy("logger"))
    return counts.select("logger", "level", "n_events", (F.col("n_events") / total).cast("double").alias("share"))


def line_bytes() -> Column:
    """UTF-8 bytes of an event's rendered line with its LF."""
    return F.octet_length(render_line()) + 1


def daily_volume_per_peer(spark: SparkSession, root: str, min_level: str = "INFO") -> DataFrame:
    """Lines and UTF-8 bytes (LF included) each peer would print per day at ``min_level``."""
    threshold_rank(min_level)
    events = tables.log_events(spark, root).withColumn("n_bytes", line_bytes())
    ev = distinct_events(events, ["peer_id", "ts", "n_bytes"], at_or_above("level", min_level))
    return ev.groupBy("peer_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("n_bytes").cast("long").alias("n_bytes"),
    )


def _templated(spark: SparkSession, root: str) -> DataFrame:
    ev = distinct_events(tables.log_events(spark, root), ["peer_id", "ts", "message"], F.col("message").isNotNull())
    return ev.select(
        "event_id", "peer_id", "ts", message_template("message").alias("template")
    )


def message_templates(spark: SparkSession, root: str) -> DataFrame:
    """Per message template: events, peers, first and last event time."""
    return _templated(spark, root).groupBy("template").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("peer_id").alias("n_peers"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def rare_templates(spark: SparkSession, root: str, max_events: int = 2) -> DataFrame:
    """Templates carried by at most ``max_events`` events, with an example and their peers."""
    return (
        _templated(spark, root)
        .groupBy("template")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.min("event_id").alias("example_event_id"),
            F.array_sort(F.collect_set("peer_id")).alias("peers"),
        )
        .where(F.col("n_events") <= max_events)
    )


def threshold_volume_whatif(spark: SparkSession, root: str) -> DataFrame:
    """Lines and bytes per peer and day under every threshold ALL .. OFF."""
    events = tables.log_events(spark, root).withColumn("size", line_bytes())
    ev = distinct_events(events, ["peer_id", "ts", "level", "size"], F.col("level").isin(*LEVELS), known_levels=True)
    rank, size = level_rank("level"), F.col("size")
    per_level = []
    for r in range(1, len(LEVELS) + 1):
        per_level.append(F.count(F.when(rank == r, 1)).alias(f"n{r}"))
        per_level.append(F.coalesce(F.sum(F.when(rank == r, size)), F.lit(0)).cast("long").alias(f"b{r}"))
    daily = ev.groupBy("peer_id", F.to_date("ts").alias("day")).agg(*per_level)
    thresholds = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(i).alias("rank")) for i, n in enumerate(THRESHOLDS)])
    exploded = daily.select("*", F.explode(thresholds).alias("t"))

    def above(prefix: str):
        return sum(
            (F.when(F.col("t.rank") <= r, F.col(f"{prefix}{r}")).otherwise(0) for r in range(1, len(LEVELS) + 1)),
            F.lit(0),
        ).cast("long")

    return exploded.select(
        "peer_id", "day", F.col("t.name").alias("min_level"), above("n").alias("n_lines"), above("b").alias("n_bytes")
    )


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Events delivered more than once: rows, distinct arrivals, first and last arrival."""
    ev = tables.log_events(spark, root).select("event_id", "peer_id", "ingest_ts")
    return (
        ev.groupBy("event_id")
        .agg(
            F.min_by("peer_id", "ingest_ts").alias("peer_id"),
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("ingest_ts").alias("n_arrivals"),
            F.min("ingest_ts").alias("first_ingest"),
            F.max("ingest_ts").alias("last_ingest"),
        )
        .where(F.col("n_rows") > 1)
    )


def event_lags(spark: SparkSession, root: str) -> DataFrame:
    """One row per event: ``event_id, peer_id, run_id, ts, lag_us`` to its first arrival."""
    ev = tables.log_events(spark, root).select("event_id", "peer_id", "run_id", "ts", "ingest_ts")
    first = first_arrivals(ev)
    return first.select("event_id", "peer_id", "run_id", "ts", diff_us("ingest_ts", "ts").alias("lag_us"))


def late_event_report(spark: SparkSession, root: str, limit_us: int = LATE_LIMIT_US) -> DataFrame:
    """Per peer and day: events first arriving more than ``limit_us`` late, all events, worst lag."""
    lags = event_lags(spark, root)
    return (
        lags.groupBy("peer_id", F.to_date("ts").alias("day"))
        .agg(
            F.count(F.when(F.col("lag_us") > limit_us, 1)).alias("n_late"),
            F.count(F.lit(1)).alias("n_events"),
            F.max("lag_us").alias("max_lag_us"),
        )
        .where(F.col("n_late") > 0)
        .select("peer_id", "day", "n_late", "n_events", "max_lag_us")
    )


def ingest_lag_percentiles(spark: SparkSession, root: str, probs=(0.5, 0.95, 0.99)) -> DataFrame:
    """Exact nearest-rank lag percentiles per peer (element at ceil(p*n) of the sorted lags).

    Lags are counted per distinct value, then a running count over value
    order (blocked by one-second spans of lag) finds each rank without
    sorting a whole peer in one task.
    """
    lags = event_lags(spark, root)
    values = lags.groupBy("peer_id", "lag_us").agg(F.count(F.lit(1)).alias("n"))
    cum = running_sum(
        values, ["peer_id"], ["lag_us"], F.col("n"), "cum", F.floor(F.col("lag_us") / F.lit(1_000_000))
    )
    totals = values.groupBy("peer_id").agg(F.sum("n").alias("n_events"), F.max("lag_us").alias("max_lag_us"))
    j = cum.join(totals, "peer_id")
    names = {0.5: "p50_us", 0.95: "p95_us", 0.99: "p99_us"}
    aggs = [
        F.min(F.when(F.col("cum") >= F.ceil(F.lit(p) * F.col("n_events")), F.col("lag_us"))).alias(names[p])
        for p in probs
    ]
    pct = j.groupBy("peer_id").agg(*aggs)
    return totals.join(pct, "peer_id").select("peer_id", "n_events", *[names[p] for p in probs], "max_lag_us")


def search_messages(spark: SparkSession, root: str, term: str = "expired") -> DataFrame:
    """Events whose message contains ``term``, ignoring case."""
    hit = F.col("message").isNotNull() & F.lower(F.col("message")).contains(F.lower(F.lit(term)))
    return distinct_events(tables.log_events(spark, root), ["peer_id", "ts", "level", "logger", "message"], hit)


def message_length_by_logger(spark: SparkSession, root: str) -> DataFrame:
    """Per logger: events, null messages, mean and largest message length in code points."""
    events = tables.log_events(spark, root).withColumn("n_chars", F.char_length("message"))
    ev = distinct_events(events, ["logger", "n_chars"])
    n = F.col("n_chars")
    return ev.groupBy("logger").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(n.isNull(), 1)).alias("n_null"),
        F.avg(n).cast("double").alias("avg_chars"),
        F.max(n).cast("int").alias("max_chars"),
    )


def invalid_level_report(spark: SparkSession, root: str) -> DataFrame:
    """Non-standard raw levels (null included) with counts and the level each plausibly means."""
    invalid = ~is_valid_level("level") | F.col("level").isNull()
    return (
        distinct_events(tables.log_events(spark, root), ["level"], invalid)
        .groupBy(F.col("level").alias("raw_level"))
        .agg(F.count(F.lit(1)).alias("n_events"))
        .select("raw_level", "n_events", canonical_level("raw_level").alias("canonical"))
    )


def logger_short_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Short logger names that stand for two or more full names."""
    per_logger = (
        distinct_events(tables.log_events(spark, root), ["logger"])
        .groupBy("logger")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_logger.groupBy(logger_short_name("logger").alias("short_name"))
        .agg(
            F.count(F.lit(1)).alias("n_loggers"),
            F.array_sort(F.collect_list("logger")).alias("loggers"),
            F.sum("n").alias("n_events"),
        )
        .where(F.col("n_loggers") >= 2)
    )


def round_trip_check(spark: SparkSession, root: str) -> DataFrame:
    """Render each valid-level event, parse the line back and list the fields that differ."""
    names = ["ts", "level", "thread", "logger", "line_no", "message"]
    ev = distinct_events(tables.log_events(spark, root), names, F.col("level").isin(*LEVELS))
    original = ev.select("event_id", *[F.col(c).alias(f"o_{c}") for c in names], render_line().alias("_line"))
    back = parse_lines(original, "_line", keep=["event_id", *[f"o_{c}" for c in names]])
    expected = {
        "level": F.col("o_level"),
        "time_of_day": time_of_day("o_ts"),
        "thread": F.col("o_thread"),
        "logger": logger_short_name("o_logger"),
        "line_no": F.col("o_line_no"),
        "message": F.coalesce(F.col("o_message"), F.lit("")),
    }
    diffs = [F.when(~F.col("parsed") | ~F.col(n).eqNullSafe(e), F.lit(n)) for n, e in expected.items()]
    mismatched = F.array_compact(F.array(*diffs))
    return back.select("event_id", (F.size(mismatched) == 0).alias("ok"), mismatched.alias("mismatched"))


def sessionize_peer_activity(spark: SparkSession, root: str, gap_us: int = 30 * MINUTE_US) -> DataFrame:
    """Activity sessions per peer, split where events are more than ``gap_us`` apart."""
    ev = distinct_events(tables.log_events(spark, root), ["peer_id", "ts"])
    return gap_sessions(ev, ["peer_id"], "ts", gap_us, {"n_events": F.count(F.lit(1))}).select(
        "peer_id", "session_start", "session_end", "n_events"
    )


def peer_silence_gaps(spark: SparkSession, root: str, min_gap_us: int = 10 * MINUTE_US) -> DataFrame:
    """Stretches longer than ``min_gap_us`` between consecutive event times of a run."""
    ev = distinct_events(tables.log_events(spark, root), ["run_id", "peer_id", "ts"], F.col("run_id").isNotNull())
    times = ev.groupBy("run_id", "ts").agg(F.min("peer_id").alias("peer_id"))
    prev = previous_match(times, ["run_id"], "ts", ["ts"], F.lit(True), block=time_block("ts", DAY_US))
    gap = diff_us("ts", "prev_ts")
    return prev.where(gap > min_gap_us).select(
        "run_id", "peer_id", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"), gap.alias("gap_us")
    )


def error_burst_detection(spark: SparkSession, root: str, min_errors: int = 10, factor: float = 3.0) -> DataFrame:
    """Five-minute windows with at least ``min_errors`` errors and over ``factor`` times the peer's median."""
    ev = distinct_events(tables.log_events(spark, root), ["peer_id", "ts"], F.col("level").isin(*ERROR_LEVELS))
    counts = ev.groupBy("peer_id", floor_ts("ts", 5 * MINUTE_US).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_errors")
    )
    w = Window.partitionBy("peer_id").orderBy("n_errors", "window_start")
    ranked = counts.withColumn("_pos", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("peer_id"))
    )
    base = ranked.where(F.col("_pos") == F.ceil(F.col("_n") / 2)).select(
        "peer_id", F.col("n_errors").alias("baseline")
    )
    return (
        counts.join(base, "peer_id")
        .where((F.col("n_errors") >= min_errors) & (F.col("n_errors") > F.lit(factor) * F.col("baseline")))
        .select("peer_id", "window_start", "n_errors", "baseline")
    )


def distinct_templates_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per peer and day: exact events with a message and an HLL estimate of distinct templates."""
    t = _templated(spark, root)
    agg = t.groupBy("peer_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"), F.approx_count_distinct("template", rsd).alias("_est")
    )
    est = F.least(F.greatest(F.col("_est"), F.lit(1)), F.col("n_events")).cast("long")
    return agg.select("peer_id", "day", "n_events", est.alias("est_templates"))


def message_length_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per logger: approximate median and 99th percentile of message length (code points)."""
    events = tables.log_events(spark, root).withColumn("n_chars", F.char_length("message"))
    ev = distinct_events(events, ["logger", "n_chars"], F.col("message").isNotNull())
    q = F.percentile_approx("n_chars", [0.5, 0.99], accuracy)
    return ev.groupBy("logger").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "logger", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p99")
    )


def heavy_hitter_templates_approx(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    """Templates carried by at least ``support`` of all events with a message.

    Counts are exact per template (one aggregation with a map-side combine);
    the cut sits halfway between ``support`` and ``support / 2`` so both the
    recall and the precision bound hold. The total is a scalar subquery over
    the same per-template counts, so both read one aggregation.
    """
    t = _templated(spark, root)
    counts = t.groupBy("template").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.select(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") >= F.lit(0.75 * support) * total).select("template", "est_count")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the jobs above, used by the tests.
# ---------------------------------------------------------------------------

_EV = f"({DISTINCT_EVENTS_SQL})"
_VALID = "('TRACE', 'DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL')"
_INFO_UP = "('INFO', 'WARN', 'ERROR', 'FATAL')"
_RANK = (
    "CASE level WHEN 'TRACE' THEN 1 WHEN 'DEBUG' THEN 2 WHEN 'INFO' THEN 3 "
    "WHEN 'WARN' THEN 4 WHEN 'ERROR' THEN 5 WHEN 'FATAL' THEN 6 END"
)

LEVEL_FILTER_SQL = f"SELECT * FROM log_events WHERE level IN {_INFO_UP}"

RENDERED_LINES_SQL = f"SELECT event_id, peer_id, {RENDER_SQL} AS line FROM log_events"

ERRORS_PER_PEER_HOUR_SQL = f"""
SELECT peer_id, date_trunc('hour', ts) AS hour,
       count(*) FILTER (WHERE level = 'ERROR') AS n_error, count(*) FILTER (WHERE level = 'FATAL') AS n_fatal
FROM {_EV} WHERE level IN ('ERROR', 'FATAL') GROUP BY peer_id, date_trunc('hour', ts)
"""

TOP_LOGGERS_BY_VOLUME_SQL = f"""
SELECT CAST(rk AS INTEGER) AS rank, logger, n_events FROM (
  SELECT logger, n_events, row_number() OVER (ORDER BY n_events DESC, logger) AS rk
  FROM (SELECT logger, count(*) AS n_events FROM {_EV} GROUP BY logger)
) WHERE rk <= 10
"""

LEVEL_MIX_BY_LOGGER_SQL = f"""
SELECT logger, level, n_events, CAST(n_events AS DOUBLE) / sum(n_events) OVER (PARTITION BY logger) AS share
FROM (SELECT logger, level, count(*) AS n_events FROM {_EV} WHERE level IN {_VALID} GROUP BY logger, level)
"""

DAILY_VOLUME_PER_PEER_SQL = f"""
SELECT peer_id, CAST(ts AS DATE) AS day, count(*) AS n_lines, CAST(sum(strlen({RENDER_SQL}) + 1) AS BIGINT) AS n_bytes
FROM {_EV} WHERE level IN {_INFO_UP} GROUP BY peer_id, CAST(ts AS DATE)
"""

MESSAGE_TEMPLATES_SQL = f"""
SELECT {TEMPLATE_SQL} AS template, count(*) AS n_events, count(DISTINCT peer_id) AS n_peers,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM {_EV} WHERE message IS NOT NULL GROUP BY template
"""

RARE_TEMPLATES_SQL = f"""
SELECT {TEMPLATE_SQL} AS template, count(*) AS n_events, min(event_id) AS example_event_id,
       list_sort(list(DISTINCT peer_id)) AS peers
FROM {_EV} WHERE message IS NOT NULL GROUP BY template HAVING count(*) <= 2
"""

THRESHOLD_VOLUME_WHATIF_SQL = f"""
WITH ev AS (SELECT peer_id, CAST(ts AS DATE) AS day, {_RANK} AS rk, strlen({RENDER_SQL}) + 1 AS sz
            FROM {_EV} WHERE level IN {_VALID}),
days AS (SELECT DISTINCT peer_id, day FROM ev),
t(min_level, trk) AS (VALUES ('ALL', 0), ('TRACE', 1), ('DEBUG', 2), ('INFO', 3), ('WARN', 4),
                             ('ERROR', 5), ('FATAL', 6), ('OFF', 7))
SELECT d.peer_id, d.day, t.min_level,
       (SELECT count(*) FROM ev WHERE ev.peer_id = d.peer_id AND ev.day = d.day AND ev.rk >= t.trk) AS n_lines,
       (SELECT CAST(coalesce(sum(sz), 0) AS BIGINT) FROM ev
         WHERE ev.peer_id = d.peer_id AND ev.day = d.day AND ev.rk >= t.trk) AS n_bytes
FROM days d, t
"""

DUPLICATE_EVENT_REPORT_SQL = """
SELECT event_id, arg_min(peer_id, ingest_ts) AS peer_id, count(*) AS n_rows, count(DISTINCT ingest_ts) AS n_arrivals,
       min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest
FROM log_events GROUP BY event_id HAVING count(*) > 1
"""

_LAGS = f"(SELECT *, date_diff('microsecond', ts, ingest_ts) AS lag_us FROM {_EV})"

LATE_EVENT_REPORT_SQL = f"""
SELECT peer_id, CAST(ts AS DATE) AS day, count(*) FILTER (WHERE lag_us > 3600000000) AS n_late,
       count(*) AS n_events, max(lag_us) AS max_lag_us
FROM {_LAGS} GROUP BY peer_id, CAST(ts AS DATE) HAVING count(*) FILTER (WHERE lag_us > 3600000000) > 0
"""

INGEST_LAG_PERCENTILES_SQL = f"""
SELECT peer_id, any_value(n) AS n_events,
       min(lag_us) FILTER (WHERE rn = CAST(ceil(0.5 * n) AS BIGINT)) AS p50_us,
       min(lag_us) FILTER (WHERE rn = CAST(ceil(0.95 * n) AS BIGINT)) AS p95_us,
       min(lag_us) FILTER (WHERE rn = CAST(ceil(0.99 * n) AS BIGINT)) AS p99_us,
       max(lag_us) AS max_lag_us
FROM (SELECT peer_id, lag_us, row_number() OVER (PARTITION BY peer_id ORDER BY lag_us) AS rn,
             count(*) OVER (PARTITION BY peer_id) AS n FROM {_LAGS})
GROUP BY peer_id
"""

SEARCH_MESSAGES_SQL = f"""
SELECT event_id, peer_id, ts, level, logger, message FROM {_EV}
WHERE message IS NOT NULL AND contains(lower(message), lower('expired'))
"""

MESSAGE_LENGTH_BY_LOGGER_SQL = f"""
SELECT logger, count(*) AS n_events, count(*) FILTER (WHERE message IS NULL) AS n_null,
       avg(length(message)) AS avg_chars, CAST(max(length(message)) AS INTEGER) AS max_chars
FROM {_EV} GROUP BY logger
"""

INVALID_LEVEL_REPORT_SQL = f"""
SELECT level AS raw_level, count(*) AS n_events,
       CASE WHEN upper(trim(level)) IN {_VALID} THEN upper(trim(level)) END AS canonical
FROM {_EV} WHERE level IS NULL OR level NOT IN {_VALID} GROUP BY level
"""

LOGGER_SHORT_NAME_COLLISIONS_SQL = f"""
SELECT string_split(logger, '.')[-1] AS short_name, count(DISTINCT logger) AS n_loggers,
       list_sort(list(DISTINCT logger)) AS loggers, count(*) AS n_events
FROM {_EV} GROUP BY short_name HAVING count(DISTINCT logger) >= 2
"""

_RT_LINE = f"regexp_replace({RENDER_SQL}, '\\r$', '')"

ROUND_TRIP_CHECK_SQL = f"""
WITH r AS (SELECT *, {_RT_LINE} AS line FROM {_EV} WHERE level IN {_VALID}),
p AS (SELECT *, regexp_matches(line, '{RECORD_LINE_PATTERN}') AS ok FROM r),
f AS (SELECT event_id, ok,
        CASE WHEN NOT ok OR rtrim(regexp_extract(line, '{RECORD_LINE_PATTERN}', 1)) IS DISTINCT FROM level THEN 'level' END AS c1,
        CASE WHEN NOT ok OR regexp_extract(line, '{RECORD_LINE_PATTERN}', 2) IS DISTINCT FROM strftime(ts, '%H:%M:%S,%g') THEN 'time_of_day' END AS c2,
        CASE WHEN NOT ok OR regexp_extract(line, '{RECORD_LINE_PATTERN}', 3) IS DISTINCT FROM thread THEN 'thread' END AS c3,
        CASE WHEN NOT ok OR regexp_extract(line, '{RECORD_LINE_PATTERN}', 4) IS DISTINCT FROM string_split(logger, '.')[-1] THEN 'logger' END AS c4,
        CASE WHEN NOT ok OR TRY_CAST(regexp_extract(line, '{RECORD_LINE_PATTERN}', 5) AS INTEGER) IS DISTINCT FROM line_no THEN 'line_no' END AS c5,
        CASE WHEN NOT ok OR regexp_extract(line, '{RECORD_LINE_PATTERN}', 6) IS DISTINCT FROM coalesce(message, '') THEN 'message' END AS c6
      FROM p)
SELECT event_id, len(list_filter([c1, c2, c3, c4, c5, c6], lambda x: x IS NOT NULL)) = 0 AS ok,
       list_filter([c1, c2, c3, c4, c5, c6], lambda x: x IS NOT NULL) AS mismatched
FROM f
"""

SESSIONIZE_PEER_ACTIVITY_SQL = f"""
WITH e AS (SELECT peer_id, ts, CASE WHEN lag(ts) OVER w IS NULL
                  OR date_diff('microsecond', lag(ts) OVER w, ts) > 1800000000 THEN 1 ELSE 0 END AS st
           FROM {_EV} WINDOW w AS (PARTITION BY peer_id ORDER BY ts)),
g AS (SELECT *, sum(st) OVER (PARTITION BY peer_id ORDER BY ts, st DESC ROWS UNBOUNDED PRECEDING) AS s FROM e)
SELECT peer_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events FROM g GROUP BY peer_id, s
"""

PEER_SILENCE_GAPS_SQL = f"""
SELECT run_id, peer_id, prev_ts AS gap_start, ts AS gap_end, date_diff('microsecond', prev_ts, ts) AS gap_us
FROM (SELECT run_id, peer_id, ts, lag(ts) OVER (PARTITION BY run_id ORDER BY ts) AS prev_ts
      FROM (SELECT run_id, ts, min(peer_id) AS peer_id FROM ({DISTINCT_EVENTS_SQL}) WHERE run_id IS NOT NULL GROUP BY run_id, ts))
WHERE date_diff('microsecond', prev_ts, ts) > 600000000
"""

ERROR_BURST_DETECTION_SQL = f"""
WITH c AS (SELECT peer_id, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(*) AS n_errors
           FROM {_EV} WHERE level IN ('ERROR', 'FATAL') GROUP BY ALL),
b AS (SELECT peer_id, n_errors AS baseline FROM (
        SELECT *, row_number() OVER (PARTITION BY peer_id ORDER BY n_errors) AS rn,
               count(*) OVER (PARTITION BY peer_id) AS n FROM c) WHERE rn = CAST(ceil(n / 2.0) AS BIGINT))
SELECT c.peer_id, window_start, n_errors, baseline FROM c JOIN b USING (peer_id)
WHERE n_errors >= 10 AND n_errors > 3 * baseline
"""
