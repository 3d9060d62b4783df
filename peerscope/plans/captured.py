"""Jobs over captured console output (``peer_lines``).

Each of them takes the table that :func:`parsed_lines_table` stored as
``parsed``, and then parses nothing again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerscope.functions.layout import time_of_day_ms
from peerscope.functions.timeutil import MINUTE_US, epoch_us
from peerscope.functions.levels import ERROR_LEVELS, at_or_above, threshold_rank
from peerscope.operators.sequence import line_block, previous_match, row_numbers, time_block
from peerscope.plans.common import (
    EXCEPTION_HEAD_SQL,
    PARSED_LINES_SQL,
    caused_by_name,
    classpath_line,
    exception_head,
    parsed_captures,
    parsed_lines_sql,
    parsed_peer_lines,
    record_lines,
    small,
)
from peerscope.schema import PARSED_COLUMNS
from peerscope.session import fresh_dir
from peerscope.sources import tables

HALF_DAY_MS = 12 * 3600 * 1000
STORED_COLUMNS = (*PARSED_COLUMNS[:4], "ended_cr", *PARSED_COLUMNS[4:])


def ingest_rows(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """Every captured line, typed: ``run_id, line_pos, peer_id, line, parsed`` and six fields."""
    return parsed_peer_lines(spark, root, parsed).select(*PARSED_COLUMNS)


def store_parsed_lines(lines: DataFrame, path: str) -> DataFrame:
    """Parse captured lines into a new Parquet table at ``path`` and read it back."""
    parsed = parsed_captures(lines).select(*STORED_COLUMNS)
    parsed.write.mode("errorifexists").parquet(path)
    return lines.sparkSession.read.schema(parsed.schema).parquet(path)


def parsed_lines_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store every captured line, parsed, for all jobs over captured output.

    With ``ended_cr`` a line gives back the captured text exactly.
    """
    return store_parsed_lines(tables.peer_lines(spark, root), out or fresh_dir(spark, "parsed-lines"))


def level_counts_per_peer(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """Record lines per peer and level (repeats counted, unparsed lines ignored)."""
    return (
        record_lines(spark, root, parsed)
        .groupBy("peer_id", "level")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def noisiest_threads(spark: SparkSession, root: str, top: int = 3, parsed: DataFrame | None = None) -> DataFrame:
    """Per peer, the ``top`` threads with the most record lines (ties by thread name)."""
    counts = record_lines(spark, root, parsed).groupBy("peer_id", "thread").agg(F.count(F.lit(1)).alias("n_lines"))
    w = Window.partitionBy("peer_id").orderBy(F.desc("n_lines"), F.asc("thread"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("peer_id", "rank", "thread", "n_lines")
    )


def first_error_per_run(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """The ERROR or FATAL record line with the smallest line_pos of each run."""
    first = (
        record_lines(spark, root, parsed)
        .where(F.col("level").isin(*ERROR_LEVELS))
        .groupBy("run_id")
        .agg(
            F.min(
                F.struct("line_pos", "peer_id", "level", "time_of_day", "thread", "logger", "message")
            ).alias("f")
        )
    )
    return first.select(
        "run_id", "f.peer_id", "f.line_pos", "f.level", "f.time_of_day", "f.thread", "f.logger", "f.message"
    )


def run_summary(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """Per captured run: line counts by kind, first and last record time, exit code."""
    lines = parsed_peer_lines(spark, root, parsed)
    rec = F.col("parsed")
    stats = lines.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(rec, 1)).alias("n_records"),
        F.count(F.when(rec & F.col("level").isin(*ERROR_LEVELS), 1)).alias("n_errors"),
        F.min(F.when(rec, F.struct("line_pos", "time_of_day"))).alias("_first"),
        F.max(F.when(rec, F.struct("line_pos", "time_of_day"))).alias("_last"),
    )
    runs = tables.peer_runs(spark, root).select("run_id", "peer_id", "exit_code")
    return stats.join(runs, "run_id").select(
        "run_id",
        "peer_id",
        "n_lines",
        "n_records",
        "n_errors",
        (F.col("n_lines") - F.col("n_records")).alias("n_unparsed"),
        F.col("_first.time_of_day").alias("first_time"),
        F.col("_last.time_of_day").alias("last_time"),
        "exit_code",
    )


def query_logs_at_level(spark: SparkSession, root: str, min_level: str = "INFO", parsed: DataFrame | None = None) -> DataFrame:
    """Record lines of the captures at or above ``min_level``, ready for SQL."""
    threshold_rank(min_level)
    return (
        record_lines(spark, root, parsed)
        .where(at_or_above("level", min_level))
        .select("run_id", "line_pos", "peer_id", "level", "time_of_day", "thread", "logger", "line_no", "message")
    )


def sample_lines_by_level(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 17, parsed: DataFrame | None = None) -> DataFrame:
    """Each record line kept independently with probability ``fraction``.

    The draw is a hash of (run_id, line_pos, seed), so the same seed gives
    the same sample whatever the file layout or partitioning, and every level
    is sampled at the same rate (a stratified Bernoulli sample).
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be within [0, 1]")
    u = F.pmod(F.xxhash64("run_id", "line_pos", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return (
        record_lines(spark, root, parsed)
        .where(u < F.lit(fraction))
        .select("run_id", "line_pos", "peer_id", "level", "time_of_day", "logger", "message")
    )


def line_kind(clean: str = "line") -> F.Column:
    """Kind of a line that is not a record: blank, classpath, frame, exception, header or other."""
    line = F.col(clean)
    return (
        F.when(line.rlike(r"\A\s*\z"), "blank")
        .when(
            (line.startswith(";") & line.endswith(";conf")) | line.contains(";lib\\"),
            "classpath",
        )
        .when(line.startswith("\tat ") | line.startswith("\t... "), "frame")
        .when(line.startswith("Caused by: ") | exception_head(line).isNotNull(), "exception")
        .when(line.startswith("["), "header")
        .otherwise("other")
    )


def unparsed_line_kinds(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """Per peer and kind, how many captured lines are not records."""
    return (
        parsed_peer_lines(spark, root, parsed)
        .where(~F.col("parsed"))
        .groupBy("peer_id", line_kind().alias("kind"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def _classpath_lines(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    lines = parsed_peer_lines(spark, root, parsed).select("run_id", "line_pos", "peer_id", "line", "parsed")
    return lines.where(classpath_line(F.col("line"), F.col("parsed")))


def classpath_entries(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """Each printed classpath as its ordered entries and the jar file names in it."""
    cp = _classpath_lines(spark, root, parsed)
    entries = F.filter(F.split(F.col("line"), ";"), lambda x: x != "")
    jars = F.filter(F.col("entries"), lambda x: F.lower(x).endswith(".jar"))
    return cp.select("run_id", "line_pos", "peer_id", entries.alias("entries")).select(
        "run_id",
        "line_pos",
        "peer_id",
        "entries",
        F.size(jars).cast("int").alias("n_jars"),
        F.transform(jars, lambda x: F.substring_index(x, "\\", -1)).alias("jars"),
    )


def classpath_jar_drift(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """Per ensemble, jars printed by some of its peers but not all (of those printing a classpath)."""
    jars = classpath_entries(spark, root, parsed).select("peer_id", F.explode_outer("jars").alias("jar"))
    hosts = small(tables.peer_hosts(spark, root).select("peer_id", "ensemble"))
    peer_jars = jars.join(hosts, "peer_id").select("ensemble", "peer_id", "jar").distinct()
    totals = peer_jars.groupBy("ensemble").agg(F.countDistinct("peer_id").alias("n_peers_total"))
    per_jar = (
        peer_jars.where(F.col("jar").isNotNull())
        .groupBy("ensemble", "jar")
        .agg(F.countDistinct("peer_id").alias("n_peers"))
    )
    return (
        per_jar.join(totals, "ensemble")
        .where((F.col("n_peers") >= 1) & (F.col("n_peers") < F.col("n_peers_total")))
        .select("ensemble", "jar", "n_peers", "n_peers_total")
    )


def capture_validation(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """Per captured run: classpath first, line endings as launched, share of unparsed lines, restarts."""
    d = parsed_peer_lines(spark, root, parsed).withColumnRenamed("ended_cr", "has_cr")
    cp = F.col("line").endswith(";conf") & ~F.col("parsed")
    stats = d.groupBy("run_id").agg(
        F.min("peer_id").alias("peer_id"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("has_cr"), 1)).alias("n_cr"),
        F.count(F.when(~F.col("parsed"), 1)).alias("n_unparsed"),
        F.max(F.when(F.col("line_pos") == 1, F.col("line").endswith(";conf"))).alias("_first_cp"),
        F.count(F.when((F.col("line_pos") > 1) & cp, 1)).alias("n_restarts"),
        F.max(F.struct("line_pos", "has_cr")).alias("_last"),
    )
    runs = tables.peer_runs(spark, root).select("run_id", "line_sep")
    j = stats.join(runs, "run_id", "left")
    missing_cr_before_last = (F.col("n_lines") - F.col("n_cr")) - F.when(F.col("_last.has_cr"), 0).otherwise(1)
    endings_ok = (
        F.when(F.col("line_sep") == "LF", F.col("n_cr") == 0)
        .when(F.col("line_sep") == "CRLF", missing_cr_before_last == 0)
        .otherwise(F.lit(False))
    )
    return j.select(
        "run_id",
        "peer_id",
        F.coalesce(F.col("_first_cp"), F.lit(False)).alias("starts_with_classpath"),
        "n_cr",
        endings_ok.alias("endings_ok"),
        (F.col("n_unparsed") / F.col("n_lines")).cast("double").alias("unparsed_share"),
        "n_restarts",
    )


def repeated_line_collapse(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """Stretches of two or more identical consecutive lines of a capture, one row each.

    One detail pass and one per-block summary: inside a block of line
    positions a window marks where a stretch starts and numbers stretches;
    whether a block's first line continues the previous block's last line
    comes from a window over the block summaries, which also gives each
    block's stretch offset. A stretch is then (run, number).
    """
    lines = parsed_peer_lines(spark, root, parsed).select("run_id", "line_pos", "peer_id", "line")
    d = lines.withColumn("_blk", line_block("line_pos"))
    w = Window.partitionBy("run_id", "_blk").orderBy("line_pos")
    prev = F.lag("line").over(w)
    d = d.withColumn("_start", F.when(prev.isNotNull() & (prev != F.col("line")), 1).otherwise(0))
    d = d.withColumn("_local", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))

    blocks = d.groupBy("run_id", "_blk").agg(
        F.min_by("line", "line_pos").alias("_first"),
        F.max_by("line", "line_pos").alias("_last"),
        F.sum("_start").alias("_inner"),
    )
    wb = Window.partitionBy("run_id").orderBy("_blk")
    before = F.lag("_last").over(wb)
    blocks = blocks.withColumn("_edge", F.when(before.isNull() | (before != F.col("_first")), 1).otherwise(0))
    blocks = blocks.withColumn(
        "_offset",
        F.coalesce(F.sum(F.col("_inner") + F.col("_edge")).over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        + F.col("_edge"),
    ).select("run_id", "_blk", "_offset")

    numbered = d.join(blocks, ["run_id", "_blk"]).withColumn("stretch", F.col("_offset") + F.col("_local"))
    return (
        numbered.groupBy("run_id", "stretch")
        .agg(
            F.min("line_pos").alias("first_pos"),
            F.min("peer_id").alias("peer_id"),
            F.first("line").alias("line"),
            F.count(F.lit(1)).cast("int").alias("n_repeats"),
        )
        .where(F.col("n_repeats") >= 2)
        .select("run_id", "first_pos", "peer_id", "line", "n_repeats")
    )


def out_of_order_lines(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """Record lines whose time is earlier than the previous record line's by up to 12 hours."""
    rec = record_lines(spark, root, parsed).select("run_id", "line_pos", "peer_id", "time_of_day")
    prev = previous_match(rec, ["run_id"], "line_pos", ["time_of_day"], F.lit(True))
    back = time_of_day_ms("prev_time_of_day") - time_of_day_ms("time_of_day")
    return (
        prev.withColumn("back_ms", back)
        .where((F.col("back_ms") > 0) & (F.col("back_ms") <= HALF_DAY_MS))
        .select("run_id", "line_pos", "peer_id", "time_of_day", "prev_time_of_day", "back_ms")
    )


def dated_records(
    spark: SparkSession, root: str, parsed: DataFrame | None = None, unknown_runs: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Record lines of known runs with their calendar date recovered.

    With ``unknown_runs``, those of other runs are there too, with a null ``ts``.
    ``keep`` names more columns of the parsed lines to return.

    Day 0 is the run's start date; the day advances whenever a record's time
    of day is more than 12 hours earlier than the previous record's (the run
    start's time of day precedes the first record).

    One detail pass and one per-block summary: inside a block of line
    positions a window counts wraps against the previous record; the only
    wrap a block cannot see is at its first record, which needs the last
    time of the block before. That and each block's day offset come from a
    window over the block summaries (one row per block of a run).
    """
    rec = record_lines(spark, root, parsed).select(
        "run_id", "line_pos", "peer_id", "level", "time_of_day", "thread", "logger", "line_no", "message", *keep
    )
    runs = tables.peer_runs(spark, root).select("run_id", "started_at")
    half_day = F.lit(HALF_DAY_MS * 1000)
    tod = time_of_day_ms("time_of_day") * 1000
    d = rec.join(small(runs), "run_id", "left" if unknown_runs else "inner").withColumn("_tod_us", tod).withColumn("_blk", line_block("line_pos"))
    w = Window.partitionBy("run_id", "_blk").orderBy("line_pos")
    prev = F.lag("_tod_us").over(w)
    d = d.withColumn("_wrap", F.when(prev.isNotNull() & (prev - F.col("_tod_us") > half_day), 1).otherwise(0))
    d = d.withColumn("_local", F.sum("_wrap").over(w.rowsBetween(Window.unboundedPreceding, 0)))

    blocks = d.groupBy("run_id", "_blk").agg(
        F.min_by("_tod_us", "line_pos").alias("_first"),
        F.max_by("_tod_us", "line_pos").alias("_last"),
        F.sum("_wrap").alias("_inner"),
        F.first("started_at").alias("started_at"),
    )
    start_day = F.to_date("started_at")
    start_tod = epoch_us("started_at") - epoch_us(start_day.cast("timestamp_ntz"))
    wb = Window.partitionBy("run_id").orderBy("_blk")
    before = F.coalesce(F.lag("_last").over(wb), start_tod)
    blocks = blocks.withColumn("_edge", F.when(before - F.col("_first") > half_day, 1).otherwise(0))
    blocks = blocks.withColumn(
        "_offset",
        F.coalesce(F.sum(F.col("_inner") + F.col("_edge")).over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        + F.col("_edge"),
    ).select("run_id", "_blk", "_offset")

    dated = d.join(blocks, ["run_id", "_blk"])
    ts = F.timestamp_add(
        "MICROSECOND",
        (F.col("_offset") + F.col("_local")) * F.lit(86_400_000_000) + F.col("_tod_us"),
        start_day.cast("timestamp_ntz"),
    )
    return dated.select(
        "run_id", "line_pos", "peer_id", ts.alias("ts"), "level", "thread", "logger", "line_no", "message", *keep
    )


def captured_timeline_merge(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """Dated record lines of all peers of each ensemble in one numbered order."""
    hosts = small(tables.peer_hosts(spark, root).select("peer_id", "ensemble"))
    dated = dated_records(spark, root, parsed).join(hosts, "peer_id")
    numbered = row_numbers(
        dated,
        ["ensemble"],
        ["ts", "peer_id", "run_id", "line_pos"],
        "seq",
        time_block("ts", MINUTE_US),
    )
    return numbered.select("ensemble", "seq", "ts", "peer_id", "run_id", "line_pos", "level", "message")


def stack_blocks(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """Lines that follow a record line up to the next record or classpath line, tagged with that record.

    Returns ``run_id, line_pos`` (of the record), ``peer_id, level`` of the
    record and ``pos, line`` of each following line.
    """
    lines = parsed_peer_lines(spark, root, parsed).select("run_id", "line_pos", "peer_id", "line", "parsed", "level")
    anchor = F.col("parsed") | classpath_line(F.col("line"), F.col("parsed"))
    tagged = previous_match(
        lines.withColumn("_anchor", anchor),
        ["run_id"],
        "line_pos",
        ["line_pos", "parsed", "level"],
        F.col("_anchor"),
        prefix="a_",
    )
    return tagged.where(~F.col("_anchor") & F.col("a_parsed")).select(
        "run_id",
        F.col("a_line_pos").alias("record_pos"),
        "peer_id",
        F.col("a_level").alias("level"),
        F.col("line_pos").alias("pos"),
        "line",
    )


def stack_trace_grouping(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """Each record line with the lines that follow it (stack trace, continuations)."""
    blocks = stack_blocks(spark, root, parsed)
    exc = exception_head(F.col("line"))
    cause = caused_by_name(F.col("line"))
    grouped = blocks.groupBy("run_id", "record_pos").agg(
        F.min("peer_id").alias("peer_id"),
        F.first("level").alias("level"),
        F.array_sort(F.collect_list(F.struct("pos", "line"))).alias("_extra"),
        F.min(F.when(exc.isNotNull(), F.struct(F.col("pos"), exc.alias("name")))).alias("_exc"),
        F.max(F.when(cause.isNotNull(), F.struct(F.col("pos"), cause.alias("name")))).alias("_cause"),
    )
    return grouped.select(
        "run_id",
        F.col("record_pos").alias("line_pos"),
        "peer_id",
        "level",
        F.size("_extra").cast("int").alias("n_extra"),
        F.transform("_extra", lambda x: x["line"]).alias("extra"),
        F.col("_exc.name").alias("exception"),
        F.col("_cause.name").alias("root_cause"),
    )


def top_exception_classes(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """Exception classes named first in stack-trace blocks, with record, run and peer counts."""
    blocks = stack_blocks(spark, root, parsed)
    exc = exception_head(F.col("line"))
    first = blocks.where(exc.isNotNull()).groupBy("run_id", "record_pos").agg(
        F.min("peer_id").alias("peer_id"), F.min(F.struct(F.col("pos"), exc.alias("name"))).alias("_exc")
    )
    return first.groupBy(F.col("_exc.name").alias("exception")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("run_id").alias("n_runs"),
        F.countDistinct("peer_id").alias("n_peers"),
    )


def stack_signature_counts(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """Stack traces grouped by call path (frames without line numbers)."""
    blocks = stack_blocks(spark, root, parsed).where(F.col("line").startswith("\tat "))
    key = F.regexp_replace(F.substring(F.col("line"), 5, 1 << 30), r":[0-9]+\)", ")")
    sigs = blocks.groupBy("run_id", "record_pos").agg(
        F.array_sort(F.collect_list(F.struct(F.col("pos"), key.alias("key")))).alias("_frames")
    )
    sigs = sigs.select("run_id", "record_pos", F.transform("_frames", lambda x: x["key"]).alias("signature"))
    return sigs.groupBy("signature").agg(
        F.count(F.lit(1)).alias("n_blocks"), F.min(F.struct("run_id", "record_pos")).alias("_ex")
    ).select(
        "signature",
        "n_blocks",
        F.col("_ex.run_id").alias("example_run_id"),
        F.col("_ex.record_pos").alias("example_line_pos"),
    )



# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the jobs above, used by the tests.
# ---------------------------------------------------------------------------

_P = f"({PARSED_LINES_SQL})"
_ERR = "('ERROR', 'FATAL')"

PARSED_LINES_RESULT_SQL = f"SELECT * FROM {_P}"

PARSED_LINES_TABLE_SQL = f"""
SELECT p.*, suffix(r.line, chr(13)) AS ended_cr FROM {_P} p JOIN peer_lines r USING (run_id, line_pos)
"""

LEVEL_COUNTS_PER_PEER_SQL = f"""
SELECT peer_id, level, count(*) AS n_lines FROM {_P} WHERE parsed GROUP BY peer_id, level
"""

NOISIEST_THREADS_SQL = f"""
SELECT peer_id, CAST(rk AS INTEGER) AS rank, thread, n_lines FROM (
  SELECT peer_id, thread, n_lines,
         row_number() OVER (PARTITION BY peer_id ORDER BY n_lines DESC, thread) AS rk
  FROM (SELECT peer_id, thread, count(*) AS n_lines FROM {_P} WHERE parsed GROUP BY peer_id, thread)
) WHERE rk <= 3
"""

FIRST_ERROR_PER_RUN_SQL = f"""
SELECT run_id, peer_id, line_pos, level, time_of_day, thread, logger, message FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY line_pos) AS rn
  FROM {_P} WHERE parsed AND level IN {_ERR}
) WHERE rn = 1
"""

RUN_SUMMARY_SQL = f"""
SELECT s.run_id, r.peer_id, n_lines, n_records, n_errors, n_lines - n_records AS n_unparsed,
       first_time, last_time, r.exit_code
FROM (
  SELECT run_id, count(*) AS n_lines,
         count(*) FILTER (WHERE parsed) AS n_records,
         count(*) FILTER (WHERE parsed AND level IN {_ERR}) AS n_errors,
         arg_min(time_of_day, line_pos) FILTER (WHERE parsed) AS first_time,
         arg_max(time_of_day, line_pos) FILTER (WHERE parsed) AS last_time
  FROM {_P} GROUP BY run_id
) s JOIN peer_runs r USING (run_id)
"""

QUERY_LOGS_AT_LEVEL_SQL = f"""
SELECT run_id, line_pos, peer_id, level, time_of_day, thread, logger, line_no, message
FROM {_P} WHERE parsed AND level IN ('INFO', 'WARN', 'ERROR', 'FATAL')
"""

_KIND_SQL = f"""
CASE WHEN regexp_matches(line, '^\\s*$') THEN 'blank'
     WHEN (starts_with(line, ';') AND suffix(line, ';conf')) OR contains(line, ';lib\\') THEN 'classpath'
     WHEN starts_with(line, chr(9) || 'at ') OR starts_with(line, chr(9) || '... ') THEN 'frame'
     WHEN starts_with(line, 'Caused by: ') OR ({EXCEPTION_HEAD_SQL}) IS NOT NULL THEN 'exception'
     WHEN starts_with(line, '[') THEN 'header'
     ELSE 'other' END
"""

UNPARSED_LINE_KINDS_SQL = f"""
SELECT peer_id, kind, count(*) AS n_lines
FROM (SELECT peer_id, {_KIND_SQL} AS kind FROM {_P} WHERE NOT parsed)
GROUP BY peer_id, kind
"""

_CP_SQL = f"""
SELECT run_id, line_pos, peer_id, list_filter(string_split(line, ';'), lambda x: x <> '') AS entries
FROM {_P} WHERE suffix(line, ';conf') AND NOT parsed
"""

CLASSPATH_ENTRIES_SQL = f"""
SELECT run_id, line_pos, peer_id, entries,
  CAST(len(list_filter(entries, lambda x: suffix(lower(x), '.jar'))) AS INTEGER) AS n_jars,
  list_transform(list_filter(entries, lambda x: suffix(lower(x), '.jar')), lambda x: string_split(x, '\\')[-1]) AS jars
FROM ({_CP_SQL})
"""

CLASSPATH_JAR_DRIFT_SQL = f"""
WITH cp AS (SELECT c.*, h.ensemble FROM ({CLASSPATH_ENTRIES_SQL}) c JOIN peer_hosts h USING (peer_id)),
totals AS (SELECT ensemble, count(DISTINCT peer_id) AS n_peers_total FROM cp GROUP BY ensemble),
pj AS (SELECT DISTINCT ensemble, peer_id, unnest(jars) AS jar FROM cp)
SELECT pj.ensemble, jar, count(DISTINCT peer_id) AS n_peers, n_peers_total
FROM pj JOIN totals USING (ensemble)
GROUP BY pj.ensemble, jar, n_peers_total
HAVING count(DISTINCT peer_id) < n_peers_total
"""

CAPTURE_VALIDATION_SQL = f"""
WITH l AS (
  SELECT p.run_id, p.line_pos, p.peer_id, p.parsed, suffix(r.line, chr(13)) AS has_cr,
         suffix(p.line, ';conf') AND NOT p.parsed AS cp,
         suffix(p.line, ';conf') AS ends_conf
  FROM {_P} p JOIN peer_lines r USING (run_id, line_pos)
), s AS (
  SELECT run_id, min(peer_id) AS peer_id, count(*) AS n_lines,
         count(*) FILTER (WHERE has_cr) AS n_cr,
         count(*) FILTER (WHERE NOT parsed) AS n_unparsed,
         bool_or(ends_conf) FILTER (WHERE line_pos = 1) AS first_cp,
         count(*) FILTER (WHERE line_pos > 1 AND cp) AS n_restarts,
         count(*) FILTER (WHERE NOT has_cr AND line_pos < (SELECT max(line_pos) FROM peer_lines x WHERE x.run_id = l.run_id)) AS n_bad
  FROM l GROUP BY run_id
)
SELECT s.run_id, s.peer_id, coalesce(first_cp, false) AS starts_with_classpath, n_cr,
  CASE WHEN r.line_sep = 'LF' THEN n_cr = 0 WHEN r.line_sep = 'CRLF' THEN n_bad = 0 ELSE false END AS endings_ok,
  CAST(n_unparsed AS DOUBLE) / n_lines AS unparsed_share, n_restarts
FROM s LEFT JOIN peer_runs r USING (run_id)
"""

REPEATED_LINE_COLLAPSE_SQL = """
WITH l AS (SELECT run_id, line_pos, peer_id, regexp_replace(line, '\\r$', '') AS line FROM peer_lines),
f AS (SELECT *, CASE WHEN lag(line) OVER w IS DISTINCT FROM line THEN 1 ELSE 0 END AS st
      FROM l WINDOW w AS (PARTITION BY run_id ORDER BY line_pos)),
g AS (SELECT *, sum(st) OVER (PARTITION BY run_id ORDER BY line_pos ROWS UNBOUNDED PRECEDING) AS grp FROM f)
SELECT run_id, min(line_pos) AS first_pos, min(peer_id) AS peer_id, any_value(line) AS line,
       CAST(count(*) AS INTEGER) AS n_repeats
FROM g GROUP BY run_id, grp HAVING count(*) >= 2
"""

_MS = (
    "(CAST(substr({t}, 1, 2) AS BIGINT) * 3600000 + CAST(substr({t}, 4, 2) AS BIGINT) * 60000"
    " + CAST(substr({t}, 7, 2) AS BIGINT) * 1000 + CAST(substr({t}, 10, 3) AS BIGINT))"
)

OUT_OF_ORDER_LINES_SQL = f"""
SELECT run_id, line_pos, peer_id, time_of_day, prev_time_of_day,
       {_MS.format(t='prev_time_of_day')} - {_MS.format(t='time_of_day')} AS back_ms
FROM (SELECT run_id, line_pos, peer_id, time_of_day,
             lag(time_of_day) OVER (PARTITION BY run_id ORDER BY line_pos) AS prev_time_of_day
      FROM {_P} WHERE parsed)
WHERE {_MS.format(t='prev_time_of_day')} - {_MS.format(t='time_of_day')} BETWEEN 1 AND 43200000
"""

def dated_records_sql(join: str, table: str = "peer_lines") -> str:
    """Record lines of ``table`` with their date; ``join`` tells what becomes of unknown runs."""
    return f"""
WITH r AS (
  SELECT p.*, {_MS.format(t='time_of_day')} * 1000 AS tod_us, pr.started_at
  FROM ({parsed_lines_sql(table)}) p {join} peer_runs pr USING (run_id) WHERE parsed
), w AS (
  SELECT *, CASE WHEN coalesce(lag(tod_us) OVER (PARTITION BY run_id ORDER BY line_pos),
                               epoch_us(started_at) - epoch_us(date_trunc('day', started_at)))
                      - tod_us > 43200000000 THEN 1 ELSE 0 END AS wrap
  FROM r
), d AS (
  SELECT *, sum(wrap) OVER (PARTITION BY run_id ORDER BY line_pos ROWS UNBOUNDED PRECEDING) AS day_no FROM w
)
SELECT run_id, line_pos, peer_id,
       date_trunc('day', started_at) + to_microseconds(CAST(day_no AS BIGINT) * 86400000000 + tod_us) AS ts,
       level, thread, logger, line_no, message
FROM d
"""


DATED_RECORDS_SQL = dated_records_sql("JOIN")

CAPTURED_TIMELINE_MERGE_SQL = f"""
SELECT h.ensemble, row_number() OVER (PARTITION BY h.ensemble ORDER BY ts, d.peer_id, run_id, line_pos) AS seq,
       ts, d.peer_id, run_id, line_pos, level, message
FROM ({DATED_RECORDS_SQL}) d JOIN peer_hosts h USING (peer_id)
"""

_BLOCKS_SQL = f"""
WITH p AS (SELECT *, parsed OR (suffix(line, ';conf') AND NOT parsed) AS anchor FROM {_P}),
a AS (SELECT *, max(CASE WHEN anchor THEN line_pos END) OVER (
        PARTITION BY run_id ORDER BY line_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS apos
      FROM p)
SELECT a.run_id, a.apos AS record_pos, a.peer_id, r.level, a.line_pos AS pos, a.line
FROM a JOIN p r ON r.run_id = a.run_id AND r.line_pos = a.apos
WHERE NOT a.anchor AND r.parsed
"""

_CAUSE_SQL = "CASE WHEN starts_with(line, 'Caused by: ') THEN split_part(substr(line, 12), ': ', 1) END"

STACK_TRACE_GROUPING_SQL = f"""
SELECT run_id, record_pos AS line_pos, min(peer_id) AS peer_id, any_value(level) AS level,
       CAST(count(*) AS INTEGER) AS n_extra, list(line ORDER BY pos) AS extra,
       arg_min({EXCEPTION_HEAD_SQL}, pos) FILTER (WHERE ({EXCEPTION_HEAD_SQL}) IS NOT NULL) AS exception,
       arg_max({_CAUSE_SQL}, pos) FILTER (WHERE ({_CAUSE_SQL}) IS NOT NULL) AS root_cause
FROM ({_BLOCKS_SQL}) GROUP BY run_id, record_pos
"""

TOP_EXCEPTION_CLASSES_SQL = f"""
SELECT exception, count(*) AS n_records, count(DISTINCT run_id) AS n_runs, count(DISTINCT peer_id) AS n_peers
FROM ({STACK_TRACE_GROUPING_SQL}) WHERE exception IS NOT NULL GROUP BY exception
"""

STACK_SIGNATURE_COUNTS_SQL = f"""
SELECT signature, count(*) AS n_blocks, arg_min(run_id, (run_id, record_pos)) AS example_run_id,
       arg_min(record_pos, (run_id, record_pos)) AS example_line_pos
FROM (
  SELECT run_id, record_pos,
         list(regexp_replace(substr(line, 5), ':[0-9]+\\)', ')', 'g') ORDER BY pos) AS signature
  FROM ({_BLOCKS_SQL}) WHERE starts_with(line, chr(9) || 'at ')
  GROUP BY run_id, record_pos
) GROUP BY signature
"""
