"""Jobs that look for what failed runs have in common and normal ones do not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerscope.functions.levels import ERROR_LEVELS
from peerscope.functions.templates import message_template
from peerscope.functions.timeutil import HOUR_US, MINUTE_US, diff_us
from peerscope.operators.core import distinct_events
from peerscope.operators.sequence import time_block
from peerscope.plans.captured import CLASSPATH_ENTRIES_SQL, classpath_entries
from peerscope.plans.common import DISTINCT_EVENTS_SQL, PARSED_LINES_SQL, TEMPLATE_SQL, record_lines
from peerscope.session import work_root
from peerscope.sources import tables


def ended_runs(spark: SparkSession, root: str) -> DataFrame:
    """``run_id, stopped_at, failed`` of the runs whose exit code is known."""
    runs = tables.peer_runs(spark, root).where("exit_code IS NOT NULL")
    return runs.select("run_id", "stopped_at", (F.col("exit_code") != 0).alias("failed"))


def templates_before_crash(spark: SparkSession, root: str, window_minutes: int = 10) -> DataFrame:
    """Message templates of the last ``window_minutes`` of runs, with how many failed and normal runs had each.

    Deliveries outside the window travel without their message, and what is
    counted is one row per run and template.
    """
    work_root(spark)
    before_end = diff_us("stopped_at", "ts")
    events = tables.log_events(spark, root).join(ended_runs(spark, root), "run_id", "left")
    last = distinct_events(events, ["run_id", "failed", "message"], before_end.between(0, window_minutes * MINUTE_US))
    seen = last.select("run_id", "failed", message_template("message").alias("template")).distinct().checkpoint()

    count_runs = lambda failed: F.count_distinct(F.when(F.col("failed") == failed, F.col("run_id")))
    n_failed, n_ok = seen.agg(count_runs(True), count_runs(False)).first()
    share = lambda column, total: F.try_divide(F.col(column), F.lit(total)).alias(column.replace("n_", "") + "_share")
    return (
        seen.where("template IS NOT NULL")
        .groupBy("template")
        .agg(F.count_if("failed").alias("n_failed"), F.count_if(~F.col("failed")).alias("n_ok"))
        .select("template", "n_failed", "n_ok", share("n_failed", n_failed), share("n_ok", n_ok))
    )


def failure_rate_by_jar(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """How often runs fail with and without each jar on the classpath they printed.

    The runs without a jar are all runs less those with it, so no run is ever
    paired with the jars that it lacks.
    """
    work_root(spark)
    printed = classpath_entries(spark, root, parsed).select("run_id", F.explode_outer("jars").alias("jar")).distinct()
    printed = printed.join(ended_runs(spark, root), "run_id").select("run_id", "jar", "failed").checkpoint()
    runs = printed.select("run_id", "failed").distinct()
    n_runs, n_failed = runs.agg(F.count(F.lit(1)), F.count_if("failed")).first()
    jars = printed.where("jar IS NOT NULL").groupBy("jar").agg(
        F.count(F.lit(1)).alias("n_with"), F.count_if("failed").alias("failed_with")
    )
    jars = jars.withColumn("n_without", n_runs - F.col("n_with")).withColumn("failed_without", n_failed - F.col("failed_with"))
    return jars.select(
        "jar",
        "n_with",
        "failed_with",
        (F.col("failed_with") / F.col("n_with")).alias("rate_with"),
        "n_without",
        "failed_without",
        F.try_divide(F.col("failed_without"), F.col("n_without")).alias("rate_without"),
    )


def crash_signatures(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """``run_id, started_at, signature``: numbers of the error templates of each failed run, rarest first."""
    failed = tables.peer_runs(spark, root).where("exit_code != 0").select("run_id", "started_at")
    received = tables.log_events(spark, root).select("run_id", "level", F.substring_index("message", "\n", 1).alias("message"))
    printed = record_lines(spark, root, parsed).select("run_id", "level", "message")
    errors = received.union(printed).where(F.col("level").isin(*ERROR_LEVELS) & F.col("message").isNotNull())
    digest = F.unhex(F.md5(message_template("message"))).alias("template")
    seen = errors.select("run_id", digest).distinct().join(failed, "run_id").checkpoint()
    often = seen.groupBy("template").agg(F.count(F.lit(1)).alias("often"))
    often = often.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    ranked = F.sort_array(F.collect_list(F.struct("often", "number")))["number"].alias("signature")
    return seen.join(often, "template").groupBy("run_id", "started_at").agg(ranked)


# Earlier runs with one template that are compared first.
LATEST = 12
SKETCH_WORDS = 4
# Parts that the runs with one template are dealt to.
PARTS = 16


def sketch(numbers: Column) -> list[Column]:
    """One bit for each of ``numbers``, in ``SKETCH_WORDS`` words of 64; several may share a bit."""
    bit = lambda x: F.pmod(F.xxhash64(x), F.lit(64 * SKETCH_WORDS))
    word = lambda w: F.filter(numbers, lambda x: F.floor(bit(x) / 64) == w)
    mask = lambda x: F.call_function("shiftleft", F.lit(1).cast("long"), (bit(x) % 64).cast("int"))
    return [F.aggregate(word(w), F.lit(0).cast("long"), lambda a, x: a.bitwiseOR(mask(x))).alias(f"bits_{w}") for w in range(SKETCH_WORDS)]


def most_shared() -> Column:
    """No run shares more templates with its match: each bit that only one of them has is a template that the other lacks."""
    lacks = lambda a, b: sum(F.bit_count(F.col(f"{a}bits_{w}").bitwiseAND(F.bitwise_not(f"{b}bits_{w}"))) for w in range(SKETCH_WORDS))
    return F.least(F.col("size") - lacks("", "match_"), F.col("match_size") - lacks("match_", ""))


def similar_crashes(spark: SparkSession, root: str, k: int = 3, parsed: DataFrame | None = None) -> DataFrame:
    """For each failed run, the ``k`` earlier failures whose error templates are most like its own.

    The latest earlier runs of the day with the same signature, or with one of
    its templates, come first. If ``k`` of them are equal, the search ends there.
    Otherwise the least similar of the best ``k`` sets a bound: whatever reaches
    it has one of the run's rarest templates, so that the common ones are
    seldom looked up, and a sketch of both signatures leaves out most of the
    runs found that way before the signatures themselves are compared.
    """
    work_root(spark)
    runs = crash_signatures(spark, root, parsed).select("*", F.size("signature").alias("size"), *sketch(F.col("signature"))).checkpoint()
    matches = runs.select(*[F.col(c).alias(f"match_{c}") for c in runs.columns])
    best_first = [F.desc("similarity"), F.desc("match_started_at"), F.asc("match_run_id")]

    def best(pairs: DataFrame) -> DataFrame:
        """The ``k`` most similar of each run's ``pairs``."""
        shared = F.size(F.array_intersect("signature", "match_signature")).cast("long")
        pairs = pairs.join(runs.select("run_id", "started_at", "size", "signature"), "run_id")
        pairs = pairs.join(matches.select("match_run_id", "match_started_at", "match_size", "match_signature"), "match_run_id")
        pairs = pairs.where("match_started_at < started_at")
        pairs = pairs.withColumn("n_shared", shared).withColumn("n_either", F.col("size") + F.col("match_size") - F.col("n_shared"))
        pairs = pairs.where("n_shared > 0").withColumn("similarity", F.col("n_shared") / F.col("n_either"))
        ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("run_id").orderBy(*best_first)))
        return ranked.where(F.col("rank") <= k).select(
            "run_id", "rank", "match_run_id", "match_started_at", "n_shared", "n_either", "similarity"
        )

    whole = F.xxhash64("signature")
    keys = runs.select("run_id", "started_at", F.explode(F.concat("signature", F.array(whole))).alias("key"))
    latest = Window.partitionBy("key", time_block("started_at", 24 * HOUR_US)).orderBy("started_at", F.desc("run_id"))
    near = keys.select("run_id", F.array(*[F.lag("run_id", i).over(latest) for i in range(1, max(k, LATEST) + 1)]).alias("near"))
    near = near.select("run_id", F.explode("near").alias("match_run_id"))
    near = best(near.where("match_run_id IS NOT NULL").distinct()).checkpoint()

    kth = near.where(F.col("rank") == k).select("run_id", F.col("n_shared").alias("bound"), F.col("n_either").alias("of"), F.col("match_started_at").alias("since"))
    bounded = runs.join(kth, "run_id", "left").fillna({"bound": 0, "of": 1})
    # A run that is similar enough shares at least this many of the templates, so it has one of the others or the next.
    needed = F.greatest(F.lit(1), F.ceil(F.col("bound") * F.col("size") / F.col("of") - 1e-9))
    rarest = F.slice("signature", F.lit(1), (F.col("size") - needed + 1).cast("int"))
    bits = [f"bits_{w}" for w in range(SKETCH_WORDS)]
    # Every part of the matches meets every run that asks, so that no template's pairs are all in one task.
    asked = bounded.where("bound < of").select("run_id", "started_at", "size", "bound", "of", "since", *bits, F.explode(rarest).alias("key"))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))).repartition(PARTS * 4, "key", "part")
    had = matches.select("match_run_id", "match_started_at", "match_size", *[f"match_{b}" for b in bits], F.explode("match_signature").alias("key"))
    had = had.withColumn("part", F.pmod(F.hash("match_run_id"), F.lit(PARTS))).repartition(PARTS * 4, "key", "part")
    reached = most_shared() * F.col("of") - F.col("bound") * (F.col("size") + F.col("match_size") - most_shared())
    later = F.col("since").isNull() | (F.col("match_started_at") >= F.col("since"))
    close = (F.col("match_started_at") < F.col("started_at")) & ((reached > 0) | ((reached == 0) & later))
    found = best(asked.join(had, ["key", "part"]).where(close).select("run_id", "match_run_id").distinct())
    same = near.join(kth.where("bound = of"), "run_id", "left_semi")
    return found.union(same).select("run_id", "rank", "match_run_id", "n_shared", "similarity")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the jobs above, used by the tests.
# ---------------------------------------------------------------------------

TEMPLATES_BEFORE_CRASH_SQL = f"""
WITH l AS (SELECT e.run_id, exit_code <> 0 AS failed, {TEMPLATE_SQL} AS template
           FROM ({DISTINCT_EVENTS_SQL}) e JOIN peer_runs r USING (run_id)
           WHERE exit_code IS NOT NULL AND ts BETWEEN stopped_at - INTERVAL 10 MINUTE AND stopped_at),
n AS (SELECT count(DISTINCT run_id) FILTER (WHERE failed) AS all_failed,
             count(DISTINCT run_id) FILTER (WHERE NOT failed) AS all_ok FROM l),
t AS (SELECT template, count(DISTINCT run_id) FILTER (WHERE failed) AS n_failed,
             count(DISTINCT run_id) FILTER (WHERE NOT failed) AS n_ok
      FROM l WHERE template IS NOT NULL GROUP BY template)
SELECT t.*, n_failed / nullif(all_failed, 0) AS failed_share, n_ok / nullif(all_ok, 0) AS ok_share FROM t, n
"""

FAILURE_RATE_BY_JAR_SQL = f"""
WITH c AS (SELECT run_id, exit_code <> 0 AS failed, flatten(list(jars)) AS jars
           FROM ({CLASSPATH_ENTRIES_SQL}) JOIN peer_runs USING (run_id) WHERE exit_code IS NOT NULL GROUP BY ALL),
j AS (SELECT DISTINCT unnest(jars) AS jar FROM c)
SELECT jar, count(*) FILTER (WHERE has) AS n_with, count(*) FILTER (WHERE has AND failed) AS failed_with,
  failed_with / n_with AS rate_with, count(*) FILTER (WHERE NOT has) AS n_without,
  count(*) FILTER (WHERE NOT has AND failed) AS failed_without, failed_without / nullif(n_without, 0) AS rate_without
FROM (SELECT jar, failed, list_contains(jars, jar) AS has FROM j, c) GROUP BY jar
"""

SIMILAR_CRASHES_SQL = f"""
WITH m AS (SELECT run_id, level, split_part(message, chr(10), 1) AS message FROM log_events
           UNION ALL SELECT run_id, level, message FROM ({PARSED_LINES_SQL})),
s AS (SELECT run_id, started_at, list(DISTINCT {TEMPLATE_SQL}) AS t FROM m JOIN peer_runs USING (run_id)
      WHERE exit_code <> 0 AND level IN ('ERROR', 'FATAL') AND message IS NOT NULL GROUP BY run_id, started_at),
p AS (SELECT a.run_id, b.run_id AS match_run_id, b.started_at, len(list_intersect(a.t, b.t)) AS n_shared,
        n_shared / (len(a.t) + len(b.t) - n_shared) AS similarity
      FROM s a JOIN s b ON b.started_at < a.started_at)
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY similarity DESC, started_at DESC, match_run_id) AS INTEGER) AS rank,
  match_run_id, n_shared, similarity
FROM p WHERE n_shared > 0 QUALIFY rank <= 3
"""
