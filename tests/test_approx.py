"""Approximate jobs against their exact counterparts and stated error bounds."""

import math
import os

from pyspark.sql import functions as F

from peerscope.functions.templates import message_template
from peerscope.operators.core import distinct_events
from peerscope.plans import captured, collector
from peerscope.sources import tables


def _templated(spark, root):
    ev = distinct_events(tables.log_events(spark, root), ["peer_id", "ts", "logger", "message"],
                         F.col("message").isNotNull())
    return ev.withColumn("template", message_template("message"))


def test_distinct_templates_within_bound(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    exact = {
        (r["peer_id"], r["day"]): (r["n"], r["d"])
        for r in _templated(spark, root)
        .groupBy("peer_id", F.to_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("template").alias("d"))
        .collect()
    }
    rows = collector.distinct_templates_approx(spark, root).collect()
    assert len(rows) == len(exact)
    good = 0
    for r in rows:
        n, d = exact[(r["peer_id"], r["day"])]
        assert r["n_events"] == n
        assert 1 <= r["est_templates"] <= n
        good += abs(r["est_templates"] - d) <= max(1, 0.05 * d)
    assert good >= 0.95 * len(rows)


def test_length_quantiles_within_rank_bound(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    lengths = {}
    for r in _templated(spark, root).select("logger", F.char_length("message").alias("n")).collect():
        lengths.setdefault(r["logger"], []).append(r["n"])
    for r in collector.message_length_quantiles_approx(spark, root).collect():
        xs = sorted(lengths[r["logger"]])
        assert r["n"] == len(xs)
        for q, v in ((0.5, r["p50"]), (0.99, r["p99"])):
            slack = 0.01 * len(xs) + 1
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions and any(abs(p - q * len(xs)) <= slack for p in positions)


def test_heavy_hitters_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    counts = {r["template"]: r["n"] for r in _templated(spark, root).groupBy("template").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    got = {r["template"]: r["est_count"] for r in collector.heavy_hitter_templates_approx(spark, root).collect()}
    for t, f in counts.items():
        if f >= 0.01 * total:
            assert t in got
        if f < 0.005 * total:
            assert t not in got
    for t, est in got.items():
        assert abs(est - counts[t]) <= 0.005 * total


def test_sample_is_stratified_and_repeatable(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    frac = 0.01
    sample = captured.sample_lines_by_level(spark, root, fraction=frac)
    again = captured.sample_lines_by_level(spark, root, fraction=frac)
    keys = {(r["run_id"], r["line_pos"]) for r in sample.collect()}
    assert keys == {(r["run_id"], r["line_pos"]) for r in again.collect()}
    per_level = {r["level"]: r["count"] for r in sample.groupBy("level").count().collect()}
    population = {
        r["level"]: r["count"]
        for r in captured.query_logs_at_level(spark, root, "ALL").groupBy("level").count().collect()
    }
    for level, n in population.items():
        k = per_level.get(level, 0)
        assert abs(k - frac * n) <= 4 * math.sqrt(frac * (1 - frac) * n) + 1, (level, k, n)
