"""Learned and scored jobs: held-out quality, shapes and invariants."""

import math
import os

from pyspark.sql import functions as F

from peerscope.plans import learn
from peerscope.sources import tables


def test_failure_prediction_beats_base_rate(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    scores = learn.run_failure_prediction(spark, root)
    runs = tables.peer_runs(spark, root).select("run_id", "exit_code")
    rows = scores.join(runs, "run_id").collect()
    assert len({r["run_id"] for r in rows}) == len(rows)
    assert all(0.0 <= r["p_fail"] <= 1.0 for r in rows)
    labeled = [(r["p_fail"], 1.0 if r["exit_code"] != 0 else 0.0) for r in rows if r["exit_code"] is not None]
    base = sum(y for _, y in labeled) / len(labeled)

    def loss(p, y):
        p = min(max(p, 1e-12), 1 - 1e-12)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model = sum(loss(p, y) for p, y in labeled) / len(labeled)
    prior = sum(loss(base, y) for _, y in labeled) / len(labeled)
    assert model <= 0.98 * prior, (model, prior)


def test_failure_prediction_scores_every_run_with_events(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    scored = {r["run_id"] for r in learn.run_failure_prediction(spark, root).collect()}
    ev = tables.log_events(spark, root).where(F.col("run_id").isNotNull()).select("run_id").distinct()
    known = tables.peer_runs(spark, root).select("run_id")
    expected = {r["run_id"] for r in ev.join(known, "run_id").collect()}
    assert scored == expected


def test_template_clusters_cover_each_template_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = learn.template_clustering(spark, root).collect()
    templates = [r["template"] for r in rows]
    assert len(templates) == len(set(templates))
    by_cluster = {}
    for r in rows:
        by_cluster.setdefault(r["cluster"], []).append(r)
    for cluster, members in by_cluster.items():
        assert cluster == min(m["template"] for m in members)
        assert all(m["n_templates"] == len(members) for m in members)
        assert all(m["cluster_events"] == sum(x["n_events"] for x in members) for m in members)


def test_line_scores_cover_record_lines(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    scored = learn.line_anomaly_scoring(spark, root)
    from peerscope.plans.common import record_lines

    assert scored.count() == record_lines(spark, root).count()
    assert scored.where(F.col("score") <= 0).count() == 0


def test_line_scores_parse_the_lines_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    files = learn.line_anomaly_scoring(spark, root).inputFiles()
    assert files and not any("peer_lines" in file for file in files)


def test_forecast_has_24_hours_per_peer(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    out = learn.log_volume_forecast(spark, root)
    peers = tables.peer_hosts(spark, root).count()
    assert out.count() == 24 * peers
    assert out.where(F.col("forecast") < 0).count() == 0
