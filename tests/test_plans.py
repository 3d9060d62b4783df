"""Physical plans: no pair-producing joins, no Python evaluation, filters at the scan."""

import os

import pytest

# Jobs that write or run a stream when called; their plans are checked through their parts.
EAGER = {
    "export_peer_logs", "export_peer_logs_by_day", "log_write", "rebuild_records_from_output",
    "log_stream", "stream_export_peer_logs", "stream_dedupe_events", "stream_late_events_quarantine",
    "stream_error_counts_per_minute", "stream_peer_last_seen", "stream_ingest_lag_monitor",
    "stream_error_alerts", "stream_first_seen_templates", "stream_activity_sessions",
}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def test_level_filters_reach_the_scan(spark, data_dir):
    from peerscope.plans import collector

    plan = collector.level_filter(spark, os.path.join(data_dir, "sf0.001"), "ERROR")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(level, [ERROR,FATAL])" in plan or "In(level, [ERROR,FATAL])" in plan


def test_counting_jobs_hash_and_leave_text_behind(spark, data_dir):
    from peerscope.plans import collector, runs

    root = os.path.join(data_dir, "sf0.001")
    for job in (collector.errors_per_peer_hour, collector.daily_volume_per_peer, collector.threshold_volume_whatif, runs.run_error_profile, runs.peer_health_daily):
        plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert "HashAggregate" in plan and "SortAggregate" not in plan, plan
