"""Every exact job against its expected-result SQL (DuckDB over the same Parquet files).

Runs on the sf0.01 tables and on the small tables with nulls, repeated rows
and repeated keys.
"""

import os

import pytest

from compare import diff, duck, rows_of_spark
from peerscope.plans import captured, combined, common, config, export, failures, learn, runs

# Jobs that take the stored table of parsed lines in place of the captured ones.
OVER_PARSED_LINES = [
    captured.ingest_rows, captured.level_counts_per_peer, captured.noisiest_threads, captured.first_error_per_run,
    captured.run_summary, captured.query_logs_at_level, captured.sample_lines_by_level, captured.unparsed_line_kinds,
    captured.classpath_entries, captured.classpath_jar_drift, captured.capture_validation, captured.repeated_line_collapse,
    captured.out_of_order_lines, captured.dated_records, captured.captured_timeline_merge, captured.stack_trace_grouping,
    captured.top_exception_classes, captured.stack_signature_counts, combined.unified_log_table, failures.failure_rate_by_jar,
    export.rebuild_records_from_output, runs.reference_integrity, learn.line_anomaly_scoring, failures.similar_crashes,
]

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections(data_dir):
    return {f: duck(os.path.join(data_dir, f)) for f in FOLDERS}


@pytest.fixture(scope="module")
def parsed(spark, data_dir):
    return captured.parsed_lines_table(spark, os.path.join(data_dir, "odd"))


@pytest.mark.parametrize("job", OVER_PARSED_LINES, ids=lambda job: job.__name__)
def test_stored_lines_replace_captured_ones(spark, data_dir, parsed, monkeypatch, job):
    root = os.path.join(data_dir, "odd")
    expected = rows_of_spark(job(spark, root))
    monkeypatch.setattr(common, "log_parse", None)  # nothing is parsed again
    assert rows_of_spark(job(spark, root, parsed=parsed)) == expected
