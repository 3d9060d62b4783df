"""The command-line runner writes a job's result as Parquet."""

import os

from peerscope.__main__ import main


def test_cli_writes_job_result(spark, data_dir, scratch):
    out = os.path.join(scratch, "errors")
    main(["collector.errors_per_peer_hour", os.path.join(data_dir, "sf0.001"), out])
    written = spark.read.parquet(out)
    assert written.columns == ["peer_id", "hour", "n_error", "n_fatal"]
    assert written.count() > 0
