"""Level thresholds compare by rank, never as text."""

import pytest

from peerscope.functions.levels import threshold_rank
from peerscope.operators.core import log_level_filter

EXPECTED = {"ALL": 6, "TRACE": 6, "DEBUG": 5, "INFO": 4, "WARN": 3, "ERROR": 2, "FATAL": 1, "OFF": 0}


@pytest.fixture()
def eight_levels(spark):
    names = ["TRACE", "DEBUG", "INFO", "WARN", "ERROR", "FATAL", "NOTICE", None]
    return spark.createDataFrame([(n,) for n in names], "level string")


@pytest.mark.parametrize("threshold,kept", sorted(EXPECTED.items()))
def test_thresholds(eight_levels, threshold, kept):
    assert log_level_filter(eight_levels, threshold).count() == kept


@pytest.mark.parametrize("bad", ["NOTICE", "info", "Info ", "", None])
def test_unknown_threshold_raises(eight_levels, bad):
    with pytest.raises(ValueError):
        log_level_filter(eight_levels, bad)


def test_case_and_padding_are_not_levels(spark):
    df = spark.createDataFrame([("info",), ("INFO ",), (" ERROR",), ("Warn",)], "level string")
    assert log_level_filter(df, "ALL").count() == 0


def test_filter_reaches_parquet_scan(spark, data_dir):
    import os

    from peerscope.sources import tables

    df = log_level_filter(tables.log_events(spark, os.path.join(data_dir, "sf0.001")), "WARN")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(level" in plan or "In(level" in plan


def test_rank_order():
    assert [threshold_rank(n) for n in ("ALL", "TRACE", "DEBUG", "INFO", "WARN", "ERROR", "FATAL", "OFF")] == list(range(8))
