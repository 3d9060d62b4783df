"""Wall-clock times mean the same in every session time zone, also where that zone skips an hour."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from peerscope.functions.layout import render_line
from peerscope.functions.timeutil import HOUR_US, diff_us, epoch_us, floor_ts, time_of_day


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_hours_lags_and_lines_in_a_skipped_hour(spark, zone):
    ts = F.lit("2026-03-08 02:30:00.007123").cast("timestamp_ntz")
    later = F.lit("2026-03-08 03:30:00").cast("timestamp_ntz")
    row = spark.range(1).select(
        floor_ts(ts, HOUR_US).alias("hour"),
        diff_us(later, ts).alias("lag"),
        diff_us(ts, later).alias("back"),
        epoch_us(ts).alias("us"),
        time_of_day(ts).alias("clock"),
        time_of_day(later).alias("full_second"),
        render_line(F.lit("INFO"), ts, F.lit("main"), F.lit("a.B"), F.lit(7), F.lit("up")).alias("line"),
    ).first()
    assert row["hour"] == dt.datetime(2026, 3, 8, 2)
    assert row["lag"] == 3_599_992_877 == -row["back"]
    assert row["us"] == (dt.datetime(2026, 3, 8, 2, 30, 0, 7123) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    assert (row["clock"], row["full_second"]) == ("02:30:00,007", "03:30:00,000")
    assert row["line"] == "[INFO ]02:30:00,007, [main:B@7], up"
