"""Exports with stand-ins for addresses: what counts as one, and numbers that last."""

import datetime as dt
import os

from peerscope.plans.sharing import ADDRESSES, write_shareable_logs
from peerscope.schema import LOG_EVENTS


def _events(spark, messages, first=0):
    at = lambda i: dt.datetime(2026, 3, 2, 8) + dt.timedelta(hours=i)
    rows = [(first + i, 1, None, at(i), "INFO", "t", "a.B", None, m, at(i)) for i, m in enumerate(messages)]
    return spark.createDataFrame(rows, LOG_EVENTS)


def _messages(lines):
    return [r["line"].split("], ", 1)[1] for r in lines.orderBy("event_id").collect()]


def test_stand_ins_last_from_one_export_to_the_next(spark, scratch):
    folder = lambda name: os.path.join(scratch, name)
    # Made-up addresses, and chains of digits that are none.
    texts = ["10.0.0.2:80 to 10.0.0.1", "10.0.0.1.", "1.2.3.4.5 1234.1.1.1 1.1.1.1234 1..2.3.4", "v10.0.0.10\n10.0.0.2", None]
    lines = write_shareable_logs(_events(spark, texts), folder("a"), folder("a-addresses"))
    assert _messages(lines) == ["addr-1:80 to addr-2", "addr-2.", texts[2], "vaddr-3\naddr-1", ""]

    earlier = spark.read.schema(ADDRESSES).parquet(folder("a-addresses"))
    lines = write_shareable_logs(_events(spark, ["9.9.9.9 10.0.0.1", "8.8.8.8"]), folder("b"), folder("b-addresses"), earlier)
    assert _messages(lines) == ["addr-4 addr-2", "addr-5"]
    assert spark.read.parquet(folder("b-addresses")).count() == 5
    assert "10.0" not in "".join(r["value"] for r in spark.read.text(folder("a")).collect())
