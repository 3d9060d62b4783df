"""The archive of collector records: exact messages, templates stored once, single days."""

import datetime as dt
import os

from peerscope.plans.archive import read_archive, write_archive
from peerscope.schema import LOG_EVENTS

# Made-up messages, some of which contain what a template puts in place of numbers.
MESSAGES = [
    None, "", "10x5 in 007 ms", "<num>", "took <num> or 3", "<hex>0x1F<num>", "0x", "0xg 0x0", "<<num>>5<", "5<num", "tail 9",
    "a\nb 1\r", " ٣ 3", "$1 \\1 {0}",
]


def test_every_message_is_restored(spark, scratch):
    day = lambda i: dt.datetime(2026, 3, 2 + i % 2, 12)
    rows = [(i, 1, None, day(i), "info ", "t", "a.B", None, message, day(i)) for i, message in enumerate(MESSAGES)]
    late = [(2, 1, None, day(2), "info ", "t", "a.B", None, "10x5 in 007 ms", day(2) + dt.timedelta(hours=1))]
    path = os.path.join(scratch, "archive")
    write_archive(spark.createDataFrame(rows + late, LOG_EVENTS), path)

    back = read_archive(spark, path).select(*LOG_EVENTS.fieldNames()).collect()
    assert sorted(map(tuple, back)) == rows
    one_day = read_archive(spark, path, [dt.date(2026, 3, 3)]).collect()
    assert sorted(r["event_id"] for r in one_day) == list(range(1, len(rows), 2))
    found = read_archive(spark, path).where("event_id = 2").first()
    assert (found["template"], found["fills"]) == ("<num><hex> in <num> ms", ["1", "0x5", "007"])
    templates = [r["template"] for r in spark.read.parquet(f"{path}/templates").collect()]
    assert len(templates) == len(set(templates))
    assert "message" not in spark.read.parquet(f"{path}/records").columns
