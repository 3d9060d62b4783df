"""A compact archive of collector records: message templates once, and for each record what they leave out.

Layout::

    <path>/templates/                   digest and text of each distinct template
    <path>/records/day=<date>/          records without message: digest, and what fills the template's masks

A mask that was already in the message is filled with null, so that it is told
apart from a masked value and every message can be restored exactly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerscope.functions.templates import HEX_MASK, HEX_PATTERN, NUMBER_MASK, message_template
from peerscope.operators.core import first_arrivals
from peerscope.plans.common import DISTINCT_EVENTS_SQL, TEMPLATE_SQL
from peerscope.schema import LOG_EVENTS
from peerscope.session import fresh_dir
from peerscope.sources import tables

MASKS = f"{HEX_MASK}|{NUMBER_MASK}"
# What a template masks, and masks of the message's own. A number ends where a hex value begins.
MASKED = rf"{MASKS}|{HEX_PATTERN}|(?:(?!{HEX_PATTERN})[0-9])+"

OTHER_COLUMNS = [name for name in LOG_EVENTS.fieldNames() if name != "message"]
TEMPLATES = T.StructType([T.StructField("digest", T.BinaryType()), T.StructField("template", T.StringType())])
RECORDS = T.StructType(
    [LOG_EVENTS[name] for name in OTHER_COLUMNS]
    + [T.StructField("digest", T.BinaryType()), T.StructField("fills", T.ArrayType(T.StringType())), T.StructField("day", T.DateType())]
)


def template_fills(message: Column) -> Column:
    """For each mask of the message's template, in order: what it replaces, or null for one that was there before."""
    return F.transform(F.regexp_extract_all(message, F.lit(MASKED), F.lit(0)), lambda piece: F.when(~piece.isin(HEX_MASK, NUMBER_MASK), piece))


def restored_message(template: Column, fills: Column) -> Column:
    """The message that :func:`template_fills` and its template came from."""
    pieces, masks = F.split(template, MASKS, -1), F.regexp_extract_all(template, F.lit(MASKS), F.lit(0))
    parts = F.arrays_zip(pieces.alias("piece"), masks.alias("mask"), fills.alias("fill"))
    return F.array_join(F.transform(parts, lambda p: F.concat(p["piece"], F.coalesce(p["fill"], p["mask"], F.lit("")))), "")


def write_archive(events: DataFrame, path: str) -> None:
    """Archive each distinct event of ``events`` under ``path``, which must not exist yet."""
    digest = F.unhex(F.md5("template")).alias("digest")
    templates = events.select(message_template("message").alias("template")).where("template IS NOT NULL").distinct()
    templates.select(digest, "template").write.mode("errorifexists").parquet(f"{path}/templates")
    records = first_arrivals(events).withColumn("template", message_template("message"))
    records = records.select(*OTHER_COLUMNS, digest, template_fills(F.col("message")).alias("fills"), F.to_date("ts").alias("day"))
    records.write.mode("errorifexists").partitionBy("day").parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str, days: Iterable[dt.date] | None = None) -> DataFrame:
    """Archived events, of some ``days`` or all, as they were, with ``template`` and ``fills``."""
    records = spark.read.schema(RECORDS).parquet(f"{path}/records")
    if days is not None:
        records = records.where(F.col("day").isin(list(days)))
    templates = spark.read.schema(TEMPLATES).parquet(f"{path}/templates")
    records = records.join(templates, "digest", "left")
    message = restored_message(F.col("template"), F.col("fills")).alias("message")
    return records.select(*OTHER_COLUMNS, message, "template", "fills").select(*LOG_EVENTS.fieldNames(), "template", "fills")


def archive_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Archive all collector records and read back their templates, masked values and messages."""
    path = out or fresh_dir(spark, "event-archive")
    write_archive(tables.log_events(spark, root), path)
    values = F.filter("fills", lambda fill: fill.isNotNull()).alias("values")
    return read_archive(spark, path).select("event_id", "template", values, "message")


# Expected result (DuckDB), used by the tests. Hex values are put between marks first, so that numbers end there.
_MARKED_SQL = "regexp_replace(message, '(0x[0-9a-fA-F]+)', '\x01\\1\x01', 'g')"
ARCHIVE_EVENTS_SQL = f"""
SELECT event_id, {TEMPLATE_SQL} AS template, message,
  list_transform(regexp_extract_all({_MARKED_SQL}, '\x01[^\x01]*\x01|[0-9]+'), lambda x: replace(x, '\x01', '')) AS "values"
FROM ({DISTINCT_EVENTS_SQL})
"""
