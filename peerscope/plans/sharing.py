"""Exports for readers outside, in which stand-ins take the place of network addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.functions.layout import render_line
from peerscope.functions.levels import at_or_above
from peerscope.functions.timeutil import HOUR_US
from peerscope.operators.core import distinct_events
from peerscope.operators.sequence import row_numbers, time_block
from peerscope.plans.common import DISTINCT_EVENTS_SQL, RENDER_SQL, small
from peerscope.session import fresh_dir, work_root
from peerscope.sources import tables
from peerscope.sources.text import log_write

# Four groups of one to three digits joined by dots that are not part of a longer such chain.
ADDRESS_PATTERN = r"(?<![0-9])(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])"
ADDRESSES = "address string, n long"


def write_shareable_logs(
    events: DataFrame, path: str, addresses_path: str, earlier: DataFrame | None = None, min_level: str = "INFO"
) -> DataFrame:
    """Write rendered lines per peer under ``path`` with each address replaced by ``addr-<n>``.

    Addresses are numbered in the order in which they first appear, by time,
    event and place in the line. Those in ``earlier``, the address table of an
    earlier export, keep their numbers, and new ones follow the highest. The
    table for this export, earlier addresses included, is written to
    ``addresses_path``; keep it away from whoever gets the lines. Neither
    folder may exist. Returns ``event_id, peer_id, line``.
    """
    spark = events.sparkSession
    work_root(spark)
    columns = ["peer_id", "ts", "level", "thread", "logger", "line_no", "message"]
    kept = distinct_events(events, columns, at_or_above("level", min_level))
    kept = kept.select("event_id", "peer_id", "ts", render_line().alias("line")).checkpoint()
    found = F.posexplode(F.regexp_extract_all("line", F.lit(ADDRESS_PATTERN), F.lit(0))).alias("place", "address")
    found = kept.select("event_id", "ts", found)

    known = spark.createDataFrame([], ADDRESSES) if earlier is None else earlier.select("address", F.col("n").cast("long"))
    highest = known.agg(F.max("n")).first()[0] or 0
    new = found.groupBy("address").agg(F.min(F.struct("ts", "event_id", "place")).alias("first"))
    new = new.join(known, "address", "left_anti").select("address", "first.*")
    new = row_numbers(new, [], ["ts", "event_id", "place"], "n", time_block("ts", HOUR_US))
    known.union(new.select("address", F.col("n") + highest)).write.parquet(addresses_path)

    numbers = small(spark.read.schema(ADDRESSES).parquet(addresses_path))
    names = found.join(numbers, "address").groupBy("event_id").agg(F.sort_array(F.collect_list(F.struct("place", "n"))).alias("names"))
    between = F.split("line", ADDRESS_PATTERN, -1)
    filled = F.zip_with(between, "names", lambda text, name: F.concat(text, F.coalesce(F.concat(F.lit("addr-"), name["n"]), F.lit(""))))
    line = F.when(F.col("names").isNull(), F.col("line")).otherwise(F.array_join(filled, ""))
    lines = kept.join(names, "event_id", "left").select("event_id", "peer_id", line.alias("line"))
    log_write(lines, path)
    return lines


def shareable_log_export(spark: SparkSession, root: str, out: str | None = None, addresses: str | None = None) -> DataFrame:
    """Export the collector's records for outsiders; by default to fresh work folders."""
    out, addresses = out or fresh_dir(spark, "shareable"), addresses or fresh_dir(spark, "addresses")
    return write_shareable_logs(tables.log_events(spark, root), out, addresses)


# Expected result (DuckDB), used by the tests: chains of digits and dots are cut out, and those that are addresses numbered.
SHAREABLE_LOG_EXPORT_SQL = rf"""
WITH l AS (SELECT event_id, peer_id, ts, {RENDER_SQL} AS line
           FROM ({DISTINCT_EVENTS_SQL}) WHERE level IN ('INFO', 'WARN', 'ERROR', 'FATAL')),
c AS (SELECT *, string_split(regexp_replace(line, '([0-9]+(?:\.[0-9]+)*)', '{chr(1)}\1{chr(1)}', 'g'), '{chr(1)}') AS parts FROM l),
p AS (SELECT event_id, peer_id, ts, unnest(parts) AS part, generate_subscripts(parts, 1) AS i FROM c),
f AS (SELECT part, ts, event_id, i FROM p WHERE regexp_full_match(part, '[0-9]{{1,3}}(\.[0-9]{{1,3}}){{3}}')
      QUALIFY row_number() OVER (PARTITION BY part ORDER BY ts, event_id, i) = 1),
a AS (SELECT part, row_number() OVER (ORDER BY ts, event_id, i) AS n FROM f)
SELECT event_id, peer_id, string_agg(coalesce('addr-' || n, part), '' ORDER BY i) AS line
FROM p LEFT JOIN a USING (part) GROUP BY event_id, peer_id
"""
