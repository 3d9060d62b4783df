"""The core log operators.

* ``log_level_filter`` keeps rows at or above a threshold, comparing by rank;
* ``log_format`` renders records in the console layout;
* ``log_parse`` splits captured lines into typed fields and flags the rest;
* ``distinct_events`` collapses collector redeliveries to one row per event.

All are narrow projections/filters (no shuffle) except ``distinct_events``,
which aggregates on ``event_id`` with a map-side partial aggregate, so even an
event delivered millions of times collapses before the exchange. It hashes if
only numbers and times are carried, and sorts if text is.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from peerscope.functions.layout import fields_from_parts, record_head_ok, render_line, strip_cr, thread_and_colon
from peerscope.functions.levels import at_or_above, level_name, level_rank, threshold_rank


def log_level_filter(df: DataFrame, min_level: str = "INFO", level_col: str = "level") -> DataFrame:
    """Rows whose level is one of the six names and ranks at or above ``min_level``.

    ``min_level`` is ALL, TRACE, DEBUG, INFO, WARN, ERROR, FATAL or OFF (exact
    case); anything else raises ValueError. Null, lower-case, padded and
    unknown levels are dropped. No column is changed.
    """
    threshold_rank(min_level)
    return df.where(at_or_above(level_col, min_level))


def log_format(records: DataFrame, keep: Iterable[str] = ("peer_id",)) -> DataFrame:
    """``keep`` columns plus ``line``: each record rendered in the console layout."""
    return records.select(*keep, render_line().alias("line"))


def parse_lines(lines: DataFrame, line_col: str = "line", keep: Iterable[str] = ()) -> DataFrame:
    """``keep`` columns, ``line`` (one trailing CR removed), ``parsed`` and the six fields.

    Two projections: the first runs the two pattern tests once per line and
    keeps the thread prefix; the second derives every field from it with
    string splits (Catalyst keeps the expensive column computed once).
    """
    keep = list(keep)
    clean = strip_cr(F.col(line_col))
    staged = lines.select(*keep, clean.alias("line")).select(
        *keep, "line", record_head_ok("line").alias("_head"), thread_and_colon("line").alias("_tc")
    )
    parsed = F.col("_head") & (F.col("_tc") != "")
    staged = staged.select(*keep, "line", "_tc", parsed.alias("parsed"))
    fields = fields_from_parts("line", "_tc", "parsed")
    return staged.select(*keep, "line", "parsed", *[c.alias(n) for n, c in fields.items()])


def log_parse(lines: DataFrame, keep: Iterable[str] | None = None, line_col: str = "line") -> DataFrame:
    """One row per input line: the line without one trailing CR, ``parsed`` and six typed fields.

    Lines that do not follow the layout are kept with ``parsed = false`` and
    null fields. ``keep`` defaults to every input column except the line.
    """
    if keep is None:
        keep = [c for c in lines.columns if c != line_col]
    return parse_lines(lines, line_col, keep)


def distinct_events(
    events: DataFrame, columns: Iterable[str] | None = None, where: Column | None = None, known_levels: bool = False
) -> DataFrame:
    """One row per ``event_id``: the values of its earliest delivery.

    Only rows equal in (event_id, ingest_ts) are guaranteed identical, so the
    event is represented by its first arrival, chosen with ``min_by`` (copies
    collapse map-side before the shuffle, so an event delivered very often
    costs no more than one delivered once). Only ``columns`` (plus
    ``event_id``) are carried. ``where`` may use any column of ``events`` and
    judges the earliest delivery: an event whose first copy fails is left out
    even if a later one passes. Copies that fail travel without their values.

    With ``known_levels``, a ``level`` that is none of the six names becomes
    null. It then travels as a number, and a job that carries no other text is
    hash-aggregated instead of sorted.
    """
    cols = [c for c in (columns or events.columns) if c not in ("event_id", "ingest_ts")]
    passes = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    values = {c: level_rank(c) if known_levels and c == "level" else F.col(c) for c in cols}
    if where is not None:
        values = {c: F.when(passes, value) for c, value in values.items()}
    rows = events.select("event_id", "ingest_ts", passes.alias("_passes"), *[v.alias(c) for c, v in values.items()])
    carried = ["_passes", *cols]
    if any(isinstance(rows.schema[c].dataType, StringType) for c in cols):
        first = rows.groupBy("event_id").agg(F.min_by(F.struct(*carried), "ingest_ts").alias("_e")).select("event_id", "_e.*")
    else:
        first = rows.groupBy("event_id").agg(*[F.min_by(c, "ingest_ts").alias(c) for c in carried])
    names = {c: level_name(c) if known_levels and c == "level" else F.col(c) for c in cols}
    return first.where("_passes").select("event_id", *[v.alias(c) for c, v in names.items()])


def first_arrivals(events: DataFrame) -> DataFrame:
    """One row per ``event_id`` with every column of its earliest delivery."""
    others = [c for c in events.columns if c != "event_id"]
    rep = events.groupBy("event_id").agg(F.min_by(F.struct(*others), "ingest_ts").alias("_e"))
    return rep.select("event_id", *[F.col(f"_e.{c}").alias(c) for c in others]).select(*events.columns)
