"""Streaming jobs. Each takes a streaming DataFrame and output/checkpoint folders,
starts the query and returns the :class:`StreamingQuery`.

Exactly-once: file sinks commit through their ``_spark_metadata`` log, and
``foreachBatch`` writers are idempotent per batch id (change logs, or appends
guarded by an anti-join on what was already written), so a restart from the
checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from peerscope.functions.layout import render_line
from peerscope.functions.levels import ERROR_LEVELS, at_or_above, threshold_rank
from peerscope.functions.templates import message_template
from peerscope.functions.timeutil import HOUR_US, MINUTE_US, diff_us, floor_ts
from peerscope.operators.core import parse_lines
from peerscope.operators.sequence import time_block
from peerscope.sources.keyed_table import by_folder, path_exists
from peerscope.streaming.changelog import append_changes


def _start(writer, available_now: bool, processing_time: str | None):
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer


def _text_sink(lines: DataFrame, path: str, checkpoint: str, available_now: bool, processing_time: str | None):
    writer = (
        lines.writeStream.format("text")
        .outputMode("append")
        .partitionBy("peer_id")
        .option("lineSep", "\n")
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, available_now, processing_time).start(path)


def _record_sink(lines: DataFrame, path: str, checkpoint: str, available_now: bool, processing_time: str | None):
    """Rendered lines as Parquet rows, one per record: a message with LF stays one row here."""
    writer = (
        lines.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("peer_id")
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, available_now, processing_time).start(path)


def log_stream(
    records: DataFrame,
    path: str,
    checkpoint: str,
    min_level: str = "INFO",
    available_now: bool = False,
    processing_time: str | None = None,
    record_path: str | None = None,
) -> list[StreamingQuery]:
    """Stateless: keep records at or above ``min_level``, render them, append text per peer.

    With ``record_path``, a second query also appends the lines as Parquet
    rows (one per record) for querying; each query has its own checkpoint
    under ``checkpoint``.
    """
    threshold_rank(min_level)
    lines = records.where(at_or_above("level", min_level)).select("peer_id", render_line().alias("line"))
    out = [_text_sink(lines, path, f"{checkpoint}/text", available_now, processing_time)]
    if record_path:
        out.append(_record_sink(lines, record_path, f"{checkpoint}/records", available_now, processing_time))
    return out


def write_batch_partition(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet", partition_by=()) -> None:
    """Write one micro-batch's rows under ``batch=<id>`` partitions, replacing only those.

    Dynamic partition overwrite makes the write idempotent: a batch replayed
    after a failure rewrites exactly the partitions it wrote before.
    """
    (
        (by_folder(df, *partition_by) if partition_by else df)
        .withColumn("batch", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("lineSep", "\n")
        .partitionBy(*partition_by, "batch")
        .format(fmt)
        .save(path)
    )


def unseen(batch_rows: DataFrame, key, seen_path: str, batch_id: int, part: str | None = None) -> DataFrame:
    """Rows whose ``key`` (a column or list of columns) no earlier batch recorded under ``seen_path``.

    Only partitions ``batch < id`` count, so replaying batch ``id`` sees the
    same history as its first attempt. With ``part``, a column that equal keys share
    and that ``seen_path`` is partitioned by, only the partitions that the batch
    touches are read. The schema is given, as all batches so far may have been
    empty.
    """
    spark = batch_rows.sparkSession
    if not path_exists(spark, seen_path):
        return batch_rows
    keys = [key] if isinstance(key, str) else list(key)
    schema = T.StructType([batch_rows.schema[k] for k in [*keys, *([part] if part else [])]]).add("batch", "long")
    seen = spark.read.schema(schema).parquet(seen_path).where(F.col("batch") < batch_id)
    if part:
        seen = seen.where(F.col(part).isin([row[0] for row in batch_rows.select(part).distinct().collect()]))
    return batch_rows.join(seen.select(*keys), keys, "left_anti")


def first_of_batch(batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Each key's earliest row in one micro-batch."""
    others = [c for c in batch.columns if c not in keys]
    first = batch.groupBy(*keys).agg(F.min_by(F.struct(*others), F.struct(*order)).alias("_row"))
    return first.select(*keys, "_row.*").select(*batch.columns)


def export_stream(
    records: DataFrame,
    path: str,
    checkpoint: str,
    min_level: str = "INFO",
    available_now: bool = False,
    processing_time: str | None = None,
    record_path: str | None = None,
) -> StreamingQuery:
    """Like :func:`log_stream`, but each event is written once however often it is delivered.

    Each batch's earliest copies pass unless an earlier batch had the event;
    the ids seen are kept by event day under ``<checkpoint>/seen``, so a batch
    reads those of its own days, and no clock decides what is late. The level test comes after, so the first arrival decides, as in the
    batch export, and only lines that pass it are rendered. Each
    micro-batch writes its text under ``<path>/peer_id=<n>/batch=<id>/`` (and,
    with ``record_path``, Parquet rows, one per record), replacing only its
    own partitions, so a replayed batch rewrites exactly what it wrote.
    """
    threshold_rank(min_level)
    line = F.when(at_or_above("level", min_level), render_line())
    rendered = records.select("event_id", "ingest_ts", "peer_id", F.to_date("ts").alias("day"), line.alias("line"))

    def write(batch: DataFrame, batch_id: int) -> None:
        earliest = first_of_batch(batch, ["event_id"], ["ingest_ts"]).persist()
        first = unseen(earliest, "event_id", f"{checkpoint}/seen", batch_id, "day").persist()
        try:
            lines = first.where("line IS NOT NULL").select("peer_id", "line")
            write_batch_partition(lines, path, batch_id, "text", ("peer_id",))
            if record_path:
                write_batch_partition(lines, record_path, batch_id, "parquet", ("peer_id",))
            write_batch_partition(first.select("event_id", "day"), f"{checkpoint}/seen", batch_id, partition_by=("day",))
        finally:
            first.unpersist()
            earliest.unpersist()

    writer = rendered.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint}/query")
    return _start(writer, available_now, processing_time).start()


def ingest_stream(
    captures: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Parse captured lines as their files arrive and append them to a Parquet table by peer."""
    parsed = parse_lines(captures, "value", keep=["peer_id"])
    writer = (
        parsed.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("peer_id")
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, available_now, processing_time).start(table_path)


def late_events_quarantine(
    records: DataFrame,
    main_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    limit_us: int = HOUR_US,
    available_now: bool = False,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Route rows arriving more than ``limit_us`` after their event time to a quarantine table.

    Two file-sink queries over the same source, one per side of the
    predicate, each with its own checkpoint: every row lands in exactly one.
    """
    cols = ["event_id", "peer_id", "ts", "ingest_ts", "level", "message"]
    late = diff_us("ingest_ts", "ts") > F.lit(limit_us)
    out = []
    for name, pred, path in (("main", ~late, main_path), ("quarantine", late, quarantine_path)):
        writer = (
            records.where(pred).select(*cols).writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", f"{checkpoint_root}/{name}")
        )
        out.append(_start(writer, available_now, processing_time).start(path))
    return out


def dedupe_stream(
    records: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Pass each event downstream once, as its earliest arrival, to an append-only Parquet table.

    The table itself says which events have passed. It is partitioned by event
    day, so a batch only reads the days it touches. A replayed batch replaces its
    own part of it, so a restart neither loses nor repeats an event.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        first = first_of_batch(batch.withColumn("day", F.to_date("ts")), ["event_id"], ["ingest_ts"]).persist()
        try:
            write_batch_partition(unseen(first, "event_id", path, batch_id, "day"), path, batch_id, partition_by=("day",))
        finally:
            first.unpersist()

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, available_now, processing_time).start()


def _changelog_query(agg: DataFrame, path: str, checkpoint: str, available_now: bool, processing_time: str | None):
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(lambda df, i: append_changes(df, i, path))
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, available_now, processing_time).start()


def _distinct_errors(records: DataFrame) -> DataFrame:
    return records.dropDuplicates(["event_id"]).where(F.col("level").isin(*ERROR_LEVELS))


def error_counts_per_minute(
    records: DataFrame, path: str, checkpoint: str, available_now: bool = False, processing_time: str | None = None
) -> StreamingQuery:
    """Per peer and minute of event time: distinct ERROR/FATAL events, kept current in a change log.

    No watermark: a record three days late still updates its minute. State
    is one count per peer-minute plus the seen event ids.
    """
    agg = _distinct_errors(records).groupBy("peer_id", floor_ts("ts", MINUTE_US).alias("minute")).agg(
        F.count(F.lit(1)).alias("n_errors")
    )
    return _changelog_query(agg, path, checkpoint, available_now, processing_time)


def peer_last_seen(
    records: DataFrame, path: str, checkpoint: str, available_now: bool = False, processing_time: str | None = None
) -> StreamingQuery:
    """Per peer: latest event (greatest ts, then event id), its level, and distinct events so far."""
    agg = (
        records.dropDuplicates(["event_id"])
        .groupBy("peer_id")
        .agg(F.max(F.struct("ts", "event_id", "level")).alias("_last"), F.count(F.lit(1)).alias("n_events"))
        .select(
            "peer_id",
            F.col("_last.ts").alias("last_ts"),
            F.col("_last.event_id").alias("last_event_id"),
            F.col("_last.level").alias("last_level"),
            "n_events",
        )
    )
    return _changelog_query(agg, path, checkpoint, available_now, processing_time)


def ingest_lag_monitor(
    records: DataFrame, path: str, checkpoint: str, limit_us: int = HOUR_US, available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Per arrival minute: rows, late rows and the worst lag; every row counts, copies included."""
    lag = diff_us("ingest_ts", "ts")
    agg = records.groupBy(floor_ts("ingest_ts", MINUTE_US).alias("arrival_minute")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(lag > F.lit(limit_us), 1)).alias("n_late"),
        F.max(lag).alias("max_lag_us"),
    )
    return _changelog_query(agg, path, checkpoint, available_now, processing_time)


def error_alerts(
    records: DataFrame,
    counts_path: str,
    alerts_path: str,
    checkpoint: str,
    threshold: int = 5,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Alert once per peer and minute when its distinct error count reaches ``threshold``.

    Counts go to a change log; a pair enters the alert table (partition
    ``batch=<id>`` of the batch that raised it) the first time its count
    reaches the threshold, so a replay raises nothing twice.
    """
    agg = _distinct_errors(records).groupBy("peer_id", floor_ts("ts", MINUTE_US).alias("minute")).agg(
        F.count(F.lit(1)).alias("n_errors")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, batch_id, counts_path)
        new = batch.where(F.col("n_errors") >= threshold).select("peer_id", "minute")
        write_batch_partition(unseen(new, ["peer_id", "minute"], alerts_path, batch_id), alerts_path, batch_id)

    writer = agg.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, available_now, processing_time).start()


def first_seen_templates(
    records: DataFrame, path: str, checkpoint: str, available_now: bool = False, processing_time: str | None = None
) -> StreamingQuery:
    """Emit each message template once, the first time it arrives, with the event that carried it.

    The set of known templates is keyed streaming state, checkpointed with
    the query; among a template's rows in its first batch the earliest
    arrival (then smallest event id) is reported.
    """
    templated = records.where(F.col("message").isNotNull()).select(
        message_template("message").alias("template"), "ingest_ts", "event_id", "peer_id"
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        first = first_of_batch(batch, ["template"], ["ingest_ts", "event_id"])
        first = first.withColumnsRenamed({"ingest_ts": "first_ingest", "event_id": "first_event_id"})
        write_batch_partition(unseen(first, "template", path, batch_id), path, batch_id)

    writer = templated.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, available_now, processing_time).start()


def activity_buckets(
    records: DataFrame, path: str, checkpoint: str, gap_us: int = 30 * MINUTE_US, available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep per-peer activity summaries current: one row per peer and gap-wide time bucket.

    Bucket summaries (least and greatest ts, distinct events) merge by min,
    max and sum whatever the batching, and sessions are cut between buckets
    only (see :func:`peerscope.operators.sequence.gap_sessions`), so late
    events simply update their bucket.
    """
    agg = (
        records.dropDuplicates(["event_id"])
        .groupBy("peer_id", time_block("ts", gap_us).alias("_bucket"))
        .agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"), F.count(F.lit(1)).alias("n_events"))
    )
    return _changelog_query(agg, path, checkpoint, available_now, processing_time)
