"""Result tables kept current by streaming aggregations, as an append-only change log.

Each micro-batch appends the rows its aggregation updated, tagged with the
batch id; the table's value for a key is its row from the highest batch. A
batch replayed after a failure appends the same rows again, which the read
collapses, so the log is exactly-once in effect without rewriting anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_changes(batch: DataFrame, batch_id: int, path: str) -> None:
    batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)


def latest(spark: SparkSession, path: str, keys: Sequence[str], schema=None) -> DataFrame:
    """Current table: for each key, the row written by the highest batch."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    log = reader.parquet(path)
    values = [c for c in log.columns if c not in (*keys, "_batch")]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
