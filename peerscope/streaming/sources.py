"""Streaming sources with declared schemas (a file stream never infers one)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from peerscope.schema import LOG_EVENTS
from peerscope.session import small_file_session

def event_stream(
    spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Collector records arriving as Parquet files in ``folder`` (optionally only files matching ``glob``)."""
    reader = spark.readStream.schema(LOG_EVENTS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def capture_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of captured stdout files appearing under ``folder/peer_id=<n>/``, split at LF only."""
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("peer_id", T.IntegerType())])
    reader = small_file_session(spark).readStream.schema(schema).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)
