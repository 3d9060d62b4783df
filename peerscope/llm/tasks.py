"""Run Arrow batch functions of this package in Spark's Python workers."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Let the workers of this application import the package, wherever they run."""
    context = spark.sparkContext
    if context.applicationId not in _sent:
        root = Path(__file__).resolve().parents[2]
        archive = shutil.make_archive(tempfile.mkdtemp() + "/peerscope", "zip", root, "peerscope")
        context.addPyFile(archive)
        _sent.add(context.applicationId)


def map_batches(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` with the package at hand in the workers."""
    send_package(rows.sparkSession)
    return rows.mapInArrow(function, schema)
