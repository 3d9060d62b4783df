"""Load the log tables from a folder of Parquet files with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from peerscope.schema import TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` (``<root>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def log_events(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "log_events")


def peer_lines(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "peer_lines")


def peer_runs(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "peer_runs")


def peer_hosts(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "peer_hosts")


def peer_conf_lines(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "peer_conf_lines")


def peer_conf_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "peer_conf_snapshots")


def mirror_lines(spark: SparkSession, root: str) -> DataFrame:
    """Captured output of runs that sent their records to the collector as well."""
    return load(spark, root, "mirror_lines")
