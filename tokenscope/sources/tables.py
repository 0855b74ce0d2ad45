"""Readers for the stored tables and raw inputs, one Parquet dataset per table.

A folder holds one ``<name>.parquet`` dataset per table. Readers return lazy
DataFrames; filters and column choices of later steps reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokenscope.session import apply_session_conf

TABLES = (
    "file_lines", "log_files", "file_marks", "quota_payloads", "quota_samples",
    "quota_hourly", "agent_sessions", "token_usage", "usage_batch", "price_list",
    "provider_settings", "sync_runs", "probe_attempts",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of a folder."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Attribute access to the tables of one folder: ``Tables(spark, path).token_usage``.

    Opening a folder applies the SQL settings the jobs rely on (UTC session time
    zone, JSON objects with repeated keys accepted), so every job over a folder gives
    the same results whatever session it runs in.
    """

    def __init__(self, spark: SparkSession, folder: str):
        apply_session_conf(spark)
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
