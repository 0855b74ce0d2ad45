"""Shared pieces of the streaming jobs: sources, idempotent batch sinks, final views.

Sinks write each micro-batch to its own ``batch_id=<n>`` folder with overwrite, so
a micro-batch replayed after a failure replaces its own output instead of adding a
second copy. The checkpoint records which batches are committed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tokenscope.sources.ledger import path_exists


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the ``<name>.parquet`` dataset: one file, or a folder in which files of any name arrive."""
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern that fits only this name: the source takes a single file by pattern only.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Write one micro-batch's output to its own folder (replays overwrite it)."""
    path = f"{root}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return path


def read_batches(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    """All written micro-batches under ``root`` (optionally only those before a batch id)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("long"))
    # The schema is given, as the first batch may have been stopped before it wrote a file.
    df = spark.read.schema(StructType([*schema, StructField("batch_id", LongType())])).parquet(root)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def latest_per_key(updates: DataFrame, keys: list[str], values: list[str], order: Column) -> DataFrame:
    """The last update of every key: the final state of an update-mode aggregation."""
    g = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("_v"))
    return g.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
