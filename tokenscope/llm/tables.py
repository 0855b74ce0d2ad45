"""Small helpers shared by the text jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenscope.session import checkpoint_root, new_work_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder that holds a ``<name>.parquet`` dataset per table."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def groups_for(spark: SparkSession, per_partition: int) -> int:
    """A number of groups that follows the session's shuffle partitions.

    The partition count is the one setting that a deployment scales with its data, so
    groups keep their size as the data grows.
    """
    return per_partition * int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_of(groups: int, *columns: Column | str) -> Column:
    """A group number from the hash of some columns; equal rows share a group."""
    return F.pmod(F.xxhash64(*columns), F.lit(groups)).cast("int")


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of the frame has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def materialize(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back, which cuts its lineage."""
    spark = frame.sparkSession
    checkpoint_root(spark)
    path = new_work_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
