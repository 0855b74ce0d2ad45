"""A ledger of changes that must apply once to each version of a table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenscope.session import checkpoint_root

_ENTRY = "change string, version string, result string, applied_at timestamp"


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def version_of(table: DataFrame) -> str:
    """A text that changes with the files behind a table: their paths, sizes and times. Reads no column."""
    file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = table.select(file.alias("file")).distinct()
    return str(tuple(files.select(F.count("*"), F.expr("bit_xor(xxhash64(file))")).first()))


class Ledger:
    """Which changes ran on which version of a table, and where each left its result.

    Entries are only ever added. The ledger lies in the shared work folder unless a path is given, so separate runs see it.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or f"{checkpoint_root(spark)}/ledger"

    def result(self, change: str, version: str) -> str | None:
        """Where this change left its result, if it ran and the result is still there."""
        if not path_exists(self.spark, self.path):
            return None
        same = self.spark.read.schema(_ENTRY).parquet(self.path).where((F.col("change") == change) & (F.col("version") == version))
        found = same.select(F.max_by("result", "applied_at")).first()[0]
        return found if found and path_exists(self.spark, found) else None

    def record(self, change: str, version: str, result: str) -> None:
        self.spark.createDataFrame([(change, version, result, dt.datetime.now(dt.timezone.utc))], _ENTRY).coalesce(1).write.mode("append").parquet(self.path)
