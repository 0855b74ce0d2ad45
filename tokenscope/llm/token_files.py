"""Document lengths in flat token files that have no index.

Such a file is a run of token numbers in which an end mark follows each document. Files are listed
with their sizes and cut into blocks; each task reads only its own blocks, so a file may have any size. A document may span any number of
blocks: running totals over the blocks of a file tell each block how many documents ended before it
and where the last one did.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenscope.llm.tables import groups_for, materialize

BLOCK_TOKENS = 1 << 19


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``file`` and ``length`` (in bytes) of all files of a folder; no content is read. The storage must be one that Arrow opens."""
    return spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length")


def open_storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The storage of a file and its path there. Spark's paths aren't escaped, so only the part before the path is read as an address."""
    scheme, colon, rest = uri.partition(":")
    if not colon or "/" in scheme or scheme == "file":
        path = rest if scheme == "file" and colon else uri
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    host, _, path = rest.removeprefix("//").partition("/")
    storage, top = fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{host}/")
    return storage, f"{top.rstrip('/')}/{path}"


def document_lengths(files: DataFrame, end_mark: int, width: int = 2, block: int = BLOCK_TOKENS) -> DataFrame:
    """The documents of each file (``file`` and ``length``): ``file``, ``document`` (from 0), ``start`` (its first token) and ``n_tokens``, without end marks.

    Tokens are little-endian unsigned numbers of ``width`` bytes. Two end marks in a row enclose an empty
    document. Tokens after the last end mark are a document too; half a token at the end of a file is
    ignored. Empty files have no documents. Rows with the same ``file`` must not repeat.
    """
    size = block * width
    numbers = F.sequence(F.lit(0), F.floor((F.col("length") - 1) / size).cast("int"))
    blocks = files.where(F.col("length") >= width).select("file", "length", F.explode(numbers).alias("block"))
    # A fixed number of partitions: by the size of these rows, all blocks would be read in one task.
    blocks = blocks.repartition(groups_for(files.sparkSession, 1), "file", "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, length, i in zip(*(c.to_pylist() for c in batch.columns)):
                storage, path = open_storage(file)
                with storage.open_input_file(path) as source:
                    data = source.read_at(min(size, length - i * size), i * size)
                tokens = np.frombuffer(data, f"<u{width}", len(data) // width)
                found = np.flatnonzero(tokens == end_mark)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([i], pa.int32()), pa.array([len(tokens)], pa.int64()), pa.array([found], pa.list_(pa.int64()))], ["file", "block", "tokens", "ends"])

    marks = materialize(blocks.mapInArrow(search, "file string, block int, tokens long, ends array<long>"), "end-marks")
    # Only one short row per block goes through the windows; the end marks stay where they were found.
    offset = F.col("block").cast("long") * block
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("file").orderBy("block").rowsBetween(1, 1)
    totals = marks.select("file", "block", (offset + F.col("tokens")).alias("total"), F.size("ends").alias("n"), (F.array_max("ends") + offset).alias("top")).select(
        "file", "block", "total",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("done"),
        F.coalesce(F.max("top").over(before) + 1, F.lit(0)).alias("from"),
        (F.count(F.lit(1)).over(later) == 0).alias("last"))
    known = marks.select("file", "block", F.transform("ends", lambda e: e + offset).alias("ends")).join(totals, ["file", "block"])
    # The end of the file closes a document that has no end mark.
    unfinished = F.col("last") & (F.coalesce(F.array_max("ends") + 1, F.col("from")) < F.col("total"))
    ends = F.when(unfinished, F.concat("ends", F.array("total"))).otherwise(F.col("ends"))
    begins = F.concat(F.array("from"), F.transform("ends", lambda e: e + 1))
    listed = known.select("file", "done", begins.alias("begins"), F.posexplode(ends).alias("i", "end"))
    start = F.element_at("begins", F.col("i") + 1)
    return listed.select("file", (F.col("done") + F.col("i")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"))
