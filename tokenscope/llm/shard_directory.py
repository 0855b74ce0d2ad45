"""Shards of limited size by extendible hashing.

Each row has an address of random-looking bits. A shard is a prefix of addresses. All rows
start in one bucket; a bucket over the byte limit splits on the next bit, the others stay as
they are, so that a directory of prefixes grows only where the data is large.

Several bits are read at once: one aggregation gives the sizes of all prefixes up to
``STEP`` bits longer, and only rows of buckets that are still too large enter the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenscope.llm.tables import free_name, materialize, read

SHARD_BYTES = 128 << 20
STEP = 8


def _bits(number: Column) -> Column:
    return F.lpad(F.bin(number), 64, "0")


def assign_shards(rows: DataFrame, size: Column, limit: int = SHARD_BYTES, step: int = STEP) -> DataFrame:
    """The rows with ``shard`` (the prefix bits of its bucket, empty if one shard holds all) and ``shard_bytes``, which replace columns of these names.

    ``size`` gives the bytes of a row; null counts as 0. No shard is larger than ``limit`` bytes,
    except where a single row is: that row has a shard of its own. The address comes from a row's
    contents, so a row's place doesn't depend on the order of the input. Equal rows, null or not,
    share the first 64 bits and are told apart by the next 64, from their position in the written
    table. An empty table gives an empty table.
    """
    rows = rows.drop("shard", "shard_bytes")
    address, weight = free_name(rows, "address"), free_name(rows, "weight")
    hashed = [c for c, kind in rows.dtypes if "map<" not in kind and "variant" not in kind]
    placed = materialize(rows.withColumns({
        address: F.concat(_bits(F.xxhash64(*hashed)), _bits(F.xxhash64(F.monotonically_increasing_id()))),
        weight: F.coalesce(size.cast("long"), F.lit(0))}), "addresses")
    open_rows, depth, found = placed.select(F.col(address).alias("address"), F.col(weight).alias("weight")), 0, []
    while True:
        cells = open_rows.groupBy(F.left("address", F.lit(depth + step)).alias("cell")).agg(F.sum("weight").alias("bytes"), F.count(F.lit(1)).alias("n"))
        prefixes = F.transform(F.sequence(F.lit(depth if depth == 0 else depth + 1), F.lit(depth + step)), lambda d: F.left("cell", d))
        cells = cells.withColumn("prefix", F.explode(prefixes))
        buckets = cells.groupBy("prefix").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n"))
        fits = F.when((F.col("bytes") <= limit) | (F.col("n") == 1), F.struct(F.length("prefix").alias("depth"), "prefix", "bytes"))
        directory = materialize(cells.select("cell", "prefix").join(buckets, "prefix").groupBy("cell").agg(F.min(fits).alias("bucket")), "directory")
        depth += step
        found.append((depth, directory))
        large = directory.where("bucket is null").select("cell")
        if large.isEmpty():
            break
        open_rows = open_rows.withColumn("cell", F.left("address", F.lit(depth))).join(large, "cell", "left_semi").drop("cell")
    names = []
    for depth, directory in found:
        names.append(free_name(placed, f"bucket_{depth}"))
        cell = free_name(placed, "cell")
        placed = placed.withColumn(cell, F.left(address, F.lit(depth))).join(directory.select(F.col("cell").alias(cell), F.col("bucket").alias(names[-1])), cell, "left").drop(cell)
    bucket = F.coalesce(*names)
    return placed.select(*rows.columns, bucket["prefix"].alias("shard"), bucket["bytes"].alias("shard_bytes"))


def shard_documents(spark, folder: str) -> DataFrame:
    """The shard of every document, with the size of its text in UTF-8."""
    docs = read(spark, folder, "documents").select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return assign_shards(docs, F.col("n_bytes")).drop("text_key")
