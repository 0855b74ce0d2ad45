"""Exact copies of texts, found with an extendible-hash index on shared files.

Texts count as equal when they are the same after each run of white space is replaced by one space.

1. Every text gets a 64-bit key. The table of keys, written to the shared work folder, holds each
   key's size and number of rows.
2. A directory maps the first bits of a key to a bucket. It starts at the depth that evenly filled
   buckets need, and doubles while some bucket holds more than its limit; only such buckets split.
3. A key that alone would fill a bucket, by a very long text or very many copies, has buckets of
   its own and deals its rows over them. So no task grows with a group of copies.
4. A bucket is a range of keys with one owner task. It chains the different texts that share a key
   and tells them apart by their bytes. Where a key has several buckets, the first text of each chain
   meets the others', again compared as a whole.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenscope.llm.tables import materialize, read
from tokenscope.llm.words import text_bytes
from tokenscope.session import checkpoint_root

BUCKET_BYTES = 64 << 20
#: What a row weighs beside its text, so that many empty texts fill a bucket too.
ROW_BYTES = 64
#: The largest directory that every task gets as a whole, at 24 bytes an entry.
SMALL_DIRECTORY = 1 << 20


def plain(text: Column) -> Column:
    """A text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _prefix(key: Column | str, depth: int) -> Column:
    return F.shiftrightunsigned(key, 64 - depth)


def split_buckets(keys: DataFrame, limit: int, depth: int) -> tuple[DataFrame, int]:
    """The directory of a table of ``key`` and ``bytes``, and its depth.

    One row per ``cell`` (the first bits of a key, as many as the depth): the ``bits`` and ``bucket``
    number of the bucket that holds it. No bucket exceeds ``limit`` bytes, unless it has one key only.
    """
    done, rest = [], keys
    while True:
        cells = materialize(rest.groupBy(_prefix("key", depth).alias("bucket")).agg(
            ((F.sum("bytes") > limit) & (F.count(F.lit(1)) > 1)).alias("overfull")), "buckets")
        done.append(cells.where("not overfull").select(F.lit(depth).alias("bits"), "bucket"))
        overfull = cells.where("overfull").select("bucket")
        if depth == 63 or overfull.isEmpty():
            break
        rest = rest.withColumn("bucket", _prefix("key", depth)).join(overfull, "bucket", "left_semi").drop("bucket")
        depth += 1
    directory = done[0]
    for level in done[1:]:
        directory = directory.unionByName(level)
    width = F.expr(f"shiftleft(1L, {depth} - bits)")
    cell = F.explode(F.sequence(F.col("bucket") * width, (F.col("bucket") + 1) * width - 1))
    return directory.select("bits", "bucket", cell.alias("cell")), depth


def chain(table: pa.Table, whole: bool) -> pa.Table:
    """The rows of one bucket with their group: equal texts, or their part within this bucket.

    Input: ``id``, ``body``, ``key``, ``page``, ``pages`` and ``row``. In the result ``link`` numbers the different
    texts, ``first`` marks the row with the smallest id (null last) of each and ``head`` holds its text where
    the key has further buckets. With ``whole``, only first rows are returned.
    """
    table = table.combine_chunks()
    body = table["body"].combine_chunks()
    data, at = text_bytes(body.chunk(0) if isinstance(body, pa.ChunkedArray) else body)
    raw, at = data.tobytes(), at.tolist()
    nameless = table["id"].is_null().to_numpy()
    ids = table["id"].fill_null(0).to_numpy()
    keys = table["key"].to_numpy()
    order = np.lexsort((ids, nameless, keys))
    edges = np.flatnonzero(np.diff(keys[order], prepend=keys[order[0]] - 1, append=keys[order[-1]] - 1))
    link = np.empty(len(order), np.int64)
    link[order] = order
    for k in np.flatnonzero(np.diff(edges) > 1).tolist():
        heads: list[int] = []
        for i in order[edges[k]:edges[k + 1]].tolist():
            text = raw[at[i]:at[i + 1]]
            same = next((h for h in heads if raw[at[h]:at[h + 1]] == text), None)
            if same is None:
                heads.append(i)
            else:
                link[i] = same
    sizes = np.bincount(link, minlength=len(link))
    first = link == np.arange(len(link))
    shared = table["pages"].to_numpy() > 1
    digests = [hashlib.sha256(raw[at[i]:at[i + 1]]).hexdigest() if f else None for i, f in enumerate(first.tolist())]
    out = pa.table({
        "id": table["id"], "key": table["key"], "page": table["page"], "link": pa.array(link), "first": pa.array(first),
        "keep_id": table["id"].take(pa.array(link)), "group_size": pa.array(sizes[link], pa.int64()),
        "text_sha256": pa.array(digests, pa.string()).take(pa.array(link)),
        "head": pa.array([raw[at[i]:at[i + 1]].decode() if f else None for i, f in enumerate((first & shared).tolist())], pa.string()),
        "row": table["row"],
    })
    return out.filter(pa.array(first)) if whole else out


def _chains(docs: DataFrame, text: str, row: Column, whole: bool, bucket_bytes: int) -> DataFrame:
    spark = docs.sparkSession
    checkpoint_root(spark)
    body = plain(F.col(text))
    rows = docs.select(F.col("doc_id").alias("id"), body.alias("body"), F.xxhash64(body).alias("key"), row.alias("row"),
                       F.xxhash64("doc_id", F.monotonically_increasing_id()).alias("spread"))
    weight = (F.octet_length("body") + ROW_BYTES).cast("long")
    keys = materialize(rows.groupBy("key").agg(F.max(weight).alias("bytes"), F.sum(weight).alias("all_bytes")), "keys")
    total = keys.agg(F.sum("all_bytes")).first()[0] or 0
    limit = max(1 << 18, min(bucket_bytes, total // int(spark.conf.get("spark.sql.shuffle.partitions"))))
    large = F.col("all_bytes") > limit // 2
    directory, depth = split_buckets(keys.where(~large), limit, max(1, math.ceil(math.log2(max(1, total) / limit)) + 1))
    pages = keys.where(large).select("key", F.ceil(F.col("all_bytes") / limit).cast("int").alias("pages"))
    small = F.broadcast if 2 ** depth <= SMALL_DIRECTORY else lambda frame: frame
    page = F.pmod("spread", F.coalesce("pages", F.lit(1))).cast("int")
    placed = rows.join(small(pages), "key", "left").withColumn("cell", F.when(F.col("pages").isNull(), _prefix("key", depth))).join(small(directory), "cell", "left")
    placed = placed.select("id", "body", "key", "row", page.alias("page"), F.coalesce("pages", F.lit(1)).alias("pages"),
                           F.coalesce("bits", F.lit(64)).alias("bits"), F.coalesce("bucket", "key").alias("bucket"))
    id_type, row_type = rows.schema["id"].dataType, rows.schema["row"].dataType
    schema = T.StructType([
        T.StructField("id", id_type), T.StructField("key", T.LongType()), T.StructField("page", T.IntegerType()), T.StructField("link", T.LongType()),
        T.StructField("first", T.BooleanType()), T.StructField("keep_id", id_type), T.StructField("group_size", T.LongType()),
        T.StructField("text_sha256", T.StringType()), T.StructField("head", T.StringType()), T.StructField("row", row_type)])
    chains = materialize(placed.groupBy("bits", "bucket", "page").applyInArrow(lambda table: chain(table, whole), schema), "chains")

    heads = chains.where("head is not null").groupBy("key", "head")
    joined = heads.agg(F.min(F.struct(F.col("keep_id").isNull().alias("nameless"), "keep_id", "page")).alias("best"), F.sum("group_size").alias("all_size"))
    parts = chains.where("head is not null").select("key", "head", "page", "link").join(joined, ["key", "head"]).select(
        "key", "page", "link", F.struct(F.col("best.keep_id").alias("id"), F.col("best.page").alias("page"), F.col("all_size").alias("size")).alias("met"))
    met = F.col("met").isNotNull()
    return chains.drop("head").join(small(parts), ["key", "page", "link"], "left").select(
        F.col("id").alias("doc_id"), F.when(met, F.col("met.id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("met.size", "group_size").alias("group_size"),
        (F.col("first") & (~met | (F.col("met.page") == F.col("page")))).alias("kept"), "text_sha256", "row")


def copy_groups(docs: DataFrame, text: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The group of equal texts of every row, given ``doc_id`` and ``text``; other columns are ignored.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest ``doc_id`` of its group), ``group_size``,
    ``kept`` (true for one row of each group, with that id) and ``text_sha256`` of the text with single spaces.
    Null texts count as empty and form one group with empty ones. A null ``doc_id`` counts as larger than any
    other. Repeated rows are copies of each other, of which one is kept. An empty table gives an empty table.
    """
    return _chains(docs, text, F.lit(None).cast("int"), False, bucket_bytes).drop("row")


def drop_copies(docs: DataFrame, text: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The rows and columns of ``docs`` with one row of each group of equal texts, the one with the smallest ``doc_id``."""
    return _chains(docs, text, F.struct(*docs.columns), True, bucket_bytes).where("kept").select("row.*")


def exact_dedup(spark, folder: str) -> DataFrame:
    """The group of equal texts of every document, and whether it is the one that stays."""
    return copy_groups(read(spark, folder, "documents"))
