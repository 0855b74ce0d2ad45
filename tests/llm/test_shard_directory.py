"""Shard sizes and the rule that only oversized buckets split. All rows are made up."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tokenscope.llm.shard_directory import assign_shards


def test_shards_fit_and_only_large_buckets_split(spark):
    rows = [(i % 900, 10 + i % 7, "own") for i in range(3000)] + [(None, None, None)] * 5 + [(1, 50, "copy")] * 400 + [(2, 9999, "large")]
    table = spark.createDataFrame(rows, "id long, n int, shard string").repartition(5)
    for step in (3, 8):
        got = [tuple(r) for r in assign_shards(table.withColumnRenamed("shard", "note"), F.col("n"), 1000, step).collect()]
        assert Counter(r[:3] for r in got) == Counter(rows)
        size, count = Counter(), Counter()
        for _, n, _, shard, _ in got:
            size[shard] += n or 0
            count[shard] += 1
        assert all(size[s] <= 1000 or count[s] == 1 for s in size)
        assert all(r[4] == size[r[3]] for r in got)
        for shard in size:  # the bucket that split into this shard was too large
            assert sum(n for s, n in size.items() if s.startswith(shard[:-1])) > 1000
            assert not any(s != shard and s.startswith(shard) for s in size)


def test_one_shard_and_empty_table(spark):
    table = spark.createDataFrame([(1, 2), (1, 2)], "id int, n int")
    assert {tuple(r) for r in assign_shards(table, F.col("n")).collect()} == {(1, 2, "", 4)}
    assert assign_shards(table.limit(0), F.col("n")).count() == 0
