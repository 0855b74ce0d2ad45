"""Order-dependent scans over the lines of log files, safe under file skew.

A value "carried forward" through a file (the model in use, the current session id)
is a prefix scan in line order. A plain window partitioned by file would put a
huge file into a single task, so the scan is done in chunks of lines:

1. per (file, chunk) the last value set in the chunk (an aggregate, partial on the map side);
2. per chunk the value carried in from earlier chunks (a window over chunk summaries,
   one row per chunk, so even a huge file is small here);
3. within each (file, chunk) a window over lines, seeded with the carried-in value.

Positions (the n-th qualifying row of a file) use the same chunking with counts.
Results do not depend on the chunk size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lines per chunk: big enough that chunk summaries are few, small enough that one
# chunk of a hot file is an ordinary task.
CHUNK_LINES = 262_144


def _chunk(order: str, chunk_lines: int) -> Column:
    return F.floor(F.col(order) / F.lit(chunk_lines)).cast("long")


def carry_forward(df: DataFrame, values: dict[str, Column], file: str = "source_file", order: str = "line_no",
                  chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Add, for each name in ``values``, the latest non-null value seen so far in the file.

    ``values`` maps an output name to the value a row sets (null when it sets none);
    the current row's own value counts.
    """
    names = list(values)
    sets = {n: f"_set_{n}" for n in names}
    d = df.withColumns({sets[n]: c for n, c in values.items()}).withColumn("_chunk", _chunk(order, chunk_lines))
    summary = d.groupBy(file, "_chunk").agg(*[
        F.max_by(F.col(sets[n]), F.when(F.col(sets[n]).isNotNull(), F.col(order))).alias(sets[n]) for n in names
    ])
    earlier = Window.partitionBy(file).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried_in = summary.select(file, "_chunk", *[
        F.last(F.col(sets[n]), ignorenulls=True).over(earlier).alias(f"_in_{n}") for n in names
    ])
    joined = d.join(carried_in, [file, "_chunk"], "left")
    so_far = Window.partitionBy(file, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = joined.withColumns({
        n: F.coalesce(F.last(F.col(sets[n]), ignorenulls=True).over(so_far), F.col(f"_in_{n}")) for n in names
    })
    return out.drop("_chunk", *sets.values(), *[f"_in_{n}" for n in names])


def positions(df: DataFrame, name: str = "position", file: str = "source_file", order: str = "line_no",
              chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Add the 0-based position of each row among the rows of its file, in ``order``."""
    d = df.withColumn("_chunk", _chunk(order, chunk_lines))
    counts = d.groupBy(file, "_chunk").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(file).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(file, "_chunk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    joined = d.join(offsets, [file, "_chunk"], "left")
    within = Window.partitionBy(file, "_chunk").orderBy(order)
    return joined.withColumn(name, (F.col("_off") + F.row_number().over(within) - 1).cast("int")).drop("_chunk", "_off")
