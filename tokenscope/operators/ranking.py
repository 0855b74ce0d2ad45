"""Distributed 1-based ranking of a whole table by a sort key.

``row_number()`` over a window with no partition moves every row into one task.
Here the table is sorted with range partitioning, checkpointed so both passes see
the same partitions, and each row's rank is its position in its partition plus the
row count of all earlier partitions (a prefix sum over one row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenscope.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def rank_rows(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """``df`` with a dense 1-based ``rank_col`` following ``order`` (which must be total)."""
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    with_id = ordered.withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = with_id.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    # One row per partition: small enough for an unpartitioned window.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ranked = with_id.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank_col, (F.col("_off") + pos + 1).cast("int")).drop("_mid", "_part", "_off")
