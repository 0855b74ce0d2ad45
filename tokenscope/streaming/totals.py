"""Streaming hourly usage totals and the newest quota status.

Both are stateful aggregations in update mode. Each micro-batch emits the groups
it changed with their full current values; the final view keeps the last update of
each group. Nothing is dropped for lateness (no watermark): the state holds one
row per (provider, hour) or per quota series, which grows slowly with time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tokenscope.functions.columns import severity
from tokenscope.operators.pricing import dollars, price_table, with_cost_units
from tokenscope.operators.quotas import SAMPLE_VALUES, SERIES, newest_key
from tokenscope.session import new_work_path
from tokenscope.sources.tables import Tables
from tokenscope.streaming.common import latest_per_key, read_batches, table_stream, write_batch

TOTAL_VALUES = ("input_tokens", "output_tokens", "cached_tokens", "total_tokens", "input_cost", "cached_cost",
                "output_cost", "estimated_cost")
STATUS_VALUES = ("ts", "source", "used_percent", "remaining_percent", "window_minutes", "resets_at", "severity")


def hourly_totals(usage_stream: DataFrame, prices: DataFrame) -> DataFrame:
    """Hourly tokens and cost per provider over a usage stream (stream-static price join)."""
    u = usage_stream.where(F.col("ts").isNotNull()).select(
        "provider_id", "model_name", "ts", "input_tokens", "output_tokens", "cached_tokens", "reasoning_tokens",
        "thoughts_tokens", "tool_tokens", "total_tokens")
    priced = with_cost_units(u, prices)
    g = priced.groupBy("provider_id", F.window("ts", "1 hour").alias("w")).agg(
        F.sum("billable_input_tokens").cast("long").alias("input_tokens"),
        F.sum("output_tokens").cast("long").alias("output_tokens"),
        F.sum("cached_tokens").cast("long").alias("cached_tokens"),
        F.sum("total_tokens").cast("long").alias("total_tokens"),
        F.sum("input_units").alias("_in"), F.sum("cached_units").alias("_ca"), F.sum("output_units").alias("_out"),
    )
    return g.select(
        "provider_id", F.col("w.start").alias("hour"), "input_tokens", "output_tokens", "cached_tokens",
        "total_tokens", dollars(F.col("_in")).alias("input_cost"), dollars(F.col("_ca")).alias("cached_cost"),
        dollars(F.col("_out")).alias("output_cost"),
        dollars(F.col("_in") + F.col("_ca") + F.col("_out")).alias("estimated_cost"),
    )


def quota_status(sample_stream: DataFrame) -> DataFrame:
    """Newest sample and severity per quota series; an older sample never wins later."""
    g = sample_stream.groupBy(*SERIES).agg(F.min_by(F.struct(*SAMPLE_VALUES), newest_key()).alias("s"))
    return g.select(*SERIES, *[F.col(f"s.{c}").alias(c) for c in SAMPLE_VALUES if c not in ("id", "raw_data")],
                    severity(F.col("s.used_percent")).alias("severity"))


def _start(agg: DataFrame, out_root: str, checkpoint: str, available_now: bool, processing_time: str) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda df, batch_id: write_batch(df, out_root, batch_id))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_usage_totals(spark: SparkSession, folder: str, out_root: str, checkpoint: str,
                       available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    prices = price_table(Tables(spark, folder).price_list)
    return _start(hourly_totals(table_stream(spark, folder, "token_usage"), prices), out_root, checkpoint,
                  available_now, processing_time)


def start_quota_status(spark: SparkSession, folder: str, out_root: str, checkpoint: str,
                       available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    return _start(quota_status(table_stream(spark, folder, "quota_samples")), out_root, checkpoint,
                  available_now, processing_time)


def usage_totals_view(spark: SparkSession, out_root: str, schema) -> DataFrame:
    updates = read_batches(spark, out_root, schema)
    return latest_per_key(updates, ["provider_id", "hour"], list(TOTAL_VALUES), F.col("batch_id"))


def quota_status_view(spark: SparkSession, out_root: str, schema) -> DataFrame:
    updates = read_batches(spark, out_root, schema)
    return latest_per_key(updates, list(SERIES), list(STATUS_VALUES), F.col("batch_id"))


def stream_usage_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Run the hourly totals stream until caught up; return the current totals."""
    work = new_work_path(spark, "stream_usage_totals")
    q = start_usage_totals(spark, folder, f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    prices = price_table(Tables(spark, folder).price_list)
    schema = hourly_totals(Tables(spark, folder).token_usage, prices).schema
    return usage_totals_view(spark, f"{work}/out", schema)


def stream_quota_status(spark: SparkSession, folder: str) -> DataFrame:
    """Run the quota status stream until caught up; return the newest sample per quota."""
    work = new_work_path(spark, "stream_quota_status")
    q = start_quota_status(spark, folder, f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    schema = quota_status(Tables(spark, folder).quota_samples).schema
    return quota_status_view(spark, f"{work}/out", schema)
