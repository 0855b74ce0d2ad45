"""Continuous loading of captured quota responses into the stored gauge samples.

Each micro-batch writes the samples of its payloads, and a probe run per account and provider. The
samples table is the stored one with all of these merged in by payload id, so neither the split into
micro-batches nor late, repeated or replayed payloads change it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tokenscope.operators.merge import QUOTA_COLUMNS, replace_quotas
from tokenscope.plans.loads import PROBE_ORDER, enabled_providers, load_runs, probe_samples
from tokenscope.session import new_work_path
from tokenscope.sources.tables import Tables
from tokenscope.streaming.common import read_batches, table_stream, write_batch


def start_quota_load(spark: SparkSession, folder: str, out_dir: str, checkpoint: str, available_now: bool = True,
                     processing_time: str = "1 minute", files_per_batch: int | None = None) -> StreamingQuery:
    """Start the stream over the ``quota_payloads`` arriving in ``folder``."""
    providers = enabled_providers(Tables(spark, folder).provider_settings)

    def load(payloads: DataFrame, batch_id: int) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        write_batch(probe_samples(payloads, providers, now), f"{out_dir}/samples", batch_id)
        samples = payloads.sparkSession.read.parquet(f"{out_dir}/samples/batch_id={batch_id}")
        wanted = payloads.where(F.col("provider_id").isin(*providers))
        write_batch(load_runs(wanted, samples, now), f"{out_dir}/sync_runs", batch_id)

    writer = table_stream(spark, folder, "quota_payloads", files_per_batch).writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def loaded_samples(spark: SparkSession, out_dir: str, stored: DataFrame) -> DataFrame:
    """Stored samples with those of all micro-batches merged in; of one key the highest payload id wins."""
    schema = stored.select(*QUOTA_COLUMNS, F.lit(0).cast("long").alias("payload_id"), F.lit(0).alias("entry")).schema
    return replace_quotas(stored, read_batches(spark, f"{out_dir}/samples", schema), F.struct(*PROBE_ORDER))


def stream_quota_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stream over the folder's payloads until caught up; return the samples table."""
    work = new_work_path(spark, "stream_quota_load")
    start_quota_load(spark, folder, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return loaded_samples(spark, f"{work}/out", Tables(spark, folder).quota_samples)
