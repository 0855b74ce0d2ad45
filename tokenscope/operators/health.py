"""Source health from the run log of scans and probes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order() -> Column:
    return F.struct("ts", "run_id")


def source_health(runs: DataFrame, providers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per (account, provider): last good scan and its failures, probe times, last error, due flags.

    The last error is that of the latest failed run when it is later (by time, then
    run id) than every good run of the pair; a success clears it. A disabled
    provider is never due.
    """
    op, ok = F.col("operation"), F.col("ok")
    sync_ok = (op == "sync") & ok
    probe = op == "probe"
    g = runs.groupBy("account_id", "provider_id").agg(
        F.max(F.when(sync_ok, F.col("ts"))).alias("last_sync_ok"),
        F.max_by(F.col("parse_failures"), F.when(sync_ok, _order())).alias("sync_failures"),
        F.max(F.when(probe, F.col("ts"))).alias("last_probe_attempt"),
        F.max(F.when(probe & ok, F.col("ts"))).alias("last_probe_ok"),
        F.max_by(F.col("error"), F.when(~ok, _order())).alias("_err"),
        F.max(F.when(~ok, _order())).alias("_last_fail"),
        F.max(F.when(ok, _order())).alias("_last_ok"),
    )
    p = providers.select("provider_id", "enabled", "scan_interval_minutes", "probe_interval_minutes")
    j = g.join(F.broadcast(p), "provider_id", "left")
    now = F.lit(as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc))
    enabled = F.coalesce(F.col("enabled"), F.lit(False))

    def due(last: str, minutes: str) -> Column:
        age_s = F.unix_micros(now) - F.unix_micros(F.col(last))
        return enabled & (F.col(last).isNull() | (age_s >= F.col(minutes) * 60_000_000))

    last_error = F.when(F.col("_last_fail").isNotNull()
                        & (F.col("_last_ok").isNull() | (F.col("_last_fail") > F.col("_last_ok"))), F.col("_err"))
    return j.select(
        "account_id", "provider_id", F.col("enabled"), "last_sync_ok",
        F.col("sync_failures").cast("long").alias("sync_failures"),
        "last_probe_attempt", "last_probe_ok", last_error.alias("last_error"),
        due("last_sync_ok", "scan_interval_minutes").alias("sync_due"),
        due("last_probe_ok", "probe_interval_minutes").alias("probe_due"),
    )
