"""Quota probes: how each ended, and their responses loaded as a stream. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tokenscope.operators.health import source_health
from tokenscope.operators.merge import QUOTA_COLUMNS
from tokenscope.plans import loads
from tokenscope.streaming import quota_ingest

T = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
PAYLOADS = "payload_id long, account_id string, provider_id string, ts timestamp, body string, headers array<struct<name: string, value: string>>"
SAMPLES = "id string, account_id string, provider_id string, quota_name string, source string, ts timestamp, used_percent double, " \
    "remaining_percent double, window_minutes long, resets_at timestamp, raw_data string, created_at timestamp"
SETTINGS = "provider_id string, enabled boolean, scan_interval_minutes int, probe_interval_minutes int"
RUNS = "run_id long, account_id string, provider_id string, operation string, ts timestamp, ok boolean, parse_failures long, error string"


def claude(payload: int, used: float, hour: int = 0) -> tuple:
    return payload, "a", "claude", T + dt.timedelta(hours=hour), json.dumps({"five_hour": {"utilization": used}}), None


def test_each_attempt_has_its_own_outcome(spark, tmp_path):
    attempts = spark.createDataFrame([
        (7, "a", "claude", T, 1, 200, " "), (8, "a", "claude", T, 1, 200, " reset "), (9, "a", "claude", T, 1, 503, None),
        (10, "a", "claude", T, 2, 200, None), (11, "a", "claude", T, None, None, None), (12, "a", "codex", T, 3, 200, None),
    ], "attempt_id long, account_id string, provider_id string, ts timestamp, payload_id long, http_status int, error string")
    payloads = spark.createDataFrame([claude(1, 20.0), (2, "a", "claude", T, "<html>", None)], PAYLOADS)
    settings = spark.createDataFrame([("claude", True, 5, 5), ("codex", False, 5, 5)], SETTINGS)
    runs = spark.createDataFrame([(40, "a", "claude", "sync", T, True, 0, None)], RUNS)
    found = loads.log_probe_runs(attempts, payloads, settings, runs, str(tmp_path)).orderBy("attempt_id").collect()
    assert [(r.attempt_id, r.ok, r.error, r.quota_rows) for r in found] == [
        (7, True, None, 1), (8, False, " reset ", 0), (9, False, "HTTP 503", 0), (10, False, "no quota data", 0), (11, False, "no quota data", 0)]
    logged = runs.unionByName(spark.read.parquet(f"{tmp_path}/sync_runs"))
    assert sorted(r.run_id for r in logged.collect()) == [40, 41, 42, 43, 44, 45]
    assert source_health(logged, settings, T).first().last_error == "no quota data"


def test_stream_gives_the_table_of_one_load(spark, tmp_path):
    """The payload with the highest id arrives first, one arrives twice, and the stream stops in between."""
    folder = tmp_path / "in"
    stored = [("s1", "a", "claude", "5h", "active_probe", T, 1.0, 99.0, 300, None, "{}", T),
              ("s2", "a", "claude", "5h", "local_log", T, 2.0, 98.0, 300, None, "{}", T)]
    spark.createDataFrame(stored, SAMPLES).write.parquet(f"{folder}/quota_samples.parquet")
    spark.createDataFrame([("claude", True, 5, 5), ("gemini", True, 5, 5)], SETTINGS).write.parquet(f"{folder}/provider_settings.parquet")
    bucket = {"modelId": "pro", "tokenType": "IN"}
    twice = json.dumps({"buckets": [{**bucket, "remainingFraction": 0.9}, {**bucket, "remainingFraction": 0.4}]})
    arriving = [[claude(5, 50.0)], [claude(4, 40.0), claude(3, 30.0, hour=1)], [claude(5, 50.0), (6, "b", "gemini", T, twice, None), (7, "b", "claude", T, "{", None)]]
    out, checkpoint = f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    for rows in arriving:
        spark.createDataFrame(rows, PAYLOADS).coalesce(1).write.mode("append").parquet(f"{folder}/quota_payloads.parquet")
        quota_ingest.start_quota_load(spark, str(folder), out, checkpoint).awaitTermination()
    streamed = quota_ingest.loaded_samples(spark, out, spark.read.parquet(f"{folder}/quota_samples.parquet"))
    assert tuple(streamed.columns) == QUOTA_COLUMNS
    used = lambda df: sorted((r.account_id, r.source, r.ts, r.used_percent) for r in df.collect())
    at = T.replace(tzinfo=None)
    assert used(streamed) == used(loads.quota_probe_load(spark, str(folder))) == [
        ("a", "active_probe", at, 50.0), ("a", "active_probe", at + dt.timedelta(hours=1), 30.0), ("a", "local_log", at, 2.0), ("b", "active_probe", at, 60.0)]
    runs = spark.read.parquet(f"{out}/sync_runs").where(F.col("account_id") == "b")
    assert {(r.provider_id, r.ok) for r in runs.collect()} == {("gemini", True), ("claude", False)}
