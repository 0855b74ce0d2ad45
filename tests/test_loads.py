"""Loads, retention and streams: idempotence, conservation and stream-equals-batch."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from tokenscope.operators import quotas, retention
from tokenscope.plans import loads, reports
from tokenscope.sources.tables import table_path
from tokenscope.streaming import log_ingest, totals


def _ids(df):
    return sorted(r.id for r in df.select("id").collect())


def test_second_incremental_load_adds_nothing(spark, data_root):
    folder = f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="load-")
    first = loads.load_logs(spark, folder, f"{out}/1", full=False)
    assert not first.providers_failed
    second = loads.load_logs(spark, folder, f"{out}/2", full=False, usage_paths=first.usage_paths,
                             sessions_path=first.sessions_path, marks_path=first.marks_path)
    assert _ids(second.usage(spark)) == _ids(first.usage(spark))
    assert spark.read.parquet(first.marks_path).count() > 0


def test_full_rescan_twice_equals_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="load-")
    once = loads.load_logs(spark, folder, f"{out}/1", full=True)
    twice = loads.load_logs(spark, folder, f"{out}/2", full=True, usage_paths=once.usage_paths,
                            sessions_path=once.sessions_path, marks_path=once.marks_path)
    assert _ids(twice.usage(spark)) == _ids(once.usage(spark))
    stored = spark.read.parquet(table_path(folder, "token_usage"))
    assert set(_ids(stored)) <= set(_ids(once.usage(spark)))
    assert len(set(_ids(once.usage(spark)))) == len(_ids(once.usage(spark)))


def test_disabled_provider_is_skipped(spark, data_root):
    folder = f"{data_root}/sf0.001"
    settings = spark.read.parquet(table_path(folder, "provider_settings"))
    disabled = [r.provider_id for r in settings.where(~F.col("enabled")).collect()]
    out = tempfile.mkdtemp(prefix="load-")
    result = loads.load_logs(spark, folder, f"{out}/1", full=True)
    new = spark.read.parquet(*[p for p in result.usage_paths if "token_usage_" in p])
    assert new.where(F.col("provider_id").isin(*disabled)).count() == 0
    assert not set(disabled) & set(result.providers_ok)


def test_retention_conserves_samples_and_runs_once(spark, data_root):
    folder = f"{data_root}/sf0.01"
    samples = spark.read.parquet(table_path(folder, "quota_samples"))
    rolled = retention.archive_quotas(samples, loads.RETENTION_AS_OF)
    kept = retention.expire_quotas(samples, loads.RETENTION_AS_OF)
    assert rolled.agg(F.sum("point_count")).first()[0] + kept.count() == samples.count()
    out = tempfile.mkdtemp(prefix="retention-")
    a = loads.run_retention(spark, table_path(folder, "quota_samples"), table_path(folder, "quota_hourly"), out)
    before = sorted(map(tuple, spark.read.parquet(a[0]).collect()))
    loads.run_retention(spark, table_path(folder, "quota_samples"), table_path(folder, "quota_hourly"), out)
    assert sorted(map(tuple, spark.read.parquet(a[0]).collect())) == before


def test_quota_status_stream_equals_batch(spark, data_root):
    folder = f"{data_root}/sf0.01"
    streamed = totals.stream_quota_status(spark, folder)
    batch = quotas.latest_quotas(spark.read.parquet(table_path(folder, "quota_samples")))
    s = sorted((r.account_id, r.provider_id, r.quota_name, r.ts, r.used_percent) for r in streamed.collect())
    b = sorted((r.account_id, r.provider_id, r.quota_name, r.ts, r.used_percent) for r in batch.collect())
    assert s == b


def test_usage_totals_stream_equals_batch(spark, data_root):
    folder = f"{data_root}/sf0.01"
    streamed = {(r.provider_id, r.hour): (r.total_tokens, round(r.estimated_cost, 9))
                for r in totals.stream_usage_totals(spark, folder).collect()}
    usage = spark.read.parquet(table_path(folder, "token_usage")).where(F.col("ts").isNotNull())
    batch = reports.usage_by_hour(spark, folder)
    assert sum(v[0] for v in streamed.values()) == usage.agg(F.sum("total_tokens")).first()[0]
    assert round(sum(v[1] for v in streamed.values()), 6) == round(
        batch.where(F.col("bucket").isNotNull()).agg(F.sum("estimated_cost")).first()[0], 6)


def test_log_ingest_stream_survives_restart(spark, data_root):
    folder = f"{data_root}/sf0.001"
    work = tempfile.mkdtemp(prefix="ingest-")
    stored = [table_path(folder, "token_usage")]
    log_ingest.start_log_ingest(spark, folder, f"{work}/out", f"{work}/cp").awaitTermination()
    first = _ids(log_ingest.ingested_usage(spark, f"{work}/out", stored))
    log_ingest.start_log_ingest(spark, folder, f"{work}/out", f"{work}/cp").awaitTermination()
    again = _ids(log_ingest.ingested_usage(spark, f"{work}/out", stored))
    assert first == again and len(set(first)) == len(first)
    sessions = log_ingest.ingested_sessions(spark, f"{work}/out",
                                            spark.read.parquet(table_path(folder, "agent_sessions")))
    ids = [r.id for r in sessions.select("id").collect()]
    assert len(ids) == len(set(ids))
    full = loads.load_logs(spark, folder, f"{work}/full", full=True)
    assert set(_ids(full.usage(spark))) <= set(first)
    assert os.path.isdir(f"{work}/cp")


def made_up_folder(spark, data_root, path, logs):
    """Tables that hold only the given Claude logs: file name to (session, message id, output tokens) per line."""
    def empty(name):
        return spark.read.parquet(table_path(f"{data_root}/sf0.001", name)).limit(0)

    rows = [("claude", f"/home/ivo/.claude/projects/-srv-pier/{name}.jsonl", i, json.dumps(
        {"sessionId": session, "timestamp": "2026-12-05T07:00:00Z", "message": {"id": message, "model": "opal", "usage": {"output_tokens": tokens}}}))
        for name, records in logs.items() for i, (session, message, tokens) in enumerate(records)]
    lines = spark.createDataFrame(rows, "provider_id string, source_file string, line_no int, line string")
    listed = lines.select("provider_id", "source_file").distinct().selectExpr("*", "10L AS size_bytes", "timestamp'2026-12-05' AS mtime")
    for name in ("file_marks", "token_usage", "agent_sessions", "provider_settings", "price_list"):
        (spark.read.parquet(table_path(f"{data_root}/sf0.001", name)) if name == "provider_settings" else empty(name)).write.parquet(table_path(path, name))
    listed.write.parquet(table_path(path, "log_files"))
    # One part file for each log.
    lines.repartitionByRange(len(logs), "source_file").sortWithinPartitions("line_no").write.parquet(table_path(path, "file_lines"))


# "b" begins with a message of the session that file "a" describes.
LOGS = {"a": [("first", "m1", 30), ("first", "m2", 5)], "b": [("first", "m3", 8), ("second", "m4", 2)], "c": [("third", "m5", 1), ("third", "m5", 9)]}


def _counts(df):
    return sorted((r.external_event_id, r.output_tokens) for r in df.collect())


def test_full_rescan_and_stream_add_the_logs_counts(spark, data_root, tmp_path):
    folder = str(tmp_path / "tables")
    made_up_folder(spark, data_root, folder, LOGS)
    full = _counts(loads.load_logs(spark, folder, f"{tmp_path}/full", full=True).usage(spark))
    assert sorted(n for _, n in full) == [2, 5, 8, 9, 30]
    stored = [table_path(folder, "token_usage")]
    for per_batch in (1, None):  # one log at a time, then all at once
        out = f"{tmp_path}/stream-{per_batch}"
        log_ingest.start_log_ingest(spark, folder, out, f"{out}-checkpoint", files_per_batch=per_batch).awaitTermination()
        assert _counts(log_ingest.ingested_usage(spark, out, stored)) == full
    # A file that arrives again under a new name adds nothing.
    spark.read.parquet(table_path(folder, "file_lines")).where("source_file like '%/a.jsonl'").coalesce(1).write.mode("append").parquet(table_path(folder, "file_lines"))
    log_ingest.start_log_ingest(spark, folder, out, f"{out}-checkpoint").awaitTermination()
    assert _counts(log_ingest.ingested_usage(spark, out, stored)) == full


def test_quota_status_stream_reads_a_table_of_several_files(spark, data_root, tmp_path):
    samples = spark.read.parquet(table_path(f"{data_root}/sf0.001", "quota_samples"))
    samples.repartition(3).write.parquet(table_path(str(tmp_path), "quota_samples"))
    assert totals.stream_quota_status(spark, str(tmp_path)).count() == quotas.latest_quotas(samples).count() > 0
