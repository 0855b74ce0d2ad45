"""The ingest stream: sessions and usage don't depend on the order in which files arrive. All logs are made up."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import functions as F

from tokenscope.plans import loads
from tokenscope.sources.tables import table_path
from tokenscope.streaming import log_ingest

PROJECT = "/srv/harbour"
CHAT = "/home/ivo/.gemini/tmp/x/chats/"
FILES = {
    CHAT + "a.jsonl": [{"sessionId": "g1", "startTime": "2026-12-01T08:00:00Z", "projectHash": hashlib.sha256(PROJECT.encode()).hexdigest()},
                       {"type": "gemini", "id": "m1", "model": "jade", "timestamp": "2026-12-01T08:05:00Z", "tokens": {"total": 4, "input": 4}}],
    CHAT + "b.jsonl": [{"sessionId": "g1", "startTime": "2026-12-02T08:00:00Z"},
                       {"type": "gemini", "id": "m2", "model": "onyx", "timestamp": "2026-12-02T08:05:00Z", "tokens": {"total": 6, "input": 6}}],
    CHAT + "c.jsonl": [{"sessionId": "g2", "startTime": "2026-12-03T08:00:00Z", "projectHash": hashlib.sha256(PROJECT.encode()).hexdigest()}],
    "/home/ivo/.gemini/projects.json": [{"projects": {PROJECT: {}}}],
}


def test_any_order_of_arrival_gives_the_same_tables(spark, data_root, tmp_path):
    lines = {f: spark.createDataFrame([("gemini", f, i, json.dumps(r)) for i, r in enumerate(records)], "provider_id string, source_file string, line_no int, line string")
             for f, records in FILES.items()}
    results = []
    a, b, c, projects = FILES
    for k, order in enumerate([[(a, b, c), (projects,)], [(projects, b), (c, a)]]):
        folder = str(tmp_path / f"tables{k}")
        for name in ("token_usage", "agent_sessions", "provider_settings"):
            stored = spark.read.parquet(table_path(f"{data_root}/sf0.001", name))
            (stored if name == "provider_settings" else stored.limit(0)).write.parquet(table_path(folder, name))
        out, checkpoint = f"{tmp_path}/out{k}", f"{tmp_path}/checkpoint{k}"
        for files in order:  # the stream stops and starts again between them
            for file in files:
                lines[file].coalesce(1).write.mode("append").parquet(table_path(folder, "file_lines"))
            log_ingest.start_log_ingest(spark, folder, out, checkpoint).awaitTermination()
        sessions = log_ingest.ingested_sessions(spark, out, spark.read.parquet(table_path(folder, "agent_sessions")))
        usage = log_ingest.ingested_usage(spark, out, [table_path(folder, "token_usage")])
        results.append((sorted(map(tuple, sessions.drop("metadata").collect())), sorted((r.session_id, r.total_tokens) for r in usage.collect())))
        assert sorted((r.external_session_id, r.model_name, r.project_path, r.created_at.day, r.last_seen_at.day) for r in sessions.collect()) == [
            ("g1", "onyx", None, 1, 2), ("g2", "unknown", PROJECT, 3, 3)]
        assert sorted(r.total_tokens for r in usage.collect()) == [4, 6]
    assert results[0] == results[1]


def test_sessions_equal_one_full_parse(spark, data_root):
    folder = f"{data_root}/sf0.001"
    enabled = loads.enabled_providers(spark.read.parquet(table_path(folder, "provider_settings")))
    rows = lambda df: sorted(map(tuple, df.where(F.col("provider_id").isin(enabled)).drop("metadata").collect()), key=str)
    assert rows(log_ingest.stream_session_load(spark, folder)) == rows(loads.upsert_sessions(spark, folder))
