"""Scan runs and load figures, worked out by hand. All logs are made up."""

from __future__ import annotations

import datetime as dt
import json

from tokenscope.operators.health import source_health
from tokenscope.plans import loads
from tokenscope.sources.tables import table_path

WHEN = dt.datetime(2026, 12, 20)


def folder_of_logs(spark, data_root, path):
    """Two accounts: u7 has a read and a skipped Claude log and a Codex log; u8 has only a skipped one."""
    claude = lambda i: json.dumps({"sessionId": "s", "message": {"id": f"m{i}", "usage": {"output_tokens": 3}}})
    codex = json.dumps({"type": "token_count", "usage": {"output_tokens": 5}})
    logs = {("claude", "/home/u7/.claude/projects/p/new.jsonl"): [claude(1), claude(2), claude(2), "{broken", ""],
            ("claude", "/home/u7/.claude/projects/p/same.jsonl"): [claude(9)],
            ("codex", "/home/u7/.codex/sessions/grown.jsonl"): [codex, "oops"],
            ("claude", "/home/u8/u9/.claude/projects/p/same.jsonl"): [claude(4)],
            ("claude", "/home/zoe/.claude/projects/p/new.jsonl"): [claude(5)]}
    rows = [(p, f, i, line) for (p, f), lines in logs.items() for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "provider_id string, source_file string, line_no int, line string").write.parquet(table_path(path, "file_lines"))
    listed = spark.createDataFrame([(p, f, 10, WHEN) for p, f in logs], "provider_id string, source_file string, size_bytes long, mtime timestamp")
    listed.write.parquet(table_path(path, "log_files"))
    listed.where("source_file not like '%/new.jsonl'").selectExpr(
        "provider_id", "source_file", "if(source_file like '%grown%', 9L, 10L) AS size_bytes", "mtime",
        "cast(null AS int) AS parser_version", "cast(null AS timestamp) AS last_event_ts").write.parquet(table_path(path, "file_marks"))
    for name in ("token_usage", "agent_sessions", "sync_runs", "provider_settings", "quota_payloads"):
        stored = spark.read.parquet(table_path(f"{data_root}/sf0.001", name))
        (stored if name == "provider_settings" else stored.limit(3 if name == "sync_runs" else 0)).write.parquet(table_path(path, name))


def test_scan_runs_and_load_runs(spark, data_root, tmp_path):
    folder = str(tmp_path / "tables")
    folder_of_logs(spark, data_root, folder)
    runs = loads.log_scan_runs(spark, folder, f"{tmp_path}/scan")
    want = {("acct-7", "claude"): (1, 1, 2, 1), ("acct-7", "codex"): (1, 1, 1, 1), ("acct-8", "claude"): (0, 0, 0, 0)}
    assert {(r.account_id, r.provider_id): (r.files_read, r.sessions, r.usage_rows, r.parse_failures) for r in runs.collect()} == want
    stored = spark.read.parquet(table_path(folder, "sync_runs"))
    settings = spark.read.parquet(table_path(folder, "provider_settings"))
    load = loads.load_logs(spark, folder, f"{tmp_path}/load", load_time=WHEN.replace(tzinfo=dt.timezone.utc))
    for written in (f"{tmp_path}/scan/sync_runs", load.runs_path):
        new = spark.read.parquet(written)
        assert {(r.account_id, r.provider_id): r.parse_failures for r in new.collect()} == {k: v[3] for k, v in want.items()}
        log = stored.unionByName(new.select(stored.columns))
        assert log.select("run_id").distinct().count() == log.count() == 6
        health = {(r.account_id, r.provider_id): r.sync_failures for r in source_health(log, settings, WHEN).collect()}
        assert health[("acct-7", "claude")] == 1


def test_load_summary(spark, data_root, tmp_path):
    folder = str(tmp_path / "tables")
    folder_of_logs(spark, data_root, folder)
    got = {r.provider_id: (r.sessions, r.usage_rows, r.quota_rows, r.parse_failures) for r in loads.ingest_summary(spark, folder).collect()}
    assert got == {"claude": (4, 5, 0, 1), "codex": (1, 1, 0, 1), "gemini": (0, 0, 0, 0)}
