"""Repairs and retention apply once, whoever calls them and however often. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tokenscope.operators.merge import upsert_sessions
from tokenscope.plans import loads
from tokenscope.sources.ledger import Ledger, version_of

USAGE = ("id string, provider_id string, session_id string, external_event_id string, ts timestamp, model_name string, source string, input_tokens long, "
         "output_tokens long, cached_tokens long, reasoning_tokens long, thoughts_tokens long, tool_tokens long, total_tokens long, raw_data string, created_at timestamp")


def usage(spark, rows):
    """Rows of (id, provider, input, cached, total, raw counters, month of arrival)."""
    return spark.createDataFrame([(i, p, "s", i, None, "m", "local_log", inp, 1, cached, 0, 0, 0, total, json.dumps(raw), dt.datetime(2026, month, 5))
                                  for i, p, inp, cached, total, raw, month in rows], USAGE)


ROWS = [("a", "codex", 100, 30, 7, {}, 9), ("b", "codex", 100, 30, 7, {}, 10), ("c", "claude", 100, 30, 7, {"input_tokens": 64, "thoughts_tokens": "5x"}, 10),
        ("d", "claude", 100, 30, 7, {}, 11)]


def test_each_part_gets_the_repairs_it_lacks_once(spark, tmp_path):
    table = usage(spark, ROWS).withColumn("month", F.month("created_at").cast("string"))
    ledger = spark.createDataFrame([("10", 1, None), ("11", 1, None), ("11", 2, None), ("11", 3, None)], "part string, repair int, applied_at timestamp")
    want = [("a", 70, 0, 101), ("b", 100, 0, 131), ("c", 64, 5, 100), ("d", 100, 0, 7)]
    for run in (1, 2):
        table, ledger = loads.migrate_usage(table, ledger, "month", f"{tmp_path}/{run}")
        assert sorted((r.id, r.input_tokens, r.thoughts_tokens, r.total_tokens) for r in table.collect()) == want
        assert sorted((r.part, r.repair) for r in ledger.collect()) == [(p, n) for p in ("10", "11", "9") for n in (1, 2, 3)]


def test_backfill_of_a_table_and_of_its_result_runs_once(spark, tmp_path):
    usage(spark, ROWS).write.parquet(f"{tmp_path}/stored")
    ledger = lambda: Ledger(spark, f"{tmp_path}/ledger")
    first = loads.run_backfill(spark, f"{tmp_path}/stored", f"{tmp_path}/1", ledger())
    assert loads.run_backfill(spark, f"{tmp_path}/stored", f"{tmp_path}/2", ledger()) == first
    assert loads.run_backfill(spark, first, f"{tmp_path}/3", ledger()) == first
    assert sorted((r.id, r.input_tokens, r.total_tokens) for r in spark.read.parquet(first).collect()) == [("a", 70, 101), ("b", 70, 101), ("c", 64, 100), ("d", 70, 101)]
    # New rows make a new version of the table, which is due again.
    before = version_of(spark.read.parquet(f"{tmp_path}/stored"))
    usage(spark, ROWS[:1]).write.mode("append").parquet(f"{tmp_path}/stored")
    assert version_of(spark.read.parquet(f"{tmp_path}/stored")) != before


def test_retention_into_another_folder_merges_nothing_twice(spark, tmp_path):
    sample = "id string, account_id string, provider_id string, quota_name string, source string, ts timestamp, used_percent double, remaining_percent double, window_minutes long, resets_at timestamp, raw_data string, created_at timestamp"
    old, new = dt.datetime(2026, 11, 1, 8, 10), dt.datetime(2026, 12, 20)
    spark.createDataFrame([("1", "a", "claude", "5h", "p", old, 10.0, 90.0, 300, None, "{}", old), ("2", "a", "claude", "5h", "p", new, 50.0, 50.0, 300, None, "{}", new)], sample).write.parquet(f"{tmp_path}/samples")
    hour = int(dt.datetime(2026, 11, 1, 8, tzinfo=dt.timezone.utc).timestamp()) // 3600
    spark.createDataFrame([(f"a:claude:5h:{hour}", "a", "claude", "5h", dt.datetime(2026, 11, 1, 8), 40.0, 60.0, 300, 2)],
                          "id string, account_id string, provider_id string, quota_name string, ts timestamp, used_percent double, remaining_percent double, window_minutes long, point_count long").write.parquet(f"{tmp_path}/hourly")
    run = lambda out: loads.run_retention(spark, f"{tmp_path}/samples", f"{tmp_path}/hourly", f"{tmp_path}/{out}", ledger=Ledger(spark, f"{tmp_path}/ledger"))
    hourly, kept = run("1")
    assert run("2") == (hourly, kept)
    assert [(r.used_percent, r.remaining_percent, r.point_count) for r in spark.read.parquet(hourly).collect()] == [(30.0, 60.0, 3)]
    assert [r.id for r in spark.read.parquet(kept).collect()] == ["2"]


def test_session_upsert_by_hand(spark):
    """The last file wins even where it is older or says null; the first creation time stays."""
    columns = "id string, provider_id string, external_session_id string, model_name string, project_path string, project_name string, created_at timestamp, last_seen_at timestamp, metadata string"
    day = lambda n: dt.datetime(2026, 12, n)
    stored = spark.createDataFrame([("x", "codex", "sx", "old", "/p", "p", day(5), day(9), "{}"), ("y", "codex", "sy", "old", "/p", "p", None, day(9), "{}"), ("z", "codex", "sz", "old", "/p", "p", day(5), day(9), '{"a":1}')], columns)
    incoming = spark.createDataFrame([("x", "codex", "sx", "late", None, None, day(1), day(2), None, "f2"), ("x", "codex", "sx", "early", "/q", "q", day(3), day(8), "{}", "f1"),
                                      ("y", "codex", "sy", "new", "/r", "r", day(4), day(4), "{}", "f1"), ("w", "codex", "sw", "m2", "/t", "t", day(7), day(7), "{}", "f4"),
                                      ("w", "codex", "sw", "m1", "/s", "s", None, day(8), "{}", "f3")], columns + ", source_file string")
    got = sorted((r.id, r.model_name, r.project_path, r.created_at, r.last_seen_at, r.metadata) for r in upsert_sessions(stored, incoming, F.col("source_file")).collect())
    assert got == [("w", "m2", "/t", None, day(7), "{}"), ("x", "late", None, day(5), day(2), "{}"), ("y", "new", "/r", None, day(4), "{}"), ("z", "old", "/p", day(5), day(9), '{"a":1}')]
