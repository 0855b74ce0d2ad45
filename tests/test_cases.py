"""Hand-built cases for the parsing, pricing, quota and merge rules, including odd rows.

All log lines, payloads and stored rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tokenscope.operators import (
     logs, merge, pricing, quotas, retention, usage,
)

UTC = dt.timezone.utc
LINES = "provider_id string, source_file string, line_no int, line string"


def lines_df(spark, provider, path, records):
    rows = [(provider, path, i, r if isinstance(r, str) else json.dumps(r)) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, LINES)


def test_limit_episodes_cross_midnight_and_end_at_resets(spark):
    def at(hour):
        return dt.datetime(2026, 12, 1, tzinfo=UTC) + dt.timedelta(hours=hour)

    used = [(20, 96.0, None), (25, 99.0, at(30)), (30, 95.0, None), (31, 94.9, None), (32, None, None), (80, 100.0, None)]
    rows = [(f"s{h}", "a", "claude", "5h", "probe", at(h), u, None, None, r, "{}") for h, u, r in used]
    df = spark.createDataFrame(rows, "id string, account_id string, provider_id string, quota_name string, source string, ts timestamp, "
                               "used_percent double, remaining_percent double, window_minutes long, resets_at timestamp, raw_data string")
    found = quotas.limit_episodes(df).orderBy("episode_no").collect()
    naive = lambda h: at(h).replace(tzinfo=None)
    assert [tuple(r)[3:] for r in found] == [
        (1, naive(20), naive(25), naive(30), 2, 99.0), (2, naive(30), naive(30), naive(31), 1, 95.0), (3, naive(80), naive(80), None, 1, 100.0)]


def test_forecast_starts_at_the_last_reset(spark):
    at = lambda hour: dt.datetime(2026, 12, 1, tzinfo=UTC) + dt.timedelta(hours=hour)
    series = {"grows": [(1, 80.0, at(20)), (22, 10.0, at(48)), (26, 30.0, at(48))],  # 5 points an hour, 14 hours to go, reset in 22
              "slow": [(1, 10.0, at(20)), (11, 20.0, at(20))], "falls": [(1, 50.0, None), (2, 40.0, None)], "full": [(3, 100.0, None)],
              "open": [(1, 0.0, None), (3, 50.0, None), (4, None, None)]}
    rows = [(f"{q}{h}", "a", "claude", q, "p", at(h), u, None, None, r, "{}", at(h)) for q, samples in series.items() for h, u, r in samples]
    got = {r.quota_name: (r.pace, r.hours_left, r.runs_out) for r in quotas.quota_forecast(spark.createDataFrame(rows, SAMPLES)).collect()}
    assert got == {"grows": (5.0, 14.0, True), "slow": (1.0, 80.0, False), "falls": (-10.0, None, False), "full": (None, 0.0, True), "open": (25.0, 2.0, True)}


def test_parse_failures_count_broken_lines_only(spark):
    df = lines_df(spark, "codex", "/home/u/.codex/sessions/a.jsonl", ["", "  ", "{oops", "42", "[]", "null", "{}"])
    assert logs.parse_failures(df).collect()[0].parse_failures == 1


def test_find_log_files_path_rules(spark):
    paths = [
        ("claude", "/home/u/.claude/projects/x/a.jsonl", True),
        ("claude", "/home/u/.claude/history.jsonl", False),
        ("codex", "/home/u/.codex/archived_sessions/r.jsonl", True),
        ("codex", "/home/u/.codex/archived_sessions/deep/r.jsonl", False),
        ("copilot", "/home/u/.copilot/session-state/s/events.jsonl", True),
        ("copilot", "/home/u/.copilot/session-state/s/other.jsonl", False),
        ("gemini", "/home/u/.gemini/tmp/h/chats/a.json", True),
        ("gemini", "/home/u/.gemini/tmp/h/chats/archive/a.json", True),
        ("gemini", "/home/u/.gemini/tmp/h/chats/a/b/c.json", False),
        ("gemini", "/home/u/.gemini/tmp/h/logs.json", False),
        ("claude", "/home/u/.codex/sessions/a.jsonl", False),
    ]
    df = spark.createDataFrame([(p, f, 0, "{}") for p, f, _ in paths], LINES)
    kept = {r.source_file for r in logs.find_log_files(df).collect()}
    assert kept == {f for _, f, keep in paths if keep}


def test_exact_codex_cost(spark):
    prices = spark.createDataFrame([(0, "codex:gpt-5", 2.5, 0.25, 15.0)],
                                   "entry_no int, price_key string, input_1m double, cached_1m double, output_1m double")
    u = spark.createDataFrame([("r1", "codex", "GPT-5", 10, 8, 5)],
                              "id string, provider_id string, model_name string, input_tokens long, "
                              "cached_tokens long, output_tokens long")
    r = pricing.priced_usage(u, pricing.price_table(prices)).collect()[0]
    assert r.billable_input_tokens == 2
    assert r.input_cost == pytest.approx(0.000005, abs=1e-12)
    assert r.cached_cost == pytest.approx(0.000002, abs=1e-12)
    assert r.output_cost == pytest.approx(0.000075, abs=1e-12)
    assert r.estimated_cost == pytest.approx(0.000082, abs=1e-12)


def test_price_table_first_entry_wins_and_skips_keys_without_colon(spark):
    pl = spark.createDataFrame([(0, "Codex:GPT-6", 1.0, None, 2.0), (1, "codex:gpt-6", 9.0, 9.0, 9.0),
                                (2, "nocolon", 1.0, 1.0, 1.0), (3, "copilot:azure:gpt", 1.1234567, 0.0, 0.0)],
                               "entry_no int, price_key string, input_1m double, cached_1m double, output_1m double")
    rows = {(r.provider_id, r.model_name): r for r in pricing.price_table(pl).collect()}
    assert set(rows) == {("codex", "gpt-6"), ("copilot", "azure:gpt")}
    assert float(rows[("codex", "gpt-6")].input_1m) == 1.0 and float(rows[("codex", "gpt-6")].cached_1m) == 0.0
    assert float(rows[("copilot", "azure:gpt")].input_1m) == 1.123457


def test_archive_merge_weights_used_percent(spark):
    schema = ("id string, account_id string, provider_id string, quota_name string, ts timestamp, "
              "used_percent double, remaining_percent double, window_minutes long, point_count long")
    ts = dt.datetime(2026, 1, 1, tzinfo=UTC)
    old = spark.createDataFrame([("k", "a", "p", "q", ts, 10.0, 90.0, 5, 2), ("only", "a", "p", "q", ts, 1.0, 1.0, 1, 1)],
                                schema)
    new = spark.createDataFrame([("k", "a", "p", "q", ts, 40.0, 60.0, 7, 1), ("fresh", "a", "p", "q", ts, 5.0, 5.0, 1, 4)],
                                schema)
    rows = {r.id: r for r in retention.merge_archive(old, new).collect()}
    assert (rows["k"].used_percent, rows["k"].remaining_percent, rows["k"].window_minutes, rows["k"].point_count) == (
        20.0, 90.0, 5, 3)
    assert rows["only"].point_count == 1 and rows["fresh"].point_count == 4


SAMPLES = ("id string, account_id string, provider_id string, quota_name string, source string, ts timestamp, "
           "used_percent double, remaining_percent double, window_minutes long, resets_at timestamp, "
           "raw_data string, created_at timestamp")


def _sample(i, provider, name, used, ts=None, account="a"):
    ts = ts or dt.datetime(2026, 1, 1, tzinfo=UTC)
    return (f"id{i}", account, provider, name, "active_probe", ts, used, None if used is None else 100 - used,
            None, None, "{}", ts)


def test_gemini_families_and_severity(spark):
    """Equal values go to the smaller name; names are matched in any case, the longest family first."""
    rows = [_sample(1, "gemini", "Heron-PRO-2/day", 12.5), _sample(2, "gemini", "a-pro-1/day", 12.5), _sample(3, "gemini", "flash-LITE-pro", 81.0),
            _sample(4, "gemini", "flash-pro", 3.0), _sample(5, "gemini", "ultra", 88.0), _sample(6, "gemini", "zz-flash", None), _sample(7, "codex", "pro", 77.0)]
    found = {r.quota_name: (r.source_quota, r.used_percent) for r in quotas.rollup_families(spark.createDataFrame(rows, SAMPLES)).collect()}
    assert found == {"pro": ("Heron-PRO-2/day", 12.5), "flash": ("flash-pro", 3.0), "flash-lite": ("flash-LITE-pro", 81.0)}
    levels = spark.createDataFrame([(None,), (-4.0,), (69.999,), (70.0,), (94.999,), (95.0,), (260.0,)], "used double").select(quotas.severity(F.col("used")))
    assert [r[0] for r in levels.collect()] == ["ok", "ok", "ok", "warn", "warn", "crit", "crit"]


def test_downsample_width_and_buckets(spark):
    start = dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows = [_sample(i, "codex", "primary", float(i), start + dt.timedelta(minutes=i)) for i in range(100)]
    h = quotas.combined_quota_history(spark.createDataFrame(rows, SAMPLES), spark.createDataFrame(
        [], "id string, account_id string, provider_id string, quota_name string, ts timestamp, used_percent double, "
            "remaining_percent double, window_minutes long, point_count long"))
    out = quotas.downsample_quotas(h, 10).collect()
    assert len(out) == 11
    assert sum(r.point_count for r in out) == 100
    assert all(int(r.ts.replace(tzinfo=UTC).timestamp()) % 594 == 0 for r in out)


USAGE_SCHEMA = ("id string, provider_id string, session_id string, external_event_id string, ts timestamp, "
                "model_name string, source string, input_tokens long, output_tokens long, cached_tokens long, "
                "reasoning_tokens long, thoughts_tokens long, tool_tokens long, total_tokens long, raw_data string, "
                "created_at timestamp")


def _usage(i, event, total, seq=None):
    ts = dt.datetime(2026, 1, 1, tzinfo=UTC)
    row = (f"id{i}", "codex", "s", event, ts, "m", "local_log", 1, 1, 0, 0, 0, 0, total, "{}", ts)
    return row if seq is None else (seq, *row)


def test_append_usage_first_write_wins_and_is_idempotent(spark):
    stored = spark.createDataFrame([_usage(1, "e1", 5)], USAGE_SCHEMA)
    batch = spark.createDataFrame([_usage(1, "e1", 99, 0), _usage(2, "e2", 7, 2), _usage(3, "e2", 8, 1)],
                                  "offer_seq long, " + USAGE_SCHEMA)
    once = merge.append_usage(stored, batch)
    got = {r.external_event_id: r.total_tokens for r in once.collect()}
    assert got == {"e1": 5, "e2": 8}
    twice = merge.append_usage(once, batch)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_token_usage_rejects_unknown_grouping(spark, data_root):
    u = spark.read.parquet(f"{data_root}/sf0.001/token_usage.parquet")
    with pytest.raises(ValueError):
        usage.token_usage(u, u, "week")
