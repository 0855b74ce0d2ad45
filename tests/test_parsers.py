"""Log and quota parsers on small made-up inputs with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tokenscope.functions.columns import decimal_text, iso_time, leading_integer, parse_json
from tokenscope.operators import quotas

LINES = "provider_id string, source_file string, line_no int, line string"
PAYLOADS = "payload_id long, account_id string, provider_id string, ts timestamp, body string, headers array<struct<name string, value string>>"
CLAUDE = "/home/rosa/.claude/projects/-home-rosa-maps/night.jsonl"
CODEX = "/home/rosa/.codex/sessions/2026/12/03/rollout-tea.jsonl"
COPILOT = "/home/rosa/.copilot/session-state/walk/events.jsonl"
GEMINI = "/home/rosa/.gemini/tmp/abc/chats/lake.jsonl"


def lines(spark, path, *records):
    provider = path.split("/.")[1].split("/")[0]
    return spark.createDataFrame([(provider, path, i, r if isinstance(r, str) else json.dumps(r)) for i, r in enumerate(records)], LINES)


def payload(spark, provider, body=None, headers=None):
    row = (1, "acct", provider, dt.datetime(2026, 12, 3), body if isinstance(body, str) or body is None else json.dumps(body), headers)
    return spark.createDataFrame([row], PAYLOADS)


def answer(number, **usage):
    return {"sessionId": "night", "timestamp": f"2026-12-03T10:00:0{number}Z", "message": {"id": f"msg{number}", "model": "opal", "usage": usage}}


def test_text_readers_take_whole_values_only(spark):
    texts = ['{"a":1}', '{"a":1} more', '{"a":1}}', '{"a":1}{}', "[1] x]", "1] x", "1,2", "", " 7 ", '"x"', "null", None]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", parse_json(F.col("t")).isNotNull().alias("ok"))
    assert [r.i for r in got.orderBy("i").collect() if r.ok] == [0, 8, 9, 10]
    texts = ["90d", "1f", "NaN", " 4.5 ", "-.5e1", "12:30", "2026", "2026-12-03", "2026-12-03T10:00:00+05:30", "not-a-date", "12abc", " 12", "-3"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", decimal_text(F.col("t")).alias("n"), iso_time(F.col("t")).alias("at"), leading_integer(F.col("t")).alias("d")).collect()
    assert {r.t: r.n for r in rows if r.n is not None} == {" 4.5 ": 4.5, "-.5e1": -5.0, "2026": 2026.0, " 12": 12.0, "-3": -3.0}
    assert {r.t: r.at for r in rows if r["at"]} == {"2026-12-03": dt.datetime(2026, 12, 3), "2026-12-03T10:00:00+05:30": dt.datetime(2026, 12, 3, 4, 30)}
    assert {r.t: r.d for r in rows if r.d} == {"90d": 90, "1f": 1, "12:30": 12, "2026": 2026, "2026-12-03": 2026, "2026-12-03T10:00:00+05:30": 2026, "12abc": 12}


def test_stored_text_that_is_not_json_reads_as_an_empty_object(spark):
    raw = spark.createDataFrame([('{"a":1}',), ('{"a":1}}',), ("",)], "raw string")
    assert [r[0] for r in raw.select(quotas.readable_json(F.col("raw"))).collect()] == ['{"a":1}', "{}", "{}"]
