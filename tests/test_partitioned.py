"""Partitioned tables: a load reads and writes only what it touches. All contents are made up."""

from __future__ import annotations

import datetime as dt
import json
import os

from tokenscope.operators import logs

LINES = "provider_id string, source_file string, line_no int, line string"


def lines(spark, **files):
    rows = [("codex", f"/home/kim/.codex/sessions/{name}.jsonl", i, line) for name, text in files.items() for i, line in enumerate(text)]
    return spark.createDataFrame(rows, LINES)


def partitions(table):
    """Each partition folder with the names of its files."""
    return {d: sorted(os.listdir(f"{table}/{d}")) for d in os.listdir(table) if "=" in d}


def test_a_json_line_must_end_where_its_value_ends(spark):
    rows = [("codex", "/home/kim/.codex/sessions/a.jsonl", i, line) for i, line in enumerate(['{"a":1},"end of text"', '{"a":1}', '{"a":1} 2', '"end of text"'])]
    parsed = logs.parsed_lines(spark.createDataFrame(rows, LINES)).orderBy("line_no")
    assert [r.failed for r in parsed.select("failed").collect()] == [True, False, True, False]
