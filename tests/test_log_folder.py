"""Log folders: real files, written by the tests, become numbered lines. All contents are made up."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from tokenscope.sources.log_folder import read_log_folder, text_lines


@given(st.binary(max_size=60) | st.text("a\r\n\x0b\x85 é", max_size=30).map(str.encode), st.integers(1, 7))
def test_lines_do_not_depend_on_chunks(content, size):
    chunks = (content[i:i + size] for i in range(0, len(content), size))
    assert list(text_lines(chunks)) == content.decode("utf-8", "replace").splitlines()


def test_session_logs_of_all_homes_are_read(spark, tmp_path):
    files = {
        "/home/_ada/.claude/projects/-x y%25+#é/_s.jsonl": b'\xef\xbb\xbf{"a":1}\r\n\r\n{"b":"\xff"}',
        "/srv/bo/.gemini/tmp/h/chats/c.json": b'{\n"messages": []}\n',
        "/srv/bo/.codex/sessions/2026/empty.jsonl": b"",
        "/srv/bo/.codex/history.jsonl": b"{}\n",
        "/srv/bo/notes/sessions/a.jsonl": b"{}\n",
    }
    for path, content in files.items():
        file = tmp_path / path[1:]
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
    claude, gemini = list(files)[:2]
    assert sorted(map(tuple, read_log_folder(spark, str(tmp_path)).collect())) == [
        ("claude", claude, 0, '﻿{"a":1}'), ("claude", claude, 1, ""), ("claude", claude, 2, '{"b":"�"}'),
        ("gemini", gemini, 0, '{\n"messages": []}\n')]


def test_a_folder_without_assistants_is_empty(spark, tmp_path):
    assert read_log_folder(spark, str(tmp_path)).count() == 0
