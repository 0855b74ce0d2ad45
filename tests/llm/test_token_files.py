"""Document lengths in made-up token files, with documents over many blocks."""

from __future__ import annotations

import random

import numpy as np

from tokenscope.llm.token_files import document_lengths, read_token_files


def test_lengths_equal_what_was_written(spark, tmp_path):
    rng = random.Random(6)
    want = {}
    for name, sizes, tail in (("a", [3, 0, 0, 100, 7, 1], 0), ("b", [rng.randrange(40) for _ in range(200)], 5), ("c", [], 64), ("d", [8, 7], 0), ("e", [], 0)):
        tokens = [x for n in sizes for x in [*(rng.randrange(1, 300) * 256 % 65536 or 1 for _ in range(n)), 9]] + [1] * tail
        (tmp_path / name).write_bytes(np.array(tokens, "<u2").tobytes() + b"\x09" * (name == "d"))
        starts = np.cumsum([0, *(n + 1 for n in sizes)]).tolist()
        want |= {(name, i): (starts[i], n) for i, n in enumerate(sizes + [tail] * (tail > 0))}
    files = read_token_files(spark, str(tmp_path))
    for block in (8, 1 << 19):
        got = {(r.file[-1], r.document): (r.start, r.n_tokens) for r in document_lengths(files, 9, block=block).collect()}
        assert got == want
    assert document_lengths(files.limit(0), 9).count() == 0


def test_a_file_over_two_gigabytes(spark, tmp_path):
    tokens = (1 << 30) + 1000
    with open(tmp_path / "large file%20.bin", "wb") as file:  # sparse: all tokens but three are 0 and take no disk
        for at in (5, tokens - 11, tokens - 1):
            file.seek(2 * at)
            file.write(b"\x09\x00")
    lengths = document_lengths(read_token_files(spark, str(tmp_path)), 9, block=1 << 24)
    assert sorted((r.document, r.start, r.n_tokens) for r in lengths.collect()) == [(0, 0, 5), (1, 6, tokens - 17), (2, tokens - 10, 9)]
