"""Repeated passages against a brute-force search over all windows. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from tokenscope.llm.substring_dedup import remove_repeated

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(texts, size):
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for w in words:
        gone = {k for i in range(len(w) - size + 1) if seen[tuple(w[i:i + size])] > 1 for k in range(i, i + size)}
        out.append([x for i, x in enumerate(w) if i not in gone])
    return words, out


def check(spark, texts, **options):
    rows = [(i % 7, t, "own column") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    got = sorted((r.doc_id, r.n_words, r.n_removed, tuple(WORD.findall(r.text or ""))) for r in remove_repeated(docs, **options).collect())
    words, kept = expected(texts, options.get("window", 35))
    assert got == sorted((i % 7, len(w), len(w) - len(k), tuple(k)) for i, (w, k) in enumerate(zip(words, kept)))


def test_shared_passages_copies_and_odd_texts(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice("ein Wort 词 é to be x1 " .split(" ")) + str(rng.randrange(40)) for _ in range(n))
    shared, line = prose(60), prose(20)
    texts = [None, "", " \t\n", "one", "same " * 300, "a b " * 50, prose(34), shared, shared, prose(5000), "x" * 5000 + " " + shared]
    texts += [f"{prose(50)}\n{shared}  {prose(9)}\v{line}" for _ in range(12)] + [f"{prose(30)} {line} {prose(30)}" for _ in range(30)]
    check(spark, texts)


def test_short_windows_and_frequent_routes(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice("abc") for _ in range(rng.randrange(60))) for _ in range(60)]
    check(spark, texts, window=9, anchor=3, frequent=2)
    check(spark, texts, window=8, anchor=4)


def test_untouched_text_keeps_its_layout_and_empty_tables_work(spark):
    docs = spark.createDataFrame([(1, " kept \n\n as is ")], "doc_id long, text string")
    assert remove_repeated(docs).first().text == " kept \n\n as is "
    assert remove_repeated(docs.limit(0)).count() == 0
