"""Repetition figures against plain searches in single texts. All texts are made up."""

from __future__ import annotations

import random
import re

from tokenscope.llm.repetition import drop_repetitive, judge_repetition


def figures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows, covered, longest = {}, set(), 0
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    for places in windows.values():
        if len(places) > 1:
            covered |= {k for i in places for k in range(i, i + 8)}
            for i in places:
                for j in places:
                    n = 0
                    while i < j and j + n < len(words) and words[i + n] == words[j + n]:
                        n += 1
                    longest = max(longest, n)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), longest


def made_up_texts():
    rng = random.Random(1)
    prose = lambda n, k=60: " ".join(f"é{rng.randrange(k)}" for _ in range(n))
    part = prose(70)
    texts = [None, "", "\n \n", "a", "a b\na b\n\n a b", "same " * 90, "x " * 8, "x " * 9, prose(400), part + "\n" + prose(60) + " " + part]
    return texts + [prose(rng.randrange(80), 2) for _ in range(40)] + [f"#{prose(300)}\n{part}\n{prose(400)} {part} |", "y" * 3000]


def test_figures_equal_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, n_words string").repartition(3)
    rows = {r.doc_id: r for r in judge_repetition(docs).collect()}
    for i, text in enumerate(texts):
        want = figures(text)
        assert tuple(rows[i][1:7]) == want, (text or "")[:80]
        assert rows[i].base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert rows[i].kept == (not rows[i].base_failed and not (want[5] > 50 and 100 * want[5] > 15 * want[0]))
    kept = drop_repetitive(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, r in sorted(rows.items()) if r.kept]
    assert drop_repetitive(docs.limit(0)).count() == 0
