"""Spelling variants against all pairs of words. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tokenscope.llm.spelling_variants import Filters, codes, known_edits, spelling_variants

SCHEMA = "text string, word string, n string"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def expected(texts):
    seen = Counter()
    for text in texts:
        seen.update(re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    n = {w: c for w, c in seen.items() if len(w) >= 6 and c >= 5}
    near = {w: sorted((v for v in n if one_edit(v, w)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: vs[0] if vs and n[vs[0]] >= 5 * n[w] else None for w, vs in near.items()}
    rows = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return sorted(rows)


def made_up_texts():
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(5, 9))) for _ in range(60)] + ["aaaaaaa", "Éclairs", "éclairs", "x" * 3000]
    texts = [None, "", "12 %", "short it is"] + ["chainaa"] * 5 + ["chainab"] * 30 + ["chainbb"] * 200 + ["chainbbb"] * 1000
    for word in words:
        texts += [f"{word}, {word.upper()}!"] * rng.choice([3, 3, 30, 150])
        for _ in range(4):
            i, other = rng.randrange(len(word)), rng.choice("abcdeéÿ")
            texts += [rng.choice([word[:i] + word[i + 1:], word[:i] + other + word[i:], word[:i] + other + word[i + 1:]])] * rng.choice([4, 5, 25])
    return texts


def test_equals_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, "own", None) for t in texts], SCHEMA).repartition(4)
    want = expected(texts)
    assert sum(r[1] is not None for r in want) > 20 and any(r[1] != r[2] and r[1] for r in want)
    assert sorted(map(tuple, spelling_variants(docs).collect())) == want
    assert sorted(map(tuple, spelling_variants(docs, most_bytes=64).collect())) == want  # a full filter passes nearly all edits


def test_without_words(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
    assert spelling_variants(spark.createDataFrame([(None, "x", "y"), ("a b", "x", "y")], SCHEMA)).count() == 0


def test_edit_codes_are_those_of_the_edited_words():
    filters = Filters({5: 1, 6: 1})
    filters.bits = np.full(filters.blocks * 8, -1).astype(np.uint64)  # knows everything
    word, letters = "abbbÿc", "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
    edits = {word[:i] + word[i + 1:] for i in range(6)} | {word[:i] + a + word[i + 1:] for i in range(6) for a in letters if a > word[i]}
    for chunk in (1 << 20, 200):
        found = np.concatenate([edit for _, edit in known_edits([word], filters, chunk)])
        assert sorted(found) == sorted(codes(sorted(edits)))
