"""Near-duplicate groups against all pairs compared one by one. All texts are made up."""

from __future__ import annotations

import random
import re

from corpus_pipeline import near_duplicates
from tokenscope.llm.components import connected_components
from tokenscope.llm.near_dedup import bands_for, drop_near_duplicates, near_duplicate_groups

SCHEMA = "doc_id long, text string, text_key string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(rows):
    sets, label = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return sorted((d, len(s), min(r[0] for r, o in zip(rows, label) if o == g)) for (d, _), s, g in zip(rows, sets, label))


def made_up_rows():
    rng = random.Random(3)
    base = [f"Word{rng.randrange(300)}" for _ in range(120)]
    texts = [None, "", " \n", "One", "one", "one two", "TWO one", "é É", " ".join(base).upper()]
    for _ in range(60):
        words = list(base)
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(5)}"
        texts.append("  ".join(words))
    texts += [" ".join(f"w{rng.randrange(99)}" for _ in range(rng.randrange(40))) for _ in range(30)] + ["same " * 500] * 3
    return [(i, t) for i, t in enumerate(texts)]


def test_groups_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, "own column") for d, t in rows], SCHEMA)
    for block in (1000, 7):  # the second splits the large family into blocks
        got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, block=block).collect())
        assert got == groups(rows)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, _, g in groups(rows)})


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(4, text, "a"), (4, text, "a"), (None, text, "b"), (9, text + " more", "c")], SCHEMA)
    assert {(r.component_id, r.n_shingles) for r in near_duplicate_groups(docs).collect()} == {(4, 26), (4, 27)}
    assert [r.doc_id for r in drop_near_duplicates(docs).collect()] == [4]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_unrelated_texts_without_ids_or_with_one_id_all_stay(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcdef"]
    rows = [(None, t, "x") for t in texts[:3]] + [(5, t, "x") for t in texts[3:]] + [(None, texts[0].upper(), "x"), (None, texts[3], "x")]
    kept = [(r.doc_id, r.text.lower()) for r in drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(kept, key=str) == sorted([(None, t) for t in texts[:3]] + [(5, t) for t in texts[3:]], key=str)


def test_training_data_keeps_no_copies_at_four_fifths(spark):
    words = [f"w{i}" for i in range(104)]
    texts = [" ".join(words), " ".join(words[:90] + ["x"] + words[91:98] + ["y"] + words[99:]), " ".join(words[:70])]
    assert 0.8 <= len(shingles(texts[0]) & shingles(texts[1])) / len(shingles(texts[0]) | shingles(texts[1])) < 0.85
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], SCHEMA)
    assert sorted(r.doc_id for r in near_duplicates(spark, docs, "").collect()) == [0, 2]
    assert all((1 - (p / 100) ** 5) ** bands_for(p) <= 1e-6 for p in (70, 80, 85, 95))


def test_components_of_a_chain_and_a_ring(spark):
    pairs = [(i, i + 1) for i in range(20, 60)] + [(1, 2), (2, 3), (3, 1), (7, 7), (2, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "x long, y long")).collect()}
    assert got == {**{i: 20 for i in range(20, 61)}, 1: 1, 2: 1, 3: 1}
