"""From raw documents to training sequences, and columns that clash with helper columns. All texts are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

import corpus_pipeline
from tokenscope.llm.decontaminate import drop_leaks
from tokenscope.llm.near_dedup import drop_near_duplicates
from tokenscope.llm.page_text import extract_main_text
from tokenscope.llm.url_rules import apply_url_rules

QUESTION = "A tram leaves the old harbour with forty people and nine of them get off at the mill. How many people are left?"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnopé") for _ in range(rng.randrange(3, 9))) for _ in range(n))


def test_output_alone_gives_every_sequence(spark, tmp_path):
    passage = prose(0, 60)
    texts = {1: prose(1, 80), 2: prose(2, 9000), 3: prose(3, 90) + " " + passage, 4: passage + " " + prose(4, 90), 5: "too short", 6: None, 7: "", 8: "again " * 99,
             9: prose(9, 50) + " " + QUESTION + " " + prose(10, 50), 10: prose(1, 80), None: prose(11, 70)}
    rows = [(i, t, "mine", 7) for i, t in texts.items()] + [(1, texts[1], "mine", 7)]
    spark.createDataFrame(rows, "doc_id long, text string, row string, n_words int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, QUESTION)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    sequences = defaultdict(list)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        sequences[r.sequence, r.sequence_length].append((r.start, bytes(r.content), r.n_tokens))
    found = []
    for (_, length), parts in sequences.items():
        whole = b"".join(content + b"\0" * (n - len(content)) for _, content, n in sorted(parts))
        assert len(whole) <= length
        found.append(whole)
    text = b"".join(sorted(found, key=len, reverse=True)).decode()
    kept = [prose(1, 80), prose(2, 9000), prose(3, 90), prose(4, 90), prose(11, 70)]
    assert sorted(x.strip() for x in text.split("\0") if x) == sorted(kept)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


CLASHING = ("stay_id", "stay_key", "leak", "leak_key", "text_key", "fitting_rule", "host_key", "cut_nodes", "main_left", "page", "found")


@pytest.mark.parametrize("job", [
    drop_near_duplicates, lambda docs: drop_leaks(docs, docs.selectExpr("1L AS item_id", f"'{QUESTION}' AS text")),
    lambda docs: apply_url_rules(docs, docs.selectExpr("'org/' AS rule", "'allow' AS verdict").limit(1)), extract_main_text])
def test_own_columns_stay_whatever_their_names(spark, job):
    docs = spark.createDataFrame([(1, prose(1, 20), "https://a.org/x", "<p>one two</p>", *range(len(CLASHING)))], "doc_id long, text string, url string, html string, " + ", ".join(f"{c} long" for c in CLASHING))
    row = job(docs).first()
    assert [row[c] for c in CLASHING] == list(range(len(CLASHING)))
