"""Leaked benchmark questions, exact and with other values. All questions and documents are made up."""

from __future__ import annotations

from tokenscope.llm.decontaminate import drop_leaks, find_leaks

QUESTION = "A baker in Lyon sells 12 loaves every morning and 30 rolls at noon. How many loaves does the shop of Anna Berg sell in 12 days?"
OTHER = "Which of the following rivers crosses the old town, leaves the valley at night and returns before the first bridge opens?"
FILL = "some ordinary words that have nothing to do with any question at all "


def test_leaks(spark):
    items = spark.createDataFrame([(7, QUESTION), (8, OTHER), (9, OTHER), (10, None), (11, "short one")], "item_id long, text string")
    changed = QUESTION.replace("12", "45").replace("30", "8").replace("Lyon", "Graz").replace("Anna Berg", "Tom")
    texts = {
        1: FILL + QUESTION + " " + FILL, 2: FILL * 3 + changed, 3: changed.replace("in 45 days", "in 46 days"),  # one value became two
        4: FILL * 50, 5: None, 6: "", 12: "!!! ?? ", 13: OTHER.upper().replace(" ", " ** "), 14: QUESTION[:60], 15: "short one"}
    docs = spark.createDataFrame([(i, t, "own") for i, t in texts.items()] + [(1, texts[1], "copy"), (None, texts[2], "x")], "doc_id long, text string, text_key string")
    got = {(r.doc_id, r.item_id, r.same_values) for r in find_leaks(docs, items).collect()}
    assert got == {(1, 7, True), (2, 7, False), (None, 7, False), (13, 8, True)}
    kept = drop_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 12, 14, 15]
    assert find_leaks(docs.limit(0), items).count() == 0
    assert drop_leaks(docs, items.limit(0)).count() == docs.count()


def test_two_values_may_become_equal(spark):
    question = "Tom picks 3 apples before lunch and then finds 5 more under the old tree, so how many apples does he carry home?"
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    texts = [question.replace("3", "4").replace("5", "4"), question.replace("5", "3")]
    docs = spark.createDataFrame([(i, FILL + t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {(r.doc_id, r.same_values) for r in find_leaks(docs, items).collect()} == {(0, False), (1, False)}


def test_exact_copies_of_short_questions_and_of_mere_numbers(spark):
    questions = ["Compute 12 + 35 * 4 - 18 / 3 + 7", "What is the capital of France?", "Add 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17"]
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    texts = [FILL + questions[0], f'He asked "{questions[1]}" and left', "A Title\n" + questions[2] + " " + FILL, questions[0].replace("18", "19"), questions[2][:-3], "What is the capital of"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.item_id, r.same_values) for r in find_leaks(docs, items).collect()} == {(0, 0, True), (1, 1, True), (2, 2, True)}
