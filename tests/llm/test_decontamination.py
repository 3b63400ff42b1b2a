"""Benchmark leaks: planted copies and paraphrases among random texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd

from shoplens.llm import decontamination as d


def slow_common(a: list, b: list) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], before + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_common_subsequence_matches_the_table_method():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(1, 30))] for _ in range(2))
        assert d.common_subsequence(d._Item(0, a, []).positions, len(a), b) == slow_common(a, b)


def test_planted_leaks_are_found_and_clean_texts_left(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 8))) for _ in range(3000)]
    write = lambda n: [vocabulary[int(3000 * rng.random() ** 3)] for _ in range(n)]
    items = [write(rng.randrange(15, 60)) for _ in range(40)]
    rows, planted = [(0, None, "x"), (1, "", "x"), (2, "tiny text", "x")], set()
    for i in range(3, 500):
        words = write(rng.randrange(20, 500))
        if i % 5 == 0:
            item, at = i % 40, rng.randrange(len(words))
            copy = list(items[item])
            for _ in range(len(copy) // 12 if i % 2 else 0):  # near copies
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            words[at:at] = copy
            planted.add((i, item))
        rows.append((i, " ".join(words).capitalize() + ".", "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    tests = [(i, " ".join(w) + ".", "x") for i, w in enumerate(items)] + [(90, None, "x"), (91, "of the", "x"), (None, "a " * 20, "x")]
    benchmark = spark.createDataFrame(tests, "item_id long, text string, doc_id string")
    found = {(r.doc_id, r.item_id) for r in d.benchmark_leaks(docs, benchmark).collect()}
    assert found == planted
    clean = d.without_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {r[0] for r in rows} - {i for i, _ in planted}
    assert d.benchmark_leaks(docs.limit(0), benchmark).count() == 0
    assert d.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_an_item_in_a_third_of_the_documents_is_found_in_all(spark):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(3000)]
    item = rng.sample(vocabulary, 40)
    rows = []
    for i in range(150):
        words = rng.choices(vocabulary, k=rng.randrange(20, 200))
        at = rng.randrange(len(words))
        rows.append((i, " ".join(words[:at] + item * (i % 3 == 0) + words[at:])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert {r.doc_id for r in d.benchmark_leaks(docs, benchmark).collect()} == set(range(0, 150, 3))


def planted_paraphrases(spark, answer_words: int) -> tuple:
    """Made-up texts holding items with half the words changed and the answer kept."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(3000)]
    items, rows = [rng.sample(vocabulary, 40) for _ in range(30)], []
    for i in range(120):
        copy = list(items[i % 30])
        for k in rng.sample(range(40 - answer_words), 19):
            copy[k] = rng.choice(vocabulary)
        words = rng.choices(vocabulary, k=rng.randrange(20, 200))
        at = rng.randrange(len(words))
        rows.append((i, " ".join(words[:at] + copy * (i < 60) + words[at:])))
    texts = [(i, f"{' '.join(w[:-answer_words])}? {' '.join(w[-answer_words:])}.") for i, w in enumerate(items)]
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(texts, "item_id long, text string")


def test_planted_paraphrases_are_found(spark):
    found = d.benchmark_leaks(*planted_paraphrases(spark, 4)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i % 30) for i in range(60)}


def test_paraphrases_with_an_answer_of_one_word_are_found(spark):
    found = d.benchmark_leaks(*planted_paraphrases(spark, 1)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i % 30) for i in range(60)}


def test_short_answers_count_only_beside_the_paraphrase():
    item = d._items(pd.DataFrame({"item_id": [1], "text": ["which old hill is the tallest in all of stone county? barrow"]}))[0]
    near, far = "the old hill that is tallest in stone county barrow", "the old hill that is tallest in stone county " + "so on " * 9 + "barrow"
    assert item.found_in(d.word_hashes(near).tolist()) >= d.PARAPHRASED
    assert item.found_in(d.word_hashes(far).tolist()) == 0


def test_paraphrases_need_the_answer():
    text = "what is the tallest hill in the old county of stone? it is long barrow hill"
    item = d._items(pd.DataFrame({"item_id": [1], "text": [text]}))[0]
    same = "tell me the tallest hill in that old county stone it is long barrow hill"
    assert d.PARAPHRASED <= item.found_in(d.word_hashes(same).tolist()) < 1
    assert item.found_in(d.word_hashes("the tallest hill in the old county it is").tolist()) == 0


def test_word_hashes_depend_on_the_word_alone():
    import numpy as np

    text = "Über den Wörtern: word_1 steht " + "x" * 5000 + " (word_1) ÜBER 𝔘𝔫 " + "w " * 3
    words = re.findall(r"\w+", text.lower())
    hashes = d.word_hashes(text).tolist()
    assert len(hashes) == len(words)
    assert len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes, strict=True)))
    long = "ab cd\n" * 400_000  # longer than one piece
    assert np.array_equal(d.word_hashes(long), np.tile(d.word_hashes("ab cd"), 400_000))
    assert len(d.word_hashes(None)) == len(d.word_hashes(" ... ")) == 0
