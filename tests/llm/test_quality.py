"""Quality measures against slow definitions, and verdicts on made-up texts."""

from __future__ import annotations

import random
import re

from shoplens.llm import quality
from shoplens.llm.tokens import vocabulary_file


def slow_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered)


def test_measures_and_verdicts(spark):
    rng = random.Random(4)
    common = "the of and in that was for with his they this have from one had word but what some we can out other were all there when up use your how said an each she".split()
    good = [" ".join(rng.choice(common) for _ in range(rng.randrange(80, 200))) for _ in range(60)]
    noisy = [" ".join(w + "$#%" for w in t.split()) for t in good[:5]]
    odd = [None, "", "few words", "a b c d e " * 9, "x\nx\n\n \n x y\ny", "line one of text here\n" * 3]
    rows = [(i, t, lang, 0.5) for i, (t, lang) in enumerate([*((t, "en") for t in good + noisy), *((t, None) for t in odd)])]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, lang string, m double")
    path = vocabulary_file("piece_bpe_32k.model")
    got = quality.judged(docs, path).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        counts = slow_counts(r.row.text or "")
        assert tuple(r.m)[:5] == counts, r.row.text
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        if r.row.doc_id < len(good):
            assert r.kept
        elif r.row.doc_id < len(good) + len(noisy):
            assert not r.kept
    kept = quality.good_documents(docs, path)
    assert kept.columns == docs.columns
    assert kept.count() == len(good) + 1
    assert quality.good_documents(docs.limit(0), path).count() == 0


def test_rare_languages_share_a_band(spark):
    rng = random.Random(9)
    common = "the of and in that was for with his they this have from one had word but what some we can out other were all there".split()
    good = [" ".join(rng.choice(common) for _ in range(100)) for _ in range(60)]
    garbled = [" ".join(w + "$#%" for w in t.split()) for t in good[:5]]  # made up for the test
    rows = [(i, t, "en") for i, t in enumerate(good)] + [(100 + i, t, f"en-{i}") for i, t in enumerate(good + garbled)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality.good_documents(docs, vocabulary_file("piece_bpe_32k.model")).collect()}
    assert kept == {*range(60), *range(100, 160)}
