"""Packing: plans against an exact search, and placements against the tokenizer."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from shoplens.llm import packing
from shoplens.llm.tokens import vocabulary_file


def fewest(items: list[int], capacity: int) -> int:
    """Exact minimum by trying every bin for every item."""
    best = len(items)

    def go(i: int, bins: list[int]) -> None:
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(items):
            best = len(bins)
            return
        for k in range(len(bins)):
            if bins[k] + items[i] <= capacity and bins[k] not in bins[:k]:
                go(i + 1, [*bins[:k], bins[k] + items[i], *bins[k + 1 :]])
        go(i + 1, [*bins, items[i]])

    go(0, [])
    return best


def test_plans_use_as_few_sequences_as_possible():
    rng = random.Random(3)
    for _ in range(60):
        items = sorted((rng.randrange(8, 70) for _ in range(11)), reverse=True)
        plan = packing.plan_sequences(Counter(items), 100)
        assert sorted(x for f, times in plan for x in f * times) == sorted(items)
        assert all(sum(f) <= 100 for f, _ in plan)
        assert sum(times for _, times in plan) == fewest(items, 100)
    assert packing.plan_sequences({}, 100) == []


def test_large_corpora_fill_sequences():
    counts = {length: 1 + 10**9 // length**2 for length in range(2, 4097)}
    plan = packing.plan_sequences(counts, 4096)
    used = Counter()
    for filling, times in plan:
        for length in filling:
            used[length] += times
    assert used == counts
    total = sum(length * n for length, n in counts.items())
    assert sum(times for _, times in plan) <= 1.001 * total / 4096 + 1


def test_pieces_fill_places_without_gaps(spark):
    path = vocabulary_file("word_bpe_49k.json")
    rng = random.Random(1)
    texts = [None, "", "One  two\tthree", *[" ".join(rng.choice("abcdefg") for _ in range(rng.randrange(300))) for _ in range(80)]]
    rows = [(i, t, "s", 1) for i, t in enumerate([*texts, *["the same"] * 30])] + [(None, "x y", "s", 1), (2**60 + 1, "x y", "s", 1), (5, texts[5], "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string, sequence_id int")
    got = packing.pack_documents(docs, path, capacity=64, keep_ids=True).collect()
    tokenizer = Tokenizer.from_file(path)
    whole = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 64)):
            part = np.array(ids[start : start + 64], dtype="<u4")
            whole[(doc_id, piece, start, len(part), crc32(part.tobytes()), part.astype("<u2").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32, bytes(r.ids)) for r in got) == whole
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack_documents(docs.limit(0), path).count() == 0
