"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from shoplens.llm import simhash

ROWS = "doc_id long, text string, bits string, cell string, component_id int"


def slow_fingerprint(text: str | None, width: int = 4) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split(" ") if text else []
    words = [w for w in words if w]
    if not words:
        return 0
    grams = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], max_bits: int = 4) -> dict[int, int]:
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if root[j] < root[i] and (prints[i] ^ prints[j]).bit_count() <= max_bits:
                    root[i], changed = root[j], True
    return root


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", "  ", "One", "one", "two words", "Ä b", "x " * 3000]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice((5, 60, 400)))]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "x", "y", 3) for i, t in enumerate(texts)], ROWS)
    got = {r[0]: (r[1] % 2**64, r[2]) for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: v[0] for i, v in got.items()} == prints
    assert {i: v[1] for i, v in got.items()} == groups(prints)
    kept = simhash.without_near_duplicates(docs.unionByName(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups(prints).values()))
    assert kept.columns == docs.columns


def test_large_cells_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 16)
    rng = random.Random(7)
    bases = [rng.getrandbits(64) for _ in range(40)]
    prints = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randrange(5))) for b in bases for _ in range(20)}
    rows = [(int(np.uint64(p).view(np.int64)),) for p in prints]
    links = simhash.near_links(spark.createDataFrame(rows, "bits long"), 4)
    roots = {r.node % 2**64: r.root for r in simhash.component_roots(links).collect()}
    found = {p: roots.get(p, int(np.uint64(p).view(np.int64))) for p in prints}
    expected = groups({p: p for p in prints})
    for a in prints:
        for b in bases[:1] + list(prints)[:50]:
            if b in found:
                assert (found[a] == found[b]) == (expected[a] == expected[b])


def test_empty_table_and_null_ids(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], ROWS)).count() == 0
    docs = spark.createDataFrame([(None, "same text here"), (4, "same text here"), (None, "a b c d e f")], "doc_id long, text string")
    assert sorted(str(r.component_id) for r in simhash.near_duplicate_groups(docs).collect()) == ["4", "4", "None"]
    assert sorted(str(r.doc_id) for r in simhash.without_near_duplicates(docs).collect()) == ["4", "None"]


def test_different_texts_stay_without_ids_and_under_a_repeated_id(spark):
    texts = [" ".join(f"{word}{i}" for i in range(30)) for word in ("ash", "birch", "cedar", "elm", "fir", "oak")]
    rows = [(None, t) for t in texts[:4] * 2] + [(7, t) for t in texts[3:]]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(t, None if i < 3 else 7) for i, t in enumerate(texts)]
