"""Hard negatives against a plain comparison of every pair."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import hard_negatives as hard

SCHEMA = "id long, label int, vector array<double>, rank string"


def by_hand(rows, anchors, positives=5, negatives=10):
    """Every pair compared with Python's integers."""
    whole = {i: (label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows}

    def score(a, b):
        return sum(x * y for x, y in zip(whole[a][1], whole[b][1]))

    out = []
    for a in anchors:
        ranked = sorted((-score(a, i), i) for i in whole if i != a)
        same = [(i, -s) for s, i in ranked if whole[i][0] == whole[a][0]][:positives]
        for positive, ps in same:
            near = [(i, -s) for s, i in ranked if whole[i][0] != whole[a][0] and 30 * ps <= -100 * s <= 90 * ps]
            out += [(a, positive, r, i, ps, ns) for r, (i, ns) in enumerate(near[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [1.0, 1e6, 1e15])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(1)
    a, v = (np.floor(rng.uniform(-size, size, shape)) for shape in ((3, 7), (101, 7)))
    want = [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in v] for p in a]
    assert hard.inner_products(a, v).tolist() == want


def test_equals_comparing_every_pair(spark, monkeypatch):
    monkeypatch.setattr(hard, "BLOCK", 8 * 3)  # three anchors to a block
    rng = random.Random(5)
    rows = [(i, rng.randrange(3), [rng.choice([-0.5, 0.1, 0.25, 0.5]) for _ in range(8)]) for i in range(200)]
    table = spark.createDataFrame([(*row, "unused") for row in rows], SCHEMA).repartition(5)
    found = hard.hard_negatives(table, F.col("id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, range(0, 200, 20))


def test_odd_rows(spark):
    good = [(0, 1, [1.0, 0.5]), (1, 1, [1.0]), (2, 2, [0.5, 0.25]), (3, 2, [0.5, 0.25, 9.0]), (5, 1, []), (-1, 2, [0.75])]
    odd = [(None, 2, [0.5]), (6, None, [0.5]), (7, 2, None), (8, 2, [0.5, None]), (9, 2, [0.5, math.nan]), (10, 2, [math.inf]), (2, 2, [0.5, 0.25])]
    table = spark.createDataFrame([(*row, "unused") for row in good + odd], SCHEMA)
    found = hard.hard_negatives(table, F.col("id") == 0)
    assert sorted(map(tuple, found.collect())) == by_hand(good, [0])
    assert hard.hard_negatives(table.limit(0), F.col("id") == 0).count() == 0


def test_scores_beyond_doubles(spark):
    rows = [(0, 1, [9e6, 1.0]), (1, 1, [9e6, 3.0]), (2, 2, [4e6, 1.0]), (3, 2, [4e6, 2.0])]
    table = spark.createDataFrame([(*row, "unused") for row in rows], SCHEMA)
    found = hard.hard_negatives(table, F.col("id") == 0)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, [0])


def test_scores_beyond_64_bits_count_as_the_largest(spark):
    rows = [(0, 1, [1e12]), (1, 1, [1e12]), (2, 2, [1e2])]
    table = spark.createDataFrame([(*row, "unused") for row in rows], SCHEMA)
    found = hard.hard_negatives(table, F.col("id") == 0).collect()
    assert [tuple(row) for row in found] == [(0, 1, 1, 2, 2**63 - 1, 256 * 10**12 * 25600)]
