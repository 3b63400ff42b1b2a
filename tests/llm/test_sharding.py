"""Shards: the largest is as small as the order of groups allows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from zlib import crc32

from pyspark.sql import functions as F

from shoplens.llm import sharding


def smallest_capacity(sizes: list[int], shards: int) -> int:
    capacity = max(max(sizes), -(-sum(sizes) // shards))
    while True:
        used, room = 1, capacity
        for size in sizes:
            if size > room:
                used, room = used + 1, capacity
            room -= size
        if used <= shards:
            return capacity
        capacity += 1


def test_largest_shard_is_minimal(spark, monkeypatch):
    monkeypatch.setattr(sharding, "FIRST_BITS", 3)
    monkeypatch.setattr(sharding, "MORE_BITS", 2)
    rng = random.Random(9)
    for copies in (1, 60):
        texts = [None, "", "ä", *["x" * rng.randrange(90) + str(i) for i in range(150)], *["copy"] * copies]
        rows = [(i, t, 7, "s") for i, t in enumerate(texts)] + [(None, "no id", 7, "s"), (5, texts[5], 7, "s")]
        docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, hash string")
        got = sharding.shard_documents(docs, shards=7).collect()
        assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
            (i, len((t or "").encode()) + 16, crc32((t or "").encode())) for i, t, *_ in rows)
        groups = docs.groupBy(F.xxhash64(F.coalesce("text", F.lit(""))).alias("h")).agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16).alias("n"))
        sizes = [r.n for r in groups.orderBy("h").collect()]
        held, slots, where = Counter(), defaultdict(list), defaultdict(set)
        for r in got:
            held[r.shard] += r.size
            slots[r.shard].append(r.slot)
            where[(r.text_crc32, r.size)].add(r.shard)
        assert max(held.values()) == smallest_capacity(sizes, 7)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert all(len(s) == 1 for s in where.values())
    assert sharding.shard_documents(docs.limit(0)).count() == 0
