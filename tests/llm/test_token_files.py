"""Token files: optimal code lengths and exact round trips."""

from __future__ import annotations

import heapq
import random
import tempfile

import numpy as np
from tokenizers import Tokenizer

from shoplens.llm import token_files as tf
from shoplens.llm.tokens import vocabulary_file


def huffman_cost(counts: list[int]) -> int:
    heap, cost = [c for c in counts if c], 0
    heapq.heapify(heap)
    while len(heap) > 1:
        pair = heapq.heappop(heap) + heapq.heappop(heap)
        cost += pair
        heapq.heappush(heap, pair)
    return cost


def test_code_lengths_are_optimal_and_limited():
    rng = random.Random(2)
    for n in (2, 3, 17, 300):
        counts = np.array([rng.randrange(1, 10 ** rng.randrange(1, 5)) * (rng.random() < 0.9) for _ in range(n)] + [1, 1])
        lengths = tf.code_lengths(counts)
        assert (counts * lengths).sum() == huffman_cost(counts.tolist())
    steep = np.array([2**i for i in range(40)])
    lengths = tf.code_lengths(steep, 8)
    assert lengths.max() == 8
    assert sum(2.0 ** -int(x) for x in lengths) == 1


def test_streams_decode_to_the_same_ids():
    rng = np.random.default_rng(4)
    for total in (1, 127, 128, 129, 5000):
        ids = np.minimum(rng.geometric(0.03, total), 900)
        lengths = tf.code_lengths(np.bincount(ids, minlength=901))
        stream, offsets = tf.encode_stream(ids, tf.canonical_codes(lengths), lengths)
        assert (tf.decode_stream(stream, offsets, total, tf.decode_table(lengths)) == ids).all()


def test_round_trip_in_id_order(spark, monkeypatch):
    monkeypatch.setattr(tf, "PART_TOKENS", 700)
    monkeypatch.setattr(tf, "BLOCK_TOKENS", 150)
    path = vocabulary_file("byte_bpe_50k.json")
    rng = random.Random(6)
    texts = [None, "", "é\n\nü  x", *[" ".join(rng.choice(("the", "of", "zqx,", "9")) for _ in range(rng.randrange(200))) for _ in range(40)]]
    rows = [(1000 - 7 * i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1), (1000, None, 1), (2**60 + 1, "large id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(5)
    folder = tempfile.mkdtemp(prefix="token-files-") + "/out"
    tf.write_token_files(docs, folder, path, 2)
    got = sorted(tf.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, *sorted(r[0] for r in rows if r[0] is not None)]
    tokenizer, at = Tokenizer.from_file(path), 0
    by_id = {r[0]: r[1] for r in rows}
    for r in got:
        ids = [*tokenizer.encode(by_id[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (at, len(ids), ids)
        at += len(ids)
    empty = tempfile.mkdtemp(prefix="token-files-") + "/out"
    tf.write_token_files(docs.limit(0), empty, path, 2)
    assert tf.read_token_files(spark, empty).count() == 0
