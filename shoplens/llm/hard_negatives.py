"""Hard negatives for training embedding models.

A hard negative scores close to an anchor, yet has another label. Every anchor
has to be compared with every vector, so the comparison is made cheap: vectors
are rounded to whole numbers, and several of them are packed into separate bit
fields of one wide integer. One multiplication per component of the anchor then
serves them all, and the fields of the sum hold their exact inner products.

Anchors go to the tasks in blocks of bounded size. A task scores the vectors
batch by batch and passes on only the first few of each batch.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.common import numbered, staged

#: Components of the anchors sent to the tasks at once (32 MB as doubles).
BLOCK = 1 << 22
#: Anchors scored against a batch at once, which bounds a task's memory.
ANCHORS_AT_ONCE = 256
#: A double holds every whole number below 2**53, so that BLAS can multiply them.
EXACT_BITS = 53
#: Vectors to a Python integer where the products are too large for a double.
WIDE_FIELDS = 32
LARGEST = 2**63 - 1

_to_int = np.frompyfunc(int, 1, 1)


def whole_matrix(vectors: pa.Array, scale: int) -> np.ndarray:
    """floor(scale * x) of every component; shorter vectors end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    width = int(sizes.max(initial=0))
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    matrix = np.zeros((len(sizes), width))
    matrix[np.arange(width) < sizes[:, None]] = values
    return matrix


def inner_products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of each anchor with each vector of whole numbers.

    Components are raised by a bias so that none is negative: a field then never
    borrows from the next. What the biases add to a sum is known and taken off.
    """
    width = min(anchors.shape[1], vectors.shape[1])  # zeros end the shorter ones
    anchors, vectors = anchors[:, :width], vectors[:, :width]
    if not anchors.size or not vectors.size:
        return np.zeros((len(anchors), len(vectors)), dtype=np.int64)
    anchor_bias, bias = (int(np.abs(m).max()) for m in (anchors, vectors))
    bits = max((4 * width * anchor_bias * bias).bit_length(), 1)
    fields = EXACT_BITS // bits
    exact = fields > 0
    if not exact:
        fields, anchors, vectors = WIDE_FIELDS, _to_int(anchors), _to_int(vectors)
    anchors, vectors = anchors + anchor_bias, vectors + bias

    groups = -(-len(vectors) // fields)
    padded = np.zeros((groups * fields, width), dtype=vectors.dtype)
    padded[: len(vectors)] = vectors
    places = np.array([1 << bits * f for f in range(fields)], dtype=vectors.dtype)
    packed = (padded.reshape(groups, fields, width) * places[:, None]).sum(axis=1)
    sums = anchors @ packed.T

    whole = np.int64 if exact else object
    shifts = np.array([bits * f for f in range(fields)], dtype=whole)
    products = (sums.astype(whole)[:, :, None] >> shifts) & ((1 << bits) - 1)
    products = products.reshape(len(anchors), -1)[:, : len(vectors)]
    added = bias * (anchors - anchor_bias).sum(axis=1)[:, None] + anchor_bias * vectors.sum(axis=1)
    return products - added.astype(whole)


def ranking_keys(scores: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Per anchor, one number per vector, ascending: by score, then falling place.

    A key is score * n + n - 1 - place, so that it gives both back. Vectors that
    are not allowed come first, as keys below all others.
    """
    n = scores.shape[1]
    if scores.dtype != object and np.abs(scores).max(initial=0) >= 2**62 // max(n, 1):
        scores = scores.astype(object)
    keys = scores * n + np.arange(n)[::-1]
    keys[~allowed] = -math.inf if keys.dtype == object else np.iinfo(np.int64).min
    keys.sort(axis=1)
    return keys


def _within_long(scores: np.ndarray) -> np.ndarray:
    if scores.dtype == object:
        scores = np.array([min(max(s, -LARGEST), LARGEST) for s in scores], dtype=np.int64)
    return scores


class Anchors:
    """A block of anchors with, in a second pass, the scores of their positives."""

    def __init__(self, rows: pa.Table, scale: int):
        rows = rows.combine_chunks()
        self.ids = rows["id"].to_numpy()
        self.labels = rows["label"].to_numpy()
        self.matrix = whole_matrix(rows["vector"].combine_chunks(), scale)
        self.positives: dict[int, list[tuple[int, int]]] = {}

    def scored(self, batch: pa.RecordBatch, scale: int, same_label: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each anchor's id with its ranking keys and the batch's ids by place."""
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        matrix = whole_matrix(batch.column("vector"), scale)
        order = np.argsort(ids)
        if same_label:  # only vectors with an anchor's label matter
            groups = [(np.flatnonzero(self.labels == label), order[labels[order] == label])
                      for label in np.intersect1d(labels, self.labels)]
        else:
            groups = [(np.arange(len(self.ids)), order)]
        for anchors, places in groups:
            for start in range(0, len(anchors), ANCHORS_AT_ONCE):
                block = anchors[start : start + ANCHORS_AT_ONCE]
                scores = inner_products(self.matrix[block], matrix[places])
                if same_label:
                    allowed = self.ids[block, None] != ids[places]
                else:
                    allowed = self.labels[block, None] != labels[places]
                for anchor, keys in zip(self.ids[block].tolist(), ranking_keys(scores, allowed), strict=True):
                    yield anchor, keys, ids[places]


def _decoded(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores behind ranking keys, best first."""
    keys = keys[::-1]
    return ids[len(ids) - 1 - (keys % len(ids)).astype(np.int64)], _within_long(keys // len(ids))


def _positives(anchors: Anchors, scale: int, count: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.empty(0, np.int64),) * 3]
            for anchor, keys, ids in anchors.scored(batch, scale, same_label=True):
                best = keys[-count:]
                others, scores = _decoded(best[best >= -LARGEST] if best.dtype != object else best[best > -math.inf], ids)
                found.append((np.full(len(others), anchor), others, scores))
            columns = [np.concatenate(c) for c in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "positive_id", "positive_score"])

    return find


def _negatives(anchors: Anchors, scale: int, count: int, low: int, high: int) -> Callable:
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.empty(0, np.int64),) * 5]
            for anchor, keys, ids in anchors.scored(batch, scale, same_label=False):
                n = len(ids)
                for positive, score in anchors.positives.get(anchor, ()):
                    least, most = -(-low * score // 100), high * score // 100
                    # Python's numbers go past 64 bits; keys never reach the bounds then.
                    first, end = least * n, (most + 1) * n
                    if keys.dtype != object:
                        first, end = (min(max(b, -LARGEST), LARGEST) for b in (first, end))
                    end = np.searchsorted(keys, end)
                    best = keys[max(end - count, 0) : end]
                    others, scores = _decoded(best[best >= first], ids)
                    found.append((np.full(len(others), anchor), np.full(len(others), positive),
                                  np.full(len(others), score), others, scores))
            columns = [np.concatenate(c) for c in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return find


def _first(rows: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
    """The first rows per key by falling score, then id, with their rank.

    Spark cuts each task's rows to ``count`` per key before it moves them.
    """
    best = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return rows.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
) -> DataFrame:
    """Hard negatives for each anchor and each of its nearest positives.

    ``vectors`` holds id, label and vector (array of numbers); ``is_anchor`` is a
    condition on its columns. Components become floor(scale * x); scores are
    inner products of these whole numbers, exact, and higher ones come first,
    equal ones by smaller id. An anchor's positives are its first other rows of
    the same label. Its negatives for a positive are the first rows of other
    labels that score between ``low`` and ``high`` percent of the positive.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Rows with a null id, label or vector, or with a component
    that is null or not finite, take no part. Rows that share an id count once,
    as the one with the smallest label and vector. The shorter of two vectors
    counts as ending in zeros. Scores past 64 bits count as the largest long.
    Other columns are ignored; an empty table gives an empty result.
    """
    sound = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < F.lit(math.inf), F.lit(False)))
    one = F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row")
    points = vectors.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & sound).groupBy(
        F.col("id").cast("long").alias("id"), is_anchor.alias("is_anchor")).agg(one)
    points = staged(points.select("id", "is_anchor", "row.label", "row.vector"), "vectors")
    anchors = staged(numbered(points.filter("is_anchor"), [], ["id"], "number"), "anchors")
    points = points.select("id", "label", "vector")
    size = anchors.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")).first()
    rows = max(BLOCK // max(size["width"] or 1, 1), 1)

    results = points.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for start in range(0, size["rows"], rows):
        block = Anchors(anchors.filter(F.col("number").between(start, start + rows - 1)).select(*points.columns).toArrow(), scale)
        near = points.mapInArrow(_positives(block, scale, positives), "anchor_id long, positive_id long, positive_score long")
        for anchor, positive, score, _ in _first(near, ["anchor_id"], "positive_score", "positive_id", positives).collect():
            block.positives.setdefault(anchor, []).append((positive, score))
        found = points.mapInArrow(
            _negatives(block, scale, negatives, low, high),
            "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
        )
        best = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
        results = results.unionByName(staged(best.select(*results.columns), "negatives"))
    return results
