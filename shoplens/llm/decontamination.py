"""Find benchmark passages in documents by latent semantic retrieval.

Documents are cut into passages, and passages become TF-IDF vectors over hashed
words. A randomised singular value decomposition of all passages of the corpus,
computed in one pass over them, gives a latent space of a few dozen
dimensions. Passages close to a benchmark item there are candidates, and so are
those that hold an item's answer, since a paraphrase may share few other words;
the words around them are then compared with the item's in order. A document leaks an item
if their longest common subsequence covers most of the item, or about half of it
and the item's answer (its last sentence) word for word, as in a paraphrase.
"""

from __future__ import annotations

import functools
import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import staged

FEATURES = 1 << 15  # hashed words
RANK = 32  # latent dimensions
STEP, STEPS = 8, 3  # a passage is three runs of eight words; one starts at every run

NEAR = 0.4  # least cosine of a passage and an item's that makes a candidate; finds copies with a fifth of the words changed
NEAR_RUN = 0.9  # the same for single runs, by which items that hardly fill a passage are found
TELLING = 3.0  # least weight of the words by which candidates are screened: in one of 20 runs
COVERED = 0.8  # share of the item's words in order that makes a leak
PARAPHRASED = 0.5  # the same if the answer is there word for word
SHORT_ANSWER = 2  # words; such an answer may stand anywhere by chance
LEAST_WORDS = 8  # shorter items would be found everywhere
ITEMS = 20_000  # benchmark items handed to the tasks at once

PIECE = 1 << 20  # characters hashed at once
TELL_BITS = 11  # telling words are screened by this many bits of their hashes

_WORD, _GAP = re.compile(r"\w+"), re.compile(r"\W")
_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, from the golden ratio
_POWERS = np.cumprod(np.full(4096, 0x100000001B3, dtype=np.uint64))


@functools.cache
def _word_characters() -> np.ndarray:
    """For every code point, whether words contain it."""
    inside = np.zeros(sys.maxunicode + 1, dtype=bool)
    for found in _WORD.finditer("".join(map(chr, range(len(inside))))):
        inside[found.start() : found.end()] = True
    return inside


def _pieces(text: str) -> Iterator[str]:
    """The text in pieces of about ``PIECE`` characters, cut between words."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + PIECE)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end


def _piece_hashes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    inside = _word_characters()[points]
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return np.empty(0, np.uint32)
    place = np.arange(starts[0], len(points)) - np.repeat(starts, np.diff(starts, append=len(points)))
    letters = (points * inside)[starts[0] :] * _POWERS[place % len(_POWERS)]
    return (np.add.reduceat(letters, starts - starts[0]) * _MIX >> np.uint64(32)).astype(np.uint32)


def word_hashes(text: str | None) -> np.ndarray:
    """A 32-bit hash of every word, lower-cased: a polynomial in its characters."""
    return np.concatenate([np.empty(0, np.uint32), *map(_piece_hashes, _pieces((text or "").lower()))])


def _passages(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All words end to end as features, and where runs of ``STEP`` words start."""
    sizes = np.array([len(w) for w in words])
    starts = [np.arange(0, n, STEP) + at for n, at in zip(sizes, np.cumsum(sizes) - sizes, strict=True) if n]
    joined = np.concatenate([np.empty(0, np.uint32), *words]).astype(np.int64) % FEATURES
    return joined, np.concatenate([np.empty(0, np.int64), *starts])


def _batches(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Passages of many texts at once."""
    for batch in batches:
        for i in range(0, len(batch), 8):  # few enough to stay in the processor's cache
            features, starts = _passages([np.frombuffer(w, dtype="<u4") for w in batch["words"].iloc[i : i + 8]])
            if len(features):
                yield features, starts


def _idf(words: DataFrame) -> np.ndarray:
    """Weight of each hashed word, from the number of runs of ``STEP`` words for each time it stands.

    Every weight is positive: the words of a passage that many documents share,
    or that long documents all hold, must still tell that passage from others.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(FEATURES, dtype=np.int64)
        for batch in batches:
            for i in range(0, len(batch), 256):
                joined = np.frombuffer(b"".join(batch["words"].iloc[i : i + 256]), dtype="<u4")
                total += np.bincount(joined % FEATURES, minlength=FEATURES)
        yield pd.DataFrame({"feature": np.arange(FEATURES), "n": total})

    found = words.mapInPandas(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(FEATURES)
    counts[found["feature"].to_numpy(np.int64)] = found["n"]
    return np.log1p(max(1, counts.sum()) / STEP / np.maximum(counts, 1)).astype(np.float32)


def _sums(words: DataFrame, run: Callable, rows: int) -> np.ndarray:
    """Sum over all tasks of the matrix (``rows`` by ``RANK``) that ``run`` makes of a task's rows."""

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = run(_batches(batches))
        yield pd.DataFrame(total, columns=[f"c{i}" for i in range(RANK)]).assign(row=np.arange(rows))

    columns = [f"c{i}" for i in range(RANK)]
    parts = words.mapInPandas(part, ", ".join(f"{c} double" for c in columns) + ", row long")
    found = parts.groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
    out = np.zeros((rows, RANK))
    out[found["row"].to_numpy(np.int64)] = found[columns]
    return out


def hashed_words(text: Column) -> Column:
    """The text's word hashes, end to end."""

    @F.pandas_udf("binary")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([word_hashes(t).astype("<u4").tobytes() for t in texts], dtype=object)

    return hashed(text)


def latent_space(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Latent coordinates and weight of every hashed word, from all texts' ``words``."""
    weights = _idf(words)
    start = weights[:, None] * np.random.default_rng(0).standard_normal((FEATURES, RANK), dtype=np.float32)
    squared = weights**2

    def sketch(batches: Iterator[tuple]) -> np.ndarray:
        """Passages, transposed, times passages times random vectors."""
        total = np.zeros((FEATURES, RANK), np.float32)
        for features, starts in batches:
            norms = np.add.reduceat(squared[features], starts) + np.float32(1e-9)
            runs = np.add.reduceat(start[features], starts, axis=0) / norms[:, None]
            order = np.argsort(features.astype(np.uint16), kind="stable")
            run_of = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(features)))[order]
            ordered = features[order]
            first = np.flatnonzero(np.diff(ordered, prepend=-1))
            total[ordered[first]] += np.add.reduceat(runs[run_of], first, axis=0)
        return total * weights[:, None]

    # The product of the passages with themselves has no negative direction, so its
    # largest ones follow from this one sketch (Nystroem's approximation).
    found = _sums(words, sketch, FEATURES)
    random = start / weights[:, None]
    shift = 1e-6 * np.linalg.norm(found) + 1e-12
    found += shift * random
    inner = random.T @ found
    values, turns = np.linalg.eigh((inner + inner.T) / 2)
    root = found @ (turns / np.sqrt(np.maximum(values, 1e-9 * values.max())))
    basis, sizes, _ = np.linalg.svd(root, full_matrices=False)
    scale = np.sqrt(np.maximum(sizes**2 - shift, 1e-6 * sizes.max() ** 2))
    return (weights[:, None] * basis / scale).astype(np.float32), weights


def common_subsequence(positions: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence of ``words`` and an item.

    ``positions`` has a bit for every place of a word in the item.
    """
    free = full = (1 << size) - 1
    for word in words:
        if met := positions.get(word, 0) & free:
            free = ((free + met) | (free - met)) & full
    return size - free.bit_count()


@dataclass
class _Item:
    item_id: int
    words: list[int]
    answer: list[int]

    def __post_init__(self) -> None:
        self.positions: dict[int, int] = {}
        for i, word in enumerate(self.words):
            self.positions[word] = self.positions.get(word, 0) | 1 << i

    def found_in(self, words: list[int]) -> float:
        """Share of the item covered by ``words`` in order if it is a leak, else 0."""
        size = len(self.words)
        share = common_subsequence(self.positions, size, words) / size
        if share < COVERED and (share < PARAPHRASED or not self._answered(words)):
            return 0.0
        return share

    def _answered(self, words: list[int]) -> bool:
        """Whether the answer is there; one of few words only counts beside the rest of the paraphrase."""
        n, size = len(self.answer), len(self.words)
        places = (i for i in range(len(words) - n + 1) if words[i : i + n] == self.answer) if 0 < n < size else ()
        return any(
            n > SHORT_ANSWER
            or common_subsequence(self.positions, size, words[max(0, i + n - size) : i + n]) >= PARAPHRASED * size
            or common_subsequence(self.positions, size, words[i : i + size]) >= PARAPHRASED * size
            for i in places
        )


def _items(benchmark: pd.DataFrame) -> list[_Item]:
    items = []
    for item_id, text in zip(benchmark["item_id"], benchmark["text"], strict=True):
        sentences = [s for s in re.split(r"[.!?\n]+", text or "") if _WORD.search(s)]
        words = word_hashes(text).tolist()
        if len(words) >= LEAST_WORDS and not pd.isna(item_id):
            items.append(_Item(int(item_id), words, word_hashes(sentences[-1]).tolist()))
    return items


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9)


def _joined_runs(runs: np.ndarray) -> np.ndarray:
    """Passage vectors of one text: each run with the ``STEPS - 1`` after it."""
    sums = np.concatenate((np.zeros((1, runs.shape[1]), runs.dtype), np.cumsum(runs, axis=0)))
    last = max(1, len(runs) - STEPS + 1)
    return sums[np.minimum(np.arange(last) + STEPS, len(runs))] - sums[:last]


def leaks(words: Column, benchmark: pd.DataFrame, space: np.ndarray, weights: np.ndarray) -> Column:
    """Benchmark items found in a text's hashed words: array of (item_id, similarity)."""
    items = _items(benchmark)

    def runs_of(words: list[np.ndarray]) -> list[np.ndarray]:
        features, starts = _passages(words)
        runs = np.add.reduceat(space[features], starts, axis=0) if len(features) else np.empty((0, RANK), np.float32)
        return np.split(runs, np.cumsum([-(-len(w) // STEP) for w in words])[:-1])

    item_words = [np.array(i.words, np.uint32) for i in items]
    queries = [_joined_runs(r) for r in runs_of(item_words)] if items else []
    owner = np.repeat(np.arange(len(items)), [len(q) for q in queries])
    wanted = _unit(np.concatenate(queries)).T if items else np.empty((RANK, 0), np.float32)

    # Every run of a short item, so that one of them meets a run of its copy.
    short = [i for i, own in enumerate(item_words) if len(own) < STEP * (STEPS + 1)]
    single = [np.lib.stride_tricks.sliding_window_view(item_words[i] % FEATURES, STEP) for i in short]
    run_owner = np.repeat(np.array(short, np.int64), [len(x) for x in single])
    wanted_runs = _unit(space[np.concatenate(single)].sum(axis=1)).T if short else np.empty((RANK, 0), np.float32)

    # Passages around the rarest word of an item's answer.
    answered = np.array([i for i, item in enumerate(items) if 0 < len(item.answer) < len(item.words)], np.int64)
    keys = np.array([max(items[i].answer, key=lambda w: (weights[w % FEATURES], w)) for i in answered], np.uint32)
    answered, keys = answered[np.argsort(keys)], np.sort(keys)
    is_key = np.zeros(1 << 16, dtype=bool)
    is_key[keys >> 16] = True
    replies = [np.array(items[i].answer, np.uint32) for i in answered]
    offset = np.array([np.flatnonzero(r == key)[0] for r, key in zip(replies, keys, strict=True)], np.int64)
    length = np.array([len(r) for r in replies], np.int64)
    ends = np.array([(r[0], r[-1]) for r in replies], np.uint32).reshape(-1, 2)

    def answers(words: np.ndarray, possible: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages that hold the whole answer of a possible item, and the items."""
        at = np.flatnonzero(is_key[words >> 16])
        first = np.searchsorted(keys, words[at])
        n = np.searchsorted(keys, words[at], "right") - first
        own = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        open_here = possible[answered[own]]
        own, at = own[open_here], np.repeat(at, n)[open_here]
        start = at - offset[own]
        inside = (start >= 0) & (start + length[own] <= len(words))
        start, own = start[inside], own[inside]
        alike = (words[start] == ends[own, 0]) & (words[start + length[own] - 1] == ends[own, 1])
        start, own = start[alike], own[alike]
        whole = length[own] <= 2
        for k in np.flatnonzero(~whole):
            whole[k] = np.array_equal(words[start[k] : start[k] + length[own[k]]], replies[own[k]])
        start, own = start[whole], own[whole]
        passage = np.maximum((start + offset[own]) // STEP - 1, 0)
        order = np.argsort(passage, kind="stable")
        return passage[order], answered[own[order]]

    # A candidate is compared word by word only if the telling words around it
    # leave room for a leak: all but the share that a leak may lack must be
    # there. Counting hash buckets, with repeats, never counts too few.
    tells = np.zeros((len(items), 1 << TELL_BITS), dtype=np.uint8)
    telling = [own[weights[own % FEATURES] >= TELLING] for own in item_words]
    for row, own in zip(tells, telling, strict=True):
        row[own >> 32 - TELL_BITS] = 1
    sizes, told_by = np.array([len(w) for w in item_words]), np.array([len(w) for w in telling])
    reach = -(-sizes // STEP)

    # The items' telling words in order, each with the items that hold it.
    held_by = np.repeat(np.arange(len(items)), told_by)
    held = np.concatenate([np.empty(0, np.uint32), *telling])
    held_by, held = held_by[np.argsort(held, kind="stable")], np.sort(held)
    is_held = np.zeros(1 << 16, dtype=bool)
    is_held[held >> 16] = True

    def lacking(words: np.ndarray) -> np.ndarray:
        """How many of each item's telling words are not among ``words``."""
        known = np.unique(words[is_held[words >> 16]])
        first = np.searchsorted(held, known)
        n = np.searchsorted(held, known, "right") - first
        own = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        return told_by - np.bincount(held_by[own], minlength=len(items))

    def told(words: np.ndarray, passage: np.ndarray, item: np.ndarray, share: np.ndarray) -> np.ndarray:
        """Whether the runs around each passage can hold ``share`` of the item's words."""
        own, row = np.unique(item, return_inverse=True)
        first = max(0, passage.min() - reach[own].max())
        part = words[first * STEP : (passage.max() + STEPS + reach[own].max()) * STEP] >> np.uint32(32 - TELL_BITS)
        runs = np.add.reduceat(tells[own[:, None], part], np.arange(0, len(part), STEP), axis=1)
        sums = np.concatenate((np.zeros((len(own), 1), np.int64), np.cumsum(runs, axis=1)), axis=1)
        end = np.minimum(passage + STEPS + reach[item] - first, runs.shape[1])
        return sums[row, end] - sums[row, np.maximum(passage - reach[item] - first, 0)] >= told_by[item] - (1 - share) * sizes[item] - 1e-6

    def search(words: np.ndarray) -> dict[int, float]:
        found: dict[int, float] = {}
        # Most items lack too many words here to be a leak, wherever they stood.
        missing_here = lacking(words) - 1e-6
        possible = missing_here <= (1 - PARAPHRASED) * sizes
        if not possible.any():
            return found
        replied, replied_owner = answers(words, possible)
        passages = runs = None
        for first in range(0, -(-len(words) // STEP), 512):
            part = words[max(0, first - reach.max()) * STEP : (first + 512 + STEPS + reach.max()) * STEP]
            missing = missing_here if len(part) == len(words) else lacking(part) - 1e-6
            open_items = missing <= (1 - COVERED) * sizes
            a, b = np.searchsorted(replied, (first, first + 512))
            answered_here = a + np.flatnonzero((missing <= (1 - PARAPHRASED) * sizes)[replied_owner[a:b]])
            columns, run_columns = np.flatnonzero(open_items[owner]), np.flatnonzero(open_items[run_owner])
            if not len(columns) + len(answered_here):
                continue
            if runs is None:
                runs = runs_of([words])[0]
                passages, runs = _unit(_joined_runs(runs)), _unit(runs)
            close, query = np.nonzero(passages[first : first + 512] @ wanted[:, columns] >= NEAR)
            alone, run_query = np.nonzero(runs[first : first + 512] @ wanted_runs[:, run_columns] >= NEAR_RUN)
            if not len(close) + len(alone) + len(answered_here):
                continue
            passage = np.concatenate((close + first, alone + first, replied[answered_here]))
            owners = np.concatenate((owner[columns[query]], run_owner[run_columns[run_query]], replied_owner[answered_here]))
            share = np.repeat((COVERED, PARAPHRASED), (len(close) + len(alone), len(answered_here)))
            kept = told(words, passage, owners, share)
            for at, i in dict.fromkeys(zip((passage[kept] * STEP).tolist(), owners[kept].tolist(), strict=True)):
                item, size = items[i], len(items[i].words)
                around = words[max(0, at - size) : at + STEP * STEPS + size].tolist()
                if found.get(item.item_id, 0) < 1 and (share := item.found_in(around)):
                    found[item.item_id] = max(share, found.get(item.item_id, 0))
        return found

    @F.pandas_udf("array<struct<item_id:long,similarity:double>>")
    def find(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            words = np.frombuffer(text, dtype="<u4")
            found = search(words) if len(words) and items else {}
            out.append([{"item_id": k, "similarity": v} for k, v in sorted(found.items())])
        return pd.Series(out, dtype=object)

    return find(words)


def _benchmark_blocks(benchmark: DataFrame) -> Iterator[pd.DataFrame]:
    """The items in blocks small enough for every task to hold one."""
    blocks = -(-benchmark.count() // ITEMS)
    for i in range(blocks):
        yield benchmark.select("item_id", "text").filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).toPandas()


def _found(texts: DataFrame, words: Column, benchmark: DataFrame) -> Column:
    """Items found in ``words``; ``texts`` holds those of the whole corpus."""
    space, found = latent_space(texts), F.array().cast("array<struct<item_id:bigint,similarity:double>>")
    for block in _benchmark_blocks(benchmark):
        found = F.concat(found, leaks(words, block, *space))
    return found


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item found in every document: doc_id, item_id, similarity.

    Null and empty texts and items leak nothing, nor do items under
    ``LEAST_WORDS`` words. Repeated rows repeat their result; null ids stay
    null; empty tables give an empty result; other columns are ignored.
    """
    texts = staged(docs.select("doc_id", hashed_words(F.col("text")).alias("words")), "words")
    found = texts.select("doc_id", F.explode(_found(texts, F.col("words"), benchmark)).alias("leak"))
    return found.select("doc_id", "leak.item_id", "leak.similarity")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found, with their columns unchanged."""
    words = hashed_words(F.col("text"))
    texts = staged(docs.select(words.alias("words")), "words")
    return docs.filter(F.size(_found(texts, words, benchmark)) == 0)
