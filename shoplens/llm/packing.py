"""Pack documents' token sequences into as few fixed-length sequences as possible.

How many sequences are needed depends only on how many pieces there are of each
length, so the search runs on that table of at most ``capacity`` counts, however
large the corpus is. It is a bin-completion branch and bound: the longest piece
left opens a sequence, and the fillings of the room beside it that no other
filling dominates are tried, best first, each repeated as often as pieces last.
A branch ends when its sequences plus a full packing of the rest would not beat
the best solution known, which starts as a best-fit packing. Pieces are then
numbered within their length by Spark and take the places the plan gives them.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import numbered, staged
from shoplens.llm.tokens import encoder

Plan = list[tuple[tuple[int, ...], int]]  # lengths in a sequence, and how many such sequences

FILLING_STEPS = 2_000  # steps spent on the fillings of one sequence
SEARCH_STEPS = 20_000  # sequences tried before the best plan so far is taken


class _Stock:
    """Pieces not yet packed: their count by length, and the lengths in order."""

    def __init__(self, counts: dict[int, int]):
        self.left = {length: n for length, n in counts.items() if n}
        self.sizes = sorted(self.left)

    def take(self, filling: tuple[int, ...]) -> int:
        """Pack as many sequences with this filling as the pieces allow."""
        need = Counter(filling)
        times = min(self.left[length] // n for length, n in need.items())
        for length, n in need.items():
            self.left[length] -= n * times
            if not self.left[length]:
                del self.left[length]
                self.sizes.remove(length)
        return times

    def put_back(self, filling: tuple[int, ...], times: int) -> None:
        for length in filling:
            if length not in self.left:
                self.left[length] = 0
                insort(self.sizes, length)
            self.left[length] += times


def _best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Open a sequence with the longest piece and keep adding the longest that fits."""
    stock, plan = _Stock(counts), []
    while stock.sizes:
        filling, room, used, at = (), capacity, Counter(), len(stock.sizes)
        while (at := bisect_right(stock.sizes, room, 0, at)) > 0:
            length = stock.sizes[at - 1]
            if used[length] < stock.left[length]:
                filling, room = (*filling, length), room - length
                used[length] += 1
            else:
                at -= 1
        plan.append((filling, stock.take(filling)))
    return plan


def _fillings(stock: _Stock, capacity: int) -> Iterator[tuple[int, ...]]:
    """Undominated fillings around the longest piece: full ones first, then by waste."""
    longest, steps, partial = stock.sizes[-1], FILLING_STEPS, []

    def extend(filling: tuple[int, ...], room: int, at: int) -> Iterator[tuple[int, ...]]:
        nonlocal steps
        if not room:
            yield filling
            return
        at, deepest = bisect_right(stock.sizes, room, 0, at), True
        while at and steps > 0:
            at, length = at - 1, stock.sizes[at - 1]
            for n in range(min(stock.left[length] - (length == longest), room // length), 0, -1):
                steps, deepest = steps - 1, False
                yield from extend(filling + (length,) * n, room - length * n, at)
                if steps <= 0:
                    break
        # A filling with room for one more piece is dominated by the one that has it.
        if deepest and not any(filling.count(x) < stock.left[x] for x in stock.sizes[: bisect_right(stock.sizes, room)]):
            partial.append((room, len(filling), filling))

    yield from extend((longest,), capacity - longest, len(stock.sizes))
    yield from (filling for _, _, filling in sorted(partial))


def plan_sequences(counts: dict[int, int], capacity: int) -> Plan:
    """A packing of ``counts`` pieces by length, with as few sequences as the search finds."""
    rest = sum(length * n for length, n in counts.items())
    fewest = -(-rest // capacity)
    best = _best_fit(counts, capacity)
    best_size = sum(times for _, times in best)
    stock, plan, size = _Stock(counts), [], 0
    branches = [_fillings(stock, capacity)] if stock.sizes else []
    for _ in range(SEARCH_STEPS):
        if best_size == fewest or not branches:
            break
        if len(plan) == len(branches):  # undo what was tried here before
            filling, times = plan.pop()
            stock.put_back(filling, times)
            size, rest = size - times, rest + times * sum(filling)
        filling = next(branches[-1], None)
        if filling is None:
            branches.pop()
            continue
        times = stock.take(filling)
        plan.append((filling, times))
        size, rest = size + times, rest - times * sum(filling)
        if not rest and size < best_size:
            best, best_size = list(plan), size
        elif rest and size - (-rest // capacity) < best_size:
            branches.append(_fillings(stock, capacity))
    return best


def _places(plan: Plan) -> tuple[np.ndarray, ...]:
    """Where pieces go: (length and first number, first sequence, offset), sorted."""
    taken, rows, sequence = Counter(), [], 0
    for filling, times in plan:
        offset = 0
        for length in filling:
            rows.append(((length << 44) + taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2]


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    """Each document's ids with ``end_id`` after them, cut only if longer than ``capacity``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary).ids
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                own = encode(text)
                ids = np.append(own, np.array(end_id, dtype=own.dtype))
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    digest = crc32(part.astype("<u4").tobytes())
                    rows.append((doc_id, piece, start, len(part), digest, part.tobytes() if keep_ids else None))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    # Ids pass through pandas as text: beside a null, large numbers would be rounded.
    schema = "doc_id string, piece int, start long, length long, ids_crc32 long, ids binary"
    pieces = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(cut, schema)
    return pieces.withColumn("doc_id", F.col("doc_id").cast("long"))


def pack_documents(
    docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1, keep_ids: bool = False
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece (from 0), start (ids of its
    document before it), length, ids_crc32, sequence_id, offset, and with
    ``keep_ids`` the ids themselves as little-endian integers, of 16 bits if the
    vocabulary's ids fit and else of 32. ``ids_crc32`` is always that of 32-bit
    integers. A null or
    empty text is its end id alone; rows with a null or repeated doc_id are
    packed like any other; an empty table gives an empty result. Columns other
    than doc_id and text are ignored.
    """
    pieces = token_pieces(docs, vocabulary, capacity, end_id, keep_ids)
    pieces = staged(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    firsts, sequences, offsets = _places(plan_sequences(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        key = (length.to_numpy(np.int64) << 44) + number.to_numpy(np.int64)
        at = np.searchsorted(firsts, key, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + key - firsts[at], "offset": offsets[at]})

    narrow = numbered(pieces.drop("ids"), ["length"], ["doc_id", "piece", "ids_crc32"], "_number")
    placed = narrow.withColumn("_place", place("length", "_number")).select(*narrow.columns[:-1], "_place.*")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    if not keep_ids:
        return placed.select(columns)
    return placed.join(pieces.select("_row", "ids"), "_row").select(*columns, "ids")
