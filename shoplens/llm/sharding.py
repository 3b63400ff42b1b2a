"""Split a corpus into shards whose largest is as small as it can be.

Documents with equal texts form groups that stay together; groups are ordered
by a 64-bit hash of the text, and every shard takes a run of this order. The
smallest feasible shard capacity is found by binary search, each value checked
by filling shards greedily.

The search sees sums over hash ranges, not single groups. It brackets the
capacity: cutting ranges anywhere can only be easier than the truth, cutting
none can only be harder. Ranges where a cut may fall are then summed again in
finer steps, until both bounds meet. The driver never holds more than some ten
thousand sums, however many groups there are.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import numbered, staged

FIRST_BITS, MORE_BITS = 14, 8  # hash bits of the first sums, and of each finer step

Range = tuple[int, int, int, int]  # lowest hash, highest hash, bytes, hash bits


def _sums(digests: DataFrame, bits: int) -> list[Range]:
    """Bytes per hash range, for ranges that share their first ``bits`` bits."""
    ranges = digests.groupBy(F.shiftright("hash", 64 - bits)).agg(F.min("hash"), F.max("hash"), F.sum("size"))
    return [(r[1], r[2], r[3], bits) for r in ranges.collect()]


class _Order:
    """Hash ranges in order, with the bytes before each."""

    def __init__(self, ranges: list[Range]):
        self.ranges = sorted(ranges)
        self.before = [0, *accumulate(r[2] for r in self.ranges)]

    def fill(self, start: int, capacity: int, anywhere: bool) -> int:
        """Where a shard from ``start`` ends: bytes in order before its end."""
        target = start + capacity
        if target >= self.before[-1]:
            return self.before[-1]
        at = bisect_right(self.before, target) - 1
        low, high, _, _ = self.ranges[at]
        return target if anywhere and low != high else self.before[at]

    def ends(self, start: int, capacity: int, shards: int, anywhere: bool) -> list[int] | None:
        """Ends of greedily filled shards, or None if they can't hold the rest."""
        ends = []
        while start < self.before[-1]:
            end = self.fill(start, capacity, anywhere)
            if len(ends) == shards or end == start:
                return None
            ends.append(start := end)
        return ends

    def least(self, shards: int, anywhere: bool) -> int:
        """The smallest capacity with which ``shards`` shards hold everything."""
        low, high = -(-self.before[-1] // shards), self.before[-1]
        while low < high:
            middle = (low + high) // 2
            if self.ends(0, middle, shards, anywhere) is None:
                low = middle + 1
            else:
                high = middle
        return low


def _refined(digests: DataFrame, shards: int) -> tuple[_Order, int]:
    """Ranges fine enough to know the smallest capacity, and that capacity."""
    order = _Order(_sums(digests, FIRST_BITS))
    while True:
        low, high = order.least(shards, True), order.least(shards, False)
        if low >= high:
            return order, high
        # A cut lies between where the harder fill with the lower bound and the
        # easier fill with the upper bound put it.
        early, late, unsure = 0, 0, set()
        for _ in range(shards):
            early, late = order.fill(early, low, False), order.fill(late, high, True)
            first, last = bisect_right(order.before, early) - 1, bisect_right(order.before, late) - 1
            unsure.update(range(first, min(last + 1, len(order.ranges))))
        coarse = [order.ranges[i] for i in unsure if order.ranges[i][0] != order.ranges[i][1]]
        finer = []
        for bits in {r[3] for r in coarse}:
            prefixes = [r[0] >> (64 - bits) for r in coarse if r[3] == bits]
            within = digests.filter(F.shiftright("hash", 64 - bits).isin(prefixes))
            finer += _sums(within, min(64, bits + MORE_BITS))
        order = _Order([*(set(order.ranges) - set(coarse)), *finer])


def _cuts(order: _Order, capacity: int, shards: int) -> list[int]:
    """First hash of every shard but the first.

    Filling all shards to capacity could leave the last ones empty, so each is
    cut near an equal share of the rest where the capacity allows it.
    """
    cuts, start, total = [], 0, order.before[-1]
    for left in range(shards - 1, 0, -1):
        share = start + (total - start) // (left + 1)
        at = bisect_right(order.before, share) - 1
        near = sorted(order.before[at : at + 2], key=lambda end: abs(end - share))
        fits = (e for e in near if start < e <= start + capacity and order.ends(e, capacity, left, False) is not None)
        start = next(fits, order.fill(start, capacity, False))
        if start >= total:
            break
        cuts.append(order.ranges[bisect_right(order.before, start) - 1][0])
    return cuts


def shard_documents(docs: DataFrame, shards: int = 40, overhead: int = 16) -> DataFrame:
    """Deal all documents into shards of nearly equal bytes, equal texts together.

    A document's size is its text's UTF-8 bytes (none if null) plus
    ``overhead``. Returns doc_id, size, text_crc32, shard (from 0) and slot, the
    document's place in its shard without gaps. No other split of the same
    order has a smaller largest shard. Null texts count as empty; repeated rows
    and null ids get places of their own; an empty table gives an empty result.
    Columns other than doc_id and text are ignored.
    """
    text = F.col("text")
    digests = staged(
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long").alias("size"),
            F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
            F.xxhash64(F.coalesce(text, F.lit(""))).alias("hash"),
        ),
        "digests",
    )
    order, capacity = _refined(digests, shards)
    shard = F.lit(0)
    for cut in _cuts(order, capacity, shards):
        shard = shard + (F.col("hash") >= F.lit(cut)).cast("int")
    placed = numbered(digests.withColumn("shard", shard), ["shard"], ["doc_id", "hash"], "slot")
    return placed.select("doc_id", "size", "text_crc32", "shard", "slot")
