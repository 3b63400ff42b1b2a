"""Near-duplicate groups by SimHash fingerprints a few bits apart.

A text's fingerprint has a bit set where more than half of the hashes of its
word shingles have it set, so similar texts get fingerprints that differ in
few bits. All pairs within ``max_bits`` are found without comparing all pairs:

1. The 64 bits are cut into segments of two bits, and a fingerprint becomes
   the vector of its bit counts per segment. Counts of two fingerprints differ
   in total (Manhattan distance) by at most the number of their differing bits.
2. The segments form ``max_bits + 4`` groups. Vectors at distance ``max_bits``
   or less agree in at least four groups, so they share a cell of the grid that
   some choice of four groups spans; a join on these cells meets every pair.
3. Within a cell the Manhattan distance screens the pairs, and the exact
   number of differing bits decides.

Equal fingerprints are merged first. Only links that connect something new
leave a cell, and large cells are split into blocks that are compared pairwise
in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoplens.llm.common import staged
from shoplens.llm.components import component_roots

EVEN_BITS = 0x5555555555555555
AGREEING = 4  # groups of segments that span a cell
CELL_ROWS = 2048  # larger cells are compared in blocks of about this size


def fingerprint(text: str | None, width: int) -> int:
    """The SimHash of one text over shingles of ``width`` words, as a signed long.

    A-Z are lower-cased; shingles are hashed with XXH64, seed 42, repeats
    included. A text with fewer words is one shingle; one without words has
    fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(width, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 8192):  # long texts don't unpack at once
        block = hashes[i : i + 8192].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, width: int) -> Column:
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return simhash(text)


def _segment_counts(bits: np.ndarray) -> np.ndarray:
    """Bit counts of the two-bit segments in unary, so that the differing bits
    of two results add up to the Manhattan distance of their counts."""
    even, odd = bits & np.uint64(EVEN_BITS), (bits >> np.uint64(1)) & np.uint64(EVEN_BITS)
    return (even | odd) | ((even & odd) << np.uint64(1))


def _segment_counts_column(bits: Column) -> Column:
    even = bits.bitwiseAND(F.lit(EVEN_BITS))
    odd = F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(EVEN_BITS))
    return even.bitwiseOR(odd).bitwiseOR(F.shiftleft(even.bitwiseAND(odd), 1))


def _cells(prints: DataFrame, max_bits: int) -> DataFrame:
    """The grid cells of each fingerprint, as (cell, bits)."""
    groups = max_bits + AGREEING
    edges = [2 * round(32 * i / groups) for i in range(groups + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    grids = [np.array(sum(chosen), dtype=np.uint64).view(np.int64).item() for chosen in combinations(masks, AGREEING)]
    counts = prints.select("bits", _segment_counts_column(F.col("bits")).alias("counts"))
    spread = counts.select("bits", "counts", F.explode(F.array(*map(F.lit, grids))).alias("grid"))
    return spread.select(F.xxhash64("grid", F.col("counts").bitwiseAND(F.col("grid"))).alias("cell"), "bits")


def _forest(size: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what (a, b) connect, at most one for each of ``size`` nodes."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (a, b, root[a], root[b]):
            np.minimum.at(new, end, low)
        new = new[new]
        if np.array_equal(new, root):
            linked = np.flatnonzero(root != np.arange(size))
            return root[linked], linked
        root = new


def _near(cells: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal cells: row positions, without redundant ones."""
    counts = _segment_counts(bits)
    a, b, step = np.empty(0, np.int64), np.empty(0, np.int64), 1
    left = np.flatnonzero(cells[:-1] == cells[1:])
    while len(left):
        near = left[np.bitwise_count(counts[left] ^ counts[left + step]) <= max_bits]
        near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= max_bits]
        a, b = np.concatenate((a, near)), np.concatenate((b, near + step))
        if len(a) > 500_000:
            a, b = _forest(len(cells), a, b)
        step += 1
        left = left[left + step < len(cells)]
        left = left[cells[left] == cells[left + step]]
    return _forest(len(cells), a, b)


def _link_cells(max_bits: int, limit: int | None):
    """Links within cells of rows sorted by cell.

    Gives (a, b, cell): two linked fingerprints with a null cell, or, for the
    rows of a cell with more than ``limit`` rows, the cell and the row's bits.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells, bits, large = np.empty(0, np.int64), np.empty(0, np.uint64), None

        def linked(cells: np.ndarray, bits: np.ndarray) -> pd.DataFrame:
            a, b = _near(cells, bits, max_bits)
            return pd.DataFrame({"a": bits[a].view(np.int64), "b": bits[b].view(np.int64), "cell": pd.array([None] * len(a), "Int64")})

        def put_off(cells: np.ndarray, bits: np.ndarray) -> pd.DataFrame:
            return pd.DataFrame({"a": bits.view(np.int64), "b": bits.view(np.int64), "cell": pd.array(cells, "Int64")})

        for batch in batches:
            cells = np.concatenate((cells, batch["cell"].to_numpy(np.int64)))
            bits = np.concatenate((bits, batch["bits"].to_numpy(np.int64).view(np.uint64)))
            if limit:
                value, size = np.unique(cells, return_counts=True)
                wide = np.isin(cells, value[(size > limit) | (value == large)])
                if wide.any():
                    yield put_off(cells[wide], bits[wide])
                    large = cells[-1] if wide[-1] else None
                    cells, bits = cells[~wide], bits[~wide]
            if len(cells):  # the last cell may go on in the next batch
                whole = int(np.argmax(cells == cells[-1]))
                if whole:
                    yield linked(cells[:whole], bits[:whole])
                    cells, bits = cells[whole:], bits[whole:]
        if len(cells):
            yield linked(cells, bits)

    return run


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) that connect all fingerprints ``bits`` within ``max_bits``.

    ``prints`` holds distinct fingerprints. Any two that differ in at most
    ``max_bits`` bits are connected through the pairs, and no others are.
    """
    schema = "a long, b long, cell long"
    sorted_cells = _cells(prints, max_bits).repartition("cell").sortWithinPartitions("cell", "bits")
    found = staged(sorted_cells.mapInPandas(_link_cells(max_bits, CELL_ROWS), schema), "cells")
    large = found.filter("cell IS NOT NULL").select("cell", F.col("a").alias("bits"))
    blocks = large.groupBy("cell").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    met = (
        large.join(blocks, "cell")
        .select("cell", "bits", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select(F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "bits")
    )
    rest = met.repartition("cell").sortWithinPartitions("cell", "bits").mapInPandas(_link_cells(max_bits, None), schema)
    return found.filter("cell IS NULL").unionByName(rest).select("a", "b")


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Each document's fingerprint and the group of near duplicates it is in.

    Returns (id, bits long, component_id): the smallest id reachable over
    fingerprints that differ in at most ``max_bits`` bits. Null and empty
    texts share fingerprint zero and link like any other. Repeated rows each
    get their row back; a null id never names a group that has other ids. An
    empty table gives an empty result. Other columns are ignored.
    """
    ids = docs.select(F.col(id_column).alias("id"), fingerprint_column(F.col(text_column), shingle_words).alias("bits"))
    ids = staged(ids, "fingerprints")
    classes = staged(ids.groupBy("bits").agg(F.min("id").alias("first")), "classes")
    roots = component_roots(near_links(classes.select("bits"), max_bits))
    rooted = classes.join(roots, classes["bits"] == roots["node"], "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(names, "root").select("bits", "component_id")
    return ids.join(named, "bits").select(F.col("id").alias(id_column), "bits", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest id.

    All columns stay. Only the texts decide which rows are duplicates: rows
    with different texts stay, also if they repeat an id or have none. A row
    with a null id is kept only if its group has no other.
    """
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.monotonically_increasing_id().alias("row_key"))
    keyed = staged(docs.select(order.alias("key"), F.struct("*").alias("row")), "keyed")
    texts = keyed.select("key", F.col("row.text").alias("text"))
    groups = near_duplicate_groups(texts, "key", "text", shingle_words=shingle_words, max_bits=max_bits)
    kept = groups.filter("key <=> component_id").select(F.col("key.row_key").alias("kept"))
    return keyed.join(kept, keyed["key.row_key"] == kept["kept"], "left_semi").select("row.*")
