"""A Merkle manifest: one hash that vouches for every row of a dataset.

Rows are the leaves of one tree per group, and the groups' roots those of a tree
above them. Every ``FAN`` neighbours are hashed into their parent, so that a row
can be checked against the root with only its siblings' hashes on the way up.

The hashes are kept as an append log. A builder takes an aligned run of ``SPAN``
leaves and writes its nodes in the order in which they are complete: each parent
right after its last child. The place of any node in that order follows from the
sizes of the subtrees before it, so siblings are found by their address, without
an index. Builders work side by side, and their roots are the leaves of the next
round, until one node remains.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.common import staged

FAN = 8
#: Levels and leaves of one builder's part of the log (some 300 kB of hashes).
LEVELS = 4
SPAN = FAN**LEVELS

LOG = "tree string, block long, only boolean, leaves int, levels int, log array<string>"
PROOF = T.ArrayType(T.StructType().add("before", "string").add("after", "string"))


def leaf_hash(columns: Sequence[str | Column]) -> Column:
    """Hash of a row: every value with its length, so that no two rows read alike."""
    def told(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[told(F.col(c) if isinstance(c, str) else c) for c in columns]), 256)


def parent_hash(children: Sequence[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def address(level: int, number: int, leaves: int) -> int:
    """Place in the log of a node, counted from 0 on its level.

    It follows its last leaf, which stands behind all earlier leaves and all
    parents complete by then, and its own descendants on the way up.
    """
    last = min((number + 1) * FAN**level, leaves) - 1
    place, complete = last + level, last // FAN
    while complete:
        place += complete
        complete //= FAN
    return place


def height(leaves: int) -> int:
    """Levels above the leaves until one node remains."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN), levels + 1
    return levels


def append_log(leaves: Sequence[str], levels: int) -> list[str]:
    """All nodes of a tree over ``leaves``, in the order of their completion."""
    log: list[str] = []
    open_nodes: list[list[str]] = [[] for _ in range(levels + 1)]
    for number, leaf in enumerate(leaves, 1):
        log.append(leaf)
        node, end = leaf, number == len(leaves)
        for level in range(levels):
            open_nodes[level].append(node)
            if len(open_nodes[level]) < FAN and not end:
                break
            node = parent_hash(open_nodes[level])
            open_nodes[level].clear()
            log.append(node)
    return log


def siblings(log: Sequence[str], leaves: int, level: int, number: int) -> tuple[str, str]:
    """Hashes of a node's siblings in the log, joined left and right of it."""
    first = number - number % FAN
    end = min(first + FAN, -(-leaves // FAN**level))
    found = [log[address(level, n, leaves)] for n in range(first, end)]
    return "".join(found[: number - first]), "".join(found[number - first + 1 :])


def in_order(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number the rows of each ``tree`` from 0 by ``keys``, in column ``number``.

    Rows are dealt by ranges of tree and keys, so that a tree of any size is
    spread; each range then counts on from those before it.
    """
    dealt = rows.repartitionByRange("tree", *keys).sortWithinPartitions("tree", *keys)
    dealt = staged(dealt.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "ordered")
    before = Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    parts = parts.select("tree", "_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return dealt.join(parts, ["tree", "_part"]).select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("number"))


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write one builder's part of the log for each row."""
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1)
            hashes, only, levels = (row.column(c)[0].as_py() for c in ("hashes", "only", "levels"))
            levels = height(len(hashes)) if only else levels
            sizes = [pa.array([n], pa.int32()) for n in (len(hashes), levels)]
            log = pa.array([append_log(hashes, levels)], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [*(row.column(c) for c in ("tree", "block", "only")), *sizes, log],
                ["tree", "block", "only", "leaves", "levels", "log"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Proofs of the wanted leaves of each builder, bottom up."""
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1)
            log, leaves, levels, above = (row.column(c)[0].as_py() for c in ("log", "leaves", "levels", "above"))
            beside = functools.cache(lambda level, number: siblings(log, leaves, level, number))
            wanted = row.column("wanted").flatten()
            top = [(step["before"], step["after"]) for step in above]
            steps = []
            for number in wanted.field("place").to_pylist():
                steps += [beside(level, number // FAN**level) for level in range(levels)] + top
            sides = pa.StructArray.from_arrays([pa.array(side, pa.string()) for side in zip(*steps)] or [pa.array([], pa.string())] * 2,
                                               ["before", "after"])
            offsets = pa.array(range(0, len(steps) + 1, levels + len(top)) if steps else [0] * (len(wanted) + 1), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(pa.repeat(row.column(c)[0], len(wanted)) for c in ("tree", "root")), wanted.field("row"),
                 pa.ListArray.from_arrays(offsets, sides)],
                ["tree", "root", "row", "proof"])


class MerkleLog:
    """The written log of one tree or many, each over the nodes numbered in it.

    ``leaves`` holds tree, number and hash. ``roots`` has each tree's last node.
    """

    def __init__(self, leaves: DataFrame):
        self.parts: list[DataFrame] = []
        nodes, open_trees = leaves, True
        while open_trees:
            part = staged(self._blocks(nodes).mapInArrow(_build, LOG), "log")
            self.parts.append(part)
            tops = part.select("tree", F.col("block").alias("number"), F.element_at("log", -1).alias("hash"), "only")
            done = tops.filter("only").select("tree", "hash")
            self.roots = done if len(self.parts) == 1 else self.roots.unionByName(done)
            nodes = tops.filter("not only").drop("only")
            open_trees = not nodes.isEmpty()

    @staticmethod
    def _blocks(nodes: DataFrame) -> DataFrame:
        """Aligned runs of nodes, and whether a run is the only one of its tree."""
        runs = nodes.groupBy("tree", F.floor(F.col("number") / SPAN).alias("block")).agg(
            F.array_sort(F.collect_list(F.struct("number", "hash"))).alias("nodes"))
        longer = nodes.filter(F.col("number") == SPAN).select("tree", F.lit(False).alias("only"))
        only = F.coalesce("only", F.lit(True)).alias("only")
        return runs.join(longer, "tree", "left").select("tree", "block", only, F.lit(LEVELS).alias("levels"), F.col("nodes.hash").alias("hashes"))

    def proofs(self, wanted: DataFrame, above: DataFrame | None = None) -> DataFrame:
        """Proofs of leaves: tree, its root, row and, bottom up, the siblings' hashes.

        ``wanted`` holds tree, number and row, which is handed through.
        ``above`` may hold a proof for each tree's root, to be added behind.
        """
        roots = self.roots.withColumnRenamed("hash", "root")
        above = roots.join(above, "tree") if above is not None else roots.withColumn("above", F.array().cast(PROOF))
        blocks = wanted.groupBy("tree", F.floor(F.col("number") / SPAN).alias("block")).agg(
            F.collect_list(F.struct((F.col("number") % SPAN).cast("int").alias("place"), "row")).alias("wanted"))
        upper = None
        for part in reversed(self.parts[1:]):  # every block below needs the way up from its root
            every = F.transform(
                F.sequence(F.lit(0), F.col("leaves") - 1),
                lambda place: F.struct(place.alias("place"), (F.col("block") * SPAN + place).alias("row")))
            upper = self._extracted(part.withColumn("wanted", every), above, upper)
        return self._extracted(self.parts[0].join(blocks, ["tree", "block"]), above, upper)

    @staticmethod
    def _extracted(part: DataFrame, above: DataFrame, upper: DataFrame | None) -> DataFrame:
        """Proofs of a part's wanted leaves; the ways up from its blocks are known."""
        ways = part.filter("only").select("tree", "block").join(above, "tree")
        if upper is not None:
            ways = ways.unionByName(upper.select("tree", F.col("row").alias("block"), "root", F.col("proof").alias("above")))
        row = part.schema["wanted"].dataType.elementType["row"].dataType
        schema = T.StructType().add("tree", "string").add("root", "string").add("row", row).add("proof", PROOF)
        return part.join(ways, ["tree", "block"]).mapInArrow(_extract, schema)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's hash and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_hash(proof: Column) -> Column:
    """One hash of all siblings in a proof, bottom up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def verified_rows(rows: DataFrame) -> DataFrame:
    """Check every row of a dataset, as found now, against its manifest.

    ``rows`` holds id, tree (the group, which may be null), leaf (the hash that
    the manifest records) and now (the hash of the row as found). Builds the
    manifest from the leaves: per group a tree over its rows by id, and above the
    groups' roots one tree by group. Returns id, leaf, subroot, root, proof (the
    siblings' hashes on the way up), folded_root and verified: whether the hash
    found now leads to the root.

    Nulls come first, as ids and as groups. Rows that share an id are leaves of
    their own, ordered by hash. Other columns are ignored; an empty table gives an
    empty result.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col("tree")), F.lit(""))  # keeps the order, nulls first
    leaves = staged(rows.select("id", named.alias("tree"), F.col("leaf").alias("hash"), "now"), "leaves")
    leaves = in_order(leaves, ["id", "hash"])
    log = MerkleLog(leaves.select("tree", "number", "hash"))
    groups = in_order(log.roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash"), ["name"])
    top = MerkleLog(groups.select("tree", "number", "hash"))
    ways = top.proofs(groups.select("tree", "number", F.col("name").alias("row")))
    ways = staged(ways.select(F.col("row").alias("tree"), F.col("proof").alias("above")), "ways")

    asked = leaves.select("tree", "number", F.struct("id", F.col("hash").alias("leaf"), "now").alias("row"))
    root = top.roots.select("hash").scalar()
    found = log.proofs(asked, ways).select(
        "row.*", F.col("root").alias("subroot"), root.alias("root"), "proof", fold(F.col("row.now"), F.col("proof")).alias("folded_root"))
    return found.drop("now").withColumn("verified", F.col("folded_root") == F.col("root"))
