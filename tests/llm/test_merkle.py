"""The Merkle manifest against a tree hashed by hand, level by level."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from shoplens.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree_by_hand(leaves):
    """Root, and for each leaf its siblings' hashes level by level."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(level) > 1:
        runs = [level[i : i + 8] for i in range(0, len(level), 8)]
        for proof, place in zip(proofs, at, strict=True):
            run = runs[place // 8]
            proof.append((run[: place % 8], run[place % 8 + 1 :]))
        at, level = [place // 8 for place in at], [sha("".join(run)) for run in runs]
    return level[0], proofs


@pytest.mark.parametrize("leaves", [1, 2, 7, 8, 9, 64, 65, 73, 513])
def test_addresses_find_every_node_of_the_log(leaves):
    hashes = [sha(str(i)) for i in range(leaves)]
    levels = merkle.height(leaves)
    log = merkle.append_log(hashes, levels)
    level, nodes = hashes, 0
    for depth in range(levels + 1):
        assert [log[merkle.address(depth, n, leaves)] for n in range(len(level))] == level
        nodes += len(level)
        level = [sha("".join(level[i : i + 8])) for i in range(0, len(level), 8)]
    assert len(log) == nodes


def test_leaf_hash_tells_values_apart(spark):
    rows = spark.createDataFrame([(1, "ab", "é"), (1, "a", "bé"), (None, None, "")], "n long, a string, b string")
    got = [row[0] for row in rows.select(merkle.leaf_hash(["n", "a", "b"])).collect()]
    assert got == [sha("1:12:ab2:é"), sha("1:11:a3:bé"), sha("--0:")]


@pytest.mark.parametrize("levels", [1, 4])
def test_proofs_equal_trees_hashed_by_hand(spark, monkeypatch, levels):
    """Builders of one level need several rounds even for small trees."""
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "SPAN", 8**levels)
    groups = {None: 1, "": 8, "a": 130, "é": 600, **{f"b{i}": 3 for i in range(9)}}
    rows = [(i, tree, sha(f"{tree}{i}")) for tree, n in groups.items() for i in range(n)]
    rows += [(None, "a", sha("x")), (None, "a", sha("y")), (5, "a", sha("z"))]
    table = spark.createDataFrame([(*row, "clash") for row in rows], "id long, tree string, leaf string, root string")
    changed = F.col("id") % 3 == 0
    table = table.withColumn("now", F.when(changed, F.sha2("leaf", 256)).otherwise(F.col("leaf"))).repartition(7)

    subtrees = {}
    for tree in groups:
        mine = sorted([r for r in rows if r[1] == tree], key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        subtrees[tree] = (mine, *tree_by_hand([r[2] for r in mine]))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    root, tops = tree_by_hand([subtrees[tree][1] for tree in order])
    want = {}
    for tree, top in zip(order, tops, strict=True):
        mine, subroot, proofs = subtrees[tree]
        for row, proof in zip(mine, proofs, strict=True):
            steps = [("".join(a), "".join(b)) for a, b in proof + top]
            want[row[0], row[2]] = (subroot, root, steps, row[0] is None or row[0] % 3 != 0)

    got = merkle.verified_rows(table).collect()
    assert len(got) == len(rows)
    assert {(r.id, r.leaf): (r.subroot, r.root, [tuple(s) for s in r.proof], r.verified) for r in got} == want
    assert all((r.folded_root == root) == r.verified for r in got)


def test_empty_table(spark):
    rows = spark.createDataFrame([], "id long, tree string, leaf string, now string")
    assert merkle.verified_rows(rows).count() == 0
