"""A digest tree over a dataset, with a proof for every row.

Rows are the leaves.  In each group the digests of eight consecutive nodes make their
parent, level by level, up to the group's own root, and the roots of the groups make that
of the dataset in the same way.

The tree is swept in the order of its node labels.  A queue ordered by label delivers the
digests of children to their parent; within a task it holds one block of consecutive
nodes, and what a block sends to later ones waits outside, in Spark's sorted shuffle.  A
second sweep in reverse order delivers to every node what its proof has in common with
that of its parent.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flipwatch.llm.tables import stored
from flipwatch.session import ship_package

RUN = 8  # children of a node
LEVELS = 4  # levels that a task climbs at once by default, from RUN ** LEVELS nodes to one
PROOF = "array<struct<left: string, right: string>>"


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 over some values of a row: each as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda digest, p: F.sha2(F.concat(p["left"], digest, p["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all digests of a proof, from the leaf's level to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda p: F.concat(p["left"], p["right"])), ""), 256)


def levels_over(n: int, most: int) -> int:
    """Levels from ``n`` nodes up to one, at most ``most``."""
    return next((k for k in range(most) if RUN ** k >= n), most)


def sweep_up(digests: Sequence[str], levels: int) -> dict[tuple[int, int], str]:
    """The digests of consecutive nodes and of all nodes above them, by (level, place)."""
    nodes = {(0, i): d for i, d in enumerate(digests)}
    queue = [(1, i // RUN, i, d) for i, d in enumerate(digests)] if levels else []
    heapify(queue)
    while queue:
        label, children = queue[0][:2], []
        while queue and queue[0][:2] == label:
            children.append(heappop(queue)[3])
        nodes[label] = sha256("".join(children).encode()).hexdigest()
        if label[0] < levels:
            heappush(queue, (label[0] + 1, label[1] // RUN, label[1], nodes[label]))
    return nodes


def sweep_down(nodes: dict[tuple[int, int], str], top_proof: list[tuple[str, str]]) -> dict[tuple[int, int], list[tuple[str, str]]]:
    """Proofs of all ``nodes``, given that of the highest one: the siblings left and right, level by level."""
    labels = sorted(nodes, reverse=True)
    proofs = {labels[0]: top_proof}
    for level, place in labels:
        first = place * RUN
        children = [nodes[level - 1, i] for i in range(first, first + RUN) if (level - 1, i) in nodes]
        for i in range(len(children)):
            proofs[level - 1, first + i] = [("".join(children[:i]), "".join(children[i + 1:])), *proofs[level, place]]
    return proofs


def numbered(nodes: DataFrame) -> DataFrame:
    """``nodes`` (``tree``, ``key``, ``digest``) with their place ``at`` in their tree, from 0, and its number ``n`` of them.

    Nodes are dealt out by ranges and counted, so that no task sees a whole tree.
    """
    order = ["key", "digest"]
    ranged = stored(nodes.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "manifest")
    counts = ranged.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("c"))
    whole = Window.partitionBy("tree")
    before = F.coalesce(F.sum("c").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("tree", "part", before.alias("before"), F.sum("c").over(whole).alias("n"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    return stored(ranged.withColumn("place", place).join(starts, ["tree", "part"])
                  .withColumn("at", F.col("before") + F.col("place") - 1).drop("part", "place", "before"), "manifest")


def _in_blocks(nodes: DataFrame, levels: int):
    return nodes.withColumn("block", F.floor(F.col("at") / RUN ** levels)).groupBy("tree", "block")


def _climb(block: pa.Table, most: int) -> pa.Table:
    """The one node over a block."""
    block = block.sort_by("at")
    n = block["n"][0].as_py()
    levels = levels_over(n, most)
    top = sweep_up(block["digest"].to_pylist(), levels)[levels, 0]
    return pa.table({"tree": block["tree"][:1], "at": block["block"][:1], "digest": [top], "n": pa.array([-(-n // RUN ** levels)], "i8")})


def _descend(block: pa.Table, above: pa.Table, most: int) -> pa.Table:
    """A block's nodes with their proofs, from that of the node over them."""
    block = block.sort_by("at")
    top_proof = [(p["left"], p["right"]) for p in above["proof"][0].as_py()]
    proofs = sweep_down(sweep_up(block["digest"].to_pylist(), levels_over(block["n"][0].as_py(), most)), top_proof)
    proofs = [proofs[0, i] for i in range(len(block))]
    pairs = pa.StructArray.from_arrays([pa.array([p[k] for proof in proofs for p in proof], pa.string()) for k in (0, 1)], ["left", "right"])
    ends = pa.array(accumulate(map(len, proofs), initial=0), pa.int32())
    return block.drop_columns(["digest", "n", "block"]).append_column("proof", pa.ListArray.from_arrays(ends, pairs))


def climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` and the tiers of nodes above them; the last has one node for each tree."""
    tiers = [nodes]
    while (tiers[-1].agg(F.max("n")).first()[0] or 1) > 1:
        above = _in_blocks(tiers[-1].select("tree", "at", "digest", "n"), levels).applyInArrow(
            lambda block: _climb(block, levels), "tree string, at long, digest string, n long")
        tiers.append(stored(above, "manifest"))
    return tiers


def descend(tiers: list[DataFrame], proofs: DataFrame, levels: int) -> DataFrame:
    """The nodes of the first tier with their proofs, given those of the last (``tree``, ``at``, ``proof``)."""
    for tier in tiers[-2::-1]:
        kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in tier.schema if f.name not in ("digest", "n"))
        proofs = _in_blocks(tier, levels).cogroup(proofs.groupBy("tree", "at")).applyInArrow(
            lambda block, above: _descend(block, above, levels), f"{kept}, proof {PROOF}")
    return proofs


def prove(leaves: DataFrame, group: str = "lang", order: str = "doc_id", levels: int = LEVELS) -> DataFrame:
    """Rows with the root of their group, that of the dataset and their proof.

    ``leaves`` needs ``leaf`` (a digest, see :func:`row_digest`) and the columns that
    ``group`` and ``order`` name.  Groups come in the order of their bytes, null first, and
    the leaves of a group in that of ``order``, null first, then of their digests.  Returns
    the columns of ``leaves`` with ``subroot``, ``root`` and ``proof``, which replace input
    columns of these names.  Rows that are repeated are leaves of their own.  An empty
    table gives an empty one.  A task takes ``RUN ** levels`` nodes at a time.
    """
    ship_package(leaves.sparkSession)
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col(order).alias("key"), F.col("leaf").alias("digest"), F.struct(*kept).alias("row"))
    nodes = numbered(stored(rows, "manifest"))
    tiers = climb(nodes.select("tree", "at", "digest", "n"), levels)
    whole = climb(numbered(tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest")), levels)
    root = whole[-1].select("digest").first()
    if root is None:
        return leaves.select(*kept, *[F.lit("").alias(c) for c in ("subroot", "root")], F.array().cast(PROOF).alias("proof"))
    none = F.array().cast(PROOF).alias("proof")
    tops = descend(whole, whole[-1].select("tree", "at", none), levels) if len(whole) > 1 else whole[0].select("key", none)
    tops = stored(tops.select(F.col("key").alias("tree"), F.lit(0).cast("long").alias("at"), "proof"), "manifest")
    # Roots join the small rows of the leaves, so that nothing has to be moved once they have proofs.
    subroots = tiers[-1].select("tree", F.col("digest").alias("subroot"))
    rooted = nodes.select("tree", "at", "digest", "n", "row").join(subroots, "tree")
    proved = descend([rooted, *tiers[1:]], tops, levels) if len(tiers) > 1 else rooted.drop("at").join(tops, "tree")
    return proved.select("row.*", "subroot", F.lit(root[0]).alias("root"), "proof")
