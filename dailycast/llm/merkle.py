"""A manifest of a dataset as a Merkle tree: one digest for all rows, and a proof for each row that it belongs to them.

The rows of each group (a language, say) are the leaves of a tree, in order. Two neighbours make a parent, the SHA-256 digest
of both; a last node without a neighbour makes one alone. What remains is the group's digest. The digests of all groups are
the leaves of one more tree, whose root stands for the dataset.

Every level is a table of nodes numbered from 0, joined with itself on the number of the sibling, which differs in the last
bit. The even nodes of the result emit the parents. A row's proof lists its siblings up to the root. Proofs are put
together for ``2 ** BLOCK_LEVELS`` neighbouring nodes at a time, from the top down, so no group grows with the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from dailycast.sources.workspace import ensure_checkpoint_dir

#: Levels whose siblings are put together in one group, which then has up to twice 2 ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 11
#: Instead of a level: the rows that get a proof, and the proof of the node above them.
_NODE, _ABOVE = -1, -2


def digest_of(*values: Column) -> Column:
    """SHA-256, in lowercase hex, of values in a row: byte count, colon and text of each, or a dash for a null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""

    def parent(node: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, 64)
        return F.sha2(F.when(F.startswith(step, F.lit("<")), F.concat(sibling, node)).otherwise(F.concat(node, sibling)), 256)

    return F.aggregate(proof, digest, parent)


def siblings(proof: Column) -> Column:
    """The digests in a proof, one after another."""
    return F.array_join(F.transform(proof, lambda step: F.substring(step, 2, 64)), "")


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, place, digest, row) with ``idx``, their number in the tree, and ``size``, the tree's leaves.

    The table is sorted in ranges. A row's number is its place in its range and the count of rows in the ranges before.
    """
    # leaves that are equal in all else are dealt out at random, so that they can fill several ranges
    leaves = leaves.withColumn("lot", F.rand(1)).checkpoint()
    order = ["tree", "place", "digest", "lot"]
    placed = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("range", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = placed.groupBy("tree", "range").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    shifts = ranges.select("tree", "range", (earlier - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return placed.join(shifts, ["tree", "range"]).select("tree", (F.col("at") + F.col("shift")).alias("idx"), "size", "digest", "row").checkpoint()


def _grow(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The nodes of each level that have a parent, with their ``step`` in a proof, and the root of each tree with its ``depth``."""
    nodes, levels, roots = leaves.select("tree", "idx", "size", "digest"), [], []
    size = nodes.agg(F.max("size")).first()[0] or 0
    even = F.col("idx") % 2 == 0
    while True:
        roots.append(nodes.filter("size = 1").select("tree", F.lit(len(levels)).alias("depth"), "digest"))
        if size <= 1:
            break
        inner = nodes.filter("size > 1")
        shifted = inner.select("tree", F.col("idx").bitwiseXOR(F.lit(1).cast("long")).alias("idx"), F.col("digest").alias("sibling"))
        level = inner.join(shifted, ["tree", "idx"], "left").checkpoint()
        step = F.coalesce(F.concat(F.when(even, ">").otherwise("<"), "sibling"), F.lit(""))
        levels.append(level.select("tree", "idx", step.alias("step")))
        parent = F.sha2(F.concat("digest", F.coalesce("sibling", F.lit(""))), 256)
        nodes = level.filter(even).select("tree", F.shiftright("idx", 1).alias("idx"), F.ceil(F.col("size") / 2).alias("size"), parent.alias("digest"))
        size = (size + 1) // 2
    every = roots[0]
    for more in roots[1:]:
        every = every.union(more)
    return levels, every.checkpoint()


def _assemble(rows: pa.Table) -> pa.Table:
    """Proofs of the nodes of one group: a step for each level in it, then those of the node above."""
    rows = rows.combine_chunks()
    level, idx = rows["level"].to_numpy(), rows["idx"].to_numpy()
    nodes, above = np.flatnonzero(level == _NODE), int(np.flatnonzero(level == _ABOVE)[0])
    top = rows["proof"].chunk(0)[above].values
    pool = pa.concat_arrays([rows["step"].chunk(0), top])
    picks = []
    for height in range(level.max() + 1):
        own = np.flatnonzero(level == height)
        own = own[np.argsort(idx[own])]
        picks.append(own[np.searchsorted(idx[own], idx[nodes] >> height)])
    picks += [np.full(len(nodes), len(rows) + i) for i in range(len(top))]
    steps = np.stack(picks, axis=1).ravel() if picks else np.zeros(0, np.int64)
    offsets = np.arange(len(nodes) + 1, dtype=np.int32) * len(picks)
    proof = pa.ListArray.from_arrays(pa.array(offsets), pool.take(pa.array(steps)))
    group = pa.array([rows["group"][above].as_py()] * len(nodes), pa.string())
    return pa.table([*(rows[c].take(pa.array(nodes)) for c in ("tree", "idx", "row")), group, proof], ["tree", "idx", "row", "group", "proof"])


def _proofs(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``leaves`` with the steps to the root of their tree and on along ``proof``, and the ``group`` of ``tops`` (tree, depth, group, proof)."""
    payload = leaves.schema["row"].dataType
    kinds = {"step": "string", "row": payload, "group": "string", "proof": "array<string>"}

    def part(rows: DataFrame, level: int, height: int, **given: str) -> DataFrame:
        own = [F.col(given[c]).alias(c) if c in given else F.lit(None).cast(kind).alias(c) for c, kind in kinds.items()]
        return rows.select("tree", F.shiftright("idx", BLOCK_LEVELS - height).alias("block"), F.lit(level).alias("level"), "idx", *own)

    layer_of = F.greatest(F.lit(0), F.ceil(F.col("depth") / BLOCK_LEVELS) - 1)
    result_type = StructType().add("tree", "string").add("idx", "long").add("row", payload).add("group", "string").add("proof", ArrayType(StringType()))
    result = None
    for layer in reversed(range(max(1, -(-len(levels) // BLOCK_LEVELS)))):
        own = levels[layer * BLOCK_LEVELS : (layer + 1) * BLOCK_LEVELS]
        rows = part(own[0], _NODE, 0) if layer else part(leaves, _NODE, 0, row="row")
        for height, level in enumerate(own):
            rows = rows.union(part(level, height, height, step="step"))
        above = tops.filter(layer_of == layer).withColumn("idx", F.lit(0).cast("long"))
        rows = rows.union(part(above, _ABOVE, BLOCK_LEVELS, group="group", proof="proof"))
        if result is not None:
            rows = rows.union(part(result, _ABOVE, BLOCK_LEVELS, group="group", proof="proof"))
        result = rows.groupBy("tree", "block").applyInArrow(_assemble, result_type)
    return result


def manifest(leaves: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """``leaves`` with ``subroot``, the digest of their group, ``root``, that of the dataset, and ``proof``.

    Rows of one ``group`` are sorted by ``order``, then by ``digest``, so that repeated rows may stand in any order. Null groups
    form one that comes first; others follow by their text, bytewise. A proof is an array from leaf to root, with ``>`` or ``<``
    before a sibling to the right or left, and empty text where there is none. Columns under the new names are replaced.
    An empty table gives an empty one.
    """
    ensure_checkpoint_dir(leaves.sparkSession)
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    numbered = _numbered(leaves.select(tree.alias("tree"), F.col(order).alias("place"), F.col(digest).alias("digest"), F.struct(*kept).alias("row")))
    levels, subroots = _grow(numbered)
    as_leaves = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest", F.struct("tree", "depth", "digest").alias("row")))
    upper_levels, roots = _grow(as_leaves)
    root = roots.first()
    end = roots.select("tree", "depth", F.col("digest").alias("group"), F.array().cast("array<string>").alias("proof"))
    tops = _proofs(as_leaves, upper_levels, end).select("row.tree", "row.depth", F.col("row.digest").alias("group"), "proof")
    found = _proofs(numbered, levels, tops)
    return found.select("row.*", F.col("group").alias("subroot"), F.lit(root["digest"] if root else None).cast("string").alias("root"), "proof")
