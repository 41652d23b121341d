"""Near-duplicate vectors by lattice hashing.

Each of several tables projects the unit vectors at random to eight dimensions and decodes the result to the nearest
point of the E8 lattice, whose cells are the buckets. A vector also probes the neighbouring cells that are closest to
it. Vectors that meet in a cell, at least one of them at home there, are compared by their cosine in double precision.

Vectors that are null, of zero length, or hold null or non-finite components link with nothing; nor do rows without a
label. Vectors of different lengths never meet.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailycast.llm.links import components, deal_out, link_table, pairs_that_meet, whole_groups
from dailycast.llm.text import lean, mix
from dailycast.sources.workspace import ensure_checkpoint_dir

_PAIRS_OF_ONES = [v for v in itertools.product((-1.0, 0.0, 1.0), repeat=8) if sum(map(abs, v)) == 2]
_EVEN_HALVES = [v for v in itertools.product((-0.5, 0.5), repeat=8) if sum(x < 0 for x in v) % 2 == 0]
#: The 240 shortest vectors of E8: the steps from a cell to its neighbours.
NEIGHBOURS = np.array(_PAIRS_OF_ONES + _EVEN_HALVES)


def _nearest_even_sum(x: np.ndarray) -> np.ndarray:
    """Nearest whole-number points whose coordinates have an even sum."""
    point = np.rint(x)
    off = x - point
    odd = np.flatnonzero(point.sum(axis=1).astype(np.int64) & 1)
    worst = np.abs(off[odd]).argmax(axis=1)
    point[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return point


def decode(x: np.ndarray) -> np.ndarray:
    """Nearest E8 points: whole numbers with an even sum, or the same shifted by one half."""
    whole, half = _nearest_even_sum(x), _nearest_even_sum(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None], whole, half)


def _cell_keys(points: np.ndarray, table: int) -> np.ndarray:
    key = np.full(points.shape[:-1], table + 1, np.uint64)
    for k in range(8):
        key = mix(key + (points[..., k] * 2).astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return key.astype(np.int64)


class Lattice:
    """Cells of vectors in each table: column 0 is the vector's own, the others are those it probes."""

    def __init__(self, tables: int, probes: int, scale: float):
        self.tables, self.probes, self.scale = tables, probes, scale

    def cells(self, unit: np.ndarray, table: int) -> np.ndarray:
        x = unit @ np.random.default_rng([table, unit.shape[1]]).normal(scale=self.scale, size=(unit.shape[1], 8))
        home = decode(x)
        off = x - home
        # |off - step|^2 differs from |off|^2 by 2 - 2 off.step, as every step has the squared length 2
        nearest = np.argsort(-(off @ NEIGHBOURS.T), axis=1, kind="stable")[:, : self.probes]
        return _cell_keys(np.concatenate([home[:, None], home[:, None] + NEIGHBOURS[nearest]], axis=1), table)


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of a list column scaled to length one, in double precision, with the rows they came from.

    All vectors must have the same length.
    """
    flat = np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(len(column), -1)
    return flat / np.sqrt((flat * flat).sum(axis=1, keepdims=True))


def usable(vector: str) -> F.Column:
    """Whether a vector has a direction: no null or non-finite component, and a length above zero."""
    plain = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(plain & F.exists(vector, lambda x: x != 0), F.lit(False))


def _hash(lattice: Lattice):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, rows in by_length(batch):
                unit = unit_vectors(rows.column("vector"))
                nodes, labels = rows.column("node").to_numpy(), rows.column("label").to_numpy()
                salt = mix(labels.astype(np.uint64) * np.uint64(31) + np.uint64(size)).astype(np.int64)
                width = lattice.probes + 1
                for table in range(lattice.tables):
                    cells = lattice.cells(unit, table) ^ salt[:, None]
                    home = np.tile(np.arange(width) == 0, len(rows))
                    yield pa.record_batch(
                        [pa.array(cells.ravel()), pa.array(np.repeat(nodes, width)), pa.array(home), pa.array(np.full(cells.size, table, np.int32)), rows.column("vector").take(pa.array(np.repeat(np.arange(len(rows)), width)))],
                        ["cell", "node", "home", "table", "vector"],
                    )

    return run


def by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    lengths = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(lengths).tolist():
        yield size, batch.filter(pa.array(lengths == size))


def _compare(lattice: Lattice, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "meet"):
            for _, rows in by_length(group.combine_chunks().to_batches()[0]):
                unit = unit_vectors(rows.column("vector"))
                nodes, meet, side, home, table = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("node", "meet", "side", "home", "table"))
                every = [lattice.cells(unit, t) for t in range(int(table.max()))]
                found = []
                for left, right in pairs_that_meet(meet, side):
                    ok = home[left] | home[right]
                    left, right = left[ok], right[ok]
                    ok = np.einsum("ij,ij->i", unit[left], unit[right]) >= threshold
                    left, right = left[ok], right[ok]
                    for earlier, cells in enumerate(every):  # a pair counts in the first table where it meets
                        a, b = cells[left], cells[right]
                        met = (a[:, :1] == b).any(axis=1) | (a == b[:, :1]).any(axis=1)
                        ok = (table[left] <= earlier) | ~met
                        left, right = left[ok], right[ok]
                    # within a table, two vectors can meet in each other's home: the smaller node's home counts
                    own, other = np.where(nodes[left] < nodes[right], left, right), np.where(nodes[left] < nodes[right], right, left)
                    twice = home[other] & ~home[own]
                    if twice.any():
                        at = np.flatnonzero(twice)
                        again = np.zeros(len(at), bool)
                        for t in np.unique(table[left[at]]).tolist():
                            here = table[left[at]] == t
                            again[here] = (lattice.cells(unit[own[at][here]], t)[:, :1] == lattice.cells(unit[other[at][here]], t)).any(axis=1)
                        left, right = np.delete(left, at[again]), np.delete(right, at[again])
                    found.append((left, right))
                if found:
                    left, right = (np.concatenate(x) for x in zip(*found, strict=True))
                    yield link_table(nodes, np.ones(len(nodes)), left, right)

    return run


def linked_vectors(vectors: DataFrame, threshold: float = 0.93, tables: int = 8, probes: int = 2, scale: float = 0.7) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors`` (vec_id, embedding, label).

    ``n_links`` counts the vectors of the same label found with a cosine of at least ``threshold``; ``component_id`` is
    the smallest id that links lead to, and ``kept`` marks the rows that bear it. More tables or probes find more of
    the links near the threshold. A row that is repeated whole counts once, and different vectors of one id share their
    links; a null id links with nothing.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    lattice = Lattice(tables, probes, scale)
    rows = vectors.select(F.col("vec_id").alias("node"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector")).distinct()
    kind = rows.schema["vector"].dataType.simpleString()
    hashed = rows.filter(F.col("node").isNotNull() & F.col("label").isNotNull() & usable("vector")).mapInArrow(
        lean(_hash(lattice)), f"cell long, node long, home boolean, table int, vector {kind}"
    )
    dealt = deal_out(hashed, "cell", "node").repartition("meet").sortWithinPartitions("meet")
    found = dealt.mapInArrow(lean(_compare(lattice, threshold)), "node long, links long, root long").groupBy("node", "root").agg(F.sum("links").alias("links"))
    found = found.checkpoint()
    counts = found.groupBy("node").agg(F.sum("links").alias("n_links"))
    joined = vectors.select("vec_id").join(counts.join(components(found.select(F.col("node").alias("a"), F.col("root").alias("b"))), "node", "left"), F.col("vec_id") == F.col("node"), "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
