"""Approximate nearest neighbours by learned partitions.

A bounded sample of the vectors is joined to a graph of nearest neighbours, which is cut into equally large parts so that
few edges cross. A linear classifier learns these parts. It places every vector in a part, and sends a query to its most
probable parts, where the nearest vectors are found exactly. How many parts a query visits follows from the share of
true neighbours that sampled queries find.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailycast.llm.lattice import by_length, usable
from dailycast.llm.links import whole_groups
from dailycast.llm.text import lean

#: Vectors and queries that are compared as a block.
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 2_048


def nearest(queries: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the indices of its k nearest vectors and all that tie with them, with their exact distances."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    for at in range(0, len(queries), 256):
        block = queries[at : at + 256]
        rough = squares - 2 * block @ vectors.T + np.einsum("ij,ij->i", block, block)[:, None]
        edge = np.partition(rough, min(k, len(vectors)) - 1, axis=1)[:, min(k, len(vectors)) - 1]
        slack = 1e-9 * (1 + squares.max() + np.abs(edge))
        for i, row in enumerate(rough):
            near = np.flatnonzero(row <= edge[i] + slack[i])
            off = vectors[near] - block[i]
            yield at + i, near, np.sqrt(np.einsum("ij,ij->i", off, off))


def cut_graph(graph: np.ndarray, start: np.ndarray, parts: int, rounds: int = 20) -> np.ndarray:
    """Equally large parts of a neighbour graph: vertices move to where most neighbours are while there is room."""
    n, part = len(graph), start.copy()
    room = int(np.ceil(1.05 * n / parts))
    for _ in range(rounds):
        votes = np.zeros((n, parts))
        np.add.at(votes, (np.repeat(np.arange(n), graph.shape[1]), part[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        wish = votes.argmax(axis=1)
        gain = votes[np.arange(n), wish] - votes[np.arange(n), part]
        size, moved = np.bincount(part, minlength=parts), 0
        for v in np.argsort(-gain, kind="stable").tolist():
            if gain[v] <= 0:
                break
            if size[wish[v]] < room:
                size[part[v]] -= 1
                size[wish[v]] += 1
                part[v] = wish[v]
                moved += 1
        if not moved:
            break
    return part


def split_evenly(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Equally large parts by halving along the direction of largest spread, as a start for the graph cut."""
    part = np.zeros(len(vectors), np.int64)
    stack = [(np.arange(len(vectors)), 0, parts)]
    while stack:
        rows, first, count = stack.pop()
        if count == 1:
            part[rows] = first
            continue
        centred = vectors[rows] - vectors[rows].mean(axis=0)
        axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order, half = np.argsort(centred @ axis, kind="stable"), count // 2
        middle = len(rows) * half // count
        stack += [(rows[order[:middle]], first, half), (rows[order[middle:]], first + half, count - half)]
    return part


def train_router(vectors: np.ndarray, part: np.ndarray, parts: int, steps: int = 300) -> np.ndarray:
    """Weights of a softmax classifier from vectors (with a constant 1) to parts."""
    x = np.hstack([vectors, np.ones((len(vectors), 1))])
    goal = np.eye(parts)[part]
    scale = np.linalg.eigvalsh(x.T @ x / len(x))[-1] / 2
    w = v = np.zeros((x.shape[1], parts))
    for t in range(steps):
        logits = x @ v
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        new = v - (x.T @ (p - goal) / len(x) + 1e-6 * v) / scale
        w, v = new, new + t / (t + 3) * (new - w)
    return w


@dataclass
class Partitions:
    """A trained router and the number of parts that a query visits."""

    weights: np.ndarray
    visits: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-(vectors @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def learn_partitions(sample: np.ndarray, parts: int, k: int = 10, recall: float = 0.97) -> Partitions:
    """Partitions of a sample; every tenth vector serves as a query to set how many parts are visited."""
    if parts == 1 or len(sample) < 20 * k:
        return Partitions(np.zeros((sample.shape[1] + 1, 1)), 1)
    rest = np.arange(len(sample)) % 10 > 0
    base, queries = sample[rest], sample[~rest]
    graph = np.stack([near[np.argsort(d, kind="stable")[1 : k + 1]] for _, near, d in nearest(base, base, k + 1)])
    found = Partitions(train_router(base, cut_graph(graph, split_evenly(base, parts), parts), parts), parts)
    home, route = found.ranked(base)[:, 0], found.ranked(queries)
    place = np.argsort(route, axis=1)
    needed = np.concatenate([place[i, home[near[np.argsort(d, kind="stable")[:k]]]] for i, near, d in nearest(queries, base, k)])
    found.visits = int(np.quantile(needed, recall, method="higher")) + 1
    return found


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, max_sample: int = 10_000, recall: float = 0.97, max_parts: int = 32) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance in double precision.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``. Each query gets the ``k`` nearest vectors found, without
    those of its own id; ties go to the smaller id. The partitions are learned from about ``max_sample`` vectors; every
    vector is placed and searched. Vectors that are null, of zero length, or hold null or non-finite components take no
    part; nor do null ids. Vectors of each length are searched on their own.
    """
    ready = vectors.filter(F.col("vec_id").isNotNull() & usable("embedding")).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    share = min(1.0, max_sample / max(1, ready.count()))
    sample = ready.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_003)) < F.lit(share * 1_000_003))
    sampled: dict[int, list] = {}
    for (vector,) in sample.select("vector").collect():
        sampled.setdefault(len(vector), []).append(vector)
    found = {width: learn_partitions(np.array(rows, np.float64), max(1, min(max_parts, len(rows) // 256)), k, recall) for width, rows in sampled.items()}

    def route(asks: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for width, rows in by_length(batch):
                    # vectors of a length that the sample lacks are few, and make up one part
                    cells = found[width].ranked(_matrix(rows.column("vector")))[:, : found[width].visits if asks else 1] if width in found else np.zeros((rows.num_rows, 1), np.int64)
                    row = pa.array(np.repeat(np.arange(rows.num_rows), cells.shape[1]))
                    yield pa.record_batch([pa.array(cells.ravel() + width * max_parts), *(rows.column(c).take(row) for c in ("vec_id", "vector"))], ["cell", "vec_id", "vector"])

        return run

    schema = "cell long, vec_id long, vector array<double>"
    wanted = queries.filter(F.col("vec_id").isNotNull() & usable("embedding")).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    asked = wanted.dropDuplicates(["vec_id"]).mapInArrow(lean(route(True)), schema)
    placed = ready.mapInArrow(lean(route(False)), schema)
    # a part of any size is searched in blocks of vectors and of queries
    blocks = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("v")).join(
        asked.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("q")), "cell")

    def dealt(rows: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        mine, every = F.pmod(F.xxhash64("vec_id"), F.col(own)), F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        spread = rows.join(blocks, "cell").withColumns({"mine": mine.cast("int")}).withColumn("every", every)
        key = ("every", "mine") if asks else ("mine", "every")
        return spread.select(F.xxhash64("cell", *key).alias("meet"), F.lit(asks).alias("asks"), "vec_id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "meet", rows=1):
            ids, asks, x = group.column("vec_id").to_numpy(), group.column("asks").to_numpy(), _matrix(group.column("vector"))
            own_ids, own, ask_ids, ask = ids[~asks], x[~asks], ids[asks], x[asks]
            out = []
            if len(own) and len(ask):
                # one more than k, as the query itself may be among them
                again = int(np.unique(own_ids, return_counts=True)[1].max())
                for i, near, distance in nearest(ask, own, k + again):
                    near, distance = near[own_ids[near] != ask_ids[i]], distance[own_ids[near] != ask_ids[i]]
                    best = np.lexsort((own_ids[near], distance))[:k]
                    out.append((np.full(len(best), ask_ids[i]), own_ids[near[best]], distance[best]))
            if out:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["query_id", "vec_id", "score"])

    meeting = dealt(placed, "v", "q", False).union(dealt(asked, "q", "v", True))
    near = meeting.repartition("meet").sortWithinPartitions("meet").mapInArrow(lean(search), "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
