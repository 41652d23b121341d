"""Clustering of vectors around centroids (Lloyd's algorithm) with the dimensions dealt out to shards.

No task needs whole centroids. The components of a block of vectors are cut into slices, and each task works on the slices of
one shard with that shard's slice of the centroids:

1. It computes the exact part that its dimensions add to every squared distance.
2. ``reduceByKey`` adds these parts for each block of vectors; the smallest sum is the nearest centroid.
3. The choices travel back to the shards, where each adds up its own components by centroid and updates its own slice.

Slices keep one partitioning through all rounds, so only parts of distances and choices are shuffled, never vectors. A round
hands nothing but centroids, whose size the caller sets, to the next, so a lost executor costs no earlier round.

Components are whole numbers, and all sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailycast.llm.text import lean
from dailycast.sources.workspace import ensure_checkpoint_dir

#: Dimensions in a slice, and entries in one table of distances (vectors times centroids).
SLICE, ENTRIES = 32, 1 << 17
#: Slices in one partition, in bytes.
PARTITION_BYTES = 32 << 20
#: Components up to this size, in at most 256 dimensions, have squared distances below 2 ** 63.
LARGEST = 1 << 26


def _smallest(values: np.ndarray) -> np.ndarray:
    """The same whole numbers, none negative, in the narrowest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _slices(dimensions: int, scale: float, rows: int):
    """Rows (block, shard, ids, cells): the scaled components of up to ``rows`` vectors in a shard's dimensions; shard 0 has the ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            cells = np.floor(batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions) * scale)
            fits = np.flatnonzero((np.abs(cells) <= LARGEST).all(axis=1))
            ids, cells = batch.column("id").take(pa.array(fits)), cells[fits].astype(np.int32)
            for a in range(0, len(cells), rows):
                own = ids.slice(a, rows)
                parts = [np.ascontiguousarray(cells[a : a + rows, d : d + SLICE]).tobytes() for d in range(0, dimensions, SLICE)]
                lists = pa.ListArray.from_arrays(pa.array([0] + [len(own)] * len(parts), pa.int32()), own)
                yield pa.record_batch([pa.array([block] * len(parts)), pa.array(range(len(parts)), pa.int32()), lists, pa.array(parts)], ["block", "shard", "ids", "cells"])
                block += 1

    return run


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each vector of a block."""
    for batch in batches:
        for ids, cluster, distance in zip(*(batch.column(c) for c in ("ids", "cluster", "distance")), strict=True):
            yield pa.record_batch([ids.values, *(pa.array(np.frombuffer(x.as_py(), t)) for x, t in ((cluster, np.int32), (distance, np.int64)))], ["id", "cluster", "distance"])


def _first_centroids(vectors: DataFrame, k: int, dimensions: int, scale: float, seed: int) -> np.ndarray:
    """The scaled vectors whose id, after the seed and a colon, has the smallest SHA-256."""
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    cells = F.transform("vector", lambda x: F.floor(x * scale).cast("long"))
    fits = F.forall("vector", lambda x: F.abs(F.floor(x * scale)) <= LARGEST)
    chosen = vectors.filter(fits & F.col("id").isNotNull()).select(name.alias("name"), cells.alias("cells")).orderBy("name", "cells").limit(k)
    return np.array([r.cells for r in chosen.collect()], np.int64).reshape(-1, dimensions)


def cluster(vectors: DataFrame, k: int, dimensions: int, rounds: int, scale: float = 1.0, seed: int = 0) -> DataFrame:
    """The nearest of ``k`` centroids for each vector (id, vector): one row for each vector that takes part.

    Components become whole numbers, ``floor(scale * x)`` in double precision. Vectors take part if they have ``dimensions``
    components, none null or not finite, and none beyond ``LARGEST`` after scaling. The first centroids are those of the k smallest
    hashes of ``seed:id``. Each round assigns all vectors, ties to the smaller number, and moves centroids to the rounded-down
    mean of their vectors; one without vectors stays. Vectors are assigned once more at the end.

    Columns: ``id``; ``cluster``; ``distance``, squared; ``cluster_inertia`` and ``inertia``, the distances summed over the cluster and
    over all; ``centroid``, the final one's components. Repeated rows count each. Vectors with a null id are clustered but never
    first centroids. With fewer than k vectors there are as many centroids; an empty table gives an empty one.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    value = F.col("vector").cast("array<double>")
    sound = (F.size("vector") == dimensions) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.filter(sound).select("id", value.alias("vector"))
    kind = kept.schema["id"].dataType.simpleString()
    centroids = _first_centroids(kept, k, dimensions, scale, seed)
    columns = f"id {kind}, cluster int, distance long"
    if not len(centroids):
        return spark.createDataFrame([], columns + ", cluster_inertia long, inertia long, centroid array<long>")

    shards, rows = -(-dimensions // SLICE), max(1, ENTRIES // len(centroids))
    packed = kept.mapInArrow(lean(_slices(dimensions, scale, rows)), f"block long, shard int, ids array<{kind}>, cells binary").checkpoint()
    size = packed.agg(F.sum(F.length("cells"))).first()[0]
    parts = max(-(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards), -(-size // (shards * PARTITION_BYTES)))

    def place(key: tuple[int, int]) -> int:
        """The partition of a slice; each holds slices of one shard."""
        return key[1] * parts + hash((key[0] >> 32, key[0] & 0xFFFFFFFF)) % parts

    slices = packed.select("block", "shard", "cells").rdd.map(lambda r: ((r.block, r.shard), bytes(r.cells))).partitionBy(shards * parts, place)

    def cells_of(raw: bytes, shard: int) -> np.ndarray:
        return np.frombuffer(raw, np.int32).reshape(-1, min(SLICE, dimensions - shard * SLICE)).astype(np.int64)

    def nearest(middles: Broadcast) -> RDD:
        """For each block, the number of every vector's nearest centroid and the squared distance to it."""

        def part(item: tuple) -> tuple[int, np.ndarray]:
            (block, shard), raw = item
            cells = cells_of(raw, shard)
            return block, _smallest(np.stack([((cells - one) ** 2).sum(axis=1) for one in middles.value[shard]], axis=1))

        whole = slices.map(part).reduceByKey(lambda a, b: a.astype(np.int64) + b, parts)
        return whole.mapValues(lambda far: (far.argmin(axis=1).astype(np.int32), far.min(axis=1).astype(np.int64)))

    def moved(middles: Broadcast) -> list[np.ndarray]:
        """Each shard's slice of the centroids after a round."""

        def sums(item: tuple) -> tuple[int, tuple[np.ndarray, np.ndarray]]:
            (_, shard), both = item
            raw, choice = sorted(both, key=lambda x: isinstance(x, np.ndarray))
            cells = cells_of(raw, shard)
            total = np.zeros(middles.value[shard].shape, np.int64)
            np.add.at(total, choice, cells)
            return shard, (total, np.bincount(choice, minlength=len(total)))

        def mean(item: tuple) -> tuple[int, np.ndarray]:
            shard, (total, count) = item
            return shard, np.where(count[:, None] > 0, total // np.maximum(count, 1)[:, None], middles.value[shard])

        choices = nearest(middles).flatMap(lambda x: [((x[0], shard), x[1][0]) for shard in range(shards)]).partitionBy(shards * parts, place)
        # both sides are partitioned alike, so the slices stay where they are
        met = slices.union(choices).groupByKey(shards * parts, place)
        return [own for _, own in sorted(met.map(sums).reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1]), shards).map(mean).collect())]

    middles = [centroids[:, d : d + SLICE] for d in range(0, dimensions, SLICE)]
    for _ in range(rounds):
        middles = moved(spark.sparkContext.broadcast(middles))
    chosen = nearest(spark.sparkContext.broadcast(middles)).map(lambda x: (x[0], bytearray(x[1][0].tobytes()), bytearray(x[1][1].tobytes())))
    blocks = spark.createDataFrame(chosen, "block long, cluster binary, distance binary").join(packed.filter("shard = 0").select("block", "ids"), "block")
    found = blocks.mapInArrow(lean(_unpack), columns).checkpoint()
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}
    final = np.concatenate(middles, axis=1).tolist()
    total = None if None in inertia.values() else sum(inertia.values())
    clusters = spark.createDataFrame([(c, n, total, final[c]) for c, n in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(clusters), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
