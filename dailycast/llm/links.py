"""Links between rows that share a bucket: who meets whom, how many links each row has, and which rows hang together.

Pairs are compared inside tasks and never become rows of a table. A bucket of any size is dealt out in blocks, so
that no task holds more than two blocks at a time while every pair of a bucket still meets exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailycast.sources.workspace import ensure_checkpoint_dir

#: Rows of one bucket that are compared as a block.
BLOCK_ROWS = 2048
#: Pairs compared at a time.
PAIRS = 1 << 18


def deal_out(rows: DataFrame, bucket: str, node: str, block: int = BLOCK_ROWS) -> DataFrame:
    """Rows of buckets that hold several nodes, with the group ``meet`` in which they are compared and their ``side``.

    A bucket of up to ``block`` rows is one group, with side 0. A larger one is cut into blocks by the node's hash and
    has a group for each pair of blocks; rows of side 1 then meet rows of side 2 only.
    """
    sizes = rows.groupBy(bucket).agg(F.count("*").alias("_size")).filter("_size > 1")
    n, mine, other = F.ceil(F.col("_size") / block), F.col("_block"), F.col("_other")
    dealt = (
        rows.join(sizes, bucket)
        .withColumn("_blocks", n.cast("int"))
        .withColumn("_block", F.pmod(F.xxhash64(node), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    )
    side = F.when(mine == other, 0).when(mine < other, 1).otherwise(2)
    meet = F.xxhash64(bucket, F.least(mine, other), F.greatest(mine, other))
    return dealt.withColumns({"meet": meet, "side": side.cast("int")}).drop("_size", "_blocks", "_block", "_other")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = BLOCK_ROWS) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows or more that hold whole runs of equal keys, from batches sorted by the key."""
    held: list[pa.RecordBatch] = []
    count, last = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        changes = np.flatnonzero(np.diff(keys)) + 1
        if last is not None and keys[0] != last:
            changes = np.append(0, changes)
        start = 0
        for cut in changes.tolist():
            if count + cut - start >= rows or cut == changes[-1]:
                held.append(batch.slice(start, cut - start))
                yield pa.Table.from_batches(held)
                held, count, start = [], 0, cut
        held.append(batch.slice(start))
        count += batch.num_rows - start
        last = keys[-1]
    if count:
        yield pa.Table.from_batches(held)


def pairs_that_meet(meet: np.ndarray, side: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of the rows of each pair that a group compares, a bounded number at a time; rows are sorted by group."""
    if not len(meet):
        return
    new = np.append(np.flatnonzero(np.diff(meet)) + 1, len(meet))
    stop = new[np.searchsorted(new, np.arange(len(meet)), "right")]
    partners = stop - np.arange(len(meet)) - 1
    done = np.append(0, np.cumsum(partners))
    at = 0
    while at < len(meet):
        upto = max(at + 1, int(np.searchsorted(done, done[at] + PAIRS, "right")) - 1)
        left = np.repeat(np.arange(at, upto), partners[at:upto])
        right = np.arange(len(left)) - np.repeat(done[at:upto] - done[at], partners[at:upto]) + left + 1
        across = (side[left] == 0) | (side[left] != side[right])
        if across.any():
            yield left[across], right[across]
        at = upto


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n rows, the smallest index that it is connected to."""
    root = np.arange(n)
    while True:
        lower = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, lower)
        np.minimum.at(new, right, lower)
        np.minimum.at(new, root[left], lower)
        np.minimum.at(new, root[right], lower)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def link_table(nodes: np.ndarray, weights: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Rows ``node``, ``links`` (weight of its partners) and ``root`` (a node it hangs together with)."""
    links = np.bincount(left, weights[right], len(nodes)) + np.bincount(right, weights[left], len(nodes))
    root, linked = nodes[local_roots(len(nodes), left, right)], np.flatnonzero(links)
    return pa.record_batch([pa.array(nodes[linked]), pa.array(links[linked].astype(np.int64)), pa.array(root[linked])], ["node", "links", "root"])


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node of the edges (``a``, ``b``).

    Repeats two steps until nothing changes: every node ties its larger neighbours to its smallest neighbour, then its
    smaller ones. Stars emerge whose centres are the smallest nodes. Each round is written to the checkpoint folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)

    def tie(pairs: DataFrame) -> DataFrame:
        lowest = pairs.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        return pairs.join(lowest, "a")

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = state(current)
    while before[0]:
        both = current.union(current.select("b", "a"))
        large = tie(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        tied = tie(large)
        small = tied.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(tied.select("a", F.col("m").alias("b")))
        current = small.filter("a <> b").distinct().checkpoint()
        after = state(current)
        if after == before:
            break
        before = after
    stars = current.groupBy("a").agg(F.min("b").alias("component"))
    centres = stars.select("component").distinct()
    return stars.select(F.col("a").alias("node"), "component").union(centres.select(F.col("component").alias("node"), "component"))
