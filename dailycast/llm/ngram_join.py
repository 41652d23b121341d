"""Near-duplicate texts: a self-join on the Jaccard similarity of their word n-grams.

1. Every text gets MinHash values of its set of n-grams. Equal texts are one node from here on.
2. Texts that agree in a whole band of values meet. For a similarity of 0.8, 28 bands of 4 values miss one pair in two
   million.
3. Pairs that meet are compared on further MinHash values, a few at a time. A pair is dropped as soon as the posterior
   probability that its similarity reaches the threshold falls below a tolerance (uniform prior).
4. The similarity of all pairs left is computed exactly from their n-grams.

The n-grams of a text shorter than ``n`` words are the text's words as one sequence. Texts without words, and null
texts, link with nothing, not even with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailycast.llm.links import components, deal_out, link_table, pairs_that_meet, whole_groups
from dailycast.llm.text import buffer_of, chunks, lean, mix, sequence_hashes, span_hashes, word_bounds
from dailycast.sources.workspace import ensure_checkpoint_dir

BANDS, BAND_VALUES = 28, 4
#: Values for the pruning, and how many are compared at a time.
CHECKED, STEP = 96, 16

_rng = np.random.default_rng(5)
_FLIP = _rng.integers(0, 1 << 32, BANDS * BAND_VALUES + CHECKED, dtype=np.uint32)[:, None]
_FACTOR = (_rng.integers(0, 1 << 31, BANDS * BAND_VALUES + CHECKED, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The set of n-gram hashes of each text, sorted."""
    data, offsets = buffer_of(texts)
    starts, ends, first_word = word_bounds(data, offsets)
    words = span_hashes(data, starts, ends)
    runs = sequence_hashes(words, n)
    for a, b in zip(first_word[:-1].tolist(), first_word[1:].tolist(), strict=True):
        if b - a >= n:
            yield np.unique(runs[a : b - n + 1])
        else:
            yield sequence_hashes(words[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def minhash(ngrams: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the hash functions."""
    short = (ngrams >> np.uint64(32)).astype(np.uint32)
    lowest = None
    for at in range(0, len(short), 1024):
        part = ((short[at : at + 1024] ^ _FLIP) * _FACTOR).min(axis=1)
        lowest = part if lowest is None else np.minimum(lowest, part)
    return lowest


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """For each number of values compared, the fewest matches with which a pair may still reach the threshold."""
    grid = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(STEP, CHECKED + 1, STEP):
        m = np.arange(n + 1)[:, None]
        weight = m * np.log(grid) + (n - m) * np.log1p(-grid)
        density = np.exp(weight - weight.max(axis=1, keepdims=True))
        reach = density[:, grid >= threshold].sum(axis=1) / density.sum(axis=1)
        out.append(int(np.argmax(reach >= tolerance)))
    return out


def _sign(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, "text"):
                bands, checked = [], []
                for ngrams in ngram_sets(chunk.column("text"), n):
                    if not len(ngrams):
                        bands.append(None)
                        checked.append(None)
                        continue
                    values = minhash(ngrams)
                    key = np.zeros(BANDS, np.uint64)
                    for row in values[: BANDS * BAND_VALUES].reshape(BANDS, BAND_VALUES).T:
                        key = mix(key + row)
                    bands.append(key.astype(np.uint32).tobytes())
                    checked.append(values[BANDS * BAND_VALUES :].astype(np.uint16).tobytes())
                yield pa.record_batch([chunk.column("doc_id"), chunk.column("node"), pa.array(bands, pa.binary()), pa.array(checked, pa.binary())], ["doc_id", "node", "bands", "checked"])

    return run


def _matrix(column: pa.ChunkedArray, kind: type, width: int) -> np.ndarray:
    return buffer_of(column)[0].view(kind).reshape(-1, width)


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text and band."""
    for batch in batches:
        keys = _matrix(batch.column("bands"), np.uint32, BANDS).astype(np.uint64)
        band = np.tile(np.arange(BANDS, dtype=np.int32), batch.num_rows)
        bucket = mix(keys.ravel() * np.uint64(BANDS) + band.astype(np.uint64)).astype(np.int64)
        yield pa.record_batch([pa.array(bucket), pa.array(band), pa.array(np.repeat(batch.column("node").to_numpy(), BANDS))], ["bucket", "band", "node"])


def _prune(threshold: float, tolerance: float):
    """The pairs that may reach the threshold, as a list of partners for each row that has any."""
    least = least_matches(threshold, tolerance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "meet"):
            bands, checked = _matrix(group.column("bands"), np.uint32, BANDS), _matrix(group.column("checked"), np.uint16, CHECKED)
            meet, side, band, node = (group.column(c).to_numpy() for c in ("meet", "side", "band", "node"))
            kept = []
            for left, right in pairs_that_meet(meet, side):
                for earlier in range(int(band.max(initial=0))):  # a pair counts in the first band where it meets
                    ok = (band[left] <= earlier) | (bands[left, earlier] != bands[right, earlier])
                    left, right = left[ok], right[ok]
                matches = np.zeros(len(left), np.int64)
                for k, fewest in enumerate(least):
                    part = slice(k * STEP, (k + 1) * STEP)
                    matches += (checked[left, part] == checked[right, part]).sum(axis=1)
                    ok = matches >= fewest
                    left, right, matches = left[ok], right[ok], matches[ok]
                kept.append((left, right))
            if not kept:
                continue
            left, right = (np.concatenate(x) for x in zip(*kept, strict=True))
            if not len(left):
                continue
            order = np.argsort(left, kind="stable")
            left, right = left[order], right[order]
            partners = pa.ListArray.from_arrays(pa.array(np.searchsorted(left, np.arange(len(node) + 1)).astype(np.int32)), pa.array(node[right]))
            used = np.zeros(len(node), bool)
            used[left] = used[right] = True
            pick = pa.array(np.flatnonzero(used))
            yield pa.record_batch([pa.array(meet).take(pick), pa.array(node).take(pick), partners.take(pick)], ["meet", "node", "partners"])

    return run


def _verify(n: int, threshold: float):
    """Exact similarity of the listed pairs; the result has the links found in each group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "meet", rows=256):
            node, meet, copies = (group.column(c).to_numpy() for c in ("node", "meet", "copies"))
            sets = list(ngram_sets(group.column("text"), n))
            sizes = np.array([len(s) for s in sets])
            names, ids = np.unique(np.concatenate(sets), return_inverse=True)
            begin = np.append(0, np.cumsum(sizes))
            marked = np.zeros(len(names), bool)
            lists, flat = group.column("partners").combine_chunks(), None
            edges, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
            groups = np.append(np.append(0, np.flatnonzero(np.diff(meet)) + 1), len(meet))
            lefts, rights = [], []
            for a, b in zip(groups[:-1].tolist(), groups[1:].tolist(), strict=True):
                by_node = np.argsort(node[a:b]) + a
                for i in range(a, b):
                    wanted = flat[edges[i] : edges[i + 1]]
                    if not len(wanted):
                        continue
                    j = by_node[np.searchsorted(node[by_node], wanted)]
                    own = ids[begin[i] : begin[i + 1]]
                    marked[own] = True
                    common = np.array([np.count_nonzero(marked[ids[begin[x] : begin[x + 1]]]) for x in j.tolist()])
                    marked[own] = False
                    ok = j[common >= threshold * (sizes[i] + sizes[j] - common)]
                    lefts.append(np.full(len(ok), i))
                    rights.append(ok)
            if lefts:
                yield link_table(node, copies, np.concatenate(lefts), np.concatenate(rights))

    return run


def near_duplicates(docs: DataFrame, n: int = 5, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for every row of ``docs`` (doc_id, text).

    ``n_links`` counts the other documents whose similarity is at least ``threshold``, equal texts included.
    ``class_id`` is the smallest id that links lead to. Rows with equal ids count as separate documents; a null id is
    kept, and a class of null ids alone has a null ``class_id``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", F.xxhash64("text").alias("node"), "text")
    signed = texts.mapInArrow(lean(_sign(n)), "doc_id long, node long, bands binary, checked binary").checkpoint()
    members = signed.select("doc_id", "node", F.col("bands").isNotNull().alias("has_words"))
    nodes = signed.filter("bands is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.max("bands").alias("bands"), F.max("checked").alias("checked")
    )
    dealt = deal_out(nodes.select("node", "bands").mapInArrow(lean(_buckets), "bucket long, band int, node long"), "bucket", "node")
    candidates = dealt.join(nodes.select("node", "bands", "checked"), "node").select("meet", "side", "band", "node", "bands", "checked")
    pairs = candidates.repartition("meet").sortWithinPartitions("meet").mapInArrow(lean(_prune(threshold, tolerance)), "meet long, node long, partners array<long>").checkpoint()

    wanted = pairs.select("node").distinct().join(nodes.select("node", "copies"), "node")
    found = texts.join(wanted, "node").dropDuplicates(["node"]).select("node", "copies", "text")
    links = (
        pairs.join(found, "node").repartition("meet").sortWithinPartitions("meet")
        .mapInArrow(lean(_verify(n, threshold)), "node long, links long, root long")
        .groupBy("node", "root").agg(F.sum("links").alias("links")).checkpoint()
    )
    grouped = nodes.select("node", "first_id", "copies").join(components(links.select(F.col("node").alias("a"), F.col("root").alias("b"))), "node", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "node"))
    classes = grouped.groupBy("component").agg(F.min("first_id").alias("class_id"))
    per_node = grouped.join(classes, "component").join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    per_node = per_node.select("node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    joined = members.join(per_node, "node", "left")
    return joined.select(
        "doc_id", F.when(F.col("has_words"), F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
