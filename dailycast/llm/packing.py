"""Packing of tokenised documents into training sequences of a fixed length.

A document longer than the sequence length fills whole sequences first; only its rest has to be packed with others.
What is packed is thus described by a histogram with fewer bins than the sequence length, however many documents there are:

1. Enumerate combinations of two to four pieces that fill a sequence exactly.
2. Find how often to use each, by non-negative least squares against the histogram, and round.
3. Pack the lengths left over greedily, longest first, each time as often as the lengths allow.

The resulting patterns are dealt to the documents of each length by their rank, and each piece takes its tokens there. The
histogram and the patterns are all that the Spark driver sees.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailycast.llm.bpe import coder, tokenizer_file
from dailycast.llm.text import chunks, lean

#: Parts in which the documents of one length are ranked, as many may share a length.
PARTS = 64


def combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """Rows (a, b, copies of a) with copies * a + b = window, for one to three copies and lengths that occur."""
    there = np.zeros(window + 1, bool)
    there[lengths] = True
    rows = [np.stack([lengths, window - k * lengths, np.full(len(lengths), k)], axis=1) for k in (1, 2, 3)]
    rows = np.concatenate(rows)
    rows = rows[rows[:, 1] > 0]
    return rows[there[rows[:, 1]] & ((rows[:, 2] > 1) | (rows[:, 0] <= rows[:, 1]))]


def repeats(rows: np.ndarray, histogram: np.ndarray, steps: int = 500) -> np.ndarray:
    """How often to use each combination: non-negative least squares by accelerated projected gradients."""
    a, b, k = rows.T
    size = len(histogram)

    def used(x: np.ndarray) -> np.ndarray:
        return np.bincount(a, k * x, size) + np.bincount(b, x, size)

    def back(r: np.ndarray) -> np.ndarray:
        return k * r[a] + r[b]

    x = y = np.zeros(len(rows))
    v = np.ones(len(rows))
    for _ in range(30):
        v = back(used(v))
        norm = np.sqrt(v @ v)
        v /= norm
    t = 1.0
    for _ in range(steps):
        new = np.maximum(0, y - back(used(y) - histogram) / (1.05 * norm))
        later = (1 + np.sqrt(1 + 4 * t * t)) / 2
        y, x, t = new + (t - 1) / later * (new - x), new, later
    return x


def patterns(histogram: np.ndarray, window: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """How many sequences to fill with which pieces, (length, copies) each, so that every piece is used once.

    ``histogram[n]`` is the number of pieces of length n, for n below ``window``.
    """
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    out = []
    rows = combinations(np.flatnonzero(left), window)
    if len(rows):
        times = np.rint(repeats(rows, left)).astype(np.int64)
        for i in np.argsort(-times, kind="stable").tolist():
            a, b, k = rows[i].tolist()
            n = min(int(times[i]), int(left[a] // (k + 1)) if a == b else int(min(left[a] // k, left[b])))
            if n > 0:
                out.append((n, [(a, k + 1)] if a == b else [(a, k), (b, 1)]))
                left[a] -= n * k
                left[b] -= n
    while True:
        lengths = np.flatnonzero(left)
        if not len(lengths):
            return out
        room, pieces = window, []
        while (fit := int(np.searchsorted(lengths, room, "right"))) > 0:
            length = int(lengths[fit - 1])
            copies = int(min(left[length], room // length))
            pieces.append((length, copies))
            room -= copies * length
            lengths = lengths[: fit - 1]
        n = min(int(left[length] // copies) for length, copies in pieces)
        for length, copies in pieces:
            left[length] -= n * copies
        out.append((n, pieces))


def _tokenise(content: str, window: int, end: int):
    """Tokens of each document, with the one that ends it, and the CRC-32 of its pieces of ``window`` tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(content)
        for batch in batches:
            for chunk in chunks(batch, "text", 2 << 20):
                ids, bounds = own.encode(chunk.column("text").to_pylist())
                ids = np.insert(ids, bounds[1:], end).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                sums = [[zlib.crc32(ids[i : min(i + window, b)]) for i in range(a, b, window)] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.record_batch([chunk.column("doc_id"), pa.array(np.diff(bounds)), pa.array(sums, pa.list_(pa.int64())), lists], ["doc_id", "tokens", "sums", "ids"])

    return run


def pack(docs: DataFrame, tokenizer: str | None = None, window: int = 2048, end: int = 1) -> DataFrame:
    """Packed sequences of ``window`` tokens: the pieces of the tokenised documents with their tokens and places.

    ``docs`` has ``doc_id`` and ``text`` (null: empty); every document ends with the token ``end``. One row for each piece:
    ``doc_id``, ``start`` (its document's tokens before it), ``length``, ``ids_crc32`` (of its ids as little-endian unsigned
    32-bit numbers), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids``. Sequence ids run from 0 without
    gaps, and the ids of one sequence, by offset, are what a model is trained on. ``docs`` is read twice and must give the same
    rows: first for the histogram, then for the tokens, which thus are never kept on disk between.
    """
    rows = docs.select("doc_id", "text").mapInArrow(lean(_tokenise(tokenizer_file(tokenizer), window, end)), "doc_id long, tokens long, sums array<long>, ids array<int>")
    rows = rows.withColumns({
        "rest": (F.col("tokens") % window).cast("int"),
        "full": F.floor(F.col("tokens") / window),
        "part": F.pmod(F.xxhash64("doc_id", "sums"), F.lit(PARTS)).cast("int"),
    })
    counts = rows.groupBy("rest", "part").agg(F.count("*"), F.sum("full")).collect()
    amount, filled = np.zeros((window, PARTS), np.int64), np.zeros((window, PARTS), np.int64)
    for rest, part, n, full in counts:
        amount[rest, part], filled[rest, part] = n, full

    first_rank = np.cumsum(amount, axis=1) - amount
    slots, sequence, taken = [], 0, np.zeros(window, np.int64)
    for n, pieces in patterns(amount.sum(axis=1), window):
        at = 0
        for length, copies in pieces:
            slots.append((length, int(taken[length]), copies, sequence, at))
            taken[length] += n * copies
            at += length * copies
        sequence += n
    slots = np.array(sorted(slots), np.int64).reshape(-1, 5)
    # documents of all lengths in one order: by length, then rank
    before = np.append(0, np.cumsum(taken))
    slot_start = before[slots[:, 0]] + slots[:, 1]
    first_full = sequence + (np.cumsum(filled.ravel()) - filled.ravel()).reshape(filled.shape)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest, full, part, rank, fulls, tokens = (batch.column(c).to_numpy() for c in ("rest", "full", "part", "rank", "fulls", "tokens"))
            pieces = full + (rest > 0)
            doc = np.repeat(np.arange(batch.num_rows), pieces)
            k = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            whole = k < full[doc]
            sequence_id = first_full[rest, part][doc] + fulls[doc] - full[doc] + k
            offset = np.zeros(len(doc), np.int64)
            tail = np.flatnonzero(~whole)
            length = rest[doc[tail]]
            position = first_rank[length, part[doc[tail]]] + rank[doc[tail]] - 1
            slot = np.searchsorted(slot_start, before[length] + position, "right") - 1
            _, start, copies, first, at = slots[slot].T
            sequence_id[tail] = first + (position - start) // copies
            offset[tail] = at + (position - start) % copies * length
            lengths = np.where(whole, window, rest[doc]).astype(np.int64)
            ids = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32)), batch.column("ids").flatten())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(doc)), "start": pa.array(k * window), "length": pa.array(lengths),
                "ids_crc32": batch.column("sums").flatten(), "doc_tokens": pa.array(tokens[doc]), "sequence_id": pa.array(sequence_id), "offset": pa.array(offset), "ids": ids,
            })

    same = Window.partitionBy("rest", "part").orderBy("doc_id", "tokens", "sums").rowsBetween(Window.unboundedPreceding, 0)
    ranked = rows.withColumns({"rank": F.count("*").over(same), "fulls": F.sum("full").over(same)})
    return ranked.mapInArrow(lean(place), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>")
