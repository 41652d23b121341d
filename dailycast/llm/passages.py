"""Removal of passages that repeat across documents.

A *window* is a run of ``window`` consecutive words of one document. A window repeats when the same words also
start earlier: in a document with a smaller id, or before it in the same document. Every word that a repeating
window covers is removed. Windows are judged on the input, not on what is left.

The work is split by *minimisers*: of the short word sequences inside a window, the one with the smallest hash.
Equal windows have equal minimisers, and neighbouring windows mostly share theirs, so a run of windows with one
minimiser travels as one packed string to the minimiser's bucket. There the windows are sorted, and all but the
first of equal ones are reported.

* Repeats within a task are reported on the spot, so a passage that many documents share travels once a task.
* A first pass measures how much text each minimiser draws. Where one draws more than a bucket holds, its windows
  are dealt out singly by their own hash instead.
* Rows with equal ids are told apart by their text. Null ids come after all others. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from dailycast.llm.text import buffer_of, chunks, lean, mix, sequence_hashes, sequence_mask, span_hashes, word_bounds

#: Words in the sequences among which a window's minimiser is chosen.
MINIMISER_WORDS = 4
#: Packed text that a bucket should hold, in bytes.
BUCKET_BYTES = 8 << 20
#: Text whose windows a task holds at a time, in bytes; their hashes take many times as much.
TEXT_BYTES = 2 << 20
#: Hash cells in which the text drawn by minimisers is measured.
CELLS = 1 << 16
#: Windows known to repeat that a task remembers, to hold back later copies.
REMEMBERED = 1 << 19

_LAST_ID = (1 << 63) - 1


class _Windows:
    """The windows of a chunk of texts: two hashes each, the text they are in and their first word there."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first_word: np.ndarray, length: int):
        hashes = span_hashes(data, starts, ends)
        self.at = np.flatnonzero(sequence_mask(first_word, len(hashes), length))
        self.one = sequence_hashes(hashes, length)[self.at]
        self.two = sequence_hashes(hashes, length, seed=1)[self.at]
        self.text = np.searchsorted(first_word, self.at, "right") - 1
        self.start = self.at - first_word[self.text]
        self._hashes, self._length = hashes, length

    def minimisers(self) -> np.ndarray:
        words = min(MINIMISER_WORDS, self._length)
        lowest, width, wanted = sequence_hashes(self._hashes, words, seed=2), 1, self._length - words + 1
        while width < wanted:
            step = min(width, wanted - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        return lowest[self.at]


def _repeats(one: np.ndarray, two: np.ndarray, order: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows also start earlier, and the index of the first of each set of equal windows."""
    later = np.zeros(len(one), bool)
    by_hash = np.argsort(one)
    same = one[by_hash[1:]] == one[by_hash[:-1]]
    shared = np.zeros(len(one), bool)
    shared[1:] |= same
    shared[:-1] |= same
    found = by_hash[shared]
    found = found[np.lexsort((start[found], order[found], two[found], one[found]))]
    if not len(found):
        return later, found
    new = np.ones(len(found), bool)
    new[1:] = (one[found[1:]] != one[found[:-1]]) | (two[found[1:]] != two[found[:-1]])
    first = found[np.maximum.accumulate(np.where(new, np.arange(len(found)), 0))]
    later[found] = (order[found] != order[first]) | (start[found] != start[first])
    return later, np.unique(first[later[found]])


def _runs(*keys: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run in which the keys stay and ``step`` grows by one."""
    if not len(step):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.ones(len(step), bool)
    new[1:] = step[1:] != step[:-1] + 1
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(step)))


def _spans(order: np.ndarray, key: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """Rows (id, text key, first word, words) that cover the given windows."""
    by_place = np.lexsort((start, key, order))
    order, key, start = order[by_place], key[by_place], start[by_place]
    first, count = _runs(order, key, step=start)
    return np.stack([order[first], key[first], start[first], count + length - 1], axis=1)


def _chunk_windows(batches: Iterator[pa.RecordBatch], length: int):
    for batch in batches:
        for chunk in chunks(batch, "text", TEXT_BYTES):
            data, offsets = buffer_of(chunk.column("text"))
            starts, ends, first_word = word_bounds(data, offsets)
            yield chunk, data, starts, ends, _Windows(data, starts, ends, first_word, length)


def _measure(length: int):
    """Bytes of packed text by cell of minimisers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS)
        for _, _, starts, ends, windows in _chunk_windows(batches, length):
            lowest = windows.minimisers()
            first, count = _runs(windows.text, lowest, step=windows.at)
            head = windows.at[first]
            total += np.bincount((lowest[first] % np.uint64(CELLS)).astype(np.int64), ends[head + count + length - 2] - starts[head], CELLS)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used, pa.int32()), pa.array(total[used].astype(np.int64))], ["cell", "bytes"])

    return run


def _pack(length: int, buckets: int, crowded: frozenset[int]):
    """Packed strings for the buckets, and the spans of windows that repeat within the task (rows without words)."""
    crowded_cells = np.isin(np.arange(CELLS), list(crowded))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3).compress
        known = [np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)]
        for chunk, data, starts, ends, windows in _chunk_windows(batches, length):
            ids, keys = (chunk.column(c).to_numpy(zero_copy_only=False) for c in ("order", "key"))
            order, key = ids[windows.text], keys[windows.text]
            every = [np.concatenate(x) for x in zip(known, (windows.one, windows.two, order, windows.start), strict=True)]
            later, first = _repeats(*every)
            later = later[len(known[0]) :]
            known = [x[first[-REMEMBERED:]] for x in every]

            out: list[tuple[int, bytes, bytes | None]] = []
            if later.any():
                spans = _spans(order[later], key[later], windows.start[later], length)
                out.append((int(mix(spans[:1, 1].astype(np.uint64))[0] % np.uint64(buckets)), squeeze(spans.tobytes()), None))
            fresh = np.flatnonzero(~later)
            lowest = windows.minimisers()[fresh]
            alone = crowded_cells[(lowest % np.uint64(CELLS)).astype(np.int64)]
            lowest = np.where(alone, windows.one[fresh], lowest)
            head, count = _runs(windows.text[fresh], lowest, step=windows.at[fresh])
            bucket = (mix(lowest[head]) % np.uint64(buckets)).astype(np.int64)
            by_bucket = np.argsort(bucket, kind="stable")
            head, count, bucket = fresh[head[by_bucket]], count[by_bucket], bucket[by_bucket]
            words = count + length - 1
            places = np.stack([order[head], key[head], windows.start[head], words], axis=1)
            begin, end = starts[windows.at[head]].tolist(), ends[windows.at[head] + words - 1].tolist()
            whole = data.tobytes()
            edges = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket)).tolist()
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                packed = b" ".join([whole[x:y] for x, y in zip(begin[a:b], end[a:b], strict=True)])
                out.append((int(bucket[a]), squeeze(places[a:b].tobytes()), squeeze(packed)))
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True)], ["bucket", "places", "words"])

    return run


def _find(length: int):
    """The spans of windows that start earlier elsewhere; rows come sorted by bucket."""

    def table(blobs: list[bytes]) -> np.ndarray:
        return np.concatenate([np.frombuffer(zstandard.decompress(b), np.int64).reshape(-1, 4) for b in blobs])

    def found(places: list[bytes], words: list[bytes]) -> np.ndarray:
        rows = table(places)
        data = np.frombuffer(b" ".join(map(zstandard.decompress, words)), np.uint8)
        starts, ends, _ = word_bounds(data, np.array([0, len(data)]))
        windows = _Windows(data, starts, ends, np.append(0, np.cumsum(rows[:, 3])), length)
        order, key, start = rows[windows.text, 0], rows[windows.text, 1], rows[windows.text, 2] + windows.start
        later, _ = _repeats(windows.one, windows.two, order, start)
        return _spans(order[later], key[later], start[later], length)

    def output(spans: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(np.ascontiguousarray(spans[:, k])) for k in range(4)], ["order", "key", "start", "length"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, places, words = None, [], []
        for batch in batches:
            for bucket, place, packed in zip(*(batch.column(c).to_pylist() for c in ("bucket", "places", "words")), strict=True):
                if packed is None:
                    yield output(table([place]))
                    continue
                if bucket != current and places:
                    yield output(found(places, words))
                    places, words = [], []
                current = bucket
                places.append(place)
                words.append(packed)
        if places:
            yield output(found(places, words))

    return run


def repeated_spans(docs: DataFrame, window: int = 20, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Spans of words covered by repeating windows: ``order``, ``key``, ``start``, ``length``. Spans may overlap.

    ``docs`` has ``order`` (sorts the documents), ``key`` (tells apart documents with equal ids) and ``text``.
    """
    cells = docs.mapInArrow(lean(_measure(window)), "cell int, bytes long").groupBy("cell").agg(F.sum("bytes").alias("bytes")).cache()
    total = cells.agg(F.sum("bytes")).first()[0] or 0
    crowded = frozenset(r["cell"] for r in cells.filter(F.col("bytes") > max(bucket_bytes, 4 * total // CELLS)).select("cell").collect())
    cells.unpersist()
    buckets = max(1, total // bucket_bytes)
    spark = docs.sparkSession
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), buckets // 8)
    packed = docs.mapInArrow(lean(_pack(window, buckets, crowded)), "bucket int, places binary, words binary")
    return (
        packed.repartition(partitions, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(lean(_find(window)), "order long, key long, start long, length long")
    )


def _squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed one by one, as all of them are shuffled to meet their spans."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        packed = [squeeze((text or "").encode()) for text in batch.column("text").to_pylist()]
        yield pa.record_batch([batch.column(c) for c in ("row", "order", "key")] + [pa.array(packed, pa.binary())], ["row", "order", "key", "packed"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of their spans, joined by single spaces."""
    for batch in batches:
        totals, removed, kept = [], [], []
        for text, spans in zip(batch.column("packed"), batch.column("spans"), strict=True):
            words = zstandard.decompress(text.as_py()).split()
            gone = 0
            if spans.is_valid:
                keep = np.ones(len(words), bool)
                flat = spans.values
                for start, length in zip(flat.field(0).to_pylist(), flat.field(1).to_pylist(), strict=True):
                    keep[start : start + length] = False
                gone = len(words) - int(keep.sum())
                left = [words[i] for i in np.flatnonzero(keep).tolist()]
            else:
                left = words
            totals.append(len(words))
            removed.append(gone)
            kept.append(b" ".join(left).decode())
        yield pa.record_batch([batch.column("row"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["row", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, window: int = 20, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``, a text's remaining words joined by spaces, for ``text``.

    A document without words gets an empty text. Columns of ``docs`` that bear the new names are replaced.
    """
    new = ["n_words", "n_removed", "kept_text"]
    row = F.struct("doc_id", *(c for c in docs.columns if c not in ["doc_id", "text", *new])).alias("row")
    keyed = docs.select(row, F.coalesce("doc_id", F.lit(_LAST_ID)).alias("order"), F.xxhash64("text").alias("key"), "text")
    spans = repeated_spans(keyed.select("order", "key", "text"), window, bucket_bytes)
    by_text = spans.groupBy("order", "key").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    packed = keyed.mapInArrow(lean(_squeeze), StructType([*keyed.schema.fields[:3], StructField("packed", BinaryType())]))
    joined = packed.join(by_text, ["order", "key"], "left").select("row", "packed", "spans")
    result = StructType([keyed.schema["row"], StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())])
    return joined.mapInArrow(lean(_cut), result).select("row.*", *new)
