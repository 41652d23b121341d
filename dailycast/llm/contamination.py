"""Passages of test sets in training documents, by the multi-pattern search of Wu and Manber over words.

The strings to find are the runs of ``window`` words of every test item; an item with fewer words is one string. A table tells
for each pair of neighbouring words how far from the end of a string the pair can stand at the nearest. Where a document has a
pair that ends no string, the search skips that far ahead. Where it may end one, the hash of the words up to there selects the
strings of one bucket, and their letters are compared.

Many places of a block of documents are searched side by side. Test items are taken in blocks of ``block_bytes`` of text, which
bounds what each worker holds; each block is one pass over the documents.

A word is a run of letters and digits, where A to Z count as a to z and every character outside ASCII as a letter.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailycast.llm.text import buffer_of, chunks, lean, mix, ragged, span_hashes, word_bounds

#: Text of test items that workers hold at a time, in bytes.
BLOCK_BYTES = 8 << 20
#: Words between the places where a search starts.
STRIDE = 256
#: Pairs of documents and items that are listed at a time.
PAIRS = 1 << 20

_SEPARATORS = np.array([b < 0x30 or 0x3A <= b <= 0x60 or 0x7B <= b <= 0x7F for b in range(256)])
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


class _Words:
    """The words of texts in a row: their letters, bounds and hashes, and the index of each text's first word."""

    def __init__(self, texts: pa.Array):
        data, offsets = buffer_of(texts)
        self.data = np.frombuffer(data.tobytes().lower(), np.uint8)
        self.starts, self.ends, self.first = word_bounds(self.data, offsets, _SEPARATORS)
        self.hashes = span_hashes(self.data, self.starts, self.ends)

    def run_hashes(self, last: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the runs of ``length`` words that end at the given ones."""
        total = np.zeros(len(last), np.uint64)
        for k in range(length - 1, -1, -1):
            total = total * _FACTOR + self.hashes[last - k]
        return mix(total)


class _Strings:
    """All strings of one length: the table of shifts, and the strings in buckets by their hash."""

    def __init__(self, words: _Words, last: np.ndarray, item: np.ndarray, length: int):
        self.words, self.length, self.pair = words, length, min(2, length)
        self.bits = int(np.clip(np.log2(len(last) * length + 1) + 3, 10, 26))
        self.shifts = np.full(1 << self.bits, length - self.pair + 1, np.uint8 if length < 256 else np.int32)
        for back in range(length - self.pair, -1, -1):
            self.shifts[self._cells(words, last - back)] = back
        hashes = words.run_hashes(last, length)
        order = np.argsort(hashes, kind="stable")
        hashes, last, self.items = hashes[order], last[order], item[order]
        # equal neighbours are one string with several items
        new = np.ones(len(last), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | ~same_runs(words, last[1:], words, last[:-1], length)
        at = np.flatnonzero(new)
        self.hashes, self.last, self.begin, self.count = hashes[at], last[at], at, np.diff(np.append(at, len(last)))

    def _cells(self, words: _Words, last: np.ndarray) -> np.ndarray:
        return (words.run_hashes(last, self.pair) >> np.uint64(64 - self.bits)).astype(np.int64)

    def search(self, words: _Words) -> tuple[np.ndarray, np.ndarray]:
        """The last word of each occurrence in ``words``, and which string it is."""
        ends = np.arange(self.length - 1, len(words.hashes), STRIDE)
        at, stop, found = ends, np.minimum(ends + STRIDE, len(words.hashes)), []
        while len(at):
            shift = self.shifts[self._cells(words, at)]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            at, stop = at[at < stop], stop[at < stop]
        last = np.sort(np.concatenate([*found, np.zeros(0, np.int64)]))
        last = last[np.searchsorted(words.first, last, "right") == np.searchsorted(words.first, last - self.length + 1, "right")]
        hashes = words.run_hashes(last, self.length)
        low, high = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, "right")
        last, string = np.repeat(last, high - low), ragged(low, high - low)
        same = same_runs(words, last, self.words, self.last[string], self.length)
        return last[same], string[same]


def same_runs(one: _Words, last: np.ndarray, two: _Words, other: np.ndarray, length: int) -> np.ndarray:
    """Whether runs of ``length`` words that end at the given ones have the same letters, pair by pair."""
    same = np.ones(len(last), bool)
    for k in range(length):
        a, b = last - k, other - k
        size = one.ends[a] - one.starts[a]
        same &= size == two.ends[b] - two.starts[b]
        left = np.flatnonzero(same)
        equal = one.data[ragged(one.starts[a[left]], size[left])] == two.data[ragged(two.starts[b[left]], size[left])]
        same[left] = np.logical_and.reduceat(equal, np.cumsum(size[left]) - size[left]) if len(left) else True
    return same


class TestSet:
    """The strings of a block of test items, by their length."""

    __test__ = False

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.names = np.array([name for name, _ in items], object)
        words = _Words(pa.array([text for _, text in items], pa.large_string()))
        count = np.diff(words.first)
        length = np.minimum(count, window)
        strings = np.where(count > 0, count - length + 1, 0)
        last, item = ragged(words.first[:-1] + length - 1, strings), np.repeat(np.arange(len(items)), strings)
        self.kinds = [_Strings(words, last[length[item] == n], item[length[item] == n], int(n)) for n in np.unique(length[count > 0])]

    def search(self, texts: pa.Array) -> pa.RecordBatch:
        """For each text its ``n_words``, the ``spans`` of words in occurrences, and the names of the ``items`` they come from."""
        words, spans, pairs = _Words(texts), [np.zeros((3, 0), np.int64)], np.zeros(0, np.int64)
        for kind in self.kinds:
            last, string = kind.search(words)
            text = np.searchsorted(words.first, last, "right") - 1
            # neighbouring occurrences make one span
            end = np.unique(last)
            head = np.flatnonzero(np.diff(end, prepend=-2) > 1)
            tail = end[np.append(head[1:], len(end)) - 1] if len(end) else end
            new = [np.searchsorted(words.first, end[head], "right") - 1, end[head] - kind.length + 1, tail + 1]
            spans += self._within_texts(words, *new, kind.length)
            both = np.unique(np.stack([text, string]), axis=1)
            upto = np.cumsum(kind.count[both[1]])
            cuts = np.searchsorted(upto, np.arange(PAIRS, upto[-1] + PAIRS, PAIRS), "right").tolist() if len(upto) else []
            for a, b in zip([0, *cuts], [*cuts, len(upto)]):
                count = kind.count[both[1, a:b]]
                item = kind.items[ragged(kind.begin[both[1, a:b]], count)]
                pairs = np.union1d(pairs, np.repeat(both[0, a:b], count) * len(self.names) + item)
        text, start, stop = np.concatenate(spans, axis=1)
        order = np.lexsort((start, text))
        text, start, stop = text[order], start[order] - words.first[text[order]], stop[order] - words.first[text[order]]
        places = np.arange(len(texts) + 1)
        found = pa.StructArray.from_arrays([pa.array(start), pa.array(stop)], ["start", "stop"])
        own, item = np.divmod(pairs, max(1, len(self.names)))
        names = pa.array(self.names[item].tolist(), pa.string())
        lists = [pa.ListArray.from_arrays(pa.array(np.searchsorted(x, places).astype(np.int32)), y) for x, y in ((text, found), (own, names))]
        return pa.record_batch([pa.array(np.diff(words.first)), *lists], ["n_words", "spans", "items"])

    @staticmethod
    def _within_texts(words: _Words, text: np.ndarray, start: np.ndarray, stop: np.ndarray, length: int) -> list[np.ndarray]:
        """Spans cut at the ends of texts: the last word of one text and the first of the next may both end occurrences."""
        edge = words.first[text + 1]
        over = stop > edge
        done = [np.stack([text, start, np.minimum(stop, edge)])]
        if over.any():
            after = np.searchsorted(words.first, edge[over], "right") - 1
            done += TestSet._within_texts(words, after, edge[over], stop[over], length)
        return done


def _covered(spans: Column) -> Column:
    """How many words lie in at least one span."""

    def add(done: Column, span: Column) -> Column:
        fresh = F.greatest(F.lit(0).cast("long"), span.stop - F.greatest(span.start, done.upto))
        return F.struct(F.greatest(done.upto, span.stop).alias("upto"), (done.n + fresh).alias("n"))

    none = F.lit(0).cast("long")
    return F.aggregate(F.array_sort(spans), F.struct(none.alias("upto"), none.alias("n")), add, lambda done: done.n)


def find_test_items(docs: DataFrame, items: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where documents (doc_id, text) repeat test items (item_id, text): one row for each document.

    Columns: ``doc_id``; ``n_words``; ``n_hit``, the words inside occurrences; ``spans`` of word numbers (start, stop) that
    occurrences cover, which may overlap; and ``items``, the ids, as text in order, of the items that occur. Null texts have no
    words. An item without an id still counts as a hit, but is not listed. Repeated items are listed once.
    """
    items = items.select(F.col("item_id").cast("string").alias("name"), F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1

    def search(block: int) -> DataFrame:
        rows = [tuple(r) for r in items.filter(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).collect()]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            strings = TestSet(rows, window)
            for batch in batches:
                for chunk in chunks(batch, "text"):
                    found = strings.search(chunk.column("text"))
                    yield pa.record_batch([chunk.column("doc_id"), chunk.column("key"), *found.columns], ["doc_id", "key", *found.schema.names])

        keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("key"))
        kind = keyed.schema["doc_id"].dataType.simpleString()
        return keyed.mapInArrow(lean(run), f"doc_id {kind}, key long, n_words long, spans array<struct<start:long,stop:long>>, items array<string>")

    found = search(0)
    if blocks > 1:
        # a document's rows from all passes meet; repeated documents are counted first, and written out again after
        passes = [(found if b == 0 else search(b)).withColumn("pass", F.lit(b)) for b in range(blocks)]
        rows = functools.reduce(DataFrame.union, passes).groupBy("doc_id", "key", "pass")
        each = rows.agg(F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("n_words", "spans", "items")))
        merged = [F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items")]
        found = each.groupBy("doc_id", "key").agg(F.max("copies").alias("copies"), F.max("n_words").alias("n_words"), *merged)
        found = found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    listed = F.array_sort(F.array_distinct(F.array_compact("items"))).alias("items")
    return found.select("doc_id", "n_words", _covered(F.col("spans")).alias("n_hit"), "spans", listed)
