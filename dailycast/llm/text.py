"""Words and word sequences of many texts at once, as NumPy arrays over Arrow buffers.

A *word* is a run of bytes other than white space (0x20 and 0x09 to 0x0D) in the
UTF-8 text. Words are compared by 64-bit hashes of their bytes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Text handled at a time, in bytes; working memory is a small multiple of it.
CHUNK_BYTES = 4 << 20
#: Spans hashed at a time, so that the arrays of one step stay in the processor's cache.
HASHED_SPANS = 1 << 13

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_STEP = np.uint64(0x9E3779B97F4A7C15)


def lean(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The same task, which gives its memory back to the system at the end: workers live on and would keep it until their next."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return run


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    shifted = x >> np.uint64(30)
    out = np.bitwise_xor(x, shifted)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= np.right_shift(out, np.uint64(27), out=shifted)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= np.right_shift(out, np.uint64(31), out=shifted)
    return out


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column and the offset of each row in them; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most ``limit`` bytes in one column, or a single row."""
    _, offsets = buffer_of(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def word_bounds(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word (one more entry closes the last)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = np.frombuffer(bytearray(data.tobytes().translate((~separators).tobytes())), bool)
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of the data.

    Every eight bytes of a span are mixed with their place in it before they are added up, so that no pattern of letters makes
    different spans cancel out.
    """
    begin, size = starts * data.itemsize, (ends - starts) * data.itemsize
    padded = np.zeros(data.nbytes + 8, np.uint8)
    padded[: data.nbytes] = np.ascontiguousarray(data).view(np.uint8)
    eights = np.ndarray(data.nbytes + 1, "<u8", padded, strides=(1,))

    def blocks(at: np.ndarray, left: np.ndarray, place: np.ndarray) -> np.ndarray:
        unused = np.uint64(8) * np.maximum(0, 8 - left).astype(np.uint64)
        return mix((eights[at] << unused) + (place.astype(np.uint64) + np.uint64(1)) * _STEP)

    out = np.empty(len(starts), np.uint64)
    for a in range(0, len(starts), HASHED_SPANS):
        b = a + HASHED_SPANS
        out[a:b] = blocks(begin[a:b], np.maximum(size[a:b], 1), np.zeros(1))
    long = np.flatnonzero(size > 8)
    if len(long):
        more = (size[long] - 1) >> 3
        place = ragged(np.ones(len(long), np.int64), more)
        of = np.repeat(long, more)
        out[long] += np.add.reduceat(blocks(begin[of] + 8 * place, size[of] - 8 * place, place), np.cumsum(more) - more)
    out += size.astype(np.uint64) * _STEP
    for a in range(0, len(out), HASHED_SPANS):
        out[a : a + HASHED_SPANS] = mix(out[a : a + HASHED_SPANS])
    return out


def sequence_hashes(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash of each run of ``length`` consecutive word hashes; entry j covers words j to j + length - 1.

    The hash is a polynomial over the words, built by doubling runs, so its cost grows with the logarithm
    of the length. Different seeds give independent hashes.
    """
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    base = pow(0xD6E8FEB86659FD93, 2 * seed + 1, 1 << 64)
    out, done, size, run = np.zeros(count, np.uint64), 0, 1, words
    while True:
        if length & size:
            out *= np.uint64(pow(base, size, 1 << 64))
            out += run[done : done + count]
            done += size
        if done == length:
            return mix(out)
        longer = run[:-size] * np.uint64(pow(base, size, 1 << 64))
        longer += run[size:]
        run, size = longer, size * 2


def sequence_mask(first_word: np.ndarray, n_words: int, length: int) -> np.ndarray:
    """Which runs of ``length`` words lie within one text."""
    count = max(0, n_words - length + 1)
    good = np.zeros(count + 1, np.int32)
    starts, stops = first_word[:-1], np.minimum(first_word[1:] - length + 1, count)
    keep = stops > starts
    np.add.at(good, starts[keep], 1)
    np.add.at(good, stops[keep], -1)
    return np.cumsum(good)[:-1] > 0


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lower-case ASCII and Latin-1 letters in UTF-8 bytes."""
    upper = (data >= 0x41) & (data <= 0x5A)
    latin = np.zeros(len(data), bool)
    latin[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    return np.where(upper | latin, data + np.uint8(0x20), data)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every run, one after another."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)
