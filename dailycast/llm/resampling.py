"""Quality selection by importance resampling.

Two generative models of hashed character n-grams, one of texts of the wanted kind and one of the raw corpus, give each
document a log importance weight: how much likelier the wanted model makes its text. Adding Gumbel noise and keeping the
largest sums draws documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from dailycast.llm.text import buffer_of, chunks, lean

#: Bytes in an n-gram, and the cells they are hashed to.
NGRAM, CELLS = 4, 1 << 15
#: Rows of one side of a cut that are few enough to be sorted in one task.
SORTED_ROWS = 10_000


def ngram_cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash cell of each n-gram of the texts in a row, and how many n-grams each text has."""
    data, offsets = buffer_of(texts)
    counts = np.maximum(0, np.diff(offsets) - NGRAM + 1)
    if len(data) < NGRAM:
        return np.zeros(0, np.int64), counts
    joined = np.zeros(len(data) - NGRAM + 1, np.uint32)
    for k in range(NGRAM):
        joined |= data[k : k + len(joined)].astype(np.uint32) << np.uint32(8 * k)
    within = np.ones(len(joined), bool)
    for k in range(1, NGRAM):
        at = offsets[1:-1] - k
        within[at[(at >= 0) & (at < len(joined))]] = False
    cells = (joined * np.uint32(0x9E3779B1)) >> np.uint32(32 - 15)
    return cells[within].astype(np.int64), counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((2, CELLS), np.int64)
    for batch in batches:
        for chunk in chunks(batch, "text", 1 << 20):
            cells, counts = ngram_cells(chunk.column("text"))
            good = np.repeat(chunk.column("wanted").fill_null(False).to_numpy(zero_copy_only=False), counts)
            total += [np.bincount(cells, minlength=CELLS), np.bincount(cells[good], minlength=CELLS)]
    used = np.flatnonzero(total[0])
    yield pa.record_batch([pa.array(used.astype(np.int32)), *(pa.array(n[used]) for n in total)], ["cell", "n", "good"])


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """How often n-grams fall into each cell: those of all texts, and those of the texts marked ``wanted``."""
    found = texts.select("text", "wanted").mapInArrow(lean(_count), "cell int, n long, good long")
    counts = np.zeros((2, CELLS))
    for cell, n, good in found.groupBy("cell").agg(F.sum("n"), F.sum("good")).collect():
        counts[:, cell] = n, good
    return counts


def log_ratios(texts: DataFrame) -> np.ndarray:
    """Log ratio of each cell's share in the texts marked ``wanted`` to its share in all texts, from one pass over them."""
    every, good = ngram_counts(texts)
    # the corpus serves as the prior of the wanted model, worth one n-gram a cell
    share = (every + 1 / CELLS) / (every.sum() + 1)
    return np.log((good + CELLS * share) / (good.sum() + CELLS)) - np.log(share)


def weigh(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``docs`` with ``log_weight``, the sum over its n-grams; 0 for null texts and texts shorter than an n-gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, "text", 1 << 20):
                cells, counts = ngram_cells(chunk.column("text"))
                sums = np.append(0, np.cumsum(ratios[cells]))
                ends = np.cumsum(counts)
                yield pa.record_batch([*chunk.columns, pa.array(sums[ends] - sums[ends - counts])], [*chunk.schema.names, "log_weight"])

    docs = docs.drop("log_weight")
    return docs.mapInArrow(lean(run), StructType([*docs.schema, StructField("log_weight", DoubleType())]))


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest value, found by cutting the range until few rows are left; every step is one aggregation."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    rows = values.select(F.col(column).alias("v"))
    while low < high:
        cell = F.least(F.lit(255), F.floor((F.col("v") - low) / ((high - low) / 256)))
        inside = rows.filter(F.col("v").between(low, high)).groupBy(cell.alias("cell"))
        for _, n, low, high in sorted(inside.agg(F.count("*"), F.min("v"), F.max("v")).collect(), reverse=True):
            if k <= n:
                break
            k -= n
        if n <= SORTED_ROWS:
            return rows.filter(F.col("v").between(low, high)).orderBy(F.desc("v")).limit(k).agg(F.min("v")).first()[0]
    return low


def draw_key(seed: int = 1) -> Column:
    """``log_weight`` plus Gumbel noise, which depends on the seed and the document's ``doc_id`` and ``text`` alone.

    The rows with the k largest keys are a draw of k rows by their weights. A repeated run draws the same ones.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return F.col("log_weight") - F.log(-F.log(uniform))
