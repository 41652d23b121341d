"""Toxicity of texts, also where the words are disguised.

Writers hide words behind look-alike signs (``1d10t``), gaps (``i d i o t``) and repeated letters (``idiooot``). Such
spans are read as a noisy channel: a lattice holds every reading of each character, and the Viterbi algorithm picks the
word that a character language model of the corpus and the channel's costs make most likely. The restored words are
scored together with the words of the text.

Words that are clearly more frequent in toxic texts weigh by the log ratio of their frequencies, as in naive Bayes. The sum
over a text's words becomes a probability by a logistic curve fitted to the labelled texts.
"""

from __future__ import annotations

import functools
import itertools
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from dailycast.llm.text import buffer_of, chunks, fold_case, lean, span_hashes, word_bounds
from dailycast.sources.workspace import ensure_checkpoint_dir

#: Letters that a sign can stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c",
}
#: Costs of the channel in nats: a sign for a letter, a letter written again (twice in all; more often), a gap in a word.
SIGN_COST, DOUBLE_COST, REPEAT_COST, GAP_COST = 1.0, 8.0, 1.0, 0.1

_OTHER = 27
_LETTERS = np.zeros(256, np.uint8)
_LETTERS[ord("a") : ord("z") + 1] = np.arange(1, 27)
_LETTERS[0x80:] = _OTHER
_NO_WORD = np.array([not (chr(b).isalnum() and b < 0x80 or b >= 0x80) for b in range(256)])

_DISGUISED = re.compile(
    rb"(?<![^\s\"'(\[])(?<![a-z]')[a-z0-9@$!](?:[ .*_-][a-z0-9@$!]){2,}(?![a-z0-9@$\x80-\xff])"  # single characters with gaps
    rb"|[a-z][0-9@$!|+(]+[a-z]"  # signs between letters
    rb"|(?<![^\s\"'(\[])[0-9@$]+[a-z]"  # signs before a letter
    rb"|[a-z][0-9@$]{1,2}(?![^\s.,;:?!\"')\]])"  # one or two signs after a letter
    rb"|([a-z])\1"  # a letter written again
)
_WHITE = re.compile(rb"\s")


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of three letters in a row, as codes below 28 ** 3."""
    total = np.zeros(28**3, np.int64)
    for batch in batches:
        for chunk in chunks(batch, "text", 1 << 20):
            letter = _LETTERS[fold_case(buffer_of(chunk.column("text"))[0])].astype(np.int32)
            total += np.bincount(letter[:-2] * 784 + letter[1:-1] * 28 + letter[2:], minlength=28**3)
    used = np.flatnonzero(total)
    yield pa.record_batch([pa.array(used.astype(np.int32)), pa.array(total[used])], ["code", "n"])


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log probability of a letter after two others, from the texts of all documents; index 0 is a word's edge."""
    counts = np.full(28**3, 0.05)
    for code, n in docs.select("text").mapInArrow(lean(_count_letters), "code int, n long").groupBy("code").agg(F.sum("n")).collect():
        counts[code] += n
    counts = counts.reshape(28, 28, 28)
    single = counts.sum(axis=0) + 0.5
    # a pair that is rare in the corpus says little about the third letter: lean on the second alone
    backed = (counts + 20 * single / single.sum(axis=1, keepdims=True)) / (counts.sum(axis=2, keepdims=True) + 20)
    return np.log(backed)


def restore(span: str, model: np.ndarray | list) -> str:
    """The most likely word behind a disguised one, by a letter model (nested lists are read fastest).

    Each state keeps its letters as a chain of links to the letter before, so time and memory grow with the length alone.
    """
    best: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    previous = ""
    for sign, same in itertools.groupby(span):
        run = len(list(same))
        readings = [(sign, 0.0)] if sign.isalpha() else [(x, SIGN_COST) for x in LOOK_ALIKES.get(sign, "")]
        coded = [(x, ord(x) - 96 if "a" <= x <= "z" else _OTHER, extra) for x, extra in readings]
        dropped = REPEAT_COST if run > 2 else DOUBLE_COST
        for _ in range(run):
            new: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, word) in best.items():
                for letter, code, extra in coded:
                    total = cost + extra - model[a][b][code]
                    if (b, code) not in new or total < new[b, code][0]:
                        new[b, code] = (total, (letter, word))
                if coded and sign != previous:
                    continue
                total = cost + (dropped if coded else GAP_COST)
                if (a, b) not in new or total < new[a, b][0]:
                    new[a, b] = (total, word)
            best, previous = new, sign if coded else previous
    link = min(((cost - model[a][b][0], i, word) for i, ((a, b), (cost, word)) in enumerate(best.items())))[2]
    letters = []
    while link is not None:
        letter, link = link
        letters.append(letter)
    return "".join(reversed(letters))


def disguised(text: bytes) -> list[str]:
    """Spans of a lower-case text that look like disguised words.

    Where a sign at the edge can be a letter or punctuation, as in ``1d10t!``, the span is there with and without it.
    """
    out, done = [], 0
    for match in _DISGUISED.finditer(text):
        start, end = match.span()
        if start < done:
            continue
        while start > done and not _WHITE.match(text, start - 1):
            start -= 1
        edge = _WHITE.search(text, end)
        done = edge.start() if edge else len(text)
        span = text[start:done].decode("utf-8", "replace").strip(".,;:?\"'")
        bare = span.strip(".,;:?\"'!()[]|+ ")
        out += [span] if bare == span else [span, bare]
    return out


def words_of(texts: pa.Array, model: np.ndarray, known: functools._lru_cache_wrapper) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text and of the restored words in it, with the index of the text."""
    data, offsets = buffer_of(texts)
    folded = fold_case(data)
    starts, ends, first_word = word_bounds(folded, offsets, _NO_WORD)
    words, text = span_hashes(folded, starts, ends), np.repeat(np.arange(len(texts)), np.diff(first_word))
    raw, found, where = folded.tobytes(), [], []
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        for span in disguised(raw[a:b]):
            found.append(known(span).encode())
            where.append(i)
    if found:
        ends = np.cumsum([len(w) for w in found])
        starts = np.append(0, ends[:-1])
        words = np.append(words, span_hashes(np.frombuffer(b"".join(found), np.uint8), starts, ends))
        text = np.append(text, where)
    return words, text


@dataclass
class ToxicityModel:
    """What scoring needs: the letter model, and the weight of each toxic word by its hash."""

    letters: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    #: Intercept and slope of the logistic curve over the sum of weights.
    curve: tuple[float, float]


def logistic_curve(x: np.ndarray, positive: np.ndarray, negative: np.ndarray) -> tuple[float, float]:
    """Intercept and slope that best explain how many positive and negative cases there are at each x (Newton's method).

    Half a case of each kind at both ends of the range keeps the slope finite where x separates the kinds.
    """
    ends = [x.min(initial=0), x.max(initial=0) + 1]
    x, good, n = np.append(x, ends), np.append(positive, [0.0, 0.5]), np.append(positive + negative, [0.5, 0.5])
    beta, features = np.zeros(2), np.stack([np.ones(len(x)), x])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(beta @ features, -30, 30)))
        curvature = (features * (n * p * (1 - p))) @ features.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(curvature, features @ (good - n * p))
        beta += np.clip(step, -2, 2)
    return float(beta[0]), float(beta[1])


def fit(docs: DataFrame, labels: DataFrame, texts: DataFrame | None = None, max_labelled: int = 20_000, min_ratio: float = 4.0) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) and the texts they belong to in ``docs`` (doc_id, text).

    The letter model counts the texts of ``texts``, by default all of ``docs``. About ``max_labelled`` labels are used, chosen
    by a hash of their id. A word counts if it is at least ``min_ratio`` times as frequent in toxic texts as in others, and
    more so than chance explains for any word. Equal texts count once. The words that count are gathered whole; the labelled
    texts bound their number.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    letters = letter_model(docs if texts is None else texts)
    labels = labels.filter("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_labelled / max(1, labels.count()))
    chosen_labels = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.lit(share * 1_000_003))
    # the hash bounds the chosen labels, so each executor gets them and no text is shuffled
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen_labels.distinct()), "doc_id").select("toxic", "text", F.xxhash64("text").alias("key"))

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = letters.tolist()
        known = functools.lru_cache(1 << 16)(lambda span: restore(span, table))
        for batch in batches:
            for chunk in chunks(batch, "text"):
                words, text = words_of(chunk.column("text"), letters, known)
                both = np.unique(np.stack([text, words.view(np.int64)]), axis=1)
                pick = pa.array(both[0])
                yield pa.record_batch([chunk.column("key").take(pick), chunk.column("toxic").take(pick), pa.array(both[1])], ["key", "toxic", "word"])

    p, n = F.col("p"), F.col("n")
    words_in = sample.mapInArrow(lean(list_words), "key long, toxic int, word long").distinct().checkpoint()
    totals = words_in.select("key", "toxic").distinct().agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = (float(n or 0) for n in totals)
    counts = words_in.groupBy("word").agg(F.sum("toxic").alias("p"), F.sum(1 - F.col("toxic")).alias("n"))
    weight = F.log((p + 0.5) / (toxic + 1.0)) - F.log((n + 0.5) / (clean + 1.0))
    # likelihood ratio of the word's own share of toxic texts against the general one
    base = (toxic + 0.5) / (toxic + clean + 1)
    evidence = p * F.log(F.greatest(p, F.lit(1e-9)) / ((p + n) * base)) + n * F.log(F.greatest(n, F.lit(1e-9)) / ((p + n) * (1 - base)))
    strong = counts.filter("p >= 3").withColumns({"weight": weight, "evidence": evidence})
    distinct = math.log(max(2, 20 * (toxic + clean)))
    chosen = strong.filter((F.col("weight") >= math.log(min_ratio)) & (F.col("evidence") >= distinct)).select("word", "weight").checkpoint()
    sums = words_in.join(chosen, "word").groupBy("key", "toxic").agg(F.round(F.sum("weight"), 1).alias("x"))
    table = np.array(sums.groupBy("x").agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).collect(), float).reshape(-1, 3)
    silent = [0.0, toxic - table[:, 1].sum(), clean - table[:, 2].sum()]
    lexicon = chosen.collect()
    words = np.array([r["word"] for r in lexicon], np.int64).view(np.uint64)
    order = np.argsort(words)
    return ToxicityModel(letters, words[order], np.array([r["weight"] for r in lexicon], float)[order], logistic_curve(*np.vstack([table, silent]).T))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, the probability from 0 to 1 that its ``text`` is toxic.

    A null or empty text gets the score of a text without toxic words. A column named ``toxicity`` is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.letters.tolist()
        known = functools.lru_cache(1 << 16)(lambda span: restore(span, table))
        for batch in batches:
            for chunk in chunks(batch, "text"):
                words, text = words_of(chunk.column("text"), model.letters, known)
                at = np.minimum(np.searchsorted(model.words, words), max(0, len(model.words) - 1))
                hit = model.words[at] == words if len(model.words) else np.zeros(len(words), bool)
                both = np.unique(np.stack([text[hit], at[hit]]), axis=1)
                total = model.curve[0] + model.curve[1] * np.bincount(both[0], model.weights[both[1]], chunk.num_rows)
                yield pa.record_batch([*chunk.columns, pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], [*chunk.schema.names, "toxicity"])

    docs = docs.drop("toxicity")
    return docs.mapInArrow(lean(run), StructType([*docs.schema, StructField("toxicity", DoubleType())]))
