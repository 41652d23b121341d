import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dailycast.llm import bpe, packing, passages
from dailycast.llm.text import buffer_of, sequence_hashes, sequence_mask, span_hashes, word_bounds


@pytest.fixture(scope="module")
def coder():
    return bpe.coder(bpe.tokenizer_file())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_words_split_at_ascii_white_space_only():
    data, offsets = buffer_of(pa.array(["a b c\x0b", None, "", " a"]))
    starts, ends, first = word_bounds(data, offsets)
    assert [bytes(data[a:b]).decode() for a, b in zip(starts, ends)] == ["a", "b c", "a"]
    assert first.tolist() == [0, 2, 2, 2, 3]
    hashes = span_hashes(data, starts, ends)
    assert hashes[0] == hashes[2] != hashes[1]


def test_sequences_stay_within_a_text():
    words = np.array([1, 2, 3, 1, 2], np.uint64)
    pairs = sequence_hashes(words, 2)
    assert pairs[0] == pairs[3] and len(set(pairs.tolist())) == 3
    assert sequence_mask(np.array([0, 3, 5]), 5, 2).tolist() == [True, True, False, True]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("ab1 '\nstrevmld!\t.É日 \U0001f600"), max_size=20), max_size=6))
def test_tokens_equal_those_of_the_library(coder, library, texts):
    ids, bounds = coder.encode(texts)
    for i, text in enumerate(texts):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids[bounds[i] : bounds[i + 1]].tolist() == want
    assert coder.decode(ids, bounds) == texts


def test_long_unsplit_texts_are_joined_exactly(coder, library):
    random.seed(3)
    texts = ["a" * 20_001, "ab" * 9_000, "".join(random.choices("aeinrst", k=40_000)), "=-" * 5_000 + "=" * 7_000, "日本" * 6_000, "x<|endoftext|>y", " " * 9_999]
    ids, bounds = coder.encode(texts)
    for i, text in enumerate(texts):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == library.encode(text, add_special_tokens=False).ids


def opposite_words() -> tuple[str, str]:
    """The Thue-Morse word of 4,096 letters and its complement, which polynomial hashes modulo a power of two confuse."""
    word, swap = "a", str.maketrans("ab", "ba")
    while len(word) < 4096:
        word += word.translate(swap)
    return word, word.translate(swap)


def test_words_that_confuse_polynomial_hashes_differ(coder, library, spark):
    words = opposite_words()
    ids, bounds = coder.encode(list(words))
    for i, word in enumerate(words):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == library.encode(word, add_special_tokens=False).ids
    docs = spark.createDataFrame([(i, " ".join(["the"] * 3 + [word] + ["end"] * 3)) for i, word in enumerate(words)], "doc_id long, text string")
    assert [r.n_removed for r in passages.remove_repeated_passages(docs, window=5).collect()] == [0, 0]


def test_encode_and_decode_as_tables(spark):
    docs = spark.createDataFrame([(1, "Hello there"), (1, "Hello there"), (None, ""), (2, None)], "doc_id long, text string")
    coded = bpe.encode(docs)
    assert sorted(map(tuple, bpe.decode(coded).collect()), key=str) == sorted([(1, "Hello there"), (1, "Hello there"), (None, ""), (2, "")], key=str)
    assert bpe.encode(docs.limit(0)).count() == 0


def test_patterns_use_every_piece_once():
    rng = np.random.default_rng(1)
    for histogram in (rng.integers(0, 50, 128), np.eye(128, dtype=int)[100] * 7, np.zeros(128, int), np.eye(128, dtype=int)[1] * 1000):
        histogram[0] = 0
        used = np.zeros(128, int)
        for times, pieces in packing.patterns(histogram, 128):
            assert times > 0 and sum(length * copies for length, copies in pieces) <= 128
            for length, copies in pieces:
                used[length] += times * copies
        assert (used == histogram).all()


def test_packed_pieces_cover_each_document(spark):
    texts = ["word " * n for n in (1, 3, 40, 70, 200)] * 3 + ["", None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    rows = packing.pack(docs, window=64).collect()
    for i in range(len(texts)):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) == own[0].doc_tokens
    by_sequence = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 64 and sorted(by_sequence) == list(range(len(by_sequence)))
    assert packing.pack(docs.limit(0)).count() == 0


def test_packed_sequences_hold_the_tokens_of_every_document(spark, library):
    texts = ["some words " * n for n in (1, 9, 50, 130)] + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(packing.pack(docs, window=64).collect(), key=lambda r: (r.doc_id, r.start))
    for i, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        assert [t for r in own for t in r.ids] == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4")) for r in own)
