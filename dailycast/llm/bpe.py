"""Byte-level BPE encoding and decoding of whole texts.

A text falls into *pieces* (a word with the space before it, a run of digits, of signs or of white space), which are
encoded on their own. Each distinct piece of a block of texts is encoded once, and workers keep what they have encoded.

A long text that no split point divides is a single piece. It is cut in halves again and again, the parts are encoded in
parallel, and neighbours are joined like a tree: a window around each join is encoded anew and grows until its first and
last tokens are those that both sides have there already. As BPE tokens are right when each of them is right beside
the next, the result equals the encoding of the whole.

The result is that of the ``tokenizers`` library for the same file. Files of another kind than byte-level BPE, and
texts that spell out an added token, are left to that library whole.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from dailycast.llm.text import chunks, lean, ragged, span_hashes

#: Characters in the parts of a long piece that are encoded in parallel.
LEAF = 4096
#: Distinct pieces whose tokens a worker keeps.
KEPT_PIECES = 1 << 20

_LETTER, _NUMBER, _SIGN, _SPACE, _UNKNOWN = range(5)
#: What may follow an apostrophe as a piece of its own.
_SHORT_FORMS = ("s", "t", "re", "ve", "m", "ll", "d")


def tokenizer_file(path: str | None = None) -> str:
    """The content of a tokenizer file; by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def coder(content: str) -> Coder:
    return Coder(content)


def _byte_signs() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


class Coder:
    """Encodes lists of texts to token ids and back."""

    def __init__(self, content: str):
        spec = json.loads(content)
        self.library = Tokenizer.from_str(content)
        self.library.no_truncation()
        self.library.no_padding()
        split = spec.get("pre_tokenizer") or {}
        self.by_pieces = spec["model"]["type"] == "BPE" and not spec["model"].get("dropout") and not spec.get("normalizer") and (
            split.get("type"), split.get("add_prefix_space"), split.get("use_regex", True)) == ("ByteLevel", False, True)
        self.added = [t["content"] for t in spec.get("added_tokens", [])]
        self.unsplit = Tokenizer(self.library.model)
        self._tokenize = self.unsplit.model.tokenize
        signs = _byte_signs()
        self._signs = dict(enumerate(signs))
        byte_of = {sign: bytes([b]) for b, sign in enumerate(signs)}
        names = {i: t for t, i in self.library.get_vocab(with_added_tokens=True).items()}
        added = set(self.added)
        self._bytes = [
            t.encode() if t in added else b"".join(byte_of.get(c) or c.encode() for c in t) for t in (names.get(i, "") for i in range(max(names) + 1))
        ]
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        self._forget()

    def _forget(self) -> None:
        self._known, self._begin, self._count, self._tokens = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _kinds_of(self, codes: np.ndarray) -> np.ndarray:
        """Whether each character counts as letter, number, sign or white space to the tokenizer's own splitter."""
        kinds = self._kinds[codes]
        if (kinds == _UNKNOWN).any():
            new = np.unique(codes[kinds == _UNKNOWN])
            self._kinds[new] = _SPACE
            for kind, sample in ((_LETTER, "a"), (_NUMBER, "1"), (_SIGN, "!")):
                pieces = self.library.pre_tokenizer.pre_tokenize_str("".join(f"{sample}{chr(c)}\n" for c in new.tolist()))
                begins = np.zeros(3 * len(new) + 1, bool)
                begins[[at for _, (at, _) in pieces]] = True
                self._kinds[new[~begins[1::3][: len(new)]]] = kind
            kinds = self._kinds[codes]
        return kinds

    def _piece_starts(self, codes: np.ndarray, kinds: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces begin."""
        edge = np.zeros(len(codes) + 1, bool)
        edge[offsets] = True
        begin = edge[:-1].copy()
        begin[1:] |= kinds[1:] != kinds[:-1]
        run = begin.copy()
        space = kinds == _SPACE
        # the last of several white spaces stands apart, and a blank joins the run after it
        last = np.flatnonzero(space[:-1] & ~space[1:] & ~edge[1:-1])
        begin[last] = True
        begin[last[codes[last] == 0x20] + 1] = False
        quote = np.flatnonzero((codes == 0x27) & begin & run)
        quote = quote[quote + 1 < len(codes)]
        quote = quote[run[quote + 1] & ~edge[quote + 1]]
        open_quote = np.ones(len(quote), bool)
        for form in _SHORT_FORMS:
            fits = open_quote.copy()
            for k, letter in enumerate(form, 1):
                at = np.minimum(quote + k, len(codes) - 1)
                fits &= (quote + k < len(codes)) & (codes[at] == ord(letter)) & ((k == 1) | ~edge[at])
            begin[quote[fits] + 1] = False
            after = quote[fits] + len(form) + 1
            begin[after[after < len(codes)]] = True
            open_quote &= ~fits
        return np.flatnonzero(begin)

    def _in_signs(self, raw: bytes) -> str:
        return raw.decode("latin-1").translate(self._signs)

    def encode_unsplit(self, signs: str, leaf: int = LEAF) -> list[int]:
        """Tokens of one piece, however long; ``signs`` has a character for each of its bytes."""
        if len(signs) <= leaf:
            return [t.id for t in self._tokenize(signs)]
        cuts = [0, len(signs)]
        while cuts[1] > leaf:
            cuts = sorted({*cuts, *((a + b) // 2 for a, b in zip(cuts, cuts[1:]))})
        parts = [e.ids for e in self.unsplit.encode_batch([signs[a:b] for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)]
        while len(parts) > 1:
            joined = [self._join(a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = joined + parts[len(joined) * 2 :]
        return parts[0]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        width = 2
        while True:
            a, b = left[-width:], right[:width]
            window = [t.id for t in self._tokenize(self._in_signs(b"".join(self._bytes[i] for i in a + b)))]
            left_done = len(a) == len(left) or window[0] == a[0]
            right_done = len(b) == len(right) or window[-1] == b[-1]
            if left_done and right_done:
                return left[: len(left) - len(a)] + window + right[len(b) :]
            width *= 2

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        signs, ids, at = self._in_signs("".join(pieces).encode()), [], 0
        for size in map(len, map(str.encode, pieces)):
            ids.append(self.encode_unsplit(signs[at : at + size]))
            at += size
        count = np.array([len(x) for x in ids])
        begin = len(self._tokens) + np.cumsum(count) - count
        self._tokens = np.append(self._tokens, np.array([i for x in ids for i in x], np.uint32))
        known = np.append(self._known, hashes)
        order = np.argsort(known, kind="stable")
        self._known, self._begin, self._count = known[order], np.append(self._begin, begin)[order], np.append(self._count, count)[order]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in a row, and where each text's begin (one more entry closes the last)."""
        whole = {i: self.library.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts) if t and (not self.by_pieces or any(a in t for a in self.added))}
        texts = ["" if t is None or i in whole else t for i, t in enumerate(texts)]
        offsets = np.append(0, np.cumsum([len(t) for t in texts])).astype(np.int64)
        joined = "".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        if len(codes):
            starts = self._piece_starts(codes, self._kinds_of(codes), offsets)
            ends = np.append(starts[1:], len(codes))
            distinct, first, which = np.unique(span_hashes(codes, starts, ends), return_index=True, return_inverse=True)
            if len(self._known) > KEPT_PIECES:
                self._forget()
            at = np.minimum(np.searchsorted(self._known, distinct), max(0, len(self._known) - 1))
            new = np.flatnonzero(self._known[at] != distinct) if len(self._known) else np.arange(len(distinct))
            if len(new):
                self._learn(distinct[new], [joined[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            at = np.searchsorted(self._known, distinct)[which]
            count = self._count[at]
            ids = self._tokens[ragged(self._begin[at], count)]
            bounds = np.append(0, np.cumsum(count))[np.searchsorted(starts, offsets)]
        else:
            ids, bounds = np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        if whole:
            parts = [np.array(whole[i], np.uint32) if i in whole else ids[bounds[i] : bounds[i + 1]] for i in range(len(texts))]
            ids, bounds = np.concatenate(parts), np.append(0, np.cumsum([len(p) for p in parts]))
        return ids, bounds

    @functools.cached_property
    def _byte_table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        size = np.array([len(b) for b in self._bytes])
        return np.frombuffer(b"".join(self._bytes), np.uint8), np.cumsum(size) - size, size

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The text of each row of tokens; bytes that are not UTF-8 become replacement characters."""
        if not self.by_pieces:
            return [self.library.decode(ids[a:b].tolist(), skip_special_tokens=False) for a, b in zip(bounds, bounds[1:])]
        table, begin, size = self._byte_table
        lengths = size[ids]
        raw = table[ragged(begin[ids], lengths)].tobytes()
        at = np.append(0, np.cumsum(lengths))[bounds].tolist()
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(at, at[1:])]


def encode(docs: DataFrame, tokenizer: str | None = None, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids``, the tokens of every whole text of ``docs`` (doc_id, text); a null text has none.

    With ``decoded``, the column ``decoded`` has the text that these tokens stand for. ``tokenizer`` is the path of a
    tokenizer file, which is read here and travels with the job.
    """
    content = tokenizer_file(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(content)
        for batch in batches:
            for chunk in chunks(batch, "text", 2 << 20):
                ids, bounds = own.encode(chunk.column("text").to_pylist())
                columns = {"doc_id": chunk.column("doc_id"), "ids": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))}
                if decoded:
                    columns["decoded"] = pa.array(own.decode(ids, bounds), pa.string())
                yield pa.record_batch(columns)

    return docs.select("doc_id", "text").mapInArrow(lean(run), "doc_id long, ids array<int>" + ", decoded string" * decoded)


def decode(tokens: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` for rows of ``tokens`` (doc_id, ids); null ids give an empty text."""
    content = tokenizer_file(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(content)
        for batch in batches:
            rows = [np.array(x or [], np.int64) for x in batch.column("ids").to_pylist()]
            bounds = np.append(0, np.cumsum([len(x) for x in rows])).astype(np.int64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(own.decode(np.concatenate([*rows, np.zeros(0, np.int64)]), bounds), pa.string())], ["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(lean(run), "doc_id long, text string")
