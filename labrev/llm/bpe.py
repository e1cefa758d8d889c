"""Byte-level BPE encoding and decoding of whole texts of any length.

Long texts are cut in halves until the pieces are short, all pieces are encoded in
turn, and neighbours are joined again from the bottom up. Around each join
a window is encoded anew, and grown until it agrees with both sides on where a
word starts; the ids are then exactly those of encoding the text in one go.

Token ids are packed as little-endian unsigned 32-bit integers in a binary
column, which is a third of the size of an array column in memory.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrev.llm.words import slices

#: Longest piece, in characters, that is encoded in one go.
PIECE_CHARS = 1 << 15
_IDS = np.dtype("<u4")
#: How byte-level BPE cuts a text into words before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON text, which goes to the tasks with the code (a few MB)."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Codec:
    """One byte-level BPE tokenizer, read from its JSON text.

    Ids must rise in the order of the merges, so that an id is its merge's rank.
    """

    def __init__(self, spec: str, piece_chars: int = PIECE_CHARS):
        read = json.loads(spec)
        letters, vocab = _byte_alphabet(), read["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in read["model"]["merges"]]
        merged = [vocab[a + b] for a, b in merges]
        if read["pre_tokenizer"]["type"] != "ByteLevel" or read["normalizer"] or merged != sorted(merged):
            raise ValueError("not a plain byte-level BPE tokenizer")
        added = {t["content"]: t["id"] for t in read["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in added}
        self.encoding = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self.word = regex.compile(SPLIT)
        self.added = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        self.piece_chars = piece_chars
        self.token_bytes = [b""] * (max(*ranks.values(), *added.values(), 0) + 1)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in added.items())]:
            self.token_bytes[i] = token
        self.lengths = np.array([len(b) for b in self.token_bytes], np.int64)
        # How far a cut can change the words before or after it.
        self.margin = 32 + max((len(t.encode()) for t in added), default=0)

    def encode(self, text: str) -> np.ndarray:
        """Ids of the whole text."""
        if len(text) <= self.piece_chars:
            return self._ids(text)
        parts = [self._part(text[a:b]) for a, b in self._halves(text, 0, len(text))]
        return self._joined(text.encode(), parts)

    def _ids(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype(_IDS, copy=False)

    def _halves(self, text: str, a: int, b: int) -> list[tuple[int, int]]:
        if b - a <= self.piece_chars:
            return [(a, b)]
        middle = (a + b) // 2
        return self._halves(text, a, middle) + self._halves(text, middle, b)

    def _part(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, first bytes of the tokens (with the end), and which tokens start a word."""
        ids = self._ids(text)
        words: list[str] = []
        for i, run in enumerate(self.added.split(text) if self.added else [text]):
            words += [run] if i % 2 else self.word.findall(run)
        at = np.concatenate([[0], np.cumsum(self.lengths[ids])])
        word_at = np.concatenate([[0], np.cumsum([len(w.encode()) for w in words])])
        return ids, at, np.isin(at, word_at)

    def _joined(self, data: bytes, parts: list[tuple]) -> np.ndarray:
        spans, at = [], 0
        for ids, bytes_at, starts in parts:
            spans.append((at, ids, bytes_at + at, starts))
            at += bytes_at[-1]
        while len(spans) > 1:
            pairs = zip(spans[::2], spans[1::2], strict=False)
            spans = [self._join(data, a, b) for a, b in pairs] + (spans[-1:] if len(spans) % 2 else [])
        return spans[0][1]

    def _join(self, data: bytes, left: tuple, right: tuple) -> tuple:
        first, l_ids, l_at, l_starts = left
        middle, r_ids, r_at, r_starts = right
        safe = np.flatnonzero(l_starts & (l_at <= middle - self.margin))
        i = safe[-1] if len(safe) else 0
        reach, end = 4 * self.margin, r_at[-1]
        while True:
            stop = min(end, middle + reach)
            while stop < end and data[stop] & 0xC0 == 0x80:  # inside a character
                stop += 1
            ids, at, starts = self._part(data[l_at[i] : stop].decode())
            at = at + l_at[i]
            if stop == end:
                j, k = len(ids), len(r_ids)
                break
            agreed = np.intersect1d(at[starts], r_at[r_starts])
            agreed = agreed[(agreed >= middle + self.margin) & (agreed <= stop - self.margin)]
            if len(agreed):
                j, k = np.searchsorted(at, agreed[0]), np.searchsorted(r_at, agreed[0])
                break
            reach *= 2
        return (
            first,
            np.concatenate([l_ids[:i], ids[:j], r_ids[k:]]),
            np.concatenate([l_at[:i], at[:j], r_at[k:]]),
            np.concatenate([l_starts[:i], starts[:j], r_starts[k:]]),
        )

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def codec(spec: str) -> Codec:
    """The task's own codec for a tokenizer text, built once."""
    return Codec(spec)


def in_parts(column: pa.Array, of: Callable, kind: pa.DataType) -> pa.Array:
    """``of`` each value, made for some MB at a time and with memory given back after, as workers outlive their task."""
    made = [pa.array([of(v.as_py()) for v in column[a:b]], kind) for a, b in slices(column, 1 << 20)]
    whole = pa.concat_arrays(made) if made else pa.array([], kind)
    del made
    pa.default_memory_pool().release_unused()
    return whole


def encode(df: DataFrame, tokenizer: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add ``into`` with the packed ids of each whole text; null and empty texts have none (zero bytes).

    ``tokenizer`` is the text of a byte-level BPE tokenizer file. Strings of its
    special tokens in a text become those tokens. All other columns stay; one
    already named ``into`` is replaced.
    """

    @F.arrow_udf("binary")
    def ids_of(texts: pa.Array) -> pa.Array:
        own = codec(tokenizer)
        return in_parts(texts, lambda t: own.encode(t or "").tobytes(), pa.binary())

    return df.withColumn(into, ids_of(F.col(text)))


def decode(df: DataFrame, tokenizer: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add ``into`` with the text of the packed ids, special tokens included; null ids give an empty text."""

    @F.arrow_udf("string")
    def text_of(packed: pa.Array) -> pa.Array:
        own = codec(tokenizer)
        return in_parts(packed, lambda p: own.decode(np.frombuffer(p or b"", _IDS)), pa.string())

    return df.withColumn(into, text_of(F.col(ids)))
