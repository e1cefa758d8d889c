"""Predict the language of texts with a string kernel.

Two texts are alike by the n-grams of one to three characters that occur in both
(presence only, all lengths blended), relative to how many each has. A bounded
labelled sample gives landmarks and a ridge regression for each language against
the rest in the landmarks' Nystrom space; whole texts are then scored in batches
by matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Labelled texts for each language that are learned from, at most; and landmarks of each.
SAMPLE_PER_LANGUAGE, LANDMARKS_PER_LANGUAGE = 400, 32
LONGEST_GRAM, GRAM_BITS = 3, 14
RIDGE = 1e-3
#: Texts scored at once, and characters of a text read at once.
_ROWS, _PART_CHARS = 128, 1 << 16


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x10000)])


def grams(text: str) -> np.ndarray | None:
    """Which hashed n-grams occur in the whole text (0 or 1 each); None without any letter.

    Everything between words counts as one blank. A long text is read a part at a
    time, each with the end of the part before, so memory does not grow with it.
    """
    text, seen, end, letters = text.lower(), np.zeros(1 << GRAM_BITS, np.float32), np.array([32], np.uint64), False
    for start in range(0, len(text) + 1, _PART_CHARS):
        codes = np.frombuffer(text[start : start + _PART_CHARS].encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        low = codes < 0x10000
        letter = _letters()[np.where(low, codes, 0)]
        if not low.all():
            high = np.unique(codes[~low])
            letter |= np.isin(codes, high[[chr(c).isalpha() for c in high.tolist()]])
        letters |= bool(letter.any())
        last = [] if start + _PART_CHARS <= len(text) else [32]
        codes = np.concatenate([end, np.where(letter, codes, 32), last]).astype(np.uint64)
        codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
        run = np.zeros(len(codes), np.uint64)
        for n in range(1, min(LONGEST_GRAM, len(codes)) + 1):
            run = run[: len(codes) - n + 1] * np.uint64(0x100000001B3) + codes[n - 1 :] + np.uint64(1)
            seen[(run * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - GRAM_BITS)] = 1
        end = codes[-LONGEST_GRAM + 1 :]
    return seen if letters else None


def _scaled(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(rows.sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class Model:
    """Landmarks (packed bits) and what maps kernel values with them to a value for each language."""

    languages: tuple[str, ...]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """For each row of n-grams a share of 1 for each language."""
        marks = _scaled(np.unpackbits(self.landmarks, axis=1).astype(np.float32))
        value = (_scaled(rows) @ marks.T).astype(np.float64) @ self.weights
        odds = np.exp(8 * (value - value.max(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)


def _kernel(bits: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """How alike each text is to each landmark, both packed.

    Texts are unpacked some at a time, as each then takes 64 times the memory.
    """
    unpacked = lambda rows: _scaled(np.unpackbits(rows, axis=1).astype(np.float64))
    columns = unpacked(marks).T
    return np.concatenate([unpacked(bits[a : a + _ROWS]) @ columns for a in range(0, len(bits), _ROWS)])


def _sample(labelled: DataFrame, text: str, label: str) -> DataFrame:
    """At most SAMPLE_PER_LANGUAGE different texts of each language, chosen by their hash."""
    rows = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(
        F.col(label).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("key")
    )
    chosen = rows.groupBy("lang", F.pmod("key", F.lit(SAMPLE_PER_LANGUAGE)).alias("part")).agg(F.min("key").alias("key"))
    return rows.join(F.broadcast(chosen.select("lang", "key")), ["lang", "key"]).select("lang", "key", "text")


def fit(labelled: DataFrame, text: str = "text", label: str = "lang") -> Model:
    """Learn from labelled texts; rows without label, text or letters teach nothing."""

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        found = (grams(t) for t in texts.to_pylist())
        return pa.array([None if g is None else np.packbits(g > 0).tobytes() for g in found], pa.binary())

    once = packed.asNondeterministic()  # else dropping nulls reads each text twice
    rows = _sample(labelled, text, label).select("lang", "key", once("text").alias("grams")).dropna().distinct().collect()
    rows.sort(key=lambda r: (r["lang"], r["key"]))
    languages = tuple(sorted({r["lang"] for r in rows}))
    if not rows:
        return Model((), np.zeros((0, (1 << GRAM_BITS) // 8), np.uint8), np.zeros((0, 0)))
    bits = np.stack([np.frombuffer(r["grams"], np.uint8) for r in rows])
    of = np.array([languages.index(r["lang"]) for r in rows])
    marks = np.concatenate([np.flatnonzero(of == i)[:LANDMARKS_PER_LANGUAGE] for i in range(len(languages))])
    kernel = _kernel(bits, bits[marks])
    values, vectors = np.linalg.eigh(kernel[marks])
    root = vectors / np.sqrt(np.maximum(values, 1e-8))
    features = np.column_stack([kernel @ root])
    weight = (1 / np.bincount(of))[of][:, None]  # each language counts the same
    target = np.where(of[:, None] == np.arange(len(languages)), 1.0, 0.0)
    gram = features.T @ (weight * features) + RIDGE * np.eye(features.shape[1])
    return Model(languages, bits[marks], root @ np.linalg.solve(gram, features.T @ (weight * target)))


def best_language(text: Column, model: Model) -> Column:
    """The predicted language and its score (0 to 1) as a struct of ``lang_pred`` and ``score``, from the whole text alone.

    Texts that are null or have no letter, and all texts if nothing was learned,
    get ``und`` with score 0.
    """

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def best(texts: pa.Array) -> pa.Array:
        out: list[tuple[str, float]] = []
        for a in range(0, len(texts), _ROWS):
            found = [grams(t.as_py() or "") if model.languages else None for t in texts[a : a + _ROWS]]
            known = [g for g in found if g is not None]
            ranked = iter(model.scores(np.stack(known)) if known else ())
            for g in found:
                s = next(ranked) if g is not None else None
                out.append((UNKNOWN, 0.0) if s is None else (model.languages[int(s.argmax())], float(s.max())))
        pa.default_memory_pool().release_unused()  # workers outlive their task
        return pa.array([{"lang_pred": n, "score": s} for n, s in out], pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]))

    # Else Spark reads each text once for a filter on the result and once more for the result.
    return best.asNondeterministic()(text)


def predict(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add the fields of :func:`best_language` as columns; columns already named so are replaced."""
    made = df.withColumn("_best", best_language(F.col(text), model))
    return made.withColumns({c: F.col(f"_best.{c}") for c in ("lang_pred", "score")}).drop("_best")


def has_letter(text: Column) -> Column:
    """Whether a text has a letter, and so a language; false if it is null."""

    @F.arrow_udf("boolean")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([any(map(str.isalpha, t.as_py() or "")) for t in texts], pa.bool_())

    return found(text)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, never learned from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2
