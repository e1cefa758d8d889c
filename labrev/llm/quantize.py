"""Compress vectors to one byte for each part, by the nearest entry of a codebook.

Vectors are scaled to whole numbers, so codes and errors are exact and the same
on every machine. The nearest entry is looked up by the coarse cell that a part
falls in: the first part in a cell leaves a list of the entries that can be
nearest somewhere in it, and only these are compared with the parts that follow.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Whole numbers for a component of 1, and the largest component that is coded exactly.
SCALE, LARGEST = 256, 1 << 19
#: Cells that a task remembers for a part, at most, and components compared at once, about.
_MEMO_CELLS, _STEP = 1 << 16, 1 << 14
_ODD = 0x9E3779B97F4A7C15


class Cells:
    """The codebook of one part, with the entries that matter in each coarse cell."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        width = entries.shape[1]
        # Some 4,096 cells cover the codebook if its parts are short.
        self.shift = max(0, int(entries.max() - entries.min()).bit_length() - max(1, 12 // width))
        self.factors = np.cumprod(np.full(width, _ODD, np.uint64))
        self.memo: dict[bytes, np.ndarray] = {}

    def contenders(self, cells: np.ndarray) -> np.ndarray:
        """For each cell which entries are not farther from all of its box than another one."""
        low = (cells << self.shift)[:, None]
        high = low + (1 << self.shift) - 1
        least = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
        most = np.maximum(np.abs(self.entries - low), np.abs(self.entries - high))
        return (least**2).sum(axis=2) <= (most**2).sum(axis=2).min(axis=1, keepdims=True)

    def _remembered(self, cells: np.ndarray) -> np.ndarray:
        keys = [c.tobytes() for c in cells]
        if len(self.memo) > _MEMO_CELLS:
            self.memo.clear()
        new = [i for i, k in enumerate(keys) if k not in self.memo]
        if new:
            self.memo.update(zip([keys[i] for i in new], self.contenders(cells[new]), strict=True))
        return np.stack([self.memo[k] for k in keys])

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each row, the first of equally near ones, and the squared distance."""
        found = [self._nearest(rows[a : a + _STEP // rows.shape[1] + 1]) for a in range(0, len(rows), _STEP // rows.shape[1] + 1)]
        return np.concatenate([f for f, _ in found]), np.concatenate([d for _, d in found])

    def _nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cells = rows >> self.shift
        _, first, of = np.unique((cells.view(np.uint64) * self.factors).sum(axis=1), return_index=True, return_inverse=True)
        compared = self._remembered(cells[first])[of]
        compared |= (cells != cells[first][of]).any(axis=1)[:, None]  # another cell with the same hash
        row, entry = np.nonzero(compared)
        distance = ((rows[row] - self.entries[entry]) ** 2).sum(axis=1)
        count = compared.sum(axis=1)
        start = np.cumsum(count) - count
        least = np.minimum.reduceat(distance, start)
        hits = np.flatnonzero(distance == np.repeat(least, count))
        return entry[hits[np.searchsorted(hits, start)]], least


@dataclass(frozen=True)
class Codebooks:
    """Whole-number entries by part, entry and place within the part."""

    entries: np.ndarray

    @property
    def length(self) -> int:
        """Components of the vectors that fit."""
        return self.entries.shape[0] * self.entries.shape[2]

    def text(self) -> str:
        return ",".join(map(str, self.entries.ravel().tolist()))


def _usable(vectors: DataFrame, column: str, length: int | None = None) -> DataFrame:
    exact = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST), F.lit(False))
    fits = F.size(column) > 0 if length is None else F.size(column) == length
    return vectors.where(fits & F.forall(column, exact))


def _parts(column: pa.Array, books: Codebooks) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * SCALE).astype(np.int64).reshape(len(column), len(books.entries), -1)


def _first_entries(vectors: DataFrame, column: str, vec_id: str) -> Codebooks:
    usable = _usable(vectors, column)
    common = usable.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = common["length"] if common else PARTS
    if length % PARTS:
        raise ValueError(f"vectors of {length} components cannot be cut into {PARTS} equal parts")
    rows = _usable(vectors, column, length).select(vec_id, column).orderBy(vec_id, column).limit(ENTRIES).collect()
    drawn = np.array([r[1] for r in rows], np.float64).reshape(len(rows), PARTS, length // PARTS)
    return Codebooks(np.floor(drawn * SCALE).astype(np.int64).transpose(1, 0, 2))


def _moved(vectors: DataFrame, column: str, books: Codebooks) -> Codebooks:
    """Each entry replaced by the mean of the parts nearest to it, rounded down; unused ones stay."""
    parts, entries, width = books.entries.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = [Cells(e) for e in books.entries]
        total, count = np.zeros(books.entries.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for p, rows in enumerate(_parts(batch.column(0), books).transpose(1, 0, 2)):
                own, _ = cells[p].nearest(np.ascontiguousarray(rows))
                count[p] += np.bincount(own, minlength=entries)
                for k in range(width):
                    total[p, :, k] += np.bincount(own, rows[:, k], entries).astype(np.int64)
        used = np.flatnonzero(np.repeat(count, width))
        yield pa.RecordBatch.from_pydict({"slot": used, "total": total.ravel()[used], "n": np.repeat(count, width)[used]})

    sums = _usable(vectors, column, books.length).select(column).mapInArrow(add, "slot long, total long, n long")
    moved = books.entries.copy().ravel()
    # As many rows as the codebooks have numbers, whatever the size of the table.
    for r in sums.groupBy("slot").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect():
        moved[r["slot"]] = int(r["total"]) // r["n"]
    return Codebooks(moved.reshape(books.entries.shape))


def fit(vectors: DataFrame, column: str = "embedding", vec_id: str = "vec_id") -> Codebooks:
    """Codebooks for the vectors of a table, from those with the smallest ids and then moved by all rows.

    Vectors that :func:`encode` leaves out teach nothing. Of fewer vectors than
    ENTRIES each is an entry; repeated ids are taken in the order of their vectors.
    """
    books = _first_entries(vectors, column, vec_id)
    for _ in range(ROUNDS if books.entries.size else 0):
        books = _moved(vectors, column, books)
    return books


def encode(vectors: DataFrame, books: Codebooks, column: str = "embedding") -> DataFrame:
    """Add ``code``, a byte for each part, and ``error``, the squared distance from the coded vector.

    Left out are rows whose vector is null, has a component that is null, not finite
    or not below LARGEST, or has another length than the codebooks' (that of most
    vectors). Other columns stay, but for any with these two names.
    """

    @F.arrow_udf("struct<code:binary,error:bigint>")
    def coded(rows: pa.Array) -> pa.Array:
        found = [c.nearest(np.ascontiguousarray(p)) for c, p in zip(cells(), _parts(rows, books).transpose(1, 0, 2), strict=True)] if len(rows) else []
        codes = np.stack([own for own, _ in found], axis=1).astype(np.uint8) if found else np.zeros((0, 1), np.uint8)
        error = sum((d for _, d in found), np.zeros(len(rows), np.int64))
        return pa.StructArray.from_arrays([pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], ["code", "error"])

    kept: list[Cells] = []

    def cells() -> list[Cells]:
        if not kept:
            kept.extend(Cells(e) for e in books.entries)
        return kept

    made = _usable(vectors, column, books.length).withColumn("_coded", coded(F.col(column)))
    return made.withColumns({c: F.col(f"_coded.{c}") for c in ("code", "error")}).drop("_coded")


def decode(coded: DataFrame, books: Codebooks, code: str = "code", into: str = "decoded") -> DataFrame:
    """Add ``into`` with the vector that a code stands for; a null code gives null."""

    @F.arrow_udf("array<double>")
    def vector(codes: pa.Array) -> pa.Array:
        at = np.arange(len(books.entries))
        read = lambda c: (books.entries[at, np.frombuffer(c, np.uint8)].ravel() / SCALE).tolist()
        return pa.array([None if c is None else read(c) for c in codes.to_pylist()], pa.list_(pa.float64()))

    return coded.withColumn(into, vector(F.col(code)))
