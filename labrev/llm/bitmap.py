"""A set of 64-bit hashes as a bitmap of fixed size, to leave out most rows before a join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def slot(hashed: Column | str, bits: int) -> Column:
    """The hash's slot: its ``bits`` highest bits."""
    return F.shiftrightunsigned(hashed, 64 - bits)


def slots(hashed: np.ndarray, bits: int) -> np.ndarray:
    return (hashed.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)


def occupied(hashes: DataFrame, bits: int) -> np.ndarray:
    """Which slots hold a value of the frame's single column: ``2**bits`` booleans, however many rows there are."""
    words = F.expr("bit_or(shiftleft(1L, CAST(slot % 32 AS INT)))").alias("word")
    filled = hashes.toDF("hash").select(slot("hash", bits).alias("slot"))
    rows = filled.groupBy(F.shiftright("slot", 5).alias("at")).agg(words).collect()
    bitmap = np.zeros((1 << bits) // 32, np.uint32)
    bitmap[[r["at"] for r in rows]] = [r["word"] for r in rows]
    return np.unpackbits(bitmap.view(np.uint8), bitorder="little").astype(bool)
