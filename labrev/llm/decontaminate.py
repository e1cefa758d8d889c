"""Find passages of benchmark items inside documents.

Every item is cut into windows of consecutive words. A window can occur only where
its rarest word occurs, so documents are searched for those words alone; each
place found goes to a join with the windows of that word, where the word's offset
and the room around it bound the match and the words themselves confirm it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from labrev.llm import bitmap
from labrev.llm.words import ALPHANUMERIC, Words, slices
from labrev.session import stage_table

#: Consecutive words that count as a leaked passage.
WINDOW_WORDS = 10
#: Word counts and the search for rare words use tables of fixed size.
_SLOT_BITS = 20


def _texts(words: Words, a: int, b: int) -> list[str]:
    return [words.data[s:e].tobytes().lower().decode() for s, e in zip(words.start[a:b], words.end[a:b], strict=True)]


def _item_windows(items: DataFrame, size: int) -> DataFrame:
    """(item_id, words array, hashes array) of every window; short items are one window."""

    @F.arrow_udf("array<struct<words:array<string>,hashes:array<bigint>>>")
    def windows(texts: pa.Array) -> pa.Array:
        found = Words(texts, ALPHANUMERIC)
        hashes = found.hash.view(np.int64)
        rows = []
        for a, b in zip(found.first[:-1], found.first[1:], strict=True):
            words = _texts(found, a, b)
            n = min(size, b - a)
            rows.append([{"words": words[i : i + n], "hashes": hashes[a + i : a + i + n].tolist()} for i in range(b - a - n + 1) if n])
        kind = pa.list_(pa.struct([("words", pa.list_(pa.string())), ("hashes", pa.list_(pa.int64()))]))
        return pa.array(rows, kind)

    return items.select(F.col("item_id"), F.explode(windows("text")).alias("w")).select("item_id", "w.*")


def _word_counts(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """(slot, n): how often words of the wanted slots occur in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _SLOT_BITS, np.int64)
        for batch in batches:
            for a, b in slices(batch.column(0)):
                slots = bitmap.slots(Words(batch.column(0)[a:b], ALPHANUMERIC).hash, _SLOT_BITS)
                total += np.bincount(slots[wanted[slots]], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["slot", "n"])

    return docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))


def find_overlap(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): n_words, n_hit and the sorted ids of items found.

    ``items`` has item_id and text. A word counts as hit inside any occurrence of a
    window of ``size`` item words; an item of fewer words is one window. Null texts
    have no words. Repeated rows each get their own result; other columns of both
    tables are ignored. Without items nothing is hit.
    """
    spark = docs.sparkSession
    windows = stage_table(spark, _item_windows(items, size).withColumn("window", F.monotonically_increasing_id()), "item-windows")
    words = windows.select("window", F.posexplode("hashes").alias("offset", "hash")).withColumn("slot", bitmap.slot("hash", _SLOT_BITS))
    counts = _word_counts(docs, bitmap.occupied(words.select("hash"), _SLOT_BITS))
    ranked = words.join(counts, "slot", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "hash", "offset")).alias("rarest")
    )
    keyed = stage_table(
        spark,
        windows.join(ranked, "window").select(
            "item_id", F.array_join("words", " ").alias("passage"), F.size("words").alias("length"), "rarest.hash", "rarest.offset"
        ),
        "item-prefixes",
    )
    rare = bitmap.occupied(keyed.select("hash"), _SLOT_BITS)

    @F.arrow_udf("struct<n_words:bigint,places:array<struct<at:bigint,hash:bigint,middle:int,near:array<string>>>>")
    def search(texts: pa.Array) -> pa.Array:
        rows = []
        for a, b in slices(texts):
            found = Words(texts[a:b], ALPHANUMERIC)
            hits = np.flatnonzero(rare[bitmap.slots(found.hash, _SLOT_BITS)])
            bounds = np.searchsorted(hits, found.first)
            for i in range(b - a):
                first, last = int(found.first[i]), int(found.first[i + 1])
                places = []
                for at in hits[bounds[i] : bounds[i + 1]].tolist():
                    low, high = max(first, at - size + 1), min(last, at + size)
                    places.append({"at": at - first, "hash": int(found.hash[at : at + 1].view(np.int64)[0]), "middle": at - low, "near": _texts(found, low, high)})
                rows.append({"n_words": last - first, "places": places})
        place = pa.struct([("at", pa.int64()), ("hash", pa.int64()), ("middle", pa.int32()), ("near", pa.list_(pa.string()))])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("places", pa.list_(place))]))

    searched = stage_table(
        spark, docs.select("doc_id", search("text").alias("s")).select(F.monotonically_increasing_id().alias("row"), "doc_id", "s.*"), "searched-docs"
    )
    first = F.col("middle") - F.col("offset")  # of the window, within the words nearby
    hits = (
        searched.select("row", F.explode("places").alias("p")).select("row", "p.*").join(keyed, "hash")
        .where((first >= 0) & (first + F.col("length") <= F.size("near")))
        .where(F.array_join(F.slice("near", first + 1, F.col("length")), " ") == F.col("passage"))
        .select("row", "item_id", (F.col("at") - F.col("offset")).alias("start"), (F.col("at") - F.col("offset") + F.col("length")).alias("end"))
    )
    spans = hits.groupBy("row", "start").agg(F.max("end").alias("end"), F.collect_set("item_id").alias("items"))
    before = F.max("end").over(W.partitionBy("row").orderBy("start").rowsBetween(W.unboundedPreceding, -1))
    fresh = F.greatest(F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0))
    by_row = spans.withColumn("fresh", fresh).groupBy("row").agg(
        F.sum("fresh").alias("n_hit"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")
    )
    return searched.select("row", "doc_id", "n_words").join(by_row, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.sort_array(F.transform(F.coalesce("items", F.array().cast("array<bigint>")), lambda i: i.cast("string"))).alias("items"),
    )
