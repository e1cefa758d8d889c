"""Remove long passages that occur more than once, in one text or in several.

Windows of LENGTH bytes that are equal share their smallest hashed gram, so texts
are cut into snippets of windows with the same one, and only snippets whose gram
occurs again can repeat. Where such a snippet has an exact copy, all of it repeats.
The others go, in groups with the same gram, to an index of their own: a run-length
compressed Burrows-Wheeler transform that keeps the length of the match with the
neighbouring suffix at the ends of runs only. All other match lengths stream from
these, as each is one less than that of the byte before.

A gram in very many differing snippets, such as that of a footer, would make too
large an index. Its snippets are split further: equal windows meet by their hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrev.llm.words import mix, slices, utf8
from labrev.session import stage_table

LENGTH = 200
_GRAM = 64
_WINDOWS = LENGTH - _GRAM + 1
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
#: A byte that UTF-8 never has.
_SEPARATOR = 0xFF
#: Snippets, and bytes of index text, for one task, about.
_BUCKET_SNIPPETS, _BUCKET_BYTES = 1 << 20, 4 << 20
#: Snippets of one gram with more bytes than this are compared window by window.
_GRAM_BYTES = 4 << 20
#: Windows in one batch, and in one list of a text's repeated windows.
_BATCH_WINDOWS = 1 << 16

_SNIPPETS = "bucket int, gram binary, digest binary, row binary, start binary, windows binary, inner binary"
_FOUND = "row long, start long, windows long, gram long, state int"
#: All windows of the snippet repeat; its windows have to be looked up; it is looked up in.
WHOLE, OPEN, INDEXED = 0, 1, 2


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[0] = 1
    return np.multiply.accumulate(out)


def cut(column: pa.Array) -> tuple[np.ndarray, ...]:
    """The snippets of a text column: text number, first window, number of windows, gram, digest, inner.

    ``inner`` is true if a gram occurs twice within its snippet, which may then repeat itself.
    """
    data, at = utf8(column)
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool))
    gram = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * _ODD
    for size in (8, 16, 32):
        gram = gram[:-size] * np.uint64(pow(int(_ODD), size + 1, 1 << 64)) + gram[size:]
    gram = (gram ^ (gram >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    gram ^= gram >> np.uint64(29)
    least, size = gram, 1
    while 2 * size <= _WINDOWS:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[: len(least) - (_WINDOWS - size)], least[_WINDOWS - size :])
    # Snippets end where the gram changes and where a text has no further window.
    ends = np.maximum(at[1:] - LENGTH + 1, at[:-1])
    edges = np.unique(np.concatenate([np.flatnonzero(least[1:] != least[:-1]) + 1, at[:-1], ends, [len(least)]]))
    edges = edges[edges <= len(least)]
    first, last = edges[:-1], edges[1:]
    text = np.searchsorted(at, first, side="right") - 1
    inside = first < ends[text]
    first, last, text = first[inside], last[inside], text[inside]
    power, inverse = _powers(_ODD, len(data)), _powers(_INVERSE, len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * power, out=total[1:])
    digest = mix((total[last + LENGTH - 1] - total[first]) * inverse[first] + (last - first).astype(np.uint64))
    twice = np.flatnonzero(gram[: len(least)] == least)
    inner = np.searchsorted(twice, last - 1) > np.searchsorted(twice, first)
    return text, first - at[text], last - first, least[first], digest, inner


def _split(bucket: np.ndarray, columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    at = np.flatnonzero(np.diff(bucket)) + 1
    packed = [pa.array([x.tobytes() for x in np.split(c[order], at)], pa.binary()) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(bucket[np.concatenate([[0], at])].astype(np.int32)), *packed], names=names)


def _snippets(texts: DataFrame, buckets: int) -> DataFrame:
    names = [c.split()[0] for c in _SNIPPETS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for a, b in slices(batch.column(1)):
                text, start, windows, gram, digest, inner = cut(batch.column(1)[a:b])
                if len(text):
                    bucket = (mix(gram) % np.uint64(buckets)).astype(np.int32)
                    yield _split(bucket, [gram, digest, rows[a + text], start, windows, inner], names)

    return texts.mapInArrow(read, _SNIPPETS)


def _sort_out(bucket: pa.Table) -> pa.Table:
    """Which snippets repeat whole, and which have to be compared with others of their gram."""
    read = lambda name, kind: np.concatenate([np.frombuffer(x.as_py(), kind) for x in bucket[name]])
    gram, digest = read("gram", np.uint64), read("digest", np.uint64)
    order = np.lexsort((digest, gram))
    gram, digest = gram[order], digest[order]
    new_gram = np.concatenate([[True], gram[1:] != gram[:-1]])
    new_digest = new_gram | np.concatenate([[True], digest[1:] != digest[:-1]])
    copies = np.diff(np.append(np.flatnonzero(new_digest), len(gram)))
    copied = np.repeat(copies > 1, copies)
    kinds = np.add.reduceat(new_digest.astype(np.int64), np.flatnonzero(new_gram))
    mixed = np.repeat(kinds > 1, np.diff(np.append(np.flatnonzero(new_gram), len(gram))))
    opened = ~copied & (mixed | read("inner", bool)[order])
    parts = [(np.flatnonzero(m), s) for m, s in ((copied, WHOLE), (opened, OPEN), (copied & new_digest & mixed, INDEXED))]
    at, state = np.concatenate([p for p, _ in parts]), np.concatenate([np.full(len(p), s, np.int32) for p, s in parts])
    rest = {name: read(name, np.int64)[order][at] for name in ("row", "start", "windows")}
    return pa.table({**rest, "gram": gram[at].view(np.int64), "state": state})


def _suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the next ``depth`` bytes at least, by doubling."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    key = np.ndarray(n, ">u8", padded, strides=(1,)).astype(np.uint64)
    size = 8
    while True:
        order = np.argsort(key)
        ranked = key[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.concatenate([[1], ranked[1:] != ranked[:-1]]))
        if size >= depth or rank.max() == n:
            return order
        key = rank * np.uint64(n + 1)
        key[:-size] += rank[size:]
        size *= 2


def _match_lengths(text: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """How many bytes the suffixes at a and b share, up to ``most``."""
    words = np.ndarray(len(text) + most + 1, "<u8", np.concatenate([text, np.zeros(most + 8, np.uint8)]), strides=(1,))
    length, going = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(going):
        at = length[going]
        differ = words[a[going] + at] ^ words[b[going] + at]
        same = differ == 0
        lowest = differ[~same] & (~differ[~same] + np.uint64(1))
        length[going[~same]] += np.log2(lowest.astype(np.float64)).astype(np.int64) // 8
        length[going[same]] += 8
        going = going[same]
        going = going[length[going] < most]
    return length


def repeated(text: np.ndarray, longest: int) -> np.ndarray:
    """At which positions a string of LENGTH bytes starts that also starts elsewhere in ``text``.

    ``text`` holds snippets of at most ``longest`` bytes, each with a separator behind.
    """
    order = _suffix_order(text, longest + 1)
    before = text[order - 1]  # the transform
    # A snippet's first byte follows nothing, so matches are sampled there too.
    change = (before[1:] != before[:-1]) | (before[1:] == _SEPARATOR)
    # With the suffix above at the heads of runs, with the one below at their tails.
    heads = np.flatnonzero(change) + 1
    shared = _match_lengths(text, order[heads - 1], order[heads], longest + 1)
    reach = np.zeros(len(text), np.int64)
    for own in (order[heads], order[heads - 1]):
        np.maximum.at(reach, own, own + shared)
    return np.maximum.accumulate(reach) - np.arange(len(text)) >= LENGTH


def _look_up(bucket: pa.Table) -> pa.Table:
    """(row, start, end) of the repeated bytes of open snippets."""
    data, at = utf8(bucket["snippet"].combine_chunks())
    size = np.diff(at)
    first = at[:-1] + np.arange(len(size))  # with a separator behind each
    text = np.full(len(data) + len(size), _SEPARATOR, np.uint8)
    inside = np.ones(len(text), bool)
    inside[first + size] = False
    text[inside] = data
    found = repeated(text, int(size.max()))
    opened = np.zeros(len(text) + 1, np.int64)
    is_open = bucket["state"].to_numpy() == OPEN
    opened[first[is_open]] += 1
    opened[(first + size - LENGTH + 1)[is_open]] -= 1
    hit = np.flatnonzero(found & (np.cumsum(opened)[:-1] > 0))
    own = np.searchsorted(first, hit, side="right") - 1
    new = np.concatenate([[True], (hit[1:] != hit[:-1] + 1) | (own[1:] != own[:-1])]) if len(hit) else np.zeros(0, bool)
    a = np.flatnonzero(new)
    b = np.append(a[1:], len(hit)) - 1 if len(a) else a
    start = bucket["start"].to_numpy()[own[a]] + hit[a] - first[own[a]]
    return pa.table({"row": bucket["row"].to_numpy()[own[a]], "start": start, "end": start + hit[b] - hit[a] + LENGTH})


def _snippet_texts(texts: DataFrame, asked: DataFrame, buckets: int) -> DataFrame:
    """(row, start, state, bucket, snippet) for each of the snippets asked for."""
    wanted = asked.groupBy("row").agg(F.collect_list(F.struct("start", "windows", "gram", "state")).alias("s"))
    return (
        texts.select("row", F.encode("text", "UTF-8").alias("bytes")).join(wanted, "row")
        .select("row", "bytes", F.explode("s").alias("s"))
        .select("row", "s.start", "s.state", F.pmod(F.xxhash64("s.gram"), F.lit(buckets)).alias("bucket"),
                F.substring("bytes", F.col("s.start").cast("int") + 1, (F.col("s.windows") + LENGTH - 1).cast("int")).alias("snippet"))
    )


def window_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each string of LENGTH bytes in ``data``."""
    power, inverse = _powers(_ODD, len(data)), _powers(_INVERSE, len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * power, out=total[1:])
    return mix((total[LENGTH:] - total[:-LENGTH]) * inverse[: len(data) - LENGTH + 1])


def _repeated_windows(snippets: DataFrame) -> DataFrame:
    """(row, start, end) of the repeated bytes of open snippets, however many share a gram.

    Windows are counted before they are dealt out, so a frequent one is a row for each task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("snippet"), 1 << 20):
                part = batch.slice(a, b - a)
                data, at = utf8(part.column("snippet"))
                count = np.diff(at) - LENGTH + 1
                own = np.repeat(np.arange(b - a), count)
                offset = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)
                window = window_hashes(data)[at[own] + offset].view(np.int64)
                row, start, state = (part.column(c).to_numpy()[own] for c in ("row", "start", "state"))
                made = pa.RecordBatch.from_pydict({"window": window, "row": row, "start": start + offset, "open": state == OPEN})
                yield from (made.slice(i, _BATCH_WINDOWS) for i in range(0, len(made), _BATCH_WINDOWS))

    windows = snippets.select("row", "start", "state", "snippet").mapInArrow(read, "window long, row long, start long, open boolean")
    again = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    part = F.floor(F.col("start") / _BATCH_WINDOWS)  # so that very long snippets are not gathered in one row
    hits = windows.where("open").join(again, "window").groupBy("row", part.alias("part")).agg(F.sort_array(F.collect_list("start")).alias("starts"))

    @F.arrow_udf("array<struct<start:bigint,end:bigint>>")
    def runs(starts: pa.Array) -> pa.Array:
        found = []
        for s in starts:
            at = np.asarray(s.values)
            edges = np.concatenate([[0], np.flatnonzero(np.diff(at) > 1) + 1, [len(at)]])
            found.append([{"start": a, "end": b + LENGTH} for a, b in zip(at[edges[:-1]].tolist(), at[edges[1:] - 1].tolist(), strict=True)])
        return pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))

    return hits.select("row", F.explode(runs("starts")).alias("s")).select("row", "s.start", "s.end")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of ``docs`` (doc_id, text; others are ignored).

    Removed is every byte inside a string of LENGTH bytes that starts more than once
    in all texts together; matches stay within a text. ``kept`` holds the other bytes
    (binary, as a cut may fall inside a character), ``n_spans`` counts the gaps. Null
    texts are empty. Repeated rows are copies of each other.
    """
    spark = docs.sparkSession
    body = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.xxhash64("doc_id", body).alias("row"), body.alias("text"))
    total = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    snippets = _snippets(texts.select("row", "text"), max(16, total // (_WINDOWS // 2) // _BUCKET_SNIPPETS))
    found = stage_table(spark, snippets.groupBy("bucket").applyInArrow(_sort_out, _FOUND), "repeated-snippets")
    asked = found.where(F.col("state") != WHOLE)
    size = asked.agg(F.sum(F.col("windows") + LENGTH)).first()[0] or 0
    buckets = max(16, size // _BUCKET_BYTES)
    partly = _snippet_texts(texts, asked, buckets).groupBy("bucket").applyInArrow(_look_up, "row long, start long, end long")
    sizes = asked.groupBy("gram").agg(F.sum(F.col("windows") + LENGTH).alias("size"))
    common = stage_table(spark, sizes.where(F.col("size") > _GRAM_BYTES).select("gram"), "common-grams")
    if not common.isEmpty():
        # There are few: one for each _GRAM_BYTES at most.
        read = lambda how: _snippet_texts(texts, asked.join(F.broadcast(common), "gram", how), buckets)
        many = _repeated_windows(stage_table(spark, read("left_semi"), "common-snippets"))
        partly = read("left_anti").groupBy("bucket").applyInArrow(_look_up, "row long, start long, end long").union(many)
    whole = found.where(F.col("state") == WHOLE).select("row", "start", (F.col("start") + F.col("windows") + LENGTH - 1).alias("end"))
    spans = whole.union(partly).groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))

    @F.arrow_udf("struct<n_spans:bigint,kept:binary>")
    def keep(bodies: pa.Array, removed: pa.Array) -> pa.Array:
        rows = []
        for body, spans in zip(bodies, removed, strict=True):
            data = (body.as_py() or "").encode()
            parts, end, count = [], 0, 0
            for s in spans.as_py() or ():
                if s["start"] > end or not count:
                    parts.append(data[end : s["start"]])
                    count += 1
                end = max(end, s["end"])
            rows.append({"n_spans": count, "kept": b"".join([*parts, data[end:]])})
        return pa.array(rows, pa.struct([("n_spans", pa.int64()), ("kept", pa.binary())]))

    cleaned = texts.join(spans, "row", "left").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), keep("text", "spans").alias("k"))
    return cleaned.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("k.kept")).alias("n_removed"), "k.n_spans", "k.kept")
