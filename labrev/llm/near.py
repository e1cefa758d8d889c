"""Group texts whose sets of word shingles are alike, without comparing all pairs.

The shingles of a text fall into segments of a hashed universe whose number grows
with the size band of the set. Two sets that are alike differ in so few shingles
that, of each one's cheapest segments, at least one holds the same shingles in
both. Only texts that share such a segment meet, and then their whole sets are
compared, after short profiles have ruled out most pairs. The cheapest segments
are those with the rarest shingles, by counts over all texts, so common passages
hardly ever bring texts together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrev.llm import bitmap
from labrev.llm.components import components
from labrev.llm.words import BLANK_SEPARATED, Words, mix, slices, utf8
from labrev.session import stage_table

SHINGLE_WORDS = 5
#: Two sets are alike if 100 * intersection >= ALIKE_PERCENT * union.
ALIKE_PERCENT = 75
#: Shingles are counted in a table of fixed size, merged in parts.
_COUNT_BITS, _COUNT_PARTS = 18, 32
#: Segment keys that one task sorts, about.
_BUCKET_KEYS = 1 << 20
_FLUSH_KEYS = 1 << 19
#: Members of a list that meet as many others in one cell, about, and members for one task.
_BLOCK, _BUCKET_MEMBERS = 512, 1 << 14
#: Levels of detail of the profiles, and counts that are compared at once, about.
_COARSEST, _FINEST, _COMPARED = 2, 5, 1 << 22
#: Wanted texts are picked by a bitmap of fixed size before an exact join.
_WANTED_BITS = 22


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    for a, b in slices(column, 2 << 20):
        yield from Words(column[a:b], BLANK_SEPARATED).shingle_sets(SHINGLE_WORDS)


def _class_of(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _describe(docs: DataFrame) -> DataFrame:
    """Per text its id, set size, class (equal sets have equal classes) and profile, and each task's shingle counts."""
    names = ["doc_id", "n_shingles", "class", "profile", "part", "counts"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _COUNT_BITS, np.int64)
        for batch in batches:
            size, of, profile = [], [], []
            for shingles in _sets(batch.column(1)):
                size.append(len(shingles))
                of.append(_class_of(shingles) if len(shingles) else None)
                profile.append(_profile(shingles) if len(shingles) else None)
                np.add.at(total, (shingles & np.uint64(len(total) - 1)).astype(np.int64), 1)
            none = pa.nulls(len(size))
            described = [pa.array(size, pa.int64()), pa.array(of, pa.int64()), pa.array(profile, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *described, none.cast(pa.int32()), none.cast(pa.binary())], names=names)
        parts = [p.tobytes() for p in np.split(total, _COUNT_PARTS)]
        none = pa.nulls(len(parts), pa.int64())
        counted = [pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())]
        yield pa.RecordBatch.from_arrays([none, none, none, pa.nulls(len(parts), pa.binary()), *counted], names=names)

    schema = "doc_id long, n_shingles long, class long, profile binary, part int, counts binary"
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, schema)
    return stage_table(docs.sparkSession, rows, "shingle-sets")


def _counts(described: DataFrame) -> np.ndarray:
    def add(part: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.int64) for c in part["counts"])
        return pa.table({"part": part["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    rows = described.where("part IS NOT NULL").select("part", "counts").groupBy("part").applyInArrow(add, "part int, counts binary").collect()
    total = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows, key=lambda r: r["part"])] or [np.zeros(1 << _COUNT_BITS, np.int64)])
    return np.minimum(total, (1 << 32) - 1).astype(np.uint32)


def _band(n: int) -> int:
    """Sizes from 4**b to below 4**(b + 1) are in band b."""
    return (n.bit_length() - 1) // 2


def _may_differ(n: int, partner: int) -> int:
    """In how many shingles sets of these sizes can differ and still be alike."""
    return (n + partner) * (100 - ALIKE_PERCENT) // (100 + ALIKE_PERCENT)


def segment_keys(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Keys of the segments under which a set meets all sets that can be alike.

    Pairs meet in the universe of the smaller set's band. A set larger than its
    partner may have to look in the band below its own.
    """
    n = len(shingles)
    band = _band(n)
    rare = counts[(shingles & np.uint64(len(counts) - 1)).astype(np.int64)]
    keys = [_cheapest(shingles, rare, band, _may_differ(n, n * 100 // ALIKE_PERCENT) + 1)]
    if band and n * ALIKE_PERCENT <= (4**band - 1) * 100:
        keys.append(_cheapest(shingles, rare, band - 1, _may_differ(n, 4**band - 1) + 1))
    return np.concatenate(keys)


def _cheapest(shingles: np.ndarray, rare: np.ndarray, band: int, most: int) -> np.ndarray:
    """The ``most`` segments of the band's universe with the rarest shingles, ties by key.

    Small sets have a segment for each shingle. In larger ones the universe has at
    least 3/4 as many segments as the set has shingles, which leaves about half of
    these in segments of their own; a third is needed.
    """
    if band < 3:
        key, cost = mix(shingles + np.uint64(band + 1)), rare
    else:
        segment = shingles >> np.uint64(64 - 2 * (band + 1))
        first = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
        key = mix(np.add.reduceat(mix(shingles), first) + np.uint64(band + 1))
        cost = np.minimum.reduceat(rare, first)
    if len(key) <= most:
        return key
    return key[np.lexsort((key, cost))[:most]]


def _postings(docs: DataFrame, counts: np.ndarray, buckets: int) -> DataFrame:
    """(bucket, keys, classes): packed segment keys and the classes that have them."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        keys, of, held = [], [], 0
        for batch in batches:
            for shingles in _sets(batch.column(0)):
                if not len(shingles) or (own := _class_of(shingles)) in seen:
                    continue
                seen.add(own)
                keys.append(segment_keys(shingles, counts))
                of.append(own)
                held += len(keys[-1])
                if held >= _FLUSH_KEYS:
                    yield _packed(keys, of, buckets)
                    keys, of, held = [], [], 0
        if keys:
            yield _packed(keys, of, buckets)

    return docs.select("text").mapInArrow(post, "bucket int, keys binary, classes binary")


def _packed(keys: list[np.ndarray], of: list[int], buckets: int) -> pa.RecordBatch:
    key, own = np.concatenate(keys), np.repeat(np.array(of, np.int64), [len(k) for k in keys])
    bucket = (key % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    key, own, bucket = key[order], own[order], bucket[order]
    cut = np.flatnonzero(np.diff(bucket)) + 1
    columns = [pa.array([x.tobytes() for x in np.split(v, cut)], pa.binary()) for v in (key, own)]
    return pa.RecordBatch.from_arrays([pa.array(bucket[np.concatenate([[0], cut])]), *columns], names=["bucket", "keys", "classes"])


def _shared(bucket: pa.Table) -> pa.Table:
    """(list, class) for each set of classes that share a segment; equal sets are one list."""
    key = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in bucket["keys"]])
    own = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in bucket["classes"]])
    order = np.lexsort((own, key))
    key, own = key[order], own[order]
    fresh = np.concatenate([[True], (key[1:] != key[:-1]) | (own[1:] != own[:-1])])
    key, own = key[fresh], own[fresh]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    size = np.diff(np.append(first, len(key)))
    # A list is named by what it holds.
    name = mix(np.add.reduceat(mix(own.view(np.uint64)), first) + size.astype(np.uint64))
    _, once = np.unique(name, return_index=True)
    keep = np.zeros(len(first), bool)
    keep[once] = True
    rows = np.repeat(keep & (size > 1), size)
    return pa.table({"list": np.repeat(name, size)[rows].view(np.int64), "class": own[rows]})


def _fetch(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(class, n, shingles) of the wanted (class, doc_id), without moving the texts."""
    is_wanted = bitmap.occupied(wanted.select(F.xxhash64("doc_id")), _WANTED_BITS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.filter(pa.array(is_wanted[bitmap.slots(batch.column(1).to_numpy(), _WANTED_BITS)]))
            sets = list(_sets(rows.column(2)))
            packed = [pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays([rows.column(0), *packed], names=["doc_id", "n", "shingles"])

    doc_id = F.col("doc_id").cast("long")
    found = docs.select(doc_id, F.xxhash64(doc_id), "text").mapInArrow(read, "doc_id long, n long, shingles binary")
    return stage_table(docs.sparkSession, found.join(wanted, "doc_id").select("class", "n", "shingles"), "shingle-table")


def _common(x: np.ndarray, y: np.ndarray) -> int:
    both = np.concatenate([x, y])
    both.sort()
    return int((both[1:] == both[:-1]).sum())


def _level(n: np.ndarray) -> np.ndarray:
    """How finely sets of these sizes are profiled; sets that can be alike are at most a level apart."""
    return np.clip((np.frexp(n)[1] - 1) // 2, _COARSEST, _FINEST)


def _profile(shingles: np.ndarray) -> bytes:
    """How many shingles fall in each of 4 ** (level + 1) parts of the universe, and of a quarter as many.

    Counts end at 3, so that each takes two bits.
    """
    out = []
    for parts in (4 ** (int(_level(np.array(len(shingles)))) + np.array([1, 0]))).tolist():
        count = np.minimum(np.bincount((shingles & np.uint64(parts - 1)).astype(np.int64), minlength=parts), 3)
        out.append((count.reshape(-1, 4) << np.array([0, 2, 4, 6])).sum(axis=1).astype(np.uint8))
    return np.concatenate(out).tobytes()


def _counts_at(profiles: np.ndarray, level: int, wanted: int) -> np.ndarray:
    """The counts that profiles of one level, a row each, hold for that level or the one below."""
    own = 4**level
    packed = profiles[:, :own] if wanted == level else profiles[:, own:]
    return ((packed[:, :, None] >> np.array([0, 2, 4, 6], np.uint8)) & 3).reshape(len(profiles), -1)


def _apart(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """In how many shingles sets with these counts differ at least."""
    return (np.maximum(x, y) - np.minimum(x, y)).sum(axis=1, dtype=np.int64)


def _rows_at(column: pa.Array, rows: np.ndarray) -> np.ndarray:
    """Profiles of one level as the rows of a matrix."""
    data, at = utf8(column)
    return data[at[rows][:, None] + np.arange(at[rows[0] + 1] - at[rows[0]])]


def _may_be_alike(n: pa.Array, left: pa.Array, m: pa.Array, right: pa.Array) -> pa.Array:
    """False only if the profiles already differ by more shingles than whole sets that are alike."""
    n, m = n.to_numpy(), m.to_numpy()
    p, q, out = _level(n), _level(m), np.zeros(len(n), bool)
    for i, j in {*zip(p.tolist(), q.tolist(), strict=True)}:
        rows, at = np.flatnonzero((p == i) & (q == j)), min(i, j)
        for part in np.array_split(rows, len(rows) * 4**at // _COMPARED + 1):
            if len(part):
                apart = _apart(_counts_at(_rows_at(left, part), i, at), _counts_at(_rows_at(right, part), j, at))
                out[part] = apart <= _may_differ(n[part] + m[part], 0)
    return pa.array(out)


def _are_alike(n: pa.Array, left: pa.Array, m: pa.Array, right: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(left, right, strict=True):
        x, y = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
        common = _common(x, y)
        out.append(100 * common >= ALIKE_PERCENT * (len(x) + len(y) - common))
    return pa.array(out, pa.bool_())


def _met(pairs: DataFrame, sets: DataFrame, test) -> DataFrame:
    """The pairs (a, b) of sets near enough in size that pass the test."""
    met = pairs.join(sets.toDF("b", "m", "y"), "b").join(sets.toDF("a", "n", "x"), "a")
    near_size = 100 * F.least("n", "m") >= ALIKE_PERCENT * F.greatest("n", "m")
    return met.where(near_size).where(F.arrow_udf(test, "boolean")("n", "x", "m", "y")).select("a", "b")


def _alike(docs: DataFrame, classes: DataFrame, likely: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes whose whole sets are alike; only these classes' sets are read."""
    spark = docs.sparkSession
    likely = stage_table(spark, likely, "likely-copies")
    wanted = likely.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    sets = _fetch(docs, stage_table(spark, classes.join(wanted, "class").select("class", "doc_id"), "wanted-texts"))
    return stage_table(spark, _met(likely, sets, _are_alike), "near-copies")


def _pivot_pairs(lists: DataFrame, classes: DataFrame) -> DataFrame:
    """Each list's members paired with the one that is in most lists: of many edited copies, the least edited."""
    pivot = lists.join(classes.select("class", "lists"), "class").groupBy("list").agg(F.max(F.struct("lists", "class")).alias("most"))
    met = lists.join(pivot.select("list", F.col("most.class").alias("pivot")), "list").where("class <> pivot")
    return met.select(F.least("class", "pivot").alias("a"), F.greatest("class", "pivot").alias("b")).distinct()


def _likely_in_cells(bucket: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """For rows that ask, the members of their cell and of other groups that may be alike by size and profile."""
    cell, group, size, asks, member = (bucket[c].to_numpy() for c in ("cell", "group", "n_shingles", "asks", "member"))
    level, profile = _level(size), bucket["profile"].combine_chunks()
    edges = np.concatenate([[0], np.flatnonzero(cell[1:] != cell[:-1]) + 1, [len(cell)]])
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        rows = a + np.arange(b - a)
        for i in np.unique(level[rows[asks[a:b]]]).tolist():
            asking = rows[asks[a:b] & (level[a:b] == i)]
            for j in (i - 1, i, i + 1):
                members = rows[member[a:b] & (level[a:b] == j)]
                if not len(members):
                    continue
                x, y = (_counts_at(_rows_at(profile, r), k, min(i, j)) for r, k in ((members, j), (asking, i)))
                rough = [counts.reshape(len(counts), 4, -1).sum(axis=1, dtype=np.uint8) for counts in (x, y)]
                n = size[members]
                for k, row in enumerate(asking.tolist()):
                    near = np.flatnonzero((100 * np.minimum(n, size[row]) >= ALIKE_PERCENT * np.maximum(n, size[row])) & (group[members] != group[row]))
                    for counts, own in ((rough[0], rough[1][k]), (x, y[k])):  # the rough test leaves few for the fine one
                        near = near[_apart(counts[near], own) <= _may_differ(n[near] + size[row], 0)]
                    if len(near):
                        yield row, members[near]


def _likely_together(bucket: pa.Table) -> pa.Table:
    """(class, first) for each class of a cell whose whole set has to be compared, and the first such class there."""
    bucket = bucket.sort_by("cell").combine_chunks()
    wanted = np.zeros(len(bucket), bool)
    for row, others in _likely_in_cells(bucket):
        wanted[row] = wanted[others] = True
    cell, own = bucket["cell"].to_numpy()[wanted], bucket["class"].to_numpy()[wanted]
    start = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])) if len(cell) else np.zeros(0, np.int64)
    together = np.stack([own, np.repeat(own[start], np.diff(np.append(start, len(cell))))], axis=1)
    found = np.unique(together, axis=0)
    return pa.table({"class": found[:, 0], "first": found[:, 1]})


def _links_in_cells(bucket: pa.Table) -> pa.Table:
    """Links (a, b) between alike classes that join up the groups of each cell, one fewer than it joins."""
    bucket = bucket.sort_by("cell").combine_chunks()
    own, group, cell, size = (bucket[c].to_numpy() for c in ("class", "group", "cell", "n_shingles"))
    data, at = utf8(bucket["shingles"].combine_chunks())
    shingles = lambda row: np.frombuffer(data[at[row] : at[row + 1]].tobytes(), np.uint64)
    joined: dict[tuple[int, int], tuple[int, int]] = {}

    def root(row: int) -> tuple[int, int]:
        key = (int(cell[row]), int(group[row]))
        while key in joined:
            key = joined[key]
        return key

    links = []
    for row, others in _likely_in_cells(bucket):
        x = shingles(row)
        for other in others.tolist():
            if (p := root(row)) != (q := root(other)):
                common = _common(x, shingles(other))
                if 100 * common >= ALIKE_PERCENT * (size[row] + size[other] - common):
                    joined[p] = q
                    links.append((own[row], own[other]))
    found = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def _laid_out(lists: DataFrame) -> DataFrame:
    """(class, group, asks, member, cell): where the members of lists (list, class, group) meet.

    All members outside a list's largest group ask all others. A long list is laid out
    as a square of cells of about _BLOCK by _BLOCK members, so no task gets all of it.
    """
    sizes = lists.groupBy("list", "group").agg(F.count("*").alias("n")).groupBy("list")
    sizes = sizes.agg(F.max(F.struct("n", "group")).alias("main"), F.ceil(F.sum("n") / _BLOCK).cast("int").alias("side"))
    rows = lists.join(sizes, "list").withColumn("own", F.pmod(F.xxhash64("class"), "side").cast("int"))
    line, own, outside = F.sequence(F.lit(0), F.col("side") - 1), F.col("own"), F.col("group") != F.col("main.group")
    place = lambda row, column, asks, member: F.struct(row.alias("row"), column.alias("column"), asks.alias("asks"), member.alias("member"))
    member = F.transform(line, lambda i: place(i, own, outside & (i == own), F.lit(True)))
    asking = F.transform(F.filter(line, lambda i: outside & (i != own)), lambda i: place(own, i, F.lit(True), F.lit(False)))
    placed = rows.withColumn("at", F.explode(F.concat(member, asking)))
    return placed.select("class", "group", "at.asks", "at.member", F.xxhash64("list", "at.row", "at.column").alias("cell"))


def _links_still_missing(docs: DataFrame, lists: DataFrame, classes: DataFrame) -> DataFrame:
    """Links (a, b) that join up classes of different groups in a list of (list, class, group).

    Profiles leave few members that may have a link. Copies meet in many lists, so
    these members are first gathered in families, and each one's whole set is read for
    its family alone.
    """
    spark = docs.sparkSession
    dealt = lambda df, buckets: df.groupBy(F.pmod("cell", F.lit(max(64, buckets))))
    profiles = classes.select("class", "n_shingles", "profile")
    likely = dealt(_laid_out(lists).join(profiles, "class"), lists.count() // _BUCKET_MEMBERS).applyInArrow(_likely_together, "class long, first long")
    families = components(stage_table(spark, likely.distinct(), "likely-members")).toDF("class", "list")
    members = stage_table(spark, families.join(lists.select("class", "group").distinct(), "class"), "likely-families")
    sets = _fetch(docs, stage_table(spark, classes.join(members, "class").select("class", "doc_id"), "wanted-texts"))
    whole = _laid_out(members).join(profiles, "class").join(sets.select("class", "shingles"), "class")
    shingles = members.join(profiles, "class").agg(F.sum("n_shingles")).first()[0] or 0
    return stage_table(spark, dealt(whole, shingles // _BUCKET_KEYS).applyInArrow(_links_in_cells, "a long, b long").distinct(), "missing-links")


def _groups(docs: DataFrame, classes: DataFrame, lists: DataFrame) -> DataFrame:
    """(class, group) of all classes that chains of alike sets connect with others.

    First each list's members meet one of them, which joins up large groups of
    copies. Then those members of a list that are still apart meet each other, so
    no link between groups is missed.
    """
    spark = docs.sparkSession
    profiles = classes.select("class", "n_shingles", "profile")
    groups = components(_alike(docs, classes, _met(_pivot_pairs(lists, classes), profiles, _may_be_alike))).toDF("class", "group")
    grouped = lists.join(groups, "class", "left").withColumn("group", F.coalesce("group", "class"))
    apart = grouped.groupBy("list").agg(F.min("group").alias("g"), F.max("group").alias("h")).where("g <> h")
    left = stage_table(spark, grouped.join(apart, "list", "left_semi"), "open-segments")
    more = _links_still_missing(docs, left, classes)
    return groups if more.isEmpty() else components(groups.union(more)).toDF("class", "group")


def group_near_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text; other columns are ignored).

    Texts are linked if their sets of five-word shingles are alike; a text of fewer
    words has one shingle. A component is all that links reach, named by its smallest
    doc_id. Null texts and texts without words have no shingles and stand alone.
    Repeated rows count as copies.
    """
    spark = docs.sparkSession
    described = _describe(docs)
    rows = described.where("part IS NULL").select("doc_id", "n_shingles", "class")
    shingles = rows.agg(F.sum("n_shingles")).first()[0] or 0
    # A set has keys for up to half of its shingles.
    postings = _postings(docs, _counts(described), buckets=max(16, shingles // 2 // _BUCKET_KEYS))
    lists = stage_table(spark, postings.groupBy("bucket").applyInArrow(_shared, "list long, class long").distinct(), "shared-segments")
    classes = (
        described.join(lists.groupBy("class").agg(F.count("*").alias("lists")), "class").groupBy("class")
        .agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n_shingles", "profile", "lists")))
    )
    group = _groups(docs, stage_table(spark, classes, "shared-classes"), lists)
    grouped = stage_table(spark, rows.join(group, "class", "left").withColumn("group", F.coalesce("group", "class")), "grouped-docs")
    smallest = grouped.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "group", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
