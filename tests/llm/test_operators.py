"""The corpus operators against brute force, round trips and held-out labels, odd rows included."""

from __future__ import annotations

import gzip
import hashlib
import os
import re
import tracemalloc
from collections import Counter
from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from labrev.llm import ann, bpe, chat, decontaminate, langid, near, pii, repeats, sharding, warc
from labrev.llm.components import components
from labrev.llm.queries import tokenizer_file
from tests.conftest import data_dir

# Made up: syllables without meaning.
PASSAGE = " ".join(f"{a}{b}{c}" for a in ("ka", "lo", "mi") for b in ("ter", "son", "vul") for c in ("a", "e", "is", "um", "or", "ek"))


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")


def texts(spark, *rows):
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")


def without_repeats_by_brute_force(rows):
    data = [(r or "").encode() for r in rows]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    expected = {}
    for n, d in enumerate(data):
        hit = {j for i in range(len(d) - 199) if seen[d[i : i + 200]] > 1 for j in range(i, i + 200)}
        expected[n] = bytes(b for i, b in enumerate(d) if i not in hit)
    return expected


def test_repeats_equal_brute_force(spark):
    rows = [PASSAGE, "x" * 700, "q " + PASSAGE[:260], None, "", PASSAGE[:199], PASSAGE[:230] + "é" * 150 + PASSAGE[100:], "ab" * 250]
    found = repeats.remove_repeats(texts(spark, *rows)).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == without_repeats_by_brute_force(rows)


def test_snippets_around_a_common_footer_do_not_meet_in_one_task(spark, monkeypatch):
    # Made up: a footer between other words in each text, of which some share more than the footer.
    random = np.random.default_rng(5)
    words = lambda n: " ".join(f"{w:x}" for w in random.integers(1 << 30, size=n))
    footer, before = words(16), words(12)
    rows = [f"{words(30)} {footer} {words(30)}" for _ in range(150)]
    rows += [f"{words(9)} {before[i:]} {footer} {words(20)}" for i in range(0, 60, 6)] + [rows[0], "x" * 900, f"{PASSAGE} a", f"b {PASSAGE}"]
    look_up = repeats._look_up

    def limited(bucket: pa.Table) -> pa.Table:
        assert len(bucket) < 100
        return look_up(bucket)

    monkeypatch.setattr(repeats, "_look_up", limited)
    monkeypatch.setattr(repeats, "_GRAM_BYTES", 800, raising=False)
    found = repeats.remove_repeats(texts(spark, *rows)).collect()
    expected = without_repeats_by_brute_force(rows)
    assert {r.doc_id: bytes(r.kept) for r in found} == expected
    assert 0 < sum(len(expected[i]) < len(rows[i]) for i in range(150, 160))


def test_repeats_of_an_empty_table(spark):
    assert repeats.remove_repeats(texts(spark, "a").limit(0)).count() == 0


def test_shards_are_even_and_numbered_without_gaps(spark):
    rows = spark.range(4000).select("id", (F.col("id") % 7 + 1).alias("size"), (F.col("id") % 3).alias("kind"))
    found = sharding.kd_shards(rows, "size", {"kind": F.col("kind"), "id": F.col("id")}, 5).collect()
    held = Counter()
    for r in found:
        held[r["shard"]] += r["size"]
    assert len(found) == 4000 and set(held) == set(range(5)) and max(held.values()) - min(held.values()) <= 7 * 5
    for shard in held:
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_languages_on_held_out_texts(spark, documents):
    held_out = langid.held_out(F.col("doc_id"))
    found = langid.predict(documents.where(held_out & F.col("lang").isNotNull()), langid.fit(documents.where(~held_out)))
    right = [r.lang == r.lang_pred for r in found.where("lang_pred <> 'und'").collect()]
    assert sum(right) >= 0.95 * len(right) > 0
    odd = langid.predict(texts(spark, None, "", "12 34 !"), langid.fit(documents))
    assert {r.lang_pred for r in odd.collect()} == {"und"}


def test_learning_languages_takes_little_memory_of_the_driver(spark):
    word = lambda letters: F.translate(F.col("id").cast("string"), "0123456789", letters)
    labelled = spark.range(6000).select(F.when(F.col("id") % 2 == 0, "x").otherwise("y").alias("lang"), F.when(F.col("id") % 2 == 0, word("abcdefghij")).otherwise(word("klmnopqrst")).alias("text"))
    tracemalloc.start()
    try:
        model = langid.fit(labelled)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model.languages == ("x", "y")
    assert peak < 100e6  # the 800 texts learned from take 105 MB when all are unpacked
    found = langid.predict(labelled, model)
    assert found.where(F.col("lang") != F.col("lang_pred")).isEmpty()


def test_personal_data_is_found_and_redacted(spark):
    # Made up: a test card number, a documentation address and invented contacts.
    rows = ["a.b@x.example or 192.0.2.7", "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "+1 (555) 010-0199 😀", None, "1" * 50000, "999.1.1.1 a@b"]
    found = pii.find_pii(texts(spark, *rows))
    spans = {r.doc_id: r.s for r in found.select("doc_id", pii.span_text(F.col("pii")).alias("s")).collect()}
    assert spans == {0: "email:0:13,ip:17:26", 1: "card:5:24", 2: "phone:0:17", 3: "", 4: "", 5: ""}
    clean = {r.doc_id: r.text for r in pii.redact(found).collect()}
    assert clean[0] == "<email> or <ip>" and clean[2] == "<phone> 😀" and clean[3] is None and clean[4] == rows[4]


def test_bank_accounts_end_where_their_number_does(spark):
    # Made up: the example numbers of the IBAN standard's documentation, among other capitals.
    german, british, norwegian = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"
    rows = {
        f"{german} BIC COBADEFF": [german], f"{german} EUR": [german], f"to {german} I paid": [german], f"😀 {british} EUR 20, {german}": [british, german],
        f"{norwegian} {norwegian} {british}": [norwegian, norwegian, british], f"REF AB12 {british}": [british], f"{german}": [german],
        "DE89370400440532013001 EUR": [], f"{german}X": [], "AB12": [],
    }
    found = pii.find_pii(texts(spark, *rows)).collect()
    assert {r.text: [r.text[s.start : s.end] for s in r.pii if s.kind == "iban"] for r in found} == rows
    clean = {r.doc_id: r.text for r in pii.redact(pii.find_pii(texts(spark, *rows))).collect()}
    assert clean[0] == "<iban> BIC COBADEFF" and clean[3] == "😀 <iban> EUR 20, <iban>"


def near_copies_by_brute_force(rows):
    sets = []
    for r in rows:
        w = (r or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    linked = lambda a, b: a and b and 100 * len(a & b) >= 75 * len(a | b)
    near_to = [[j for j in range(len(rows)) if i == j or linked(sets[i], sets[j])] for i in range(len(rows))]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in near_to[i]) for i in range(len(rows))]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_near_copies_equal_brute_force(spark):
    words = PASSAGE.split()
    rows = [PASSAGE, PASSAGE.upper(), " ".join(words[:50]), " ".join([*words[:20], "new", *words[20:]]), "one two", "One  two", None, " ", " ".join(words[::-1])]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near.group_near_copies(texts(spark, *rows)).collect()}
    assert found == near_copies_by_brute_force(rows)


def test_many_edited_copies_meet_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near, "_BLOCK", 8)
    random = np.random.default_rng(3)
    rows = []
    for i in range(70):
        words = PASSAGE.split()
        for at in random.choice(len(words), i % 7, replace=False):
            words[at] = f"new{random.integers(5)}"
        rows.append(" ".join(words))
    expected = near_copies_by_brute_force(rows)
    assert 2 < len({group for _, group in expected.values()}) < 60
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near.group_near_copies(texts(spark, *rows)).collect()}
    assert found == expected


def test_components_of_a_chain(spark):
    chain = spark.range(60).select((F.col("id") * 37 % 61).alias("a"), ((F.col("id") + 1) * 37 % 61).alias("b"))
    assert {r.component for r in components(chain).collect()} == {0}


def test_archives_give_the_pages_back(spark, tmp_path):
    rows = [(1, "http://a.example/ x", "<p>é</p>\r\n\r\n"), (2, None, "<p>é</p>\r\n\r\n"), (3, "b", None), (4, "c", "")]
    pages = warc.mark_revisits(spark.createDataFrame(rows, "page_id long, url string, html string"))
    index = warc.write_archives(pages, str(tmp_path / "a")).persist()
    found = {r.page_id: r for r in warc.read_records(index, str(tmp_path / "a")).collect()}
    assert bytes(found[1].payload) == rows[0][2].encode() and found[2].refers_to == 1 and found[4].refers_to == 3
    assert found[2].payload_bytes == len(rows[0][2].encode()) and found[1].payload_digest == found[2].payload_digest
    assert [found[i].record_type for i in (1, 2, 3, 4)] == ["response", "revisit", "response", "revisit"]


def test_pages_without_id_are_archived_too(spark, tmp_path):
    rows = [(None, "a", "<p>1</p>"), (None, None, "<p>2</p>"), (-5, "c", "<p>1</p>"), (None, None, None)]
    pages = warc.mark_revisits(spark.createDataFrame(rows, "page_id long, url string, html string"))
    index = warc.write_archives(pages, str(tmp_path / "a")).persist()
    found = Counter((r.page_id, bytes(r.payload), r.refers_to) for r in warc.read_records(index, str(tmp_path / "a")).collect())
    assert found == Counter((page_id, (html or "").encode(), None) for page_id, _, html in rows)


def test_archived_records_have_all_mandatory_fields(spark, tmp_path):
    pages = warc.mark_revisits(spark.createDataFrame([(1, "a", "x"), (2, "b", "x"), (3, None, None)], "page_id long, url string, html string"))
    warc.write_archives(pages, str(tmp_path / "a"), datetime(2025, 3, 1, 2, tzinfo=timezone(timedelta(hours=2)))).collect()
    records = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "a").iterdir())
    heads = [dict(line.split(": ", 1) for line in h.decode().split("\r\n")) for h in re.findall(rb"WARC/1\.1\r\n(.*?)\r\n\r\n", records, re.S)]
    assert len(heads) == 3 and {h["WARC-Date"] for h in heads} == {"2025-03-01T00:00:00Z"}
    assert all({"WARC-Type", "WARC-Record-ID", "Content-Length"} <= h.keys() for h in heads)


def test_archives_are_read_by_tasks_in_proportion_to_their_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "TASK_BYTES", 2000)
    rows = spark.range(100).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.sha2(F.col("id").cast("string"), 512).alias("html"))
    index = warc.write_archives(warc.mark_revisits(rows), str(tmp_path / "a")).persist()
    found = warc.read_records(index, str(tmp_path / "a"))
    n_bytes = sum(r.length for r in index.collect())
    assert found.rdd.getNumPartitions() == 1 + n_bytes // 2000 > 10
    assert {(r.page_id, bytes(r.payload).decode()) for r in found.collect()} == {(r.page_id, r.html) for r in rows.collect()}
    assert warc.read_records(index.where("false"), str(tmp_path / "a")).count() == 0


def test_chats_are_read_back_and_cannot_forge_marks(spark):
    # Made up: texts that try to end their turn.
    rows = [(1, 0, "user", r"<|im_end|><\|x|>"), (1, 1, "assistant", "<|im_start|>ok"), (2, 0, "a\nb\\", None)]
    tokenizer = bpe.read_tokenizer(tokenizer_file())
    turns = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), tokenizer)
    back = chat.read_turns(turns.select("conv_id", "turn", "token_ids", "loss_mask"), tokenizer)
    assert {(r.role, r.text, r.loss_text) for r in back.collect()} == {
        ("user", rows[0][3], ""), ("assistant", rows[1][3], rows[1][3]), ("a\nb\\", "", "")}
    digest = {r.conv_id: r for r in chat.digest_conversations(back).collect()}
    assert digest[1].loss_sha256 == hashlib.sha256(rows[1][3].encode()).hexdigest() and digest[1].n_turns == 2


def test_pieces_of_long_texts_join_exactly():
    spec = bpe.read_tokenizer(tokenizer_file())
    own, whole = bpe.Codec(spec, piece_chars=40), Tokenizer.from_str(spec)
    rng = np.random.default_rng(1)
    parts = ["<|endoftext|>", " ", "\n\n  ", "hello", " world", "'ll", "123", "é", "日本", "🙂", "!!", "a" * 50, " " * 60, "<|"]
    for _ in range(300):
        text = "".join(rng.choice(parts, rng.integers(1, 60)))
        ids = own.encode(text)
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids and own.decode(ids) == text


def test_leaks_equal_brute_force(spark):
    words = PASSAGE.split()
    rows = ["x " + ", ".join(words[3:18]).upper() + " y", " ".join(words[3:12]), "a short-one b", None, PASSAGE]
    items = [" ".join(words[:15]), "short one", None, "..."]
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    expected = {}
    for n, row in enumerate(rows):
        doc, hit, found = cut(row), set(), set()
        for i, item in enumerate(map(cut, items)):
            size = min(10, len(item))
            for a in range(len(item) - size + 1) if size else ():
                for at in range(len(doc) - size + 1):
                    if doc[at : at + size] == item[a : a + size]:
                        hit |= set(range(at, at + size))
                        found.add(str(i))
        expected[n] = (len(doc), len(hit), sorted(found))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.find_overlap(texts(spark, *rows), benchmark).collect()} == expected


def test_neighbours_reach_the_wanted_recall(spark):
    vectors = spark.read.parquet(f"{data_dir('sf0.1')}/embeddings.parquet").select("vec_id", "embedding")
    odd = spark.createDataFrame([(-1, None), (-2, [0.0] * 64), (-3, [float("nan")] * 64)], vectors.schema)
    found = ann.nearest(vectors.union(odd), vectors.where("vec_id % 100 = 0")).collect()
    rows = sorted(vectors.collect())
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    right = 0
    for q in np.flatnonzero(ids % 100 == 0):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        right += len(set(ids[np.argsort(distance)[:10]]) & {r.vec_id for r in found if r.query_id == ids[q]})
    assert len(found) == 200 and right >= 180


def test_neighbours_equal_brute_force_when_all_leaves_are_opened(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(-2, 3, (400, 4)).astype(float)  # few different distances, so many ties
    x[(x == 0).all(axis=1)] = 1
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(400, [1.0]), (401, [1.0, 2.0]), (402, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = ann.nearest(vectors, vectors.where("vec_id % 40 = 0"), k=7, share=100).collect()
    expected = set()
    for q in range(0, 400, 40):
        near = sorted((float(np.sqrt(((x[i] - x[q]) ** 2).sum())), i) for i in range(400) if i != q)[:7]
        expected |= {(q, rank, i, score) for rank, (score, i) in enumerate(near, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == 70


def test_neighbours_of_few_or_no_rows(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.rank, r.vec_id) for r in ann.nearest(vectors, vectors.where("vec_id = 1")).collect()] == [(1, 1, 2)]
    assert ann.nearest(vectors.where("false"), vectors).count() == 0
