"""Texts, token ids and vectors in the forms that training reads, each against a plain rebuild."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from labrev.llm import idfiles, infill, quantize, queries
from tests.conftest import data_dir

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", "  ", "a", " a b\n", "é ü \U0001f642\t\tx", "has <P> inside", "<", "ends with <S", "<S >", "x" * 70_000, " ".join(["word"] * 30_000)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rearranged(doc_id, text):
    """The expected row, from the definition, one text at a time."""
    text = text or ""
    units = UNIT.findall(text)
    assert "".join(units) == text
    digest = sha(f"42:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, sha(text), sha(text)
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h4 % 100 < 80 else "psm"
    made = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), sha(made), sha(text)


def folder_with(tmp_path, name, df):
    df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def odd_documents(spark):
    rows = [(i, t, "clash") for i, t in enumerate(ODD_TEXTS * 8)] + [(None, "no id here", "x"), (3, "a", "x"), (3, "a", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, form string")


def test_texts_are_cut_and_restored(spark, tmp_path):
    docs = odd_documents(spark)
    found = [tuple(r) for r in queries.rearrange_documents(spark, folder_with(tmp_path, "documents", docs)).collect()]
    expected = [(r.doc_id, *rearranged(r.doc_id, r.text)) for r in docs.collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert {form for _, _, form, *_ in found} == {"plain", "psm", "spm"}


def test_all_documents_of_a_table_are_rearranged(spark):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").collect()}
    found = queries.rearrange_documents(spark, data_dir("odd")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == {i: rearranged(i, t) for i, t in docs.items()}


@pytest.mark.parametrize("vocabulary", [2, 3, 1000, 50257, 1 << 17, (1 << 32) - 1])
def test_ids_are_packed_in_the_fewest_bits(vocabulary):
    ids = np.random.default_rng(1).integers(vocabulary, size=1001).astype(np.uint32)
    width = idfiles.width_of(vocabulary)
    data = idfiles.pack(ids, width)
    assert 2 ** (width - 1) < vocabulary <= 2**width and len(data) == -(-1001 * width // 8)
    assert (idfiles.unpack(data, width)[:1001] == ids).all()


def test_ids_beyond_the_vocabulary_are_refused():
    with pytest.raises(ValueError, match="more than 3 bits"):
        idfiles.pack(np.array([8], np.uint32), 3)


def test_token_files_hold_all_documents_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(idfiles, "BLOCK_IDS", 64)
    monkeypatch.setattr(idfiles, "FILE_IDS", 5000)
    monkeypatch.setattr(idfiles, "READ_IDS", 300)
    docs = odd_documents(spark)
    found = queries.store_token_ids(spark, folder_with(tmp_path, "documents", docs)).collect()
    own, start, expected = Tokenizer.from_file(queries.tokenizer_file()), 0, []
    for r in sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0)):
        ids = np.array([*own.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((r.doc_id, len(ids), zlib.crc32(ids.tobytes())))
    found.sort(key=lambda r: r.start)
    for r in found:
        assert r.start == start
        start += r.n_tokens
    # Rows with the same id may stand in any order.
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in found), key=str) == sorted(expected, key=str)
    assert [r.doc_id for r in found] == [doc_id for doc_id, *_ in expected]


def test_any_span_of_a_file_is_read_alone(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(idfiles, "BLOCK_IDS", 8)
    ids = np.arange(100, dtype="<u4")
    rows = spark.createDataFrame([(1, bytearray(ids[:60].tobytes())), (2, None), (3, bytearray(ids[60:].tobytes()))], "doc_id long, token_ids binary")
    files = idfiles.write_ids(rows.coalesce(1), str(tmp_path / "ids"), 100, end=None).collect()
    system, root = idfiles._open(str(tmp_path / "ids"))
    with system.open_input_file(f"{root}/{files[0].name}") as f:
        reader = idfiles.IdReader(f)
        assert reader.width == 7 and reader.ends.tolist() == [60, 60, 100]
        assert all((reader.ids(a, b) == ids[a:b]).all() for a, b in [(0, 100), (7, 9), (8, 16), (63, 64), (99, 100), (5, 5)])


def coded_by_brute_force(rows):
    """Codes, errors, label sums and the codebooks' digest, from the definition with whole Python numbers."""
    kept = sorted((i, [int(np.floor(256 * float(x))) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and np.isfinite(x) for x in v))
    width = len(kept[0][1]) // 16
    cut = np.array([v for _, v, _ in kept], dtype=np.int64).reshape(len(kept), 16, width)
    books = [cut[:64, p].copy() for p in range(16)]
    assign = lambda p: ((cut[:, p, None] - books[p][None]) ** 2).sum(axis=2)
    for _ in range(2):
        for p in range(16):
            own = assign(p).argmin(axis=1)
            for e in set(own.tolist()):
                books[p][e] = cut[own == e, p].sum(axis=0) // (own == e).sum()
    near = [assign(p) for p in range(16)]
    own, error = np.stack([d.argmin(axis=1) for d in near], axis=1), sum(d.min(axis=1) for d in near)
    total = defaultdict(int)
    for (_, _, label), e in zip(kept, error.tolist(), strict=True):
        total[label] += e
    digest = sha(",".join(str(x) for book in books for x in book.ravel().tolist()))
    return sorted((i, "".join(f"{c:02x}" for c in codes), e, total[label], digest) for (i, _, label), codes, e in zip(kept, own.tolist(), error.tolist(), strict=True))


def test_vectors_are_coded_as_by_brute_force(spark):
    found = queries.compress_embeddings(spark, data_dir("odd")).collect()
    rows = spark.read.parquet(f"{data_dir('odd')}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    assert sorted(map(tuple, found)) == coded_by_brute_force(rows)


@pytest.mark.parametrize("n", [0, 1, 40, 300])
def test_few_odd_and_repeated_vectors(spark, tmp_path, n):
    rng = np.random.default_rng(n)
    rows = [(i, [float(x) for x in np.round(rng.normal(size=32) * 3, i % 3)], None if i % 3 else 1) for i in range(n)]
    rows += [(1000 + i, rows[0][1], 2) for i in range(n // 2)]
    odd = [(-1, None, 1), (-2, [float("nan")] * 32, 1), (-3, [None] * 32, 1), (-4, [float("inf")] * 32, None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = queries.compress_embeddings(spark, folder_with(tmp_path, "embeddings", table)).collect()
    assert sorted(map(tuple, found)) == (coded_by_brute_force(rows) if n else [])


def test_only_contenders_of_a_cell_are_compared_and_always_suffice():
    rng = np.random.default_rng(4)
    cells, rows = quantize.Cells(rng.integers(-50, 50, (64, 4))), rng.integers(-90, 90, (5000, 4))
    own, distance = cells.nearest(rows)
    every = ((rows[:, None] - cells.entries) ** 2).sum(axis=2)
    assert (own == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert np.mean([m.sum() for m in cells.memo.values()]) < 32


def test_codes_stand_for_vectors_near_the_coded_ones(spark):
    vectors = spark.read.parquet(f"{data_dir('sf0.01')}/embeddings.parquet").where("embedding IS NOT NULL")
    books = quantize.fit(vectors)
    for r in quantize.decode(quantize.encode(vectors, books), books).limit(20).collect():
        scaled = np.floor(np.array(r.embedding, float) * 256)
        assert ((scaled - np.array(r.decoded) * 256) ** 2).sum() == r.error


def test_empty_tables(spark, tmp_path):
    folder_with(tmp_path, "documents", odd_documents(spark).where(F.lit(False)))
    assert queries.rearrange_documents(spark, str(tmp_path)).count() == queries.store_token_ids(spark, str(tmp_path)).count() == 0
