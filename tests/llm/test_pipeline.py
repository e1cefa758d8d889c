"""The stages of the corpus pipeline on rows that are easily lost or kept by mistake."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, *rows):
    return spark.createDataFrame([(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows], DOCUMENT)


def test_unlabelled_documents_stay_if_they_have_letters(spark):
    docs = documents(spark, (1, "plain words"), (2, "12 34 !"), (3, None), (4, ""), (5, "日本"), (None, "x"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 5, None}


def test_languages_are_told_by_reading_each_text_once(spark):
    docs = spark.createDataFrame([(i, text, lang, "web", len(text)) for i, (text, lang) in enumerate([("abc", "x"), ("klm", "y")] * 8)], DOCUMENT)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert kept.count() == 16


def test_one_of_each_group_stays_whatever_its_id(spark):
    copied, alone, other = (" ".join(f"{word}{i}" for i in range(30)) for word in ("copied", "alone", "other"))
    docs = documents(spark, (7, copied), (7, copied), (None, copied), (9, copied), (None, alone), (3, other), (3, alone + " " + other))
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(7, copied), (None, alone), (3, other), (3, alone + " " + other)])


def test_only_leaks_are_dropped_whatever_their_id(spark, tmp_path):
    leak = " ".join(f"item{i}" for i in range(12))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(spark, (None, f"so {leak}"), (None, "clean"), (4, leak), (4, "clean too"))
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(r.text for r in kept.collect()) == ["clean", "clean too"]
