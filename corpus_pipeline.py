"""Prepare a folder's documents for training: one stage after another, each stored before the next.

``run(spark, folder)`` reads the documents table and returns the last stage's rows. The
stages before the fourth store texts with personal data in them under the shared folder
(``staged/``); delete that folder after a run if these may not stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labrev.llm import bpe, decontaminate, langid, near, pii
from labrev.llm.queries import tokenizer_file
from labrev.session import stage_table


#: Words of benchmark text that make a document a leak.
LEAKED_WORDS = decontaminate.WINDOW_WORDS


#: Rows that go to Python at once. Spark's default holds so many long texts in memory several times.
BATCH_ROWS = 1000


def _in_small_batches(spark: SparkSession) -> None:
    """Set the session to BATCH_ROWS, as a stage's result is computed after its function ends."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give documents without a label their predicted language; drop those that are null or have no letter."""
    _in_small_batches(spark)
    model = langid.fit(docs.where(~F.coalesce(langid.held_out(F.col("doc_id")), F.lit(False))))
    if not model.languages:  # without labels no language can be told, but letters can
        return docs.where(langid.has_letter(F.col("text")))
    told = docs.withColumn("_language", langid.best_language(F.col("text"), model)["lang_pred"])
    return told.where(F.col("_language") != langid.UNKNOWN).withColumn("lang", F.coalesce("lang", "_language")).select(*docs.columns)


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a number for each row in ``_row``, as ids may be missing or repeated.

    They are stored, so that a row has the same number each time it is read.
    """
    _in_small_batches(spark)
    return stage_table(spark, docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Of repeated rows one stays. A document without id stays if no copy has one.
    """
    rows = _numbered(spark, docs)
    groups = near.group_near_copies(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first)
    return rows.join(kept.select("first._row"), "_row", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items of LEAKED_WORDS or more together.

    So an item of a few common words does not cost the documents that happen to have them.
    """
    rows = _numbered(spark, docs)
    found = decontaminate.find_overlap(rows.select(F.col("_row").alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return rows.join(found.where(F.col("n_hit") >= LEAKED_WORDS).select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind; every document stays."""
    clean = pii.redact(pii.find_pii(docs, into="_spans"), spans="_spans")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its token ids, and check that they decode to its text."""
    _in_small_batches(spark)
    tokenizer = bpe.read_tokenizer(tokenizer_file())
    decoded = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    return decoded.select(
        "doc_id", "lang", "source", "token_ids",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(spark, stage(spark, docs, folder), name)
    return docs
