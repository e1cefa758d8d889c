"""The corpus operators applied to the tables of one folder, each with its production settings.

Every function takes the session and a folder of Parquet tables and returns one
row for each row of the table it works on, unless its text says otherwise.
"""

from __future__ import annotations

import hashlib
import os
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labrev.llm import ann, bpe, chat, decontaminate, idfiles, infill, langid, near, pii, quantize, repeats, sharding, warc
from labrev.session import shared_dir, stage_table

SHARDS = 16


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, alike in source, language and length."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = _table(spark, folder, "documents")
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "source", "lang")
    dimensions = {
        "source": sharding.text_position(F.col("source")),
        "lang": sharding.text_position(F.col("lang")),
        "length": F.log2("size"),
        "age": F.col("doc_id"),
    }
    return sharding.kd_shards(sized, "size", dimensions, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the plain kinds, and all spans."""
    found = pii.find_pii(_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("pii", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    return found.select(
        "doc_id",
        *(count(kind) for kind in pii.BASE_KINDS),
        F.sha2(pii.span_text(base), 256).alias("base_sha256"),
        pii.span_text(F.col("pii")).alias("spans"),
        F.array_max(F.transform("pii", lambda s: s["score"])).alias("top_score"),
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out quarter."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(langid.held_out(F.col("doc_id")), F.lit(False))
    model = langid.fit(docs.where(~held_out))
    return langid.predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from WARC archives that hold equal payloads only once."""
    archives = f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    pages = warc.mark_revisits(_table(spark, folder, "pages").select("page_id", "url", "html"))
    index = stage_table(spark, warc.write_archives(pages, archives), "archive-index")
    return warc.read_records(index, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def digest_chats(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """Format all turns, read them back from ids and masks, and digest each conversation."""
    tokenizer = bpe.read_tokenizer(tokenizer_path)
    turns = chat.format_turns(conversations.select("conv_id", "turn", "role", "text"), tokenizer)
    return chat.digest_conversations(chat.read_turns(turns.select("conv_id", "turn", "token_ids", "loss_mask"), tokenizer))


def tokenizer_file() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids and the text they decode to, as counts and digests."""
    return token_digests(_table(spark, folder, "documents").select("doc_id", "text"), bpe.read_tokenizer(tokenizer_file()))


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    ids = bpe.encode(docs, tokenizer).select("doc_id", "token_ids")
    return bpe.decode(ids, tokenizer).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = decontaminate.find_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest rows of every hundredth embedding, one row for each neighbour."""
    vectors = _table(spark, folder, "embeddings")
    return ann.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near.group_near_copies(_table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the bytes of passages that occur more than once, as counts and a digest."""
    cleaned = repeats.remove_repeats(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def rearrange_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in its form for fill-in-the-middle training, and as restored from it, as digests."""
    made = infill.rearrange(_table(spark, folder, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("infill", 256).alias("output_sha256"),
        F.sha2(infill.restore(F.col("infill"), F.col("form")), 256).alias("restored_sha256"),
    )


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Where the token ids of every document stand in packed files, as read back from these."""
    tokenizer = bpe.read_tokenizer(tokenizer_file())
    target = f"{shared_dir(spark)}/token-ids-{uuid.uuid4().hex}"

    def encode(texts: pa.Array) -> pa.Array:
        own = bpe.codec(tokenizer)
        return bpe.in_parts(texts, lambda t: own.encode(t or "").tobytes(), pa.binary())

    # The texts are put in order before they are encoded, as sorting into ranges reads its input twice.
    docs = idfiles.in_order(_table(spark, folder, "documents").select("doc_id", "text"))
    vocabulary = len(bpe.codec(tokenizer).token_bytes)
    files = stage_table(spark, idfiles.write_ids(docs, target, vocabulary, ids="text", encode=encode), "token-files")
    return idfiles.read_ids(files, target).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A code of 16 bytes for every embedding, and its error alone and with all of the same label."""
    vectors = _table(spark, folder, "embeddings")
    books = quantize.fit(vectors)
    coded = stage_table(spark, quantize.encode(vectors, books).select("vec_id", "label", "code", "error"), "vector-codes")
    of_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(books.text().encode()).hexdigest()
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
