"""The operators of this package applied to the tables of one folder.

Every function takes (spark, folder) and returns one row per document, page, vector or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from . import (chat_format, decontaminate, embedding_dedup, html_text, mixing, personal_data, repeated_text, sharding, simhash_dedup,
               token_alignment, toxicity, warc, whitening)

SHARDS = 40
MIX_BLOCK_BYTES = 1 << 16


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def utf8_size(text: str):
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's block and slot when its sources are mixed by the root of their size."""
    docs = table(spark, folder, "documents").select("doc_id", "source", (utf8_size("text") + 1).alias("size"))
    shares = mixing.even_shares(docs, "source", F.col("size"))
    return mixing.mix_sources(docs, "source", "doc_id", F.col("size"), shares, MIX_BLOCK_BYTES)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard out of 40 and its slot there, and its shard if there were one more."""
    docs = table(spark, folder, "documents").select(
        "doc_id", (utf8_size("text") + 16).alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    sharded = sharding.assign_shards(docs, "doc_id", SHARDS, slot_col="slot")
    return sharded.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                          sharding.jump_shard("doc_id", SHARDS + 1).alias("grown_shard"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id of its near-duplicates."""
    found = simhash_dedup.near_duplicates(table(spark, folder, "documents"), shingle=4, bits=4)
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that lie in ten-word windows of benchmark items, and those items."""
    found = decontaminate.benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def held_out(key: str):
    """Whether a row is kept from training: a fifth of all ids, by their checksum."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A scorer fitted on labelled documents that are not held out."""
    chosen = (labels.where(~held_out("doc_id")).where(F.col("toxic").isin(0, 1))
              .select(F.col("doc_id").alias("_labelled"), "toxic")
              .orderBy(F.xxhash64("_labelled")).limit(toxicity.SAMPLE_ROWS))
    # The sample's size is bounded, so sending it to every task keeps the texts where they are.
    return toxicity.fit(docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity_model(docs, table(spark, folder, "labels")).add_score(docs, "text", "score")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) formatted for training, with digests of what reads back from the result."""
    return chat_format.read_back(chat_format.format_conversations(turns)).withColumnRenamed("conversation", "conv_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page to WARC archives and returns what reading them back says of each page."""
    path = fresh_dir(spark, "warc")
    warc.write_pages(table(spark, folder, "pages"), path)
    number = "cast(regexp_extract({}, ':(-?[0-9]+)>', 1) as long)"
    return warc.read_chunks(spark, path, payload=False).where("last").select(
        F.expr(number.format("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.expr(number.format("refers_to")).alias("refers_to"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = html_text.extract(table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's number of near-duplicates, their smallest vec_id, and whether it is that one."""
    found = embedding_dedup.near_duplicates(table(spark, folder, "embeddings"), threshold=0.9)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    found = repeated_text.remove_repeats(table(spark, folder, "documents"), length=400)
    return found.select(F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's coordinates on the first 16 principal components, each scaled to unit deviation."""
    return whitening.whiten(table(spark, folder, "embeddings"), components=16).withColumnRenamed("id", "vec_id")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of every document: counts and digest of the certain kinds, and all spans found."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    listed = F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    certain = F.transform(F.filter("spans", lambda s: s["kind"].isin(*personal_data.CERTAIN)),
                          lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    counts = [F.size(F.filter("spans", _is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.CERTAIN]
    return found.select(F.col("id").alias("doc_id"), *counts,
                        F.sha2(F.array_join(certain, ",").cast("binary"), 256).alias("base_sha256"), F.array_join(listed, ",").alias("spans"))


def _is_kind(kind: str):
    return lambda span: span["kind"] == kind


def token_links(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a sentencepiece model line up in every document.

    ``tokenizers`` is the folder of both vocabularies; by default the environment variable TOKENIZER_DIR names it.
    """
    where = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_documents(table(spark, folder, "documents"), os.path.join(where, "byte_bpe_50k.json"),
                                           os.path.join(where, "piece_bpe_32k.model")).withColumnRenamed("id", "doc_id")
