"""Jobs over the stored tables: each reads its table, applies one operator and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtrail.llm import (
    exact_copies, fill_middle, filter_audit, jaccard_join, languages, mixing, near_copies, nearest, packing, scoring, token_files, warc,
)
from dealtrail.sources.tables import read_table


def _tokenizer(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def exact_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which one stays."""
    found = exact_copies.exact_copies(read_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes."""
    return mixing.mix_documents(read_table(spark, folder, "documents"))


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and return each document's place and checksum."""
    manifest = token_files.write_token_files(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return token_files.read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    found = near_copies.near_copies(read_table(spark, folder, "documents"), words=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def nearest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest.nearest(vectors.filter("vec_id % 20 = 0"), vectors)


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    known = languages.learn_languages(docs.filter(~held_out))
    return languages.identify(docs, known, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and return every capture as its archive holds it."""
    found = warc.archive_pages(read_table(spark, folder, "pages"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by models of six sevenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return scoring.score_documents(docs, docs.filter(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents connected by links of at least 90% of their three-word shingles."""
    return jaccard_join.similar_documents(read_table(spark, folder, "documents"), words=3, percent=90)


def fill_middle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in its fill-in-the-middle form, with digests of that and of the text restored from it."""
    made = fill_middle.fill_in_middle(read_table(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_middle.restored("output", "form"), 256).alias("restored_sha256"))


def filter_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove in each of their 120 orders, per source."""
    return filter_audit.filter_audit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), filter_audit.quality_filters())
