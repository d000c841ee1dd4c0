"""The corpus operators applied to whole tables, one function for each.

Each takes a session and the folder of the tables and returns one row for
each document, page or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (compression_rules, decontamination, language_id, language_model, lexical_search,
                          near_duplicates, packing, repeated_passages, sharding, token_alignment, toxicity,
                          vector_duplicates)
from riskloom.llm.common import read_table


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    found = decontamination.benchmark_overlap(read_table(spark, folder, "documents"),
                                              read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        "contaminated")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of eight, its place there, and its shard if a ninth is added."""
    found = sharding.assign_shards(read_table(spark, folder, "documents"))
    return found.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def repeated_passage_digest(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    return repeated_passages.digest(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and offset of every piece of every document."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def compression_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the compression verdict of every document."""
    return compression_rules.compression_verdicts(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "ratio", "bad_chunk_share")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and the one that stays."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document; a fifth of the keys is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = toxicity.toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"),
                                     trains=~held_out)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How predictable every document is to a network trained on the corpus."""
    return language_model.pseudo_likelihoods(read_table(spark, folder, "documents"))


def page_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page, with the text model fitted on labelled documents."""
    return language_id.page_languages(read_table(spark, folder, "pages"), read_table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """How many near-duplicates every embedding has, and its group."""
    return vector_duplicates.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document."""
    return token_alignment.alignment_digest(read_table(spark, folder, "documents"))
