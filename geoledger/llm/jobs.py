"""Named jobs that apply the text operators to a folder of tables, `<tables_dir>/documents.parquet` first."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.llm import (
    alignment, automata, crf, embeddings, induced, mixing, order_minhash, packing, quality_rules, ranking, scoring, simhash)
from geoledger.session import read_table


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def adaptive_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, limits learned per language and source."""
    return quality_rules.judge(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "symbol_share", "word_length")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash of every document and the least doc_id of its near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def pivotal_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix to source weights takes."""
    return mixing.mix(read_table(spark, tables_dir, "documents"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in windows of 1,024 tokens."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), vocabulary_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "source")


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document because a run of 20 of them also starts earlier."""
    kept = automata.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from every document because a string of 100 of them also starts earlier."""
    kept = induced.remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def masked_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document under a network trained on all of them."""
    return scoring.score_documents(read_table(spark, tables_dir, "documents"))


def preference_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    remainder = F.crc32(F.col("doc_id").cast("string")) % 5
    scored = ranking.classify(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"),
                              train=remainder != 0)
    return scored.select("doc_id", (remainder == 0).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    remainder = F.crc32(F.col("doc_id").cast("string")) % 4
    found = crf.predict_languages(read_table(spark, tables_dir, "documents"), train=remainder != 2)
    return found.select("doc_id", (remainder == 2).alias("held_out"), "lang_pred", "score")


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order MinHash of every document and of its edited text, with their likeness."""
    return order_minhash.fingerprints_with_edits(read_table(spark, tables_dir, "documents"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document, and how usual their links are."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = alignment.align_tokens(read_table(spark, tables_dir, "documents"), vocabulary_path(), pieces)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding vector and the one that represents it."""
    return embeddings.near_duplicates(read_table(spark, tables_dir, "embeddings"))
