"""The corpus jobs over a folder of tables: each reads whole tables and applies one operator of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm import (
    id_files, language_model, licences, mixing, near_duplicates, order_minhash, packing, quality, shared_passages, warc)
from tillpoint.llm.tokens import default_vocabulary


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def token_id_files(spark: SparkSession, tables: str) -> DataFrame:
    """Encode all documents into token id files and report each document's place, length and checksum there."""
    return id_files.token_id_files(_table(spark, tables, "documents"), default_vocabulary())


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, tables, "documents"), default_vocabulary())


def near_duplicates_of_word_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Find documents that share at least 80 % of their distinct pairs of neighbouring words."""
    return near_duplicates.near_duplicates(_table(spark, tables, "documents"), words=2, percent=80)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measure every document and judge it against its own language and source."""
    docs = _table(spark, tables, "documents").select("doc_id", "lang", "source", "text")
    return quality.keep_good(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def fingerprints_under_edits(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint all documents and compare each with an edited version of itself and with its neighbour."""
    return order_minhash.fingerprints_under_edits(_table(spark, tables, "documents"))


def licences_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Name the licences that each document states."""
    return licences.recognise_licences(_table(spark, tables, "documents"))


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages and report the records found in the archives."""
    return warc.archive_round_trip(_table(spark, tables, "pages")).drop("url")


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Mix all documents so that small sources gain weight but none goes more than twice."""
    docs = _table(spark, tables, "documents")
    return mixing.mix_sources(docs).select("doc_id", "source", "mix_pass", "mix_weight", "mix_position")


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document by a model of all the others."""
    return language_model.score_documents(_table(spark, tables, "documents"), default_vocabulary())


def documents_without_shared_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove from every document the passages of 50 words that an earlier one has, and hash what is left."""
    left = shared_passages.remove_shared_passages(_table(spark, tables, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
