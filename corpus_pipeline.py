"""From raw documents to packed training sequences: quality rules, near-duplicates, source mixture, packing.

Every stage takes (spark, documents, tables folder) and works on all that the stage before it kept. ``run``
writes each stage's result as Parquet in the shared folder, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.files import new_folder
from tillpoint.llm.mixing import mix_sources
from tillpoint.llm.near_duplicates import near_duplicates
from tillpoint.llm.packing import pack_documents
from tillpoint.llm.quality import keep_good
from tillpoint.llm.tokens import default_vocabulary


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return keep_good(docs, with_text=True).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles: that with the smallest ``doc_id``.

    Rows are told apart by a number of their own, stored so that it stays, since a ``doc_id`` may be null or repeated.
    """
    folder = new_folder(spark, "numbered-documents")
    docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text")).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")
    kept = rows.select("row", "document.doc_id").join(groups, "row").groupBy("component_id").agg(F.min(order).alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Every document, those of small sources up to twice, so that sources have their tempered weights."""
    return mix_sources(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("source mixture", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a tables folder."""
    folder = new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
