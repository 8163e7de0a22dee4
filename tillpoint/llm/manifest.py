"""A manifest of hashes over a data set, by which any single document can be proved to belong to it unchanged.

Every document is hashed. In each source, in ``doc_id`` order, every three neighbours are hashed into one node, and so on
until one is left; the sources' last nodes are hashed together in the same way into the root. Whoever knows the root can
check a document with a proof of a few hashes: those of its neighbours on each level on the way up.

Storing all levels is not needed. Only the documents' hashes and every sixth level above are written, in aligned blocks
of 729 nodes. A proof hashes the levels between again from the block below, takes the neighbours, and forgets the rest.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.files import new_folder
from tillpoint.llm.words import map_batches
from tillpoint.operators.ordering import global_row_number

FAN, STORED_EVERY = 3, 6
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: ``tree`` is a source's place among the sources; the tree over all of them has this number.
TOP = -1


@dataclass(frozen=True)
class Manifest:
    """Where the stored levels lie, lowest first: those of the sources' trees, and those of the tree over them.

    ``every`` levels one is stored; ``root`` is a table with the root.
    """

    documents: list[str]
    sources: list[str]
    root: str
    every: int


def document_hash(fields: Sequence[str] = FIELDS) -> Column:
    """SHA-256 of a row's fields, each as its UTF-8 length, a colon and its value, or ``-`` for null."""
    value = lambda name: F.col(name).cast("string")
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(value(f)).cast("string"), F.lit(":"), value(f)), F.lit("-")) for f in fields)), 256)


def _levels(nodes: list[str], size: int, most: int) -> list[list[str]]:
    """A block's nodes and up to ``most`` levels above them; ``size``: nodes of the whole tree on the block's level."""
    levels = [nodes]
    while size > 1 and len(levels) <= most:
        nodes = [sha256("".join(nodes[i : i + FAN]).encode()).hexdigest() for i in range(0, len(nodes), FAN)]
        levels.append(nodes)
        size = -(-size // FAN)
    return levels


NODES = "tree long, place long, size long, id long, node string"


def _tops(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The node that each block comes to, as a node of the next stored level."""
    schema = pa.schema([("tree", pa.int64()), ("place", pa.int64()), ("size", pa.int64()), ("id", pa.int64()), ("node", pa.string())])
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            top = _levels([n["node"] for n in row["nodes"]], row["size"], most)[-1][0]
            yield pa.RecordBatch.from_pylist([{"tree": row["tree"], "place": row["block"], "size": -(-row["size"] // FAN**most), "node": top}], schema)


def _store(nodes: DataFrame, largest: int, folder: str, every: int) -> tuple[list[str], DataFrame]:
    """Write ``nodes`` and every so many levels above in blocks; returns the tables' paths and each tree's last node."""
    stored, block = [], FAN**every
    while not stored or largest > 1:
        stored.append(f"{folder}-{len(stored)}")
        (nodes.groupBy("tree", "size", F.expr(f"place div {block}").alias("block"))
         .agg(F.sort_array(F.collect_list(F.struct("place", "id", "node"))).alias("nodes")).write.parquet(stored[-1]))
        nodes = map_batches(nodes.sparkSession.read.parquet(stored[-1]), functools.partial(_tops, most=every), NODES)
        largest = -(-largest // block)
    return stored, nodes


def write_manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, every: int = STORED_EVERY) -> Manifest:
    """Hash all rows of ``docs`` (``doc_id``, ``source`` and the other ``fields``) and store every so many levels of the trees.

    A null source is a source of its own and comes first, as does a null ``doc_id``; rows of equal ids go by their
    hashes. Columns other than ``fields`` are ignored. An empty table has no root and gives no proofs.
    """
    folder = new_folder(docs.sparkSession, "manifest")
    hashed = docs.select(F.col("source").alias("source"), F.col("doc_id").cast("long").alias("id"), document_hash(fields).alias("node"))
    ordered = global_row_number(hashed, ["source", "id", "node"], "number")
    trees = ordered.groupBy("source").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    trees = global_row_number(trees, ["source"], "tree").withColumn("tree", F.col("tree") - 1)
    count, largest = trees.agg(F.count("*"), F.max("size")).first()
    trees = trees.withColumnRenamed("source", "of")
    leaves = ordered.join(trees, F.col("source").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("number") - F.col("first")).alias("place"), "size", "id", "node")
    documents, subroots = _store(leaves, largest or 1, f"{folder}/documents", every)
    over = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(count).cast("long").alias("size"), "id", "node")
    sources, root = _store(over, count, f"{folder}/sources", every)
    root.write.parquet(f"{folder}/root")
    return Manifest(documents, sources, f"{folder}/root", every)


PROVED = "tree long, place long, id long, node string, subroot string, root string, proof array<array<string>>"


def _proofs(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """For each node of a block, the neighbours on every level up to the block's top, and then those of the top."""
    schema = pa.schema([("tree", pa.int64()), ("place", pa.int64()), ("id", pa.int64()), ("node", pa.string()), ("subroot", pa.string()),
                        ("root", pa.string()), ("proof", pa.list_(pa.list_(pa.string())))])
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            levels = _levels([n["node"] for n in row["nodes"]], row["size"], most)
            above = [row["proof"]]
            for level in reversed(levels[:-1]):
                above = [[["".join(level[at - at % FAN : at]), "".join(level[at + 1 : at - at % FAN + FAN])], *above[at // FAN]]
                         for at in range(len(level))]
            yield pa.RecordBatch.from_pylist(
                [{"tree": row["tree"], **n, "subroot": row["subroot"], "root": row["root"], "proof": p} for n, p in zip(row["nodes"], above)], schema)


def read_proofs(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """One row per document of the manifest: ``doc_id``, ``leaf`` (its hash), ``subroot`` (its source's), ``root`` and ``proof``.

    ``proof`` has for each level, from the document up, the joined hashes of the neighbours before and of those after.
    """
    nothing = F.array().cast("array<array<string>>").alias("proof")
    known = spark.read.parquet(manifest.root).select("tree", "place", F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"), nothing)
    for stored in (manifest.sources, manifest.documents):
        for path in reversed(stored):
            blocks = spark.read.parquet(path).withColumnRenamed("block", "place")
            known = map_batches(blocks.join(known, ["tree", "place"]), functools.partial(_proofs, most=manifest.every), PROVED)
        if stored is manifest.sources:
            known = known.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("node").alias("subroot"), "root", "proof")
    return known.select(F.col("id").alias("doc_id"), F.col("node").alias("leaf"), "subroot", "root", "proof")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a document's hash and its proof lead to; the document is unchanged if it is the manifest's."""
    return F.aggregate(proof, leaf, lambda own, level: F.sha2(F.concat(level[0], own, level[1]), 256))
