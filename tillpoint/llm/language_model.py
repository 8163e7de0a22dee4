"""Scoring documents by a stupid-backoff bigram model of the whole corpus, computed relationally.

The score of a token is how often it follows the one before, relative to how often that one occurs; a pair seen
nowhere else backs off to the token's own frequency, at a discount. A document's own occurrences do not count
for it, or every document would vouch for itself.

Token pairs are counted in a table partitioned by hash, to which the documents' pairs are joined. So that a
common pair does not travel once for every document, documents are held in blocks of about ``BLOCK_TOKENS``
tokens and each block asks once for each of its pairs. Answers go back to the block, where they are summed per
document. Counts of single tokens are at most as many as the vocabulary has entries and go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.files import new_folder
from tillpoint.llm.tokens import WordEncoder
from tillpoint.llm.words import map_batches, slices

BLOCK_TOKENS = 1 << 20
BACKOFF = 0.4


def _pairs(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each token with the one before it as one number; the first of a document has −1."""
    pairs = np.full(len(ids), -1, np.int64)
    pairs[1:] = (ids[:-1].astype(np.int64) << 32) | ids[1:]
    pairs[starts[:-1][np.diff(starts) > 0]] = -1
    return pairs


def _unpack(ids: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(ids), "<u4"), np.append(0, np.cumsum(sizes))


def store_blocks(docs: DataFrame, vocabulary: str, folder: str) -> DataFrame:
    """Token ids of all documents in blocks, written once so that a task that runs again cannot deal them anew."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, block = WordEncoder(vocabulary), TaskContext.get().partitionId() << 32
        press = zstandard.ZstdCompressor(level=1)
        docs, sizes, held, total = [], [], [], 0
        flush = lambda: pa.RecordBatch.from_pydict({
            "block": [block], "docs": [docs], "sizes": [np.concatenate(sizes)], "ids": [press.compress(np.concatenate(held).tobytes())]},
            pa.schema([("block", pa.int64()), ("docs", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("ids", pa.binary())]))
        for batch in batches:
            for part in slices(batch, "text"):
                ids, starts = encoder.encode(part.column("text"))
                docs += part.column("doc_id").to_pylist()
                sizes.append(np.diff(starts))
                held.append(ids)
                total += len(ids)
                if total >= BLOCK_TOKENS:
                    yield flush()
                    docs, sizes, held, total, block = [], [], [], 0, block + 1
        if docs:
            yield flush()

    map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), rows,
                "block long, docs array<long>, sizes array<long>, ids binary").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def score_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document ``n_tokens``, ``log_score`` (sum of the natural logarithms of its tokens' scores) and
    ``perplexity`` (null without tokens): low for text like the rest of the corpus, high for text unlike it.

    Every row is scored as a document of its own, also those whose ``doc_id`` is null or repeated. Null and empty texts
    have no tokens and score 0, rows that repeat a document vouch for one another, an empty table gives no rows, other
    columns are ignored.
    """
    blocks = store_blocks(docs, vocabulary, f"{new_folder(docs.sparkSession, 'language-model')}/blocks")

    def count(batches: Iterator[pa.RecordBatch], pairs: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, sizes, packed in zip(*(batch.column(c) for c in ("block", "sizes", "ids"))):
                ids, starts = _unpack(packed.as_py(), sizes.values.to_numpy())
                keys, n = np.unique(_pairs(ids, starts) if pairs else ids, return_counts=True)
                keep = slice(int(pairs and len(keys) and keys[0] < 0), None)
                yield pa.RecordBatch.from_pydict({"key": keys[keep].astype(np.int64), "block": np.full(len(keys[keep]), block.as_py()), "n": n[keep]})

    slim, fields = blocks.select("block", "sizes", "ids"), "key long, block long, n long"
    single = map_batches(slim, lambda b: count(b, False), fields).groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    singles = np.zeros(int(max(single.column("key").to_pylist(), default=0)) + 1, np.int64)
    singles[single.column("key").to_numpy()] = single.column("n").to_numpy()
    # The count table and the pairs joined to it share this one exchange.
    asked = map_batches(slim, lambda b: count(b, True), fields).repartition("key")
    table = asked.groupBy("key").agg(F.sum("n").alias("total"))
    answers = asked.join(table, "key").where("total > n").select("block", "key", (F.col("total") - F.col("n")).alias("elsewhere"))

    def score(answered: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        for row in held.to_pylist():
            sizes = np.array(row["sizes"], np.int64)
            ids, starts = _unpack(row["ids"], sizes)
            doc = np.repeat(np.arange(len(sizes)), sizes)
            own = lambda codes: np.unique(doc * (int(codes.max(initial=0)) + 1) + codes, return_inverse=True, return_counts=True)[1:]
            keys, code, inside = np.unique(_pairs(ids, starts), return_inverse=True, return_counts=True)
            which, mine = own(code)
            known = answered.column("key").to_numpy()
            order = np.argsort(known)
            elsewhere = np.zeros(len(keys), np.int64)
            elsewhere[np.searchsorted(keys, known[order])] = answered.column("elsewhere").to_numpy()[order]
            pairs = np.where(keys[code] < 0, 0, (elsewhere + inside)[code] - mine[which])
            which, mine = own(ids.astype(np.int64))
            others = np.maximum(singles[ids] - mine[which], 0)
            before = np.maximum(np.append(0, others[:-1])[: len(ids)], 1)
            rest = np.maximum(singles.sum() - sizes[doc], 1)
            # A token seen nowhere else counts half.
            backed = np.where(keys[code] < 0, 1.0, BACKOFF) * np.maximum(others, 0.5) / rest
            logs = np.log(np.where(pairs > 0, np.minimum(pairs / before, 1.0), backed))
            out.append(pa.table({"doc_id": pa.array(row["docs"], pa.int64()), "n_tokens": sizes,
                                 "log_score": np.bincount(doc, logs, minlength=len(sizes)).astype(float)}))
        return pa.concat_tables(out) if out else pa.table({"doc_id": pa.array([], pa.int64()), "n_tokens": pa.array([], pa.int64()), "log_score": pa.array([], pa.float64())})

    scored = answers.groupBy("block").cogroup(blocks.groupBy("block")).applyInArrow(score, "doc_id long, n_tokens long, log_score double")
    return scored.withColumn("perplexity", F.when(F.col("n_tokens") > 0, F.exp(-F.col("log_score") / F.col("n_tokens"))))
