"""Removing long passages that an earlier document holds already.

Hashing every run of 50 words and comparing them all would move several times the corpus. A passage can instead be
recognised by a shorter anchor within it, hashed at few positions only. The positions are a difference cover: any two
documents that share ``COVER_PERIOD`` neighbouring places have one among them where both take an anchor. So

1. anchors of all documents are counted, and those found in one document only are forgotten;
2. around the anchors left, all runs of 50 words are hashed, and each asks for the first document that has it;
3. words of runs with an earlier document are removed.

Documents are held in blocks that ask once for each hash, so a passage found everywhere costs a row for each block, not
for each document. Hashes have 64 bits; two different runs are taken for equal with a chance of about 1 in 10^19 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.files import new_folder
from tillpoint.llm.words import Words, map_batches, slices, split_words, text_bytes, word_hashes

PASSAGE_WORDS = 50
#: Every number below the period is the difference, modulo the period, of two places of the cover.
COVER_PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
BLOCK_BYTES = 8 << 20
BASE = 0x9E3779B97F4A7C15
NO_ID = np.iinfo(np.int64).max
ASKED = "block long, key long, low long, high long"


class Block:
    """The documents of one stored block with their words hashed."""

    def __init__(self, row: dict):
        data = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["texts"]), np.uint8)
        self.number, self.docs = row["block"], np.array(row["docs"], np.int64)
        self.words: Words = split_words(data, np.append(0, np.cumsum(np.array(row["sizes"], np.int64))))
        self.sizes = np.diff(self.words.text)
        self.row = np.repeat(np.arange(len(self.docs)), self.sizes)
        codes, distinct = self.words.codes()
        steps = lambda base: np.cumprod(np.full(len(codes), base, np.uint64))
        self.sums = np.append(np.uint64(0), np.cumsum(word_hashes(distinct)[codes] * steps(BASE)))
        self.back = steps(pow(BASE, -1, 1 << 64))

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of ``size`` words within one document start, and their hashes."""
        at = np.flatnonzero(self.row[: max(len(self.row) - size + 1, 0)] == self.row[size - 1 :])
        return at, ((self.sums[at + size] - self.sums[at]) * self.back[at]).view(np.int64)

    def anchors(self, passage: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the anchors start, and their hashes."""
        at, keys = self.runs(passage - COVER_PERIOD + 1)
        taken = np.isin((at - self.words.text[self.row[at]]) % COVER_PERIOD, COVER)
        return at[taken], keys[taken]

    def ask(self, at: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        """Each distinct hash with the smallest and greatest id of its documents here."""
        order = np.argsort(keys, kind="stable")
        keys, docs = keys[order], self.docs[self.row[at[order]]]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        low, high = (f.reduceat(docs, first) if len(first) else docs for f in (np.minimum, np.maximum))
        return pa.RecordBatch.from_pydict({"block": np.full(len(first), self.number), "key": keys[first], "low": low, "high": high})


def _covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` places lie in a run of ``size`` from one of ``starts``."""
    steps = np.zeros(total + size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + size, -1)
    return np.cumsum(steps)[:total] > 0


def _store_blocks(docs: DataFrame, folder: str) -> DataFrame:
    """All documents in compressed blocks, written once so that a task that runs again cannot deal them anew."""
    schema = pa.schema([("block", pa.int64()), ("docs", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("texts", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, press = TaskContext.get().partitionId() << 32, zstandard.ZstdCompressor(level=1)
        ids, sizes, held, total = [], [], [], 0
        flush = lambda: pa.RecordBatch.from_pydict(
            {"block": [block], "docs": [np.concatenate(ids)], "sizes": [np.concatenate(sizes)], "texts": [press.compress(b"".join(held))]}, schema)
        for batch in batches:
            for part in slices(batch, "text"):
                data, starts = text_bytes(part.column("text"))
                ids.append(pc.fill_null(part.column("doc_id"), NO_ID).to_numpy(zero_copy_only=False))
                sizes.append(np.diff(starts))
                held.append(data.tobytes())
                total += len(data)
                if total >= BLOCK_BYTES:
                    yield flush()
                    ids, sizes, held, total, block = [], [], [], 0, block + 1
        if ids:
            yield flush()

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    map_batches(slim, rows, "block long, docs array<long>, sizes array<long>, texts binary").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def remove_shared_passages(docs: DataFrame, passage: int = PASSAGE_WORDS) -> DataFrame:
    """Per document ``n_words``, ``n_removed`` and ``text``: its words, joined by one space, without shared passages.

    A word goes if a run of ``passage`` words around it also stands in a document with a smaller ``doc_id``; runs are
    judged on the texts as given. Rows of equal ids leave each other alone. Rows without an id come last: they lose what
    any document with an id has. Null texts have no words, an empty table gives no rows, other columns are ignored.
    ``passage`` has to exceed ``COVER_PERIOD``.
    """
    if passage <= COVER_PERIOD:
        raise ValueError(f"passages need more than {COVER_PERIOD} words")
    blocks = _store_blocks(docs, f"{new_folder(docs.sparkSession, 'shared-passages')}/blocks")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = Block(batch.slice(i, 1).to_pylist()[0])
                yield block.ask(*block.anchors(passage))

    def passages(shared: pa.Table, held: pa.Table) -> pa.Table:
        asked = []
        for row in held.to_pylist() if shared.num_rows else []:
            block = Block(row)
            at, keys = block.anchors(passage)
            at = at[np.isin(keys, shared.column("key").to_numpy())]
            starts, keys = block.runs(passage)
            # A run holds an anchor if it starts less than a period before it.
            near = _covered(np.maximum(at - COVER_PERIOD + 1, 0), COVER_PERIOD, len(block.row))[starts]
            asked.append(block.ask(starts[near], keys[near]))
        return pa.Table.from_batches(asked, pa.schema([(c, pa.int64()) for c in ("block", "key", "low", "high")]))

    def remove(answers: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        order = np.argsort(answers.column("key").to_numpy())
        known, first = (np.append(answers.column(c).to_numpy()[order], NO_ID) for c in ("key", "first"))
        for row in held.to_pylist():
            block = Block(row)
            starts, keys = block.runs(passage)
            found = np.searchsorted(known[:-1], keys)
            earlier = (known[found] == keys) & (first[found] < block.docs[block.row[starts]])
            gone = _covered(starts[earlier], passage, len(block.row))
            removed = np.bincount(block.row, gone, minlength=len(block.docs)).astype(np.int64)
            ends = np.append(0, np.cumsum(block.sizes - removed))
            left = pa.LargeListArray.from_arrays(ends, block.words.values.filter(pa.array(~gone)))
            out.append(pa.table({"doc_id": pa.array(block.docs, mask=block.docs == NO_ID), "n_words": block.sizes, "n_removed": removed,
                                 "text": pc.binary_join(left, pa.scalar(b" ", pa.large_binary())).cast(pa.large_string()).cast(pa.string())}))
        return pa.concat_tables(out) if out else pa.schema(
            [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())]).empty_table()

    everywhere = Window.partitionBy("key")
    asked = map_batches(blocks, anchors, ASKED)
    shared = (asked.select("block", "key", F.min("low").over(everywhere).alias("low"), F.max("high").over(everywhere).alias("high"))
              .where("low < high").select("block", "key"))
    runs = shared.groupBy("block").cogroup(blocks.groupBy("block")).applyInArrow(passages, ASKED)
    answers = runs.select("block", "key", "high", F.min("low").over(everywhere).alias("first")).where("first < high").select("block", "key", "first")
    return answers.groupBy("block").cogroup(blocks.groupBy("block")).applyInArrow(remove, "doc_id long, n_words long, n_removed long, text string")
