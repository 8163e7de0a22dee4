"""Packing documents into fixed-length token sequences as a cutting-stock problem solved by column generation.

Texts longer than a sequence are cut into full pieces and a rest. What remains is a histogram of piece
lengths, in classes of ``UNIT`` tokens, whose size does not depend on the corpus. A linear program over
patterns (how many pieces of each class share one sequence) minimises the number of sequences. Its columns
are generated: the dual prices of the classes go into a knapsack solved by dynamic programming, which finds
the pattern worth adding until none is. Rounded down, the pattern counts cover all but a few pieces, which
are packed largest first. Only this histogram and the patterns pass through the driver.

Every piece knows its rank within its length class, and the patterns hand out ranks, so each piece finds its
sequence by itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.tokens import WordEncoder
from tillpoint.llm.words import map_batches, slices
from tillpoint.session import shared_dir

SEQUENCE = 2048
UNIT = 8
END_ID = 1
# No further pattern can save more than this share of the sequences.
STOP_GAIN = 0.001


def _best_pattern(prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern of classes 1 … capacity at these prices (entry c − 1 for class c)."""
    value, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        options = prices[:room] + value[room - 1 :: -1]
        best = int(options.argmax())
        if options[best] > value[room - 1]:
            value[room], choice[room] = options[best], best + 1
        else:
            value[room] = value[room - 1]
    pattern, room = np.zeros(capacity, np.int64), capacity
    while room:
        if choice[room]:
            pattern[choice[room] - 1] += 1
            room -= choice[room]
        else:
            room -= 1
    return value[capacity], pattern


def cutting_patterns(demand: np.ndarray, rounds: int = 5000) -> list[tuple[int, np.ndarray]]:
    """Patterns with how often to use each, covering exactly ``demand[c - 1]`` pieces of every class c.

    The capacity of a pattern is the number of classes. Stopping after ``rounds`` new columns only costs
    optimality: every basis covers the demand.
    """
    capacity, classes = len(demand), np.flatnonzero(demand)
    left, plan = demand.astype(np.int64).copy(), []
    if len(classes):
        basis = np.diag((capacity // (classes + 1)).astype(float))
        use = demand[classes] / basis.diagonal()
        for _ in range(rounds):
            prices = np.zeros(capacity)
            prices[classes] = np.linalg.solve(basis.T, np.ones(len(classes)))
            worth, pattern = _best_pattern(np.maximum(prices, 0), capacity)
            if worth <= 1 + STOP_GAIN:
                break
            change = np.linalg.solve(basis, pattern[classes].astype(float))
            steps = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
            leaves = int(steps.argmin())
            use = np.maximum(use - steps[leaves] * change, 0)
            basis[:, leaves], use[leaves] = pattern[classes], steps[leaves]
        for column, times in zip(basis.T, np.floor(use + 1e-6).astype(int)):
            pattern = np.zeros(capacity, np.int64)
            pattern[classes] = np.rint(column)
            times = min(int(times), *(left[pattern > 0] // pattern[pattern > 0]).tolist())
            if times > 0:
                plan.append((times, pattern))
                left -= times * pattern
    while left.any():
        pattern, room = np.zeros(capacity, np.int64), capacity
        for c in np.flatnonzero(left)[::-1] + 1:
            pattern[c - 1] = min(left[c - 1], room // c)
            room -= pattern[c - 1] * c
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((times, pattern))
        left -= times * pattern
    return plan


def cut_documents(docs: DataFrame, vocabulary: str, sequence: int = SEQUENCE, end: int = END_ID,
                  with_ids: bool = False) -> DataFrame:
    """Encode every text (null: empty), append ``end`` and cut it into pieces of at most ``sequence`` ids.

    ``chunk`` is the task that made a piece and ``place`` its rank among that task's pieces of the same
    length class. The result is checkpointed, so a task that runs again cannot change them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, chunk = WordEncoder(vocabulary), TaskContext.get().partitionId()
        seen = np.zeros(sequence // UNIT + 1, np.int64)
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, starts = encoder.encode(rows.column("text"), end)
                tokens = np.diff(starts)
                pieces = -(-tokens // sequence)
                doc = np.repeat(np.arange(len(tokens)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * sequence
                length = np.minimum(tokens[doc] - start, sequence)
                size_class = -(-length // UNIT)
                order = np.argsort(size_class, kind="stable")
                counts = np.bincount(size_class, minlength=len(seen))
                place = np.empty(len(doc), np.int64)
                place[order] = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts - seen, counts)
                seen += counts
                raw, first = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B"), starts[doc] + start
                crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(first.tolist(), (first + length).tolist())]
                out = {"doc_id": rows.column("doc_id").take(pa.array(doc)), "start": start, "length": length,
                       "ids_crc32": np.array(crc, np.int64), "doc_tokens": tokens[doc], "chunk": np.full(len(doc), chunk),
                       "size_class": size_class, "place": place}
                if with_ids:
                    out["ids"] = pa.ListArray.from_arrays(np.append(first, len(ids)).astype(np.int32), ids.astype(np.int32))
                yield pa.RecordBatch.from_pydict(out)

    shared_dir(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, chunk long, size_class long, place long"
              + ", ids array<int>" * with_ids)
    return map_batches(docs.select("doc_id", "text"), cut, schema).checkpoint()


def pack_documents(docs: DataFrame, vocabulary: str, sequence: int = SEQUENCE, end: int = END_ID,
                   with_ids: bool = False) -> DataFrame:
    """Place every id of every text in exactly one sequence of at most ``sequence`` ids, with little padding.

    One row per piece: ``doc_id``, ``start`` and ``length`` in the document's ids, ``ids_crc32`` of the piece's
    ids as little-endian 32-bit integers, ``doc_tokens``, ``sequence_id`` and ``offset`` there; on demand the
    ids. A null or empty text is a piece of the end id alone. Repeated documents are packed as often as they
    occur, an empty table gives no rows, other columns are ignored. ``sequence`` is a multiple of eight.
    """
    spark = docs.sparkSession
    pieces = cut_documents(docs, vocabulary, sequence, end, with_ids)
    counts = pieces.groupBy("chunk", "size_class").agg(F.max("place").alias("last"))
    demand = np.zeros(sequence // UNIT, np.int64)
    for row in counts.groupBy("size_class").agg(F.sum(F.col("last") + 1).alias("n")).collect():
        demand[row["size_class"] - 1] = row["n"]
    given, first_sequence, shares = np.zeros(len(demand), np.int64), 0, [(0, 0, 0, 1, 0)]
    for times, pattern in cutting_patterns(demand):
        for c in np.flatnonzero(pattern):
            upto = given[c] + times * pattern[c]
            shares.append((int(c) + 1, int(given[c]), int(upto), int(pattern[c]), first_sequence))
            given[c] = upto
        first_sequence += times
    # At most a few rows for each pair of length classes, whatever the corpus.
    ranges = F.broadcast(spark.createDataFrame(shares, "size_class long, from_rank long, to_rank long, each long, first long"))
    earlier = Window.partitionBy("size_class").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("chunk", "size_class", F.coalesce(F.sum(F.col("last") + 1).over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["chunk", "size_class"]).withColumn("rank", F.col("before") + F.col("place"))
    placed = ranked.join(
        ranges, (ranked["size_class"] == ranges["size_class"]) & F.col("rank").between(F.col("from_rank"), F.col("to_rank") - 1)
    ).withColumn("sequence_id", F.col("first") + F.floor((F.col("rank") - F.col("from_rank")) / F.col("each")))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset"), *["ids"] * with_ids)
