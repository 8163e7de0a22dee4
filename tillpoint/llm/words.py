"""Splitting columns of text into words at array speed, for code that runs inside Arrow batches.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Those six are single bytes that never occur inside a longer UTF-8 character, so words
are found on the bytes of a whole batch at once.
"""

from __future__ import annotations

import functools
import shutil
import tempfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20
BATCH_BYTES = 32 << 20
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


@functools.cache
def ship_package(context: SparkContext) -> None:
    """Send this library's code to the executors, which need it to run functions and may not have it installed."""
    package = Path(__file__).parents[1]
    context.addPyFile(shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name))


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with Arrow batches bounded by bytes, so that very long texts do not pile up in one batch."""
    ship_package(df.sparkSession.sparkContext)
    conf = df.sparkSession.conf
    if int(conf.get(BATCH_BYTES_KEY, str(2**31 - 1))) > BATCH_BYTES:
        conf.set(BATCH_BYTES_KEY, str(BATCH_BYTES))
    return df.mapInArrow(function, schema)


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with about ``size`` bytes of ``column`` each (one row at least)."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column (null: empty), and where each text starts, with the end as last entry."""
    filled = pc.fill_null(texts, "").cast(pa.binary()).cast(pa.large_binary())
    if not len(filled):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = filled.buffers()
    starts = np.frombuffer(offsets, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    if data is None or starts[0] == starts[-1]:
        return np.zeros(0, np.uint8), starts - starts[0]
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


@dataclass
class Words:
    """The words of several texts in order: ``text[i]`` to ``text[i + 1]`` are those of text i."""

    values: pa.Array
    first: np.ndarray
    text: np.ndarray

    def codes(self) -> tuple[np.ndarray, pa.Array]:
        """A number for each word, equal for equal words, and the distinct words by number."""
        coded = self.values.dictionary_encode()
        return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def split_words(data: np.ndarray, starts: np.ndarray, cuts: np.ndarray | None = None) -> Words:
    """Split texts given as by ``text_bytes``; words are also cut before each byte that ``cuts`` marks."""
    solid = ~WHITE[data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    if cuts is not None:
        opens |= cuts
        closes[:-1] |= cuts[1:]
    inner = starts[(starts > 0) & (starts < len(data))]
    opens[inner] = solid[inner]
    closes[inner - 1] = solid[inner - 1]
    first = np.flatnonzero(opens)
    offsets = np.zeros(len(first) + 1, np.int64)
    np.cumsum(np.flatnonzero(closes) + 1 - first, out=offsets[1:])
    values = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data[solid])])
    return Words(values, first, np.searchsorted(first, starts))


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] … starts[i] + lengths[i] - 1`` for every i, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words))
