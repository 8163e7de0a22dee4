"""Quality rules with thresholds that adapt to each language and source.

Fixed cutoffs that suit English prose reject good French or good product lists. Here every document's
measures go into one mergeable quantile sketch per language, source and measure; the documents of a group
are then held against fences around that group's own middle half. Sketches are built and merged where the
rows lie, so a source with a third of all documents costs no more than its share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.files import new_folder
from tillpoint.llm.words import map_batches, slices, split_words, text_bytes

WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
# Measure: the least spread assumed between a group's quartiles, so that uniform groups keep some room.
MEASURES = {"word_length": 1.0, "symbols_per_word": 0.1, "repeated_lines": 0.1}
FENCE = 3.0
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

SYMBOL = np.zeros(256, dtype=bool)
SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def _repeated(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How many words of each text lie in a window of five words that occurs twice or more in that text."""
    n = len(codes)
    doc = np.repeat(np.arange(len(text) - 1), np.diff(text))
    window = codes.astype(np.int64)
    for step in range(1, WINDOW):
        following = np.append(codes[step:], np.zeros(min(step, n), codes.dtype))[:n].astype(np.int64)
        window = np.unique(window * (int(codes.max(initial=0)) + 1) + following, return_inverse=True)[1]
    inside = np.flatnonzero(np.arange(n) + WINDOW <= text[1:][doc])
    _, which, counts = np.unique(window[inside] * len(text) + doc[inside], return_inverse=True, return_counts=True)
    edge = np.zeros(n + 1, np.int64)
    again = inside[counts[which] > 1]
    np.add.at(edge, again, 1)
    np.add.at(edge, again + WINDOW, -1)
    return _per_text(np.cumsum(edge[:-1]) > 0, text)


def _per_text(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags))[starts])


def _lines(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those of them equal to an earlier line, for each text."""
    opens = np.union1d(starts[:-1], np.flatnonzero(data == 10) + 1)
    opens = opens[opens < len(data)]
    following = np.append(opens[1:], len(data))[: len(opens)]
    closes = following - (data[following - 1] == 10)
    solid = np.append(0, np.cumsum((data != 32) & ((data < 9) | (data > 13))))
    full = solid[closes] > solid[opens]
    opens, closes = opens[full], closes[full]
    doc = np.searchsorted(starts, opens, side="right") - 1
    lines = [data[a:b].tobytes() for a, b in zip(opens.tolist(), closes.tolist())]
    codes = pa.array(lines, pa.large_binary()).dictionary_encode().indices.to_numpy(zero_copy_only=False)
    first = np.unique(doc * (len(lines) + 1) + codes, return_index=True)[1]
    size = len(starts) - 1
    return np.bincount(doc, minlength=size), np.bincount(doc, minlength=size) - np.bincount(doc[first], minlength=size)


def measure(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """All columns of ``docs``, the text only on demand, and per text: ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (``#*$%&|<>``), ``n_lines`` with a word, ``n_dup_lines`` equal to an earlier line of the text,
    ``n_repeat_words`` (words in five-word windows that the text holds twice or more). Null text: zeros. Columns
    that have these names already are replaced."""
    kept = [c for c in docs.columns if c not in COUNTS and (with_text or c != "text")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, starts = text_bytes(part.column("text"))
                words = split_words(data, starts)
                letters = (data & 0xC0) != 0x80
                letters &= (data != 32) & ((data < 9) | (data > 13))
                lines, copies = _lines(data, starts)
                found = [np.diff(words.text), _per_text(letters, starts), _per_text(SYMBOL[data], starts), lines, copies,
                         _repeated(words.codes()[0], words.text)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *(pa.array(x.astype(np.int64)) for x in found)],
                                                 names=[*kept, *COUNTS])

    schema = docs.select(*kept).schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    return map_batches(docs.select(*dict.fromkeys([*kept, "text"])), rows, schema)


def keep_good(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """All columns of ``docs``, the text only on demand, the counts of ``measure``, and the verdict of the rules.

    ``base_failed``: fewer than ten words, or more than a fifth of the words in repeated five-word windows.
    ``kept``: not ``base_failed``, and word length, symbols per word and share of repeated lines all within
    three interquartile ranges of the middle half of the documents with the same ``lang`` and ``source``.
    The middle half comes from documents that passed the base rules. Null languages or sources form groups of
    their own, repeated rows are judged alike, an empty table gives no rows. Columns named like a result are
    replaced.
    """
    words = F.greatest("n_words", F.lit(1))
    values = {
        "word_length": F.col("word_chars") / words, "symbols_per_word": F.col("n_symbols") / words,
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))}
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    if with_text:
        # Whole texts take more room than measuring them a second time takes work.
        measured, judged = measure(docs, with_text), measure(docs.select("lang", "source", "text"))
    else:
        folder = new_folder(docs.sparkSession, "text-measures")
        measure(docs).write.parquet(f"{folder}/rows")
        measured = judged = docs.sparkSession.read.parquet(f"{folder}/rows")
    sketches = judged.where(~failed).groupBy("lang", "source").agg(
        *[F.kll_sketch_agg_double(value.cast("double")).alias(name) for name, value in values.items()])
    fences = []
    for name, spread in MEASURES.items():
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        room = FENCE * F.greatest(high - low, F.lit(spread))
        fences.append(F.struct((low - room).alias("low"), (high + room).alias("high")).alias(name))
    groups = sketches.select("lang", "source", F.struct(*fences).alias("fence")).alias("of_group")
    inside = F.lit(True)
    for name, value in values.items():
        inside &= value.between(F.col(f"of_group.fence.{name}.low"), F.col(f"of_group.fence.{name}.high"))
    same = F.lit(True)
    for key in ("lang", "source"):
        same &= F.col(f"document.{key}").eqNullSafe(F.col(f"of_group.{key}"))
    own = [F.col(f"document.`{c}`") for c in measured.columns if c not in ("base_failed", "kept")]
    return measured.alias("document").join(groups, same, "left").select(
        *own, failed.alias("base_failed"), (~failed & F.coalesce(inside, F.lit(False))).alias("kept"))
