"""Token ids of whole text columns by a ``tokenizers`` vocabulary, each distinct word encoded once.

The vocabularies this serves drop white space, never join characters across it and split letters from
punctuation, so a text's ids are its words' ids one after another. Real text repeats its words, so
keeping the ids of words already seen replaces most of the encoding by lookups.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillpoint.llm.words import gather, split_words, text_bytes

KNOWN_WORDS = 1_000_000
KNOWN_BYTES = 40
JOINED = 2000

LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
STOP = np.zeros(256, dtype=bool)
STOP[[ord(","), ord(".")]] = True


def default_vocabulary() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _starts(lengths: np.ndarray) -> np.ndarray:
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


class WordEncoder:
    """Encodes texts word by word. ``vocabulary`` is a tokenizers JSON file as the module describes."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        vocabulary_size = self.tokenizer.get_vocab_size()
        self.closes = np.zeros(vocabulary_size, dtype=bool)
        self.closes[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.words = pa.array([], pa.large_binary())
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum())), sizes

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words of letters only, one after another, and how many each has.

        Such a word ends where an id that closes a word stands, so many are encoded as one text. Where
        those ends do not tally (a letter whose lower case is not one letter), each word goes by itself.
        """
        texts = [" ".join(words[i : i + JOINED]) for i in range(0, len(words), JOINED)]
        ids, _ = self._encode_each(texts)
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) != len(words) or len(ids) and ends[-1] != len(ids):
            return self._encode_each(words)
        return ids, np.diff(ends, prepend=0)

    def _lookup(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An id table, and where in it each of the distinct ``words`` starts and how many ids it has."""
        at = pc.fill_null(pc.index_in(words, self.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        new = np.flatnonzero(at < 0)
        texts = [w.decode("utf-8", "replace") for w in words.take(pa.array(new)).to_pylist()]
        plain = np.fromiter(map(str.isalpha, texts), bool, len(texts))
        new = np.concatenate([new[plain], new[~plain]])
        fresh = words.take(pa.array(new))
        parts = [self._encoded([t for t in texts if t.isalpha()]), self._encode_each([t for t in texts if not t.isalpha()])]
        ids, sizes = (np.concatenate(x) for x in zip(*parts))
        table, all_sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        at[new] = len(self.words) + np.arange(len(new))
        starts = _starts(all_sizes)
        room = KNOWN_WORDS - len(self.words)
        if room > 0 and len(new):
            short = pc.less_equal(pc.binary_length(fresh), KNOWN_BYTES).to_numpy(zero_copy_only=False)
            keep = np.flatnonzero(short)[:room]
            kept = starts[len(self.words) + keep]
            self.words = pa.concat_arrays([self.words, fresh.take(pa.array(keep))])
            self.ids = np.concatenate([self.ids, table[gather(kept, sizes[keep])]])
            self.sizes = np.concatenate([self.sizes, sizes[keep]])
        return table, starts[at], all_sizes[at]

    def encode(self, texts: pa.Array, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another (null: empty), and where each text's start, with the end last.

        ``end`` is appended to every text.
        """
        data, begins = text_bytes(texts)
        cuts = STOP[data]
        cuts[1:] &= LETTER[data[:-1]]
        cuts[begins[:-1][begins[:-1] < len(data)]] = False
        words = split_words(data, begins, cuts)
        codes, distinct = words.codes()
        table, first, sizes = self._lookup(distinct)
        if end is not None:
            codes = np.insert(codes, words.text[1:], len(first))
            words.text = words.text + np.arange(len(words.text))
            table, first, sizes = np.append(table, np.uint32(end)), np.append(first, len(table)), np.append(sizes, 1)
        lengths = sizes[codes]
        return table[gather(first[codes], lengths)], _starts(lengths)[words.text]
