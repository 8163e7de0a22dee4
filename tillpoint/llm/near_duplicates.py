"""Near-duplicate documents by MinHash: many universal hash minima, banding, verified links, components.

1. A document is the set of its distinct word shingles. Equal sets form one class at once, whose smallest
   document stands for it, so thousands of copies cost as much as one.
2. ``BANDS * ROWS`` universal hash functions each keep their minimum over the set. Two sets agree in one with
   a probability equal to their similarity; representatives that agree in a whole band share a bucket. A pair
   at similarity 0.8 misses every bucket with a probability of 5 in a million, and less above.
3. A bucket is not expanded into its pairs. Every member is compared with the bucket's smallest and largest
   member first, and where that leaves different components in a bucket, with a member drawn from it. The few
   members that still stand outside their bucket's main component are a query set, whose signatures and
   shortened shingle hashes are matched against those of the whole bucket in blocks. A large group of texts
   just below the similarity asked for is thus settled inside the blocks, without a row for each of its pairs.
4. A comparison looks at the signatures first and confirms on the full shingle sets.
5. Components of confirmed links give each document the smallest document it is connected to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.components import connected_components
from tillpoint.llm.files import new_folder
from tillpoint.llm.words import gather, map_batches, slices, split_words, text_bytes, word_hashes
from tillpoint.session import shared_dir

BANDS, ROWS = 40, 6
SHINGLE_WORDS = 5
PERCENT = 80
BLOCK_BYTES = 1 << 20
SLICE = 1 << 20
# Five standard deviations of an estimate from this many minima at a similarity of 0.8.
MARGIN = 5 * (0.16 / (BANDS * ROWS)) ** 0.5


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, ascending, and where each text's start, with the end last.

    A–Z are lower-cased first. A text with fewer words is one shingle of all of them; one without words has none.
    """
    data, starts = text_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    found = split_words(data, starts)
    codes, distinct = found.codes()
    hashes = np.append(word_hashes(distinct)[codes], np.zeros(words, np.uint64))
    n = np.diff(found.text)
    doc = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(doc)) - found.text[doc]
    total = np.zeros(len(doc), np.uint64)
    odd = np.random.default_rng(7).integers(1, 2**63, words, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for j in range(words):
        here = place + j < n[doc]
        total += np.where(here, hashes[j : j + len(doc)] * odd[j], np.uint64(j))
    keep = (place == 0) | (place + words <= n[doc])
    hashes, doc = _mix(total[keep]), doc[keep]
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(doc), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], np.searchsorted(doc[new], np.arange(len(n) + 1))


def _minima(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of minima for each set (none empty), by multiply-shift hashing."""
    draw = np.random.default_rng(11).integers(0, 2**63, (2, BANDS * ROWS), dtype=np.uint64)
    out = np.empty((len(bounds) - 1, BANDS * ROWS), np.uint32)
    for i, (a, b) in enumerate(draw.T):
        out[:, i] = np.minimum.reduceat((hashes * (a * np.uint64(2) + np.uint64(1)) + b) >> np.uint64(32), bounds[:-1])
    return out


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """Per document: size and hash of its shingle set, band keys and signature (null for an empty set)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odd = np.random.default_rng(13).integers(0, 2**62, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                hashes, bounds = shingle_sets(part.column("text"), words)
                sizes = np.diff(bounds)
                full = sizes > 0
                filled = np.append(bounds[:-1][full], len(hashes))
                minima = _minima(hashes, filled) if full.any() else np.zeros((0, BANDS * ROWS), np.uint32)
                keys = _mix((minima.reshape(-1, BANDS, ROWS) * odd).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                whole = [np.add.reduceat(_mix(hashes ^ np.uint64(seed)), filled[:-1]) if full.any() else np.zeros(0, np.uint64) for seed in (1, 2)]
                at = pa.array(np.where(full, np.cumsum(full) - 1, 0), mask=~full)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "n_shingles": sizes,
                    "set_a": pa.array(whole[0].view(np.int64)).take(at), "set_b": pa.array(whole[1].view(np.int64)).take(at),
                    "bands": pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).reshape(-1)), BANDS).cast(pa.list_(pa.int64())).take(at),
                    "signature": pa.array([m.tobytes() for m in minima.astype(np.uint8)], pa.binary()).take(at)})

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), rows,
                       "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary")


def _alike(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs whose set sizes and signatures allow the similarity asked for."""
    least = (percent / 100 - MARGIN) * BANDS * ROWS

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS) for c in ("sa", "sb"))
            yield batch.select(["a", "b"]).filter(pa.array((one == two).sum(axis=1) >= least))

    of = lambda node, n, s: sketches.select(F.col("doc_id").alias(node), F.col("n_shingles").alias(n), F.col("signature").alias(s))
    both = pairs.join(of("a", "na", "sa"), "a").join(of("b", "nb", "sb"), "b")
    near = both.where(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
    return map_batches(near.select("a", "b", "sa", "sb"), rows, "a long, b long")


def _short_sets(texts: DataFrame, words: int) -> DataFrame:
    """Each text's shingle set as ascending upper halves of the hashes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                hashes, at = shingle_sets(part.column("text"), words)
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                sets = [short[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "short": pa.array(sets, pa.binary())})

    return map_batches(texts.select("doc_id", "text"), rows, "doc_id long, short binary")


def _outsiders(members: DataFrame, sketches: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Alike pairs of different components in one bucket: members outside its main component against all of it.

    A row holds two blocks of members, not a pair. A pair that meets in several bands counts in the first, told
    by the band keys that made the buckets: signatures can agree in a band where the minima do not.
    Halved hashes can make sets look more alike than they are, never less, so no link is lost here.
    """
    least = (percent / 100 - MARGIN) * BANDS * ROWS

    def alike(one: np.ndarray, others: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Which of the sets that start in ``others`` as given are as similar to ``one`` as asked for."""
        found = others[gather(starts, sizes)]
        hit = one[np.minimum(np.searchsorted(one, found), len(one) - 1)] == found
        common = np.add.reduceat(hit.astype(np.int64), np.cumsum(sizes) - sizes)
        return 100 * common >= percent * (len(one) + sizes - common)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                other = np.array([m["doc_id"] for m in row["block"]])
                other_parts = np.array([m["component"] for m in row["block"]])
                other_seen = np.frombuffer(b"".join(m["signature"] for m in row["block"]), np.uint8).reshape(-1, BANDS * ROWS)
                other_keys = np.frombuffer(b"".join(m["keys"] for m in row["block"]), np.int64).reshape(-1, BANDS)
                others = np.frombuffer(b"".join(m["short"] for m in row["block"]), np.uint32)
                sizes = np.array([len(m["short"]) // 4 for m in row["block"]])
                starts = np.cumsum(sizes) - sizes
                out = [np.zeros((2, 0), np.int64)]
                for member in row["outside"]:
                    i, part = member["doc_id"], member["component"]
                    inner = (other_parts == row["main"]) | (other < i)
                    near = np.flatnonzero(inner & (other_parts != part))
                    near = near[(other_keys[near] == np.frombuffer(member["keys"], np.int64)).argmax(axis=1) == row["place"]]
                    near = near[(other_seen[near] == np.frombuffer(member["signature"], np.uint8)).sum(axis=1) >= least]
                    if len(near):
                        near = other[near[alike(np.frombuffer(member["short"], np.uint32), others, starts[near], sizes[near])]]
                        out.append(np.stack([np.maximum(near, i), np.minimum(near, i)]))
                a, b = np.concatenate(out, axis=1)
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    sets = _short_sets(texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), words)
    keys = F.unhex(F.array_join(F.transform("bands", lambda key: F.lpad(F.hex(key), 16, "0")), ""))
    seen = members.join(sketches.select("doc_id", "signature", keys.alias("keys")).join(sets, "doc_id"), "doc_id")
    block = lambda df, name: df.groupBy("band", "place", "main", F.expr(f"pmod(xxhash64(doc_id), ceil(bytes / {BLOCK_BYTES}))").alias("n")).agg(
        F.collect_list(F.struct("doc_id", "component", "signature", "keys", "short")).alias(name)).drop("n")
    both = block(seen.where("component != main"), "outside").join(block(seen, "block"), ["band", "place", "main"])
    return map_batches(both.select("place", "main", "outside", "block"), rows, "a long, b long")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are as similar as asked for."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "ta"):
                (one, at), (two, bt) = (shingle_sets(part.column(c), words) for c in ("ta", "tb"))
                good = []
                for i in range(part.num_rows):
                    x, y = one[at[i] : at[i + 1]], two[bt[i] : bt[i + 1]]
                    common = len(x) + len(y) - len(np.union1d(x, y))
                    good.append(100 * common >= percent * (len(x) + len(y) - common))
                yield part.select(["a", "b"]).filter(pa.array(good))

    of = lambda node, t: texts.select(F.col("doc_id").alias(node), F.col("text").alias(t))
    return map_batches(pairs.join(of("a", "ta"), "a").join(of("b", "tb"), "b").select("a", "b", "ta", "tb"), rows, "a long, b long")


def _split_buckets(members: DataFrame) -> DataFrame:
    """The members of buckets that hold several components, with the bucket's ``main`` component, its size in
    bytes and a member drawn from it.

    The main component has the most members there, and of several such ones the smallest id. Members are counted
    per component first, so no task holds all components of a bucket.
    """
    counts = members.groupBy("band", "component").agg(
        F.count("*").alias("n"), F.sum(4 * F.col("n_shingles") + BANDS * ROWS).alias("bytes"),
        F.min(F.xxhash64("doc_id", "band")).alias("draw"), F.min_by("doc_id", F.xxhash64("doc_id", "band")).alias("hub"))
    split = counts.groupBy("band").agg(
        F.max_by("component", F.struct("n", F.bitwise_not("component"))).alias("main"), F.sum("bytes").alias("bytes"),
        F.min("component").alias("c"), F.max("component").alias("d"), F.min_by("hub", "draw").alias("hub"),
        F.min_by("component", "draw").alias("hub_component")).where("c < d").drop("c", "d")
    return members.join(split, "band")


def _pairs(members: DataFrame, hub: str) -> DataFrame:
    return members.where(f"doc_id != {hub}").select(F.greatest("doc_id", hub).alias("a"), F.least("doc_id", hub).alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` and ``kept`` (the one document of its component to keep).

    Two documents are linked when ``100 * common >= percent * united`` for their sets of distinct shingles of
    ``words`` words; a component's id is its smallest ``doc_id``. Documents without words (null or empty text)
    are linked with nothing. Rows that repeat a ``doc_id`` each get the result of that id, an empty table gives
    no rows, other columns are ignored.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    folder = new_folder(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketches = stored(sketch(docs, words), "sketches")
    filled = sketches.where("n_shingles > 0")
    classes = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"))
    same = filled.select("doc_id", "set_a", "set_b").join(classes, ["set_a", "set_b"]).select("doc_id", "first")
    firsts = filled.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    banded = firsts.select("doc_id", "n_shingles", F.posexplode("bands").alias("place", "band"))
    hubs = banded.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    buckets = stored(banded.join(hubs, "band"), "buckets")
    involved = buckets.select("doc_id").distinct()
    texts = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(involved, "doc_id", "left_semi")
                   .dropDuplicates(["doc_id"]), "texts")
    known = stored(sketches.select("doc_id", "n_shingles", "bands", "signature").join(involved, "doc_id", "left_semi")
                   .dropDuplicates(["doc_id"]), "signatures")

    def label(parts: DataFrame) -> DataFrame:
        """The members of buckets that hold several components, each with its own."""
        return _split_buckets(buckets.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
            "band", "place", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")))

    def linked(pairs: DataFrame, name: str, before: DataFrame | None = None) -> DataFrame:
        links = stored(_confirmed(pairs, texts, words, percent), name)
        return connected_components(links if before is None else links.union(before))

    pairs = _pairs(buckets, "low").union(_pairs(buckets, "high")).distinct()
    parts = linked(_alike(pairs, known, percent), "links-of-ends")
    pairs = _pairs(label(parts).where("component != hub_component"), "hub")
    parts = linked(_alike(pairs, known, percent), "links-of-draws", parts)
    # Stored, because outsiders and whole buckets are read from it separately and have to name the same main component.
    members = stored(label(parts).select("band", "place", "doc_id", "component", "main", "bytes"), "members")
    parts = linked(_outsiders(members, known, texts, words, percent), "links-of-outsiders", parts)
    joined = same.join(parts.withColumnRenamed("node", "first"), "first", "left").select(
        "doc_id", F.coalesce("component", "first").alias("component_id")).groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return sketches.select("doc_id", "n_shingles").join(joined, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"))
