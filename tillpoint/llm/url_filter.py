"""Allowing and blocking URLs by exact set membership in a cascade of Bloom filters, without joining pages.

A Bloom filter never misses a listed key but lets some others pass. All keys the corpus will ever ask about
are known, so the ones that pass wrongly are known too: they go into a second filter, the listed keys that
pass that one into a third, and so on until nobody passes wrongly. The first filter that rejects a key then
tells exactly whether it is listed, at a few bits for each listed key.

Long lists are dealt into parts of ``PART_KEYS`` keys by hash, one cascade each. The pages are held against
one part at a time, so what is sent to every task is bounded however long the list is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.words import ship_package
from tillpoint.session import shared_dir

PART_KEYS = 10_000_000
BITS_PER_KEY = 10
PROBES = 6
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _slots(hashes: np.ndarray, bits: int, level: int) -> np.ndarray:
    """The bits of each hash in the filter of a level, one row for each probe."""
    x = hashes.view(np.uint64) + np.uint64(level) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    step = (x >> np.uint64(32)) | np.uint64(1)
    return np.stack([(x + np.uint64(i) * step) % np.uint64(bits) for i in range(PROBES)])


def _passes(filters: list[np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """How many levels in a row let each hash pass."""
    passed, still = np.zeros(len(hashes), np.int64), np.arange(len(hashes))
    for level, bits in enumerate(filters):
        slots = _slots(hashes[still], len(bits) * 8, level)
        still = still[((bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)]
        passed[still] += 1
    return passed


def _levels(filters: list[np.ndarray], hashes: Column) -> Column:
    @F.arrow_udf("array<int>")
    def levels(keys: pa.Array) -> pa.Array:
        passed = _passes(filters, keys.flatten().to_numpy(zero_copy_only=False))
        sizes = np.append(0, np.cumsum(keys.value_lengths().to_numpy(zero_copy_only=False)))
        return pa.ListArray.from_arrays(sizes.astype(np.int32), passed.astype(np.int32))

    return levels(hashes)


def _bits(bits: int, level: int) -> Column:
    """The bits that ``key`` sets in the filter of a level."""

    @F.arrow_udf("array<long>")
    def slots(keys: pa.Array) -> pa.Array:
        found = _slots(keys.to_numpy(zero_copy_only=False), bits, level).T.reshape(-1).astype(np.int64)
        return pa.ListArray.from_arrays(np.arange(0, len(found) + 1, PROBES, dtype=np.int32), found)

    return slots(F.col("key"))


def build_cascade(universe: DataFrame) -> list[np.ndarray]:
    """Filters that tell apart the ``listed`` from the other ``key`` hashes (distinct) of ``universe``."""
    filters, members = [], universe.where("listed")
    while size := members.count():
        bits = 8 * max(8, -(-size * BITS_PER_KEY // 8))
        level = len(filters)

        # One row for each byte that has a bit set: at most PART_KEYS * BITS_PER_KEY / 8.
        found = members.select(F.explode(_bits(bits, level)).alias("bit")).groupBy(F.expr("bit div 8").alias("byte")).agg(
            F.bit_or(F.expr("shiftleft(1, cast(bit % 8 as int))")).alias("set")).toArrow()
        array = np.zeros(bits // 8, np.uint8)
        array[found.column("byte").to_numpy()] = found.column("set").to_numpy()
        filters.append(array)
        passed = F.element_at(_levels(filters, F.array("key")), 1)
        others = universe.where("listed" if level % 2 else "not listed")
        members = others.where(passed == level + 1)
    return filters


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A–Z lower-cased) and path of a URL: what follows the first ``://`` up to ``/?#``, and from there up
    to ``?#``. Both are empty for null and where there is no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], listed: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that decides or null, and the ``verdict`` allow or block.

    ``rules`` are (verdict, host, path); one fits its host and all subdomains where the URL's path starts with
    the rule's, and the longest decides. Other URLs are blocked if their host or a domain above it is in the
    column ``host`` of ``listed``, else allowed. URLs without a host are allowed, repeated rows are judged alike,
    an empty table gives no rows, other columns are ignored.
    """
    spark = pages.sparkSession
    ship_package(spark.sparkContext)
    shared_dir(spark)
    host, path = host_and_path(F.col("url"))
    lengths = F.array(*[F.lit(n) for n in sorted({len(p) for _, _, p in rules})] or [F.lit(0)])
    # Only endings as long as a listed name can be listed, so that a host of very many parts has few to look up.
    longest_listed = listed.agg(F.max(F.length("host"))).first()[0] or 0
    reach = max([longest_listed, *(len(h) for _, h, _ in rules)])
    ending = F.right("host", F.lit(reach + 1))
    whole_parts = F.when(F.length("host") <= reach, F.col("host")).when(ending.contains("."), F.regexp_replace(ending, "^[^.]*[.]", ""))
    domains = F.expr("transform(sequence(1, size(split(ending, '[.]'))), i -> array_join(slice(split(ending, '[.]'), i, size(split(ending, '[.]'))), '.'))")
    rule_names = F.flatten(F.transform(F.col("domains"), lambda d: F.transform(
        F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.concat(d, F.left(F.col("path"), n)))))
    places = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "ending", F.coalesce(whole_parts, F.lit(""))).withColumn("domains", domains).withColumn("names", rule_names)
    keys = F.concat(F.transform("names", lambda k: F.concat(F.lit("allow "), k)), F.transform("names", lambda k: F.concat(F.lit("block "), k)),
                    F.transform("domains", lambda d: F.concat(F.lit("listed "), d)))
    asked = places.select("page_id", "host", "path", keys.alias("keys"))
    entries = spark.createDataFrame([(f"{v} {h}{p}",) for v, h, p in rules], "name string").union(
        listed.where("host != ''").select(F.concat(F.lit("listed "), F.translate("host", UPPER, LOWER)))).select(F.xxhash64("name").alias("key")).distinct()
    universe = asked.select(F.explode("keys").alias("name")).select(F.xxhash64("name").alias("key")).distinct().join(
        entries.withColumn("listed", F.lit(True)), "key", "left").select("key", F.coalesce("listed", F.lit(False)).alias("listed")).checkpoint()
    parts = -(-universe.where("listed").count() // PART_KEYS) or 1
    hashes = F.transform("keys", lambda k: F.xxhash64(k))
    found = asked.withColumn("found", F.array().cast("array<string>"))
    for part in range(parts):
        filters = build_cascade(universe.where(F.pmod("key", F.lit(parts)) == part))
        own = F.filter("keys", lambda k: F.pmod(F.xxhash64(k), F.lit(parts)) == part) if parts > 1 else F.col("keys")
        levels = F.arrays_zip(own.alias("name"), _levels(filters, F.transform(own, lambda k: F.xxhash64(k))).alias("level"))
        hits = F.transform(F.filter(levels, lambda x: x["level"] % 2 == 1), lambda x: x["name"])
        found = found.withColumn("found", F.concat("found", hits))
        if parts > 1:
            found = found.checkpoint()
    fitting = F.filter("found", lambda k: ~k.startswith("listed "))
    longest = F.array_max(F.transform(fitting, lambda k: F.struct(F.length(k).alias("n"), k.alias("name"))))["name"]
    other = F.when(F.size("found") > 0, "block").otherwise("allow")
    return found.withColumn("longest", longest).select(
        "page_id", "host", "path", F.expr("substring(longest, 7)").alias("rule"),
        F.coalesce(F.substring("longest", 1, 5), other).alias("verdict"))
