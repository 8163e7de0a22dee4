"""Document fingerprints that follow edit distance: Order MinHash over word k-mers, in DataFrame functions only.

Plain MinHash sees a set, so a text and its shuffled copy look alike. Here every k-mer carries the number of
its occurrence, so repetitions count, and the smallest k-mers of each bin are hashed as a tuple in the order
in which the text has them, so moved passages count too.

One hash of each numbered k-mer picks its bin and its rank there, so a text is hashed once, not once for every
entry of the fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 3
BIN_BITS = 6
# Positions in a text take the low bits of a packed hash.
PLACE_BITS = 24
MOST_RANGES = 1000


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: one number for each bin that has a k-mer, ascending; empty for a text without words."""
    low = (1 << PLACE_BITS) - 1
    bin_of = lambda v: F.shiftrightunsigned(v, 64 - BIN_BITS)
    hash_of = lambda v: F.shiftright(v, PLACE_BITS)
    words = F.transform(F.array_remove(F.split(text, "[ \\t-\\r]+"), ""), lambda w: F.xxhash64(w))
    kmers = F.sort_array(F.transform("_words", lambda w, i: F.xxhash64(w, *[F.get("_words", i + j) for j in range(1, K)])
                                     .bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long"))))
    opens = F.filter(F.transform("_kmers", lambda v, i: F.when((i == 0) | (hash_of(F.get("_kmers", i - 1)) != hash_of(v)), i)), F.isnotnull)
    numbered = F.flatten(F.transform("_opens", lambda a, r: F.transform(
        F.slice("_kmers", a + 1, F.coalesce(F.get("_opens", r + 1), F.size("_kmers")) - a),
        lambda v, n: F.xxhash64(hash_of(v), n).bitwiseAND(F.lit(~low)).bitwiseOR(v.bitwiseAND(F.lit(low))))))
    least = F.filter("_numbered", lambda v, i: (i < 2) | (bin_of(F.get("_numbered", i - 2)) != bin_of(v)))

    def entry(v: Column, i: Column) -> Column:
        other = F.get("_least", i + 1)
        place = lambda x: x.bitwiseAND(F.lit(low))
        pair = F.when(bin_of(other) != bin_of(v), F.xxhash64(hash_of(v))).when(
            place(v) > place(other), F.xxhash64(hash_of(other), hash_of(v))).otherwise(F.xxhash64(hash_of(v), hash_of(other)))
        first = (i == 0) | (bin_of(F.get("_least", i - 1)) != bin_of(v))
        return F.when(first, F.shiftleft(bin_of(v), 64 - BIN_BITS).bitwiseOR(F.shiftrightunsigned(pair, BIN_BITS)))

    return (df.withColumn("_words", words).withColumn("_kmers", kmers).withColumn("_opens", opens)
            .withColumn("_numbered", F.sort_array(numbered)).withColumn("_least", least)
            .withColumn(name, F.filter(F.transform("_least", entry), F.isnotnull))
            .drop("_words", "_kmers", "_opens", "_numbered", "_least"))


def likeness(one: str, two: str) -> Column:
    """How alike two fingerprints are, from 0 to 1 (both empty: 1). The root undoes that an entry holds two k-mers."""
    most = F.greatest(F.size(one), F.size(two))
    return F.when(most == 0, 1.0).otherwise(F.sqrt(F.size(F.array_intersect(one, two)) / most))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as hexadecimal numbers with spaces between."""
    return F.array_join(F.transform(fingerprint, lambda v: F.hex(v)), " ")


def _range_of(docs: DataFrame) -> Column:
    """A number for the range of ids a row lies in, ascending; ranges hold about equally many rows."""
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    coarse = min(parts, MOST_RANGES)
    edges = docs.agg(F.percentile_approx("doc_id", [i / coarse for i in range(coarse + 1)], 10 * coarse)).first()[0] or [0]
    bounds = F.array(*[F.lit(x).cast("long") for x in edges])
    coarse_range = F.size(F.filter(bounds, lambda b: b < F.col("doc_id")))
    fine = -(-parts // coarse)
    if fine == 1:
        return coarse_range
    low, high = F.get(bounds, coarse_range - 1), F.get(bounds, coarse_range)
    return coarse_range * fine + F.coalesce(F.floor((F.col("doc_id") - low - 1) * fine / (high - low)), F.lit(0))


def with_next_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the row with the next smaller ``doc_id`` (after the last: the largest).

    Rows are dealt by id range. Only the last row of a range needs the first one of another.
    """
    ranged = docs.withColumn("_range", _range_of(docs))
    order = Window.partitionBy("_range").orderBy(F.desc_nulls_last("doc_id"))
    value = F.struct(*columns)
    heads = ranged.groupBy("_range").agg(F.max_by(value, F.coalesce("doc_id", F.lit(-(2**63)))).alias("_head"))
    # One row for each range.
    ranges = ranged.select("_range").distinct()
    down = Window.orderBy(F.desc_nulls_last("_range"))
    following = ranges.select("_range", F.coalesce(F.lead("_range").over(down), F.first("_range").over(down)).alias("_following"))
    heads = following.join(heads.withColumnRenamed("_range", "_following"), "_following").select("_range", "_head")
    return ranged.withColumn("next", F.lead(value).over(order)).join(heads, "_range", "left").withColumn(
        "next", F.coalesce("next", "_head")).drop("_range", "_head")


def fingerprints_under_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it, whose last third comes from the next document.

    ``near_edited`` and ``near_next`` are the likeness of a text's fingerprint to that of its edited version and
    of the next document, in descending ``doc_id`` order (after the last: the first). Null texts are empty,
    equal texts have equal fingerprints, an empty table gives no rows, other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = with_next_text(with_fingerprint(texts, "text", "print"), ["text", "print"])
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = known.withColumn("n_chars", F.length("text").cast("long")).withColumn(
        "edited", F.concat(F.left("text", F.col("n_chars").cast("int") - third), F.left("next.text", third))).withColumn(
        "next_print", F.col("next.print")).drop("text", "next")
    return with_fingerprint(edited, "edited", "edited_print").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text("print").alias("fingerprint"),
        as_text("edited_print").alias("edited_fingerprint"), likeness("print", "edited_print").alias("near_edited"),
        likeness("print", "next_print").alias("near_next"))
