"""Cleaning and validation of typed purchases, and the derived purchase features.

Every step is a DataFrame transformation. The only values brought to the driver are small: the
counted (category, rating) pairs behind the medians, the validation counts and the age quartile
cut points.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.functions import columns as C
from tillpoint.functions.names import normalized_names
from tillpoint.operators.ordering import global_row_number, global_running_sum
from tillpoint.session import stored

log = logging.getLogger(__name__)

RATING = "review_rating"

# What the load's cleaning step reads and checks; it hands every other column on as it is.
CLEANING_COLUMNS = [
    "customer_id", "source_file", "line_number", "age", "category", "purchase_amount", RATING, "subscription_status", "discount_applied",
]
# What the derived columns need besides.
FEATURE_INPUTS = ["previous_purchases", "frequency_of_purchases"]


def flag_missing(df: DataFrame, col: str = RATING, flag: str = "review_rating_imputed") -> DataFrame:
    """Record which values are missing before they are filled."""
    return df.withColumn(flag, F.col(col).isNull())


# Up to this many distinct (group, value) pairs, medians are computed from collected counts.
PAIR_LIMIT = 100_000


def median_of_counts(pairs: list[tuple[float, int]]) -> float | None:
    """Exact median of values given as (value, count), interpolated as Spark's percentile does:
    (hi − pos)·a + (pos − lo)·b at position 0.5·(n − 1)."""
    pairs = sorted(pairs)
    n = sum(c for _, c in pairs)
    if n == 0:
        return None
    pos = 0.5 * (n - 1)
    lo, hi = int(math.floor(pos)), int(math.ceil(pos))

    def at(k: int) -> float:
        seen = 0
        for v, c in pairs:
            seen += c
            if k < seen:
                return v
        raise AssertionError("position outside the counts")

    a, b = at(lo), at(hi)
    return a if lo == hi else (hi - pos) * a + (pos - lo) * b


def value_counts(df: DataFrame, col: str, by: str, extra: dict[str, Column] | None = None) -> list | None:
    """(group, value, rows, extra…) for every pair, nulls included, when there are at most
    ``PAIR_LIMIT`` pairs; None when there are more. One aggregate with a map-side combine."""
    aggs = [F.count(F.lit(1)).alias("n")] + [e.alias(k) for k, e in (extra or {}).items()]
    pairs = df.groupBy(F.col(by).alias("g"), F.col(col).alias("v")).agg(*aggs)
    rows = pairs.limit(PAIR_LIMIT + 1).collect()
    return None if len(rows) > PAIR_LIMIT else rows


def _lookup(groups: dict, key: str) -> Column:
    if not groups:
        return F.lit(None).cast("double")
    entries = []
    for g, m in groups.items():
        entries += [F.lit(g), F.lit(float(m))]
    return F.try_element_at(F.create_map(*entries), F.col(key))


def _group_medians(counts: list) -> dict:
    per_group: dict = {}
    for r in counts:
        if r["g"] is not None and r["v"] is not None:
            per_group.setdefault(r["g"], []).append((float(r["v"]), int(r["n"])))
    return {g: median_of_counts(p) for g, p in per_group.items()}


def impute_group_median(df: DataFrame, col: str = RATING, by: str = "category") -> DataFrame:
    """Fill a null ``col`` with the exact median of the non-null values sharing its ``by`` value.

    Rows with a null ``by`` form no group and stay null, as do groups without values. Existing values
    never change. With few (group, value) pairs the medians come from one counted aggregate and the
    fill is a literal map lookup; otherwise Spark's exact median per group is joined back.
    """
    counts = value_counts(df, col, by)
    if counts is not None:
        return df.withColumn(col, F.coalesce(F.col(col), _lookup(_group_medians(counts), by)))
    medians = df.where(F.col(by).isNotNull()).groupBy(by).agg(F.median(col).alias("_group_median"))
    return (
        df.join(medians, on=by, how="left")
        .withColumn(col, F.coalesce(F.col(col), F.col("_group_median")))
        .drop("_group_median")
        .select(*df.columns)
    )


def impute_global_median(df: DataFrame, col: str = RATING) -> DataFrame:
    """Fill what is still null with the exact median of the column as it now stands.

    Values are counted and the counts accumulated through range partitions, so no task holds all values; only the one
    or two values in the middle are collected.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("n"))
    upto = global_running_sum(counts, ["v"], "n", "upto", result_type="bigint")
    total = upto.agg(F.max("upto")).first()[0]
    if total is None:
        return df
    low, high = (total - 1) // 2, total // 2
    middle = upto.where((F.col("upto") > low) & (F.col("upto") - F.col("n") <= high)).agg(F.min("v"), F.max("v")).first()
    overall = middle[0] if low == high else 0.5 * middle[0] + 0.5 * middle[1]
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(overall)))


def fill_medians(counts: list) -> tuple[dict, float | None]:
    """Category medians and the overall median of the ratings as they stand after the category fill,
    both from the counted (category, rating) pairs."""
    medians = _group_medians(counts)
    after: list[tuple[float, int]] = []
    for r in counts:
        if r["v"] is not None:
            after.append((float(r["v"]), int(r["n"])))
        elif r["g"] is not None and r["g"] in medians:
            after.append((medians[r["g"]], int(r["n"])))
    return medians, median_of_counts(after)


def _filled(col: str, by: str, medians: dict, overall: float | None) -> Column:
    filled = F.coalesce(F.col(col), _lookup(medians, by))
    return filled if overall is None else F.coalesce(filled, F.lit(float(overall)))


def impute_review_rating(purchases: DataFrame, col: str = RATING, by: str = "category") -> DataFrame:
    """Flag missing ratings, fill by category median, then by the overall median of the result.

    With few (category, rating) pairs both medians come from the same counted aggregate: the overall
    median is taken over the ratings as they stand after the category fill.
    """
    flagged = flag_missing(purchases, col)
    counts = value_counts(purchases, col, by)
    if counts is None:
        return impute_global_median(impute_group_median(flagged, col, by), col)
    medians, overall = fill_medians(counts)
    return flagged.withColumn(col, _filled(col, by, medians, overall))


def yes_no_flags(df: DataFrame, cols: tuple[str, ...] = ("discount_applied", "subscription_status")) -> DataFrame:
    """Convert Yes/No text to booleans; only the exact spellings convert."""
    return df.withColumns({c: C.yes_no_to_boolean(F.col(c)) for c in cols})


# Up to this many file names are sent to every task; about 100 bytes each.
MOST_FILES = 1_000_000
# So many file names are sorted by one task.
_FILES_PER_TASK = 100_000


def first_positions(df: DataFrame, keys: list[str]) -> DataFrame:
    """Each ``keys`` group's first position in file order, as (keys…, source_file, line_number).

    The files are numbered in order first. A position is then a single number, and its minimum combines where the rows are
    read: one shuffle of (keys, number) remains, with at most one row per group and task, also for a group spread over
    many files (the guest account).
    """
    files = stored(df.groupBy("source_file").agg(F.min("line_number").alias("_low"), F.max("line_number").alias("_high")))
    known = files.agg(F.count(F.lit(1)).alias("n"), F.min("_low").alias("low"), F.max("_high").alias("high")).first()
    low = known["low"] or 0
    # Every file gets this many places. A missing line number takes the last one, after all lines of its file.
    places = (known["high"] or 0) - low + 2
    if known["n"] > MOST_FILES or (known["n"] + 1) * places >= 1 << 63:
        return _first_positions_by_file(df, keys)
    numbered = global_row_number(files.select("source_file"), ["source_file"], "_file", -(-known["n"] // _FILES_PER_TASK) or 1)
    numbered = F.broadcast(numbered.withColumnRenamed("source_file", "_name"))
    place = F.coalesce(F.col("line_number").cast("bigint") - low, F.lit(places - 1))
    first = (
        df.join(numbered, df["source_file"].eqNullSafe(numbered["_name"]))
        .groupBy(*keys)
        .agg(F.min(F.col("_file") * places + place).alias("_position"))
        .select(*keys, F.expr(f"_position div {places}").alias("_number"), F.pmod("_position", F.lit(places)).alias("_place"))
    )
    line = F.when(F.col("_place") < places - 1, F.col("_place") + low).cast(df.schema["line_number"].dataType)
    return first.join(numbered, F.col("_number") == F.col("_file")).select(
        *keys, F.col("_name").alias("source_file"), line.alias("line_number"))


def _first_positions_by_file(df: DataFrame, keys: list[str]) -> DataFrame:
    """:func:`first_positions` for more files than can be sent to every task.

    The first step keeps the smallest line per (group, file) with a hash aggregate on a number, which
    combines map-side and shrinks a group spread over many rows (the guest account) to one row per
    file. Only that reduced set is ordered by file name.
    """
    per_file = df.groupBy(*keys, "source_file").agg(F.min("line_number").alias("line_number"))
    first = per_file.groupBy(*keys).agg(F.min(F.struct("source_file", "line_number")).alias("_f"))
    return first.select(*keys, "_f.source_file", "_f.line_number")


# One bitmap covers this many slots; Spark's bitmap functions fix the number.
_BITMAP_SLOTS = 32_768
# Bitmaps take at most 32 MB together. Beyond that they drop fewer rows, never wrong ones.
_MOST_BITMAPS = 8_192


def possibly_among(df: DataFrame, positions: DataFrame, rows: int, how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` whose file and line may be in ``positions``: all that are, and few others. With ``how`` as
    ``left_anti``, exactly the other rows.

    Every position sets one bit, chosen by its hash, in bitmaps that are sent to all tasks. Rows that miss a set bit are
    dropped where they are read, so a join that follows shuffles little more than its matches. ``rows`` is about the size
    of ``df`` and sets the number of bits.
    """
    bitmaps = min(-(-2 * rows // _BITMAP_SLOTS) + 1, _MOST_BITMAPS)
    slot = F.pmod(F.xxhash64("source_file", "line_number"), F.lit(bitmaps * _BITMAP_SLOTS))
    number, bit = F.floor(slot / _BITMAP_SLOTS).cast("int"), slot % _BITMAP_SLOTS
    marks = positions.select(number.alias("_number"), bit.alias("_bit")).groupBy("_number").agg(
        F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return df.join(F.broadcast(marks), (number == F.col("_number")) & (F.getbit(byte, (bit % 8).cast("int")) == 1), how)


def dedupe_keep_first(df: DataFrame, key: str = "customer_id", rows: int | None = None) -> DataFrame:
    """Keep each ``key``'s first row in file order (source_file, then line_number).

    The first positions come from narrow aggregates (:func:`first_positions`); rows are matched back
    on (file, line) and key with a semi join, which spreads a hot key over many tasks because its rows
    differ in file and line. Copies of a repeated delivery share file and line, so the join has put them
    in one task already and they are resolved there, without another shuffle.

    With ``rows``, the size of ``df``, most other rows are dropped before that join (:func:`possibly_among`).
    """
    positions = first_positions(df.select(key, "source_file", "line_number"), [key])
    if rows is not None:
        df = possibly_among(df, positions, rows)
    firsts = positions.select(
        F.col(key).alias("_k"), F.col("source_file").alias("_sf"), F.col("line_number").alias("_ln")
    )
    # Written so that a null key equals a null one without becoming a key of the join, which deals rows by file and line.
    same_key = F.coalesce(df[key] == firsts["_k"], df[key].isNull() & firsts["_k"].isNull())
    cond = (df["source_file"] == firsts["_sf"]) & (df["line_number"] == firsts["_ln"]) & same_key
    candidates = df.join(firsts, cond, "left_semi")
    line = ["source_file", "line_number", key]
    others = [c for c in df.columns if c not in line]
    if not others:
        return candidates.distinct()
    one = candidates.groupBy(*line).agg(F.min(F.struct(*others)).alias("_r"))
    return one.select(*line, "_r.*").select(*df.columns)


@dataclass(frozen=True)
class RuleResult:
    rule: str
    severity: str
    violations: int

    @property
    def passed(self) -> bool:
        return self.violations == 0


class ValidationError(ValueError):
    """Raised when an error-severity rule fails; carries the full report."""

    def __init__(self, results: list[RuleResult]):
        self.results = results
        failed = ", ".join(f"{r.rule}={r.violations}" for r in results if r.severity == "error" and not r.passed)
        super().__init__(f"purchase validation failed: {failed}")


def validation_counts(filled: DataFrame, key: str = "customer_id") -> list[RuleResult]:
    """The four business rules of the load, counted in one aggregate pass.

    Ages outside 18–120 and repeated customers warn; non-positive amounts and ratings outside 1–5
    are errors. A null passes the first three rules. The duplicate count treats a null key as one
    value, as a keep-first deduplication does.
    """
    age, amount, rating = F.col("age"), F.col("purchase_amount"), F.col(RATING)
    row = filled.agg(
        F.count_if((age < 18) | (age > 120)).alias("age_range"),
        F.count_if(amount <= 0).alias("positive_amount"),
        F.count_if((rating < 1.0) | (rating > 5.0)).alias("rating_range"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(F.col(key)))).alias("duplicate_customers"),
    ).first()
    return [
        RuleResult("age_range", "warning", int(row["age_range"])),
        RuleResult("positive_amount", "error", int(row["positive_amount"])),
        RuleResult("rating_range", "error", int(row["rating_range"])),
        RuleResult("duplicate_customers", "warning", int(row["duplicate_customers"])),
    ]


def enforce(results: list[RuleResult]) -> None:
    """Log the warnings and raise if any error rule failed."""
    for r in results:
        if r.severity == "warning" and not r.passed:
            log.warning("validation warning: %s has %d violations", r.rule, r.violations)
    if any(r.severity == "error" and not r.passed for r in results):
        raise ValidationError(results)


def fill_and_validate(purchases: DataFrame, key: str = "customer_id") -> tuple[DataFrame, list[RuleResult]]:
    """Flag and fill ratings (category median, then overall median) and count the four rules on the
    filled rows. Two small aggregate jobs: the overall median, then the rule counts."""
    filled = impute_review_rating(purchases)
    return filled, validation_counts(filled, key)


def fill_independent_rules() -> dict[str, Column]:
    """The rules that do not depend on the rating fill, as counts to take per (category, rating) pair."""
    age, amount = F.col("age"), F.col("purchase_amount")
    return {"age_range": F.count_if((age < 18) | (age > 120)), "positive_amount": F.count_if(amount <= 0)}


def rules_from_counts(counts: list, medians: dict, overall: float | None, distinct_keys: int) -> list[RuleResult]:
    """The four rules from the counted (category, rating) pairs: the pairs carry the age and amount
    counts, a pair's filled rating is its own value, else its category median, else the overall
    median, and repeated customers are the rows beyond ``distinct_keys``."""
    rows = sum(int(r["n"]) for r in counts)
    rating_range = 0
    for r in counts:
        v = r["v"]
        if v is None and r["g"] is not None:
            v = medians.get(r["g"])
        if v is None:
            v = overall
        if v is not None and (v < 1.0 or v > 5.0):
            rating_range += int(r["n"])
    return [
        RuleResult("age_range", "warning", sum(int(r["age_range"]) for r in counts)),
        RuleResult("positive_amount", "error", sum(int(r["positive_amount"]) for r in counts)),
        RuleResult("rating_range", "error", rating_range),
        RuleResult("duplicate_customers", "warning", rows - distinct_keys),
    ]


def clean_purchases(purchases: DataFrame, dedupe: bool = True, key: str = "customer_id") -> DataFrame:
    """The load's cleaning step: fill ratings, drop the promo column, convert flags, validate, dedupe.

    Raises :class:`ValidationError` (after logging the warnings) when an amount is not positive or a
    rating lies outside 1–5. ``dedupe=False`` keeps every purchase instead of one per customer.

    With deduplication the result is stored as Parquet in the shared folder (it feeds many consumers), and
    the landing is read four times: one aggregate by (category, rating) gives the medians and the
    age and amount rule counts, and the keep-first deduplication reads the file names, the customers'
    positions and the rows; the number of rows it keeps is the distinct customer count the duplicate
    rule needs. The rules are enforced before the result is returned.
    """
    flagged = flag_missing(purchases, RATING)
    counts = value_counts(purchases, RATING, "category", fill_independent_rules())
    if counts is None:
        filled = impute_global_median(impute_group_median(flagged, RATING, "category"), RATING)
    else:
        medians, overall = fill_medians(counts)
        filled = flagged.withColumn(RATING, _filled(RATING, "category", medians, overall))
    if "promo_code_used" in filled.columns:
        filled = filled.drop("promo_code_used")
    converted = yes_no_flags(filled)
    if counts is None or not dedupe:
        enforce(validation_counts(filled, key))
        if not dedupe:
            return converted
        return stored(dedupe_keep_first(converted, key, purchases.count()))
    kept = stored(dedupe_keep_first(converted, key, sum(r["n"] for r in counts)))
    enforce(rules_from_counts(counts, medians, overall, kept.count()))
    return kept


def purchase_features(cleaned: DataFrame) -> DataFrame:
    """Add the derived columns of the load: age group, cadence days, CLV, annual spend, sentiment, loyalty."""
    amount = F.col("purchase_amount")
    days = C.purchase_frequency_days(F.col("frequency_of_purchases"))
    return cleaned.withColumn("age_group", C.age_group_fixed(F.col("age"))).withColumn(
        "purchase_frequency_days", days
    ).withColumns(
        {
            "estimated_clv": C.estimated_clv(amount, F.col("previous_purchases")),
            "estimated_annual_spend": C.estimated_annual_spend(amount, F.col("purchase_frequency_days")),
            "sentiment_class": C.sentiment_class(F.col(RATING)),
            "loyalty_segment": C.loyalty_segment(F.col("previous_purchases")),
        }
    )


def quartile_edges(df: DataFrame, col: str) -> list[float] | None:
    """Exact 0, ¼, ½, ¾ and 1 quantiles of the non-null values (linear interpolation), or None if empty."""
    edges = df.agg(F.percentile(F.col(col), [0.0, 0.25, 0.5, 0.75, 1.0]).alias("e")).first()["e"]
    return None if edges is None else [float(x) for x in edges]


class RepeatedEdgesError(ValueError):
    """Quartile cut points coincide, so the four groups are not well defined."""


def quartile_labels(value: Column, edges: list[float], labels: list[str] = C.AGE_GROUP_LABELS) -> Column:
    """Right-closed quartile bins with the minimum included; values outside and nulls give null."""
    if len(set(edges)) != len(edges):
        raise RepeatedEdgesError(f"repeated quartile cut points: {edges}")
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    lo = edges[0]
    for hi, label in zip(edges[1:], labels):
        expr = expr.when((value >= lo) & (value <= hi), label)
    return expr


def age_group_quartiles(df: DataFrame, col: str = "age", out: str = "age_group") -> DataFrame:
    """The alternative age grouping: the four age labels by exact quartile of all non-null ages."""
    edges = quartile_edges(df, col)
    if edges is None:
        return df.withColumn(out, F.lit(None).cast("string"))
    return df.withColumn(out, quartile_labels(F.col(col), edges))


def prepare_customer_flat(purchases: DataFrame) -> DataFrame:
    """The flat-table preparation over every typed row: category-median rating fill with no
    overall fallback, quartile age groups, cadence days with no default, promo column dropped."""
    filled = impute_group_median(purchases)
    grouped = age_group_quartiles(filled)
    out = grouped.withColumn(
        "purchase_frequency_days", C.purchase_frequency_days(F.col("frequency_of_purchases"), default=None)
    )
    keep = [c for c in out.columns if c not in ("promo_code_used", "landed_at")]
    return out.select(*keep)


def normalize_columns(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename columns the way the exports are normalised: trimmed, lower case, spaces to underscores,
    parentheses removed, then ``renames`` (by default the amount column becomes purchase_amount)."""
    return df.toDF(*normalized_names(df.columns, renames))
