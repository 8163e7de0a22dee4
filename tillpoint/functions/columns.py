"""Column builders shared by the jobs: flags, labels, bins, lookups and exact money arithmetic.

All of them are plain ``pyspark.sql.functions`` expressions, so they run inside whole-stage code
generation with no Python in the task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Purchase cadence labels and their length in days.
FREQUENCY_DAYS = {
    "Weekly": 7,
    "Bi-Weekly": 14,
    "Fortnightly": 14,
    "Monthly": 30,
    "Quarterly": 90,
    "Every 3 Months": 90,
    "Annually": 365,
}
# Days assumed by the load for a cadence label it does not know.
DEFAULT_FREQUENCY_DAYS = 30

# Fixed age groups: upper bound (inclusive) and label; older or unknown ages are Senior.
AGE_GROUPS = [(25, "Young Adult"), (40, "Adult"), (60, "Middle-aged")]
AGE_GROUP_OTHERWISE = "Senior"
AGE_GROUP_LABELS = ["Young Adult", "Adult", "Middle-aged", "Senior"]

# Sentiment from the review rating: right-closed bins (0, 3], (3, 4], (4, 5].
SENTIMENT_EDGES = [0.0, 3.0, 4.0, 5.0]
SENTIMENT_LABELS = ["Detractor", "Passive", "Promoter"]

# Loyalty from previous purchases: right-closed bins (-1, 4], (4, 14], (14, 29], (29, 100].
LOYALTY_EDGES = [-1, 4, 14, 29, 100]
LOYALTY_LABELS = ["New", "Regular", "Loyal", "Brand Advocate"]

# Text the raw exports use for a missing value, besides the empty string.
MISSING_TOKENS = ["NA", "N/A", "NULL", "NaN", "None"]

# Dashboard target on revenue and its two status colours.
SALES_TARGET = 50000
TARGET_MET_COLOR = "#107C41"
TARGET_MISSED_COLOR = "#C8102E"


def yes_no_to_boolean(c: Column) -> Column:
    """Exactly 'Yes' is true and exactly 'No' false; every other spelling and null give null."""
    return F.when(c == "Yes", F.lit(True)).when(c == "No", F.lit(False))


def null_if_missing_token(c: Column) -> Column:
    """Empty text and the usual missing-value tokens become null; all other text is kept as is."""
    return F.when(c.isin("", *MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def age_group_fixed(age: Column) -> Column:
    """Up to 25 Young Adult, up to 40 Adult, up to 60 Middle-aged, otherwise (null included) Senior."""
    expr = None
    for bound, label in AGE_GROUPS:
        expr = F.when(age <= bound, label) if expr is None else expr.when(age <= bound, label)
    return expr.otherwise(AGE_GROUP_OTHERWISE)


def right_closed_bins(c: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label ``labels[i]`` for ``edges[i] < c <= edges[i+1]``; values outside every bin and nulls give null."""
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > lo) & (c <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def sentiment_class(rating: Column) -> Column:
    return right_closed_bins(rating, SENTIMENT_EDGES, SENTIMENT_LABELS)


def loyalty_segment(previous: Column) -> Column:
    return right_closed_bins(previous, LOYALTY_EDGES, LOYALTY_LABELS)


def lookup(c: Column, mapping: Mapping[str, int], default: int | None = None) -> Column:
    """Exact-text lookup as a CASE chain; unknown text and null give ``default``."""
    expr = None
    for key, value in mapping.items():
        expr = F.when(c == key, F.lit(value)) if expr is None else expr.when(c == key, F.lit(value))
    return expr.otherwise(F.lit(default))


def purchase_frequency_days(label: Column, default: int | None = DEFAULT_FREQUENCY_DAYS) -> Column:
    """Cadence label to days; the load defaults unknown labels to 30, the flat-table preparation to null."""
    return lookup(label, FREQUENCY_DAYS, default).cast("int")


def estimated_clv(amount: Column, previous: Column) -> Column:
    """Lifetime-value proxy: amount × (previous purchases + 1), exact in cents."""
    return (amount * (previous + F.lit(1))).cast("decimal(12,2)")


def estimated_annual_spend(amount: Column, days: Column) -> Column:
    """Amount × 365 ÷ cadence days, rounded half away from zero to cents (exact decimal division)."""
    return F.round(F.try_divide(amount * F.lit(365), days), 2).cast("decimal(12,2)")


def money(c: Column, precision: int = 20) -> Column:
    """Round half away from zero to cents and type as ``decimal(precision, 2)``."""
    return F.round(c, 2).cast(f"decimal({precision},2)")


def exact_ratio(numerator: Column, denominator: Column, scale: int = 2, precision: int = 20) -> Column:
    """numerator ÷ denominator rounded half away from zero to ``scale`` places, exactly; null on 0.

    Spark's decimal division keeps a limited scale, and ``round(avg(x), 2)`` rounds twice (avg keeps
    six places), so the quotient is taken in whole numbers instead: with both sides in cents, the
    rounded result is ``floor((2|a|·10^scale + |b|) / 2|b|)`` with the sign of ``a/b``, where the
    floor is ``(x − x mod y) / y`` and therefore exact.
    """
    a = (numerator.cast("decimal(38,2)") * F.lit(100)).cast("decimal(38,0)")
    b = (denominator.cast("decimal(38,2)") * F.lit(100)).cast("decimal(38,0)")
    x = F.lit(2) * F.abs(a) * F.lit(10**scale) + F.abs(b)
    y = F.lit(2) * F.abs(b)
    whole = ((x - x % y) / y).cast("decimal(38,0)")
    signed = F.when((a < 0) != (b < 0), -whole).otherwise(whole)
    result = (signed / F.lit(10**scale)).cast(f"decimal({precision},{scale})")
    return F.when(b != 0, result)


def safe_fraction(numerator: Column, denominator: Column, fallback: float | None = 0.0) -> Column:
    """Unrounded double ratio; ``fallback`` when the denominator is 0 or null."""
    ratio = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return ratio if fallback is None else F.coalesce(ratio, F.lit(fallback))


def business_date(source_file: Column) -> Column:
    """The YYYY-MM-DD between the first and second slash of a landing file name."""
    return F.to_date(F.split_part(source_file, F.lit("/"), F.lit(2)), "yyyy-MM-dd")


MICROS_PER_DAY = 86_400_000_000


def micros_since_midnight_utc(ts: Column, day: Column) -> Column:
    """Microseconds from 00:00 UTC of ``day`` to ``ts``, whatever the session time zone."""
    return F.unix_micros(ts) - F.unix_date(day).cast("bigint") * F.lit(MICROS_PER_DAY)
