"""Cheaper, approximate answers for very large landings: sketches, stratified samples and frequent
values, each in a single pass with a map-side combine."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.operators.profiling import describe_numeric

# HyperLogLog++ relative standard deviation; 1 % keeps estimates well inside a 5 % error.
DISTINCT_RSD = 0.01
# percentile_approx accuracy; the rank error is at most 1/accuracy of the group's size.
QUANTILE_ACCURACY = 10000


def approx_distinct_by(df: DataFrame, by: str, column: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact rows and an HLL++ estimate of distinct ``column`` values per ``by`` value (null is a group)."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct(column, rsd).cast("double").alias("estimated_customers"),
    )


def approx_quartiles_by(
    df: DataFrame, by: str, column: str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Non-null count and approximate quartiles of ``column`` per ``by`` value; each quartile is a
    value of the group whose rank is within 1/accuracy of the exact rank."""
    q = F.percentile_approx(F.col(column), [0.25, 0.5, 0.75], accuracy)
    g = df.groupBy(by).agg(F.count(column).cast("bigint").alias("rated"), q.alias("_q"))
    return g.select(
        by,
        "rated",
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(("q25", "q50", "q75"))],
    )


def uniform_draw(key: str, seed: int) -> F.Column:
    """A per-row number in [0, 1) that depends only on the row's key and the seed, so a rerun keeps
    the same rows however the table is split into files or partitions."""
    h = F.xxhash64(F.col(key), F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def stratified_sample(
    df: DataFrame,
    strata: str,
    fractions: float | Mapping[str, float],
    seed: int,
    key: str,
) -> DataFrame:
    """Keep each row independently with its stratum's probability (Bernoulli sampling per stratum).

    ``fractions`` is one probability for every stratum or a mapping with one per stratum (strata not
    listed are not sampled). The draw is a hash of the row's unique ``key`` and the seed.
    """
    draw = uniform_draw(key, seed)
    if isinstance(fractions, Mapping):
        prob = None
        for s, f in fractions.items():
            prob = F.when(F.col(strata) == s, F.lit(float(f))) if prob is None else prob.when(F.col(strata) == s, F.lit(float(f)))
        prob = F.coalesce(prob, F.lit(0.0)) if prob is not None else F.lit(0.0)
    else:
        prob = F.lit(float(fractions))
    return df.where(draw < prob)


def frequent_values(df: DataFrame, by: str, column: str, min_share: float) -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of their ``by`` group's rows, with their share.

    One aggregate by (group, value) with a map-side combine gives exact counts, so only the distinct
    pairs are shuffled; the group totals are a window over that small result.
    """
    pairs = df.groupBy(by, column).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(by))
    shares = pairs.select(by, column, (F.col("n").cast("double") / total.cast("double")).alias("estimated_share"))
    return shares.where(F.col("estimated_share") >= min_share)


def approx_describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Numeric summary with exact count, mean, deviation, min and max and approximate quartiles."""
    return describe_numeric(df, columns, approximate=True, accuracy=QUANTILE_ACCURACY)
