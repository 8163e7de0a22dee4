"""Profiling and data-quality audits of the landing table.

Summaries are single aggregate passes whose one-row result is turned into rows with ``explode``, so
they stay lazy and distributed. Exact quantiles are found from per-value counts rather than from one
task holding all values: values are counted (map-side combined), the counts are accumulated in value
order through range partitions, and only the rows holding the needed order statistics reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.columns import FREQUENCY_DAYS, business_date, micros_since_midnight_utc
from tillpoint.functions.rules import LANDING_TEXT_LIMITS
from tillpoint.operators.cleaning import first_positions
from tillpoint.operators.ordering import global_running_sum
from tillpoint.sources.landing import FILE_ORDER

PREVIEW_COLUMNS = [
    "source_file", "line_number", "customer_id", "item_purchased", "purchase_amount", "review_rating",
    "frequency_of_purchases",
]
YES_NO_COLUMNS = ["subscription_status", "discount_applied", "promo_code_used"]


def _explode_rows(row: DataFrame, fields: list[tuple[str, list[tuple[str, F.Column]]]]) -> DataFrame:
    """Turn a one-row aggregate into one output row per entry of ``fields``."""
    structs = [F.struct(*[c.alias(n) for n, c in cols]) for _, cols in fields]
    return row.select(F.explode(F.array(*structs)).alias("e")).select("e.*")


def preview(df: DataFrame, columns: Sequence[str] = PREVIEW_COLUMNS, n: int = 10) -> DataFrame:
    """The first ``n`` rows in file order (a distributed top-k, not a full sort)."""
    return df.orderBy(*FILE_ORDER).select(*columns).limit(n)


def schema_profile(df: DataFrame) -> DataFrame:
    """Position, name, lower-case SQL type and non-null count of every column, in one pass."""
    row = df.agg(*[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
    fields = [
        (
            c,
            [
                ("position", F.lit(i + 1).cast("int")),
                ("column_name", F.lit(c)),
                ("data_type", F.lit(df.schema[c].dataType.simpleString())),
                ("non_null", F.col(f"c{i}").cast("bigint")),
            ],
        )
        for i, c in enumerate(df.columns)
    ]
    return _explode_rows(row, fields)


def _interpolate(spans: list[tuple[int, int, float]], total: int, probs: Sequence[float]) -> list[float]:
    """Quantiles at position p·(total − 1) from sorted (start, end, value) spans of order statistics,
    interpolated as (hi − pos)·a + (pos − lo)·b."""

    def at(k: int) -> float:
        for start, end, v in spans:
            if start <= k < end:
                return v
        raise AssertionError("order statistic not found")

    out = []
    for p in probs:
        pos = p * (total - 1)
        lo, hi = int(math.floor(pos)), int(math.ceil(pos))
        a, b = at(lo), at(hi)
        out.append(a if lo == hi else (hi - pos) * a + (pos - lo) * b)
    return out


def exact_quantiles_many(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Exact quantiles of several numeric columns by linear interpolation between order statistics at
    position p·(n − 1), from one count of (column, value) pairs.

    The counts are accumulated in (column, value) order through range partitions, and only the pairs that
    hold the needed order statistics (two for each column and quantile at most) are collected.
    """
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("_v")) for c in columns])).alias("e")
    ).select("e.*")
    counts = long.where(F.col("_v").isNotNull()).groupBy("column_name", "_v").agg(F.count(F.lit(1)).alias("n"))
    totals = {r["column_name"]: int(r["t"]) for r in counts.groupBy("column_name").agg(F.sum("n").alias("t")).collect()}
    result: dict[str, list[float | None]] = {c: [None] * len(probs) for c in columns}
    if not totals:
        return result
    before, wanted, rows = {}, [], 0
    for c in sorted(totals):
        before[c] = rows
        rows += totals[c]
        wanted += [before[c] + r for p in probs for r in (math.floor(p * (totals[c] - 1)), math.ceil(p * (totals[c] - 1)))]
    cum = global_running_sum(counts, [F.col("column_name"), F.col("_v")], "n", "_end", result_type="bigint")
    holds = F.exists(F.array(*[F.lit(k) for k in sorted(set(wanted))]), lambda k: (F.col("_end") - F.col("n") <= k) & (k < F.col("_end")))
    spans: dict[str, list[tuple[int, int, float]]] = {c: [] for c in columns}
    for r in cum.where(holds).collect():
        end = int(r["_end"]) - before[r["column_name"]]
        spans[r["column_name"]].append((end - int(r["n"]), end, float(r["_v"])))
    for c in columns:
        if totals.get(c):
            result[c] = _interpolate(sorted(spans[c]), totals[c], probs)
    return result


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> list[float | None]:
    """Exact quantiles of one column (see :func:`exact_quantiles_many`)."""
    return exact_quantiles_many(df, [column], probs)[column]


def describe_numeric(
    df: DataFrame, columns: Sequence[str], approximate: bool = False, accuracy: int = 10000
) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each numeric column.

    Quartiles are exact (from value counts) unless ``approximate`` is set, in which case one
    ``percentile_approx`` pass gives values whose rank is within 1/``accuracy`` of the exact rank.
    """
    spark = df.sparkSession
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
        if approximate:
            aggs.append(F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q"))
    row = df.agg(*aggs).first()
    exact = {} if approximate else exact_quantiles_many(df, columns, [0.25, 0.5, 0.75])
    records = []
    for c in columns:
        n = int(row[f"{c}__count"])
        if n == 0:
            records.append((c, 0, None, None, None, None, None, None, None))
            continue
        if approximate:
            q = [float(v) for v in row[f"{c}__q"]]
        else:
            q = exact[c]
        std = row[f"{c}__std"]
        std = None if n < 2 or std is None or (isinstance(std, float) and math.isnan(std)) else float(std)
        records.append(
            (c, n, float(row[f"{c}__mean"]), std, float(row[f"{c}__min"]), q[0], q[1], q[2], float(row[f"{c}__max"]))
        )
    return spark.createDataFrame(
        records,
        "column_name string, count bigint, mean double, std double, min double, q25 double, q50 double, q75 double, max double",
    )


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-null count, distinct count, most frequent value (ties to the first in code-point order) and
    its frequency for each text column. Columns are unpivoted and counted per (column, value) with a
    map-side combine, so only distinct pairs are shuffled."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("e")
    ).select("e.*")
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    summary = counts.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("unique"),
        F.min_by("value", F.struct((-F.col("n")).alias("k"), F.col("value").alias("v"))).alias("top"),
        F.max("n").cast("bigint").alias("freq"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(summary, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
        "top",
        "freq",
    )


def null_counts(purchases: DataFrame, fill) -> DataFrame:
    """Nulls per column before and after a rating fill, in one aggregate pass.

    ``fill`` maps a frame to the same frame with review_rating filled; only that column can change,
    so its missing flag is taken before the fill and every other column is counted once.
    """
    cols = purchases.columns
    filled = fill(purchases.withColumn("_was_missing", F.col("review_rating").isNull()))
    aggs = [F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols]
    aggs.append(F.count_if(F.col("_was_missing")).cast("bigint").alias("_rating_before"))
    row = filled.agg(*aggs)
    fields = [
        (
            c,
            [
                ("column_name", F.lit(c)),
                ("nulls_before", F.col("_rating_before") if c == "review_rating" else F.col(c)),
                ("nulls_after", F.col(c)),
            ],
        )
        for c in cols
    ]
    return _explode_rows(row, fields)


def columns_equal(df: DataFrame, a: str, b: str) -> DataFrame:
    """Whether two columns agree on every row; a null on either side is a mismatch."""
    mism = F.count_if(~F.coalesce(F.col(a) == F.col(b), F.lit(False)))
    return df.agg(mism.cast("bigint").alias("mismatches")).select(
        (F.col("mismatches") == 0).alias("all_equal"), "mismatches"
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, in the given order."""
    frames = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("row_count")) for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_customer_report(raw: DataFrame) -> DataFrame:
    """Customers with more than one landed row: rows, distinct lines, extra rows and first line."""
    counts = raw.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.col("source_file"), F.col("line_number")).alias("distinct_lines"),
    ).where(F.col("row_count") > 1)
    firsts = first_positions(raw.select("customer_id", *FILE_ORDER), ["customer_id"])
    joined = counts.join(firsts, counts["customer_id"].eqNullSafe(firsts["customer_id"]), "inner").drop(firsts["customer_id"])
    return joined.select(
        "customer_id",
        F.col("row_count").cast("bigint"),
        F.col("distinct_lines").cast("bigint"),
        (F.col("row_count") - 1).cast("bigint").alias("extra_rows"),
        F.col("source_file").alias("first_file"),
        F.col("line_number").cast("bigint").alias("first_line"),
    )


def unmapped_frequency_labels(raw: DataFrame, column: str = "frequency_of_purchases") -> DataFrame:
    """Cadence labels outside the known ones (exact text; null and empty text included) with row counts."""
    c = F.col(column)
    unknown = c.isNull() | ~c.isin(*FREQUENCY_DAYS)
    return raw.where(unknown).groupBy(c.alias("label")).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def yes_no_value_audit(raw: DataFrame, columns: Sequence[str] = YES_NO_COLUMNS) -> DataFrame:
    """Raw spellings of Yes/No columns that do not convert (anything but exactly Yes or No, null included)."""
    long = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])).alias("e")
    ).select("e.*")
    bad = F.col("raw_value").isNull() | ~F.col("raw_value").isin("Yes", "No")
    return long.where(bad).groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def overlong_text_values(raw: DataFrame, limits: Sequence[tuple[str, int]] = LANDING_TEXT_LIMITS) -> DataFrame:
    """Text values longer than their column's limit (in characters, as stored), with row counts."""
    long = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(n).alias("limit")) for c, n in limits])
        ).alias("e")
    ).select("e.*")
    length = F.char_length(F.col("value"))
    return (
        long.where(length > F.col("limit"))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select("column_name", "value", F.char_length("value").cast("int").alias("length"), "row_count")
    )


def late_landed_files(raw: DataFrame, min_delay_hours: int = 48) -> DataFrame:
    """Files that landed at least ``min_delay_hours`` after midnight UTC of their business date."""
    files = raw.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).cast("bigint").alias("row_count")
    )
    day = business_date(F.col("source_file"))
    elapsed = micros_since_midnight_utc(F.col("landed_at"), day)
    delay = F.floor(elapsed / F.lit(3_600_000_000)).cast("bigint")
    out = files.select("source_file", day.alias("business_date"), "landed_at", delay.alias("delay_hours"), "row_count")
    return out.where(F.col("delay_hours") >= min_delay_hours)
