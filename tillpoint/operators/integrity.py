"""Integrity checks of the star schema, run as set-based Spark jobs before anything is written.

Parquet tables enforce no constraints, so every declared rule (NOT NULL, primary and unique keys,
VARCHAR limits, value checks, foreign keys) is counted here. Per-table rules share one aggregate pass;
key checks aggregate by key first; foreign keys pre-aggregate the fact by key and anti-join the
dimension keys, so a hot key (the guest account) is a single row by the time it is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.rules import (
    DIMENSIONS,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    STAR_SCHEMAS,
    STAR_TABLES,
    STAR_TEXT_LIMITS,
    UNIQUE_NAMES,
    not_null_columns,
    value_rules,
)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_rule_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per-table rule counts, one aggregate pass per table, as (table_name, metric, column, value).

    Metrics: ``nulls`` per NOT NULL column, ``longest`` and ``too_long`` per length limit, and
    ``check:<rule>`` per value rule.
    """
    rules = value_rules()
    frames = []
    for table in STAR_TABLES:
        df = tables[table]
        entries: list[tuple[str, str, F.Column]] = []
        for c in not_null_columns(table):
            entries.append(("nulls", c, F.count_if(F.col(c).isNull())))
        for t, c, limit in STAR_TEXT_LIMITS:
            if t == table:
                entries.append(("longest", c, F.max(F.char_length(F.col(c)))))
                entries.append(("too_long", c, F.count_if(F.char_length(F.col(c)) > limit)))
        for t, rule, ok in rules:
            if t == table:
                entries.append((f"check:{rule}", rule, F.count_if(~ok)))
        row = df.agg(*[e.cast("bigint").alias(f"m{i}") for i, (_, _, e) in enumerate(entries)])
        stacked = row.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(m).alias("metric"), F.lit(c).alias("column"), F.col(f"m{i}").alias("value"))
                        for i, (m, c, _) in enumerate(entries)
                    ]
                )
            ).alias("e")
        ).select(F.lit(table).alias("table_name"), "e.metric", "e.column", "e.value")
        frames.append(stacked)
    return _union_all(frames)


def conform_star_schema(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each declared text limit with the longest value found and the rows over the limit."""
    frames = []
    for t, c, limit in STAR_TEXT_LIMITS:
        length = F.char_length(F.col(c))
        frames.append(
            tables[t].agg(
                F.lit(t).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.lit(limit).cast("int").alias("max_length"),
                F.max(length).cast("int").alias("longest"),
                F.count_if(length > limit).cast("bigint").alias("too_long"),
            )
        )
    return _union_all(frames)


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Nulls in every NOT NULL column (all but the five fact foreign keys), zero included."""
    frames = []
    for t in STAR_TABLES:
        cols = not_null_columns(t)
        row = tables[t].agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols])
        frames.append(
            row.select(
                F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in cols])).alias("e")
            ).select(F.lit(t).alias("table_name"), "e.column_name", "e.nulls")
        )
    return _union_all(frames)


def check_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violations of the eleven declared value rules; a null passes every rule."""
    frames = []
    by_table: dict[str, list] = {}
    for t, rule, ok in value_rules():
        by_table.setdefault(t, []).append((rule, ok))
    for t, rules in by_table.items():
        row = tables[t].agg(*[F.count_if(~ok).cast("bigint").alias(rule) for rule, ok in rules])
        frames.append(
            row.select(
                F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r, _ in rules])).alias("e")
            ).select(F.lit(t).alias("table_name"), "e.rule", "e.violations")
        )
    return _union_all(frames)


def duplicate_stats(df: DataFrame, column: str) -> DataFrame:
    """(duplicated_values, extra_rows, null_rows) of a column, from one aggregate by value.

    Duplicates count non-null values held by more than one row and the rows beyond the first.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    present = F.col(column).isNotNull()
    return counts.agg(
        F.count_if(present & (F.col("n") > 1)).cast("bigint").alias("duplicated_values"),
        F.coalesce(F.sum(F.when(present & (F.col("n") > 1), F.col("n") - 1)), F.lit(0)).cast("bigint").alias("extra_rows"),
        F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).cast("bigint").alias("null_rows"),
    )


def check_unique_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The six primary keys and three unique names: values held by several rows and the extra rows."""
    keys = [(t, PRIMARY_KEYS[t]) for t in STAR_TABLES] + list(UNIQUE_NAMES)
    frames = [
        duplicate_stats(tables[t], c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "duplicated_values", "extra_rows"
        )
        for t, c in keys
    ]
    return _union_all(frames)


FACT_KEYS = ["purchase_id", *FOREIGN_KEYS]


def fact_key_counts(fact: DataFrame) -> DataFrame:
    """(column_name, value, n) for the fact's primary key and five foreign keys, nulls included, from
    one scan: the six key columns are unpivoted and counted with a map-side combine, so a hot key
    (the guest account) is one partial row per task."""
    cells = [F.struct(F.lit(k).alias("column_name"), F.col(k).cast("bigint").alias("value")) for k in FACT_KEYS]
    long = fact.select(F.explode(F.array(*cells)).alias("e")).select("e.*")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def dimension_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(column_name, value) of every dimension key, named by the fact column that refers to it."""
    frames = [
        tables[dim].select(F.lit(fk).alias("column_name"), F.col(dim_key).cast("bigint").alias("value")).where(F.col("value").isNotNull())
        for fk, (dim, dim_key) in FOREIGN_KEYS.items()
    ]
    return _union_all(frames)


def _orphans(key_counts: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    used = key_counts.where((F.col("column_name") != "purchase_id") & F.col("value").isNotNull())
    return used.join(dimension_keys(tables), ["column_name", "value"], "left_anti")


def orphan_fact_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-null fact keys with no dimension row, with the fact rows holding each."""
    missing = _orphans(fact_key_counts(tables["fact_purchases"]), tables)
    return missing.select("column_name", F.col("value").alias("missing_id"), F.col("n").cast("bigint").alias("fact_rows"))


def star_integrity_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every declared rule with its violation count, zero included, as (table_name, rule, violations)."""
    counts = table_rule_counts(tables)
    pk_cols = set(PRIMARY_KEYS.items())
    is_key = None
    for t, c in pk_cols:
        e = (F.col("metric") == "nulls") & (F.col("table_name") == t) & (F.col("column") == c)
        is_key = e if is_key is None else is_key | e
    metric = F.col("metric")
    rule = (
        F.when(metric == "nulls", F.concat(F.lit("not_null:"), F.col("column")))
        .when(metric == "too_long", F.concat(F.lit("max_length:"), F.col("column")))
        .otherwise(metric)
    )
    per_table = counts.where((metric != "longest") & ~is_key).select(
        "table_name", rule.alias("rule"), F.col("value").alias("violations")
    )
    frames = [per_table]
    key_counts = fact_key_counts(tables["fact_purchases"])
    for t in DIMENSIONS:
        key = PRIMARY_KEYS[t]
        frames.append(
            duplicate_stats(tables[t], key).select(
                F.lit(t).alias("table_name"),
                F.lit(f"primary_key:{key}").alias("rule"),
                (F.col("null_rows") + F.col("extra_rows")).cast("bigint").alias("violations"),
            )
        )
    fact_pk = key_counts.where(F.col("column_name") == "purchase_id").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull() & (F.col("n") > 1), F.col("n") - 1)), F.lit(0)).alias("extra"),
    )
    frames.append(
        fact_pk.select(
            F.lit("fact_purchases").alias("table_name"),
            F.lit("primary_key:purchase_id").alias("rule"),
            (F.col("nulls") + F.col("extra")).cast("bigint").alias("violations"),
        )
    )
    for t, c in UNIQUE_NAMES:
        frames.append(
            duplicate_stats(tables[t], c).select(
                F.lit(t).alias("table_name"), F.lit(f"unique:{c}").alias("rule"), F.col("extra_rows").alias("violations")
            )
        )
    orphans = _orphans(key_counts, tables).groupBy("column_name").agg(F.sum("n").alias("rows"))
    spark = counts.sparkSession
    fk_names = spark.createDataFrame([(k,) for k in FOREIGN_KEYS], "column_name string")
    frames.append(
        fk_names.join(orphans, "column_name", "left").select(
            F.lit("fact_purchases").alias("table_name"),
            F.concat(F.lit("foreign_key:"), F.col("column_name")).alias("rule"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("violations"),
        )
    )
    return _union_all([f.select("table_name", "rule", F.col("violations").cast("bigint")) for f in frames])


class DeletionRefused(RuntimeError):
    """A restricted dimension row is still referenced by the fact."""


def delete_customers(tables: Mapping[str, DataFrame], ids: DataFrame) -> dict[str, DataFrame]:
    """The customer dimension and fact without the customers in ``ids`` (cascade); nulls stay.

    ``ids`` is a one-column DataFrame of customer ids; anti joins keep it distributed.
    """
    ids = ids.select(F.col(ids.columns[0]).cast("bigint").alias("customer_id")).distinct()
    out = dict(tables)
    out["dim_customers"] = tables["dim_customers"].join(ids, "customer_id", "left_anti")
    out["fact_purchases"] = tables["fact_purchases"].join(ids, "customer_id", "left_anti")
    return out


def restrict_probe(dimension: DataFrame, fact: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """For each id of a restricted delete: whether the dimension holds it and how many facts use it."""
    ids = ids.select(F.col(ids.columns[0]).cast("bigint").alias(key)).distinct()
    in_dim = dimension.select(key).distinct().withColumn("in_dimension", F.lit(True))
    refs = fact.join(ids, key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("referencing_rows"))
    return (
        ids.join(in_dim, key, "left")
        .join(refs, key, "left")
        .select(
            key,
            F.coalesce(F.col("in_dimension"), F.lit(False)).alias("in_dimension"),
            F.coalesce(F.col("referencing_rows"), F.lit(0)).cast("bigint").alias("referencing_rows"),
        )
    )


def delete_restricted(dimension: DataFrame, fact: DataFrame, key: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plan a restricted delete: returns (probe with a ``deleted`` flag, dimension after the delete).

    If any id is referenced, nothing is deleted and the dimension is returned unchanged.
    """
    probe = restrict_probe(dimension, fact, key, ids).checkpoint(eager=True)
    blocked = probe.where(F.col("referencing_rows") > 0).limit(1).count() > 0
    flagged = probe.withColumn("deleted", F.lit(not blocked) & F.col("in_dimension"))
    if blocked:
        return flagged, dimension
    return flagged, dimension.join(probe.select(key), key, "left_anti")


def fact_feature_consistency(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Recompute the load's derived columns from each stored row and count disagreements.

    One aggregate pass per table. ``checked`` counts rows whose inputs are all present; a recomputed
    null (for example a zero cadence) counts as a mismatch.
    """
    from tillpoint.functions import columns as C

    amount, previous = F.col("purchase_amount"), F.col("previous_purchases")
    days, rating = F.col("purchase_frequency_days"), F.col("review_rating")
    annual = F.round(F.try_divide(amount * F.lit(365), days), 2).try_cast("decimal(12,2)")
    fact_rules = [
        ("estimated_clv", [amount, previous], (amount * (previous + F.lit(1))).try_cast("decimal(12,2)")),
        ("estimated_annual_spend", [amount, days], annual),
        ("sentiment_class", [rating], C.sentiment_class(rating)),
        ("loyalty_segment", [previous], C.loyalty_segment(previous)),
    ]
    customer_rules = [("age_group", [F.col("age")], C.age_group_fixed(F.col("age")))]

    def check(table: str, rules) -> DataFrame:
        aggs = []
        for column, inputs, recomputed in rules:
            present = None
            for i in inputs:
                present = i.isNotNull() if present is None else present & i.isNotNull()
            same = F.coalesce(F.col(column) == recomputed, F.lit(False))
            aggs += [F.count_if(present).alias(f"{column}__checked"), F.count_if(present & ~same).alias(f"{column}__bad")]
        row = tables[table].agg(*aggs)
        return row.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(table).alias("table_name"),
                            F.lit(c).alias("column_name"),
                            F.col(f"{c}__checked").cast("bigint").alias("checked"),
                            F.col(f"{c}__bad").cast("bigint").alias("mismatches"),
                        )
                        for c, _, _ in rules
                    ]
                )
            ).alias("e")
        ).select("e.*")

    return check("fact_purchases", fact_rules).unionByName(check("dim_customers", customer_rules))


# Values the declared schema fills in for columns a load omits.
STAR_DEFAULTS = {
    "subscription_status": False,
    "review_rating_imputed": False,
    "discount_applied": False,
    "previous_purchases": 0,
}


def conform_to_star(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Shape ``df`` to a star table's declared schema: columns in declared order and type, decimals
    rounded half away from zero to two places, omitted columns filled with their defaults (or null).

    Returns (conformed rows, rejects): a row is rejected, with the list of offending columns, when a
    value does not fit its type (a decimal overflow or an unreadable value) or text exceeds its
    declared length. Both outputs are lazy and come from one scan of ``df``.
    """
    limits = {c: n for t, c, n in STAR_TEXT_LIMITS if t == table}
    present = set(df.columns)
    cols, problems = [], []
    for name, dtype in STAR_SCHEMAS[table]:
        if name in present:
            source = F.col(name)
            value = F.round(source, 2).try_cast(dtype) if dtype.startswith("decimal") else source.try_cast(dtype)
            problems.append(F.when(source.isNotNull() & value.isNull(), F.lit(name)))
            if name in limits:
                problems.append(F.when(F.char_length(value) > limits[name], F.lit(name)))
        else:
            value = F.lit(STAR_DEFAULTS.get(name)).cast(dtype)
        cols.append(value.alias(name))
    flagged = df.select(*cols, F.filter(F.array(*problems), lambda x: x.isNotNull()).alias("_problems"))
    ok = flagged.where(F.size("_problems") == 0).drop("_problems")
    rejects = flagged.where(F.size("_problems") > 0).withColumnRenamed("_problems", "rejected_columns")
    return ok, rejects
