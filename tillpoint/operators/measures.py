"""Dashboard measures evaluated as Spark aggregations.

A measure is evaluated for every cell of a grouping (``by``, a visual's axes) under a selection
(``where``, its slicers: column → allowed values). Dimension attributes reach the fact through left
joins, so facts with a null or unknown key fall into a null group instead of disappearing.

Filter scope follows the dashboard's rules: the promotion ratio, the repeat purchase rate and the NPS
proxy replace a filter on the discount flag, the earlier purchases and the rating, the running total
keeps the selection but ignores the grouping, the moving average ignores every filter, and the category
rank ignores a category filter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.columns import (
    SALES_TARGET,
    TARGET_MET_COLOR,
    TARGET_MISSED_COLOR,
    safe_fraction,
)
from tillpoint.operators.ordering import global_running_sum, sliding_id_window

AMOUNT = "purchase_amount"

# Where each dimension attribute comes from: column → (dimension table, fact key, dimension column).
DIMENSION_ATTRIBUTES = {
    "category": ("dim_products", "product_id", "category"),
    "item_name": ("dim_products", "product_id", "item_name"),
    "location_name": ("dim_locations", "location_id", "location_name"),
    "shipping_type": ("dim_shipping", "shipping_id", "shipping_type"),
    "payment_method": ("dim_payment", "payment_id", "payment_method"),
    "gender": ("dim_customers", "customer_id", "gender"),
    "age_group": ("dim_customers", "customer_id", "age_group"),
    "age": ("dim_customers", "customer_id", "age"),
    "subscription_status": ("dim_customers", "customer_id", "subscription_status"),
}

CORE_MEASURES = [
    "total_revenue",
    "order_count",
    "average_order_value",
    "promo_sales_ratio",
    "total_clv",
    "average_clv",
    "repeat_purchase_rate",
    "nps_proxy",
]

TITLE_PREFIX = "Executive Financial Summary - "
ALL_GENDERS = "All Genders"
ALL_SEASONS = "All Seasons"


def star_view(tables: Mapping[str, DataFrame], columns: Sequence[str], how: str = "left") -> DataFrame:
    """The fact with the dimension attributes in ``columns`` attached, joining only the tables needed.

    Dimensions are joined on their key; Spark broadcasts the small ones by its size estimate and
    shuffles the customer dimension when it is large.
    """
    view = tables["fact_purchases"]
    needed: dict[str, list[str]] = {}
    for c in columns:
        if c in DIMENSION_ATTRIBUTES and c not in view.columns:
            table, key, col = DIMENSION_ATTRIBUTES[c]
            needed.setdefault(table, [key])
            if col not in needed[table]:
                needed[table].append(col)
    for table, cols in needed.items():
        view = view.join(tables[table].select(*cols), cols[0], how)
    return view


def selection(where: Mapping[str, Sequence] | None, skip: Sequence[str] = ()) -> Column:
    """Whether a row holds one of the selected values (null is a value) in every column but those in ``skip``."""
    keep = F.lit(True)
    for col, values in (where or {}).items():
        if col not in skip:
            chosen = F.col(col).isin(*[v for v in values if v is not None])
            keep &= chosen | F.col(col).isNull() if None in values else chosen
    return keep


def apply_selection(df: DataFrame, where: Mapping[str, Sequence] | None, skip: Sequence[str] = ()) -> DataFrame:
    """Keep the rows that :func:`selection` chooses."""
    return df.where(selection(where, skip))


# Ratios whose numerator has a condition of its own: the column it is on, numerator and denominator.
CONDITIONAL_MEASURES = {
    "promo_sales_ratio": ("discount_applied", "discounted", "revenue"),
    "repeat_purchase_rate": ("previous_purchases", "repeat_customers", "customers"),
    "nps_proxy": ("review_rating", "net_promoters", "orders"),
}


def purchase_totals() -> dict[str, Column]:
    """Totals over purchases that the core measures are made of."""
    rating = F.col("review_rating")
    return {
        "revenue": F.sum(AMOUNT),
        "orders": F.count(F.lit(1)),
        "clv": F.sum("estimated_clv"),
        "discounted": F.sum(F.when(F.col("discount_applied"), F.col(AMOUNT))),
        "net_promoters": F.count_if(rating >= 4.0) - F.count_if(rating <= 3.0),
    }


def over_customers(totals: Mapping[str, Column]) -> list[Column]:
    """Aggregates of rows that hold one customer's totals each: customers, those with earlier purchases, and sums."""
    customers = [F.count(F.lit(1)).alias("customers"), F.count_if("_repeat").alias("repeat_customers")]
    return customers + [F.sum(t).alias(t) for t in totals]


def customer_totals(rows: DataFrame, by: Sequence[str], totals: Mapping[str, Column] | None = None) -> DataFrame:
    """Distinct customers (null is one), those with earlier purchases, and ``totals`` over purchases per cell of ``by``.

    Purchases are first reduced to one row per cell and customer, then to one per cell. So no purchase is copied for
    a distinct count, and a customer with very many purchases is combined before the shuffle.
    """
    totals = totals or {}
    # The customer has a name of its own, since a cell can be a customer too.
    each = rows.groupBy(*by, F.col("customer_id").alias("_customer")).agg(
        F.max(F.col("previous_purchases") > 0).alias("_repeat"), *[total.alias(name) for name, total in totals.items()]
    )
    return each.groupBy(*by).agg(*over_customers(totals))


def cell_totals(rows: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """The totals that ``measures`` need per cell of ``by``; customers are counted only if a measure asks for them."""
    if "repeat_purchase_rate" in measures:
        return customer_totals(rows, by, purchase_totals())
    return rows.groupBy(*by).agg(*[total.alias(name) for name, total in purchase_totals().items()])


def measure_of_totals(name: str) -> Column:
    """A core measure as an expression over a cell's totals.

    Ratios are unrounded doubles; an empty denominator gives 0 for ratios and counts, null for sums.
    """
    revenue, orders, clv = F.col("revenue"), F.coalesce(F.col("orders"), F.lit(0)), F.col("clv")
    if name in CONDITIONAL_MEASURES:
        _, top, bottom = CONDITIONAL_MEASURES[name]
        return safe_fraction(F.col(top), F.col(bottom))
    return {
        "total_revenue": revenue.cast("decimal(20,2)"),
        "order_count": orders.cast("bigint"),
        "average_order_value": safe_fraction(revenue, orders),
        "total_clv": clv.cast("decimal(22,2)"),
        "average_clv": F.try_divide(clv.cast("double"), orders.cast("double")),
    }[name]


def evaluate_measures(
    tables: Mapping[str, DataFrame],
    measures: Sequence[str] = CORE_MEASURES,
    by: Sequence[str] = (),
    where: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Evaluate core measures per cell of ``by`` under the selection ``where``.

    A measure's own condition replaces a filter on the same column. So when the discount flag, the earlier
    purchases or the rating is grouped or selected, the numerator of the measure with a condition on it is
    computed without that filter and joined back on the other keys.
    """
    where = dict(where or {})
    view = star_view(tables, [*by, *where])
    replaced = {m: p for m, p in CONDITIONAL_MEASURES.items() if m in measures and p[0] in {*by, *where}}
    totals = cell_totals(apply_selection(view, where), by, measures)
    out = totals.select(*by, *[(F.col(replaced[m][2]) if m in replaced else measure_of_totals(m)).alias(m) for m in measures])
    for m, (column, numerator, _) in replaced.items():
        others = [c for c in by if c != column]
        tops = cell_totals(apply_selection(view, where, skip=[column]), others, [m])
        # Without other keys there is one total; the constant pairs it with every cell.
        tops = tops.select(F.lit(1).alias("_one"), F.col(numerator).alias("_top"), *[F.col(c).alias(f"_of_{c}") for c in others])
        same = F.col("_cell") == F.col("_one")
        for c in others:
            same &= F.col(c).eqNullSafe(F.col(f"_of_{c}"))
        out = out.withColumn("_cell", F.lit(1)).join(tops, same, "left").withColumn(
            m, safe_fraction(F.col("_top"), F.col(m))
        ).select(*by, *measures)
    return out


def kpi_by_category_season(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The eight core measures for every (category, season) cell."""
    return evaluate_measures(tables, CORE_MEASURES, by=["category", "season"])


def promo_ratio_filter_replacement(fact: DataFrame) -> DataFrame:
    """Promotion ratio by loyalty segment and discount flag, the measure's discount filter replacing
    the cell's: discounted revenue is the segment's whole discounted revenue."""
    cells = fact.groupBy("loyalty_segment", "discount_applied").agg(F.sum(AMOUNT).alias("revenue"))
    disc = fact.where(F.col("discount_applied")).groupBy("loyalty_segment").agg(
        F.sum(AMOUNT).alias("discounted_revenue")
    )
    joined = cells.join(disc, cells["loyalty_segment"].eqNullSafe(disc["loyalty_segment"]), "left").drop(
        disc["loyalty_segment"]
    )
    return joined.select(
        "loyalty_segment",
        "discount_applied",
        F.col("revenue").cast("decimal(20,2)").alias("revenue"),
        F.coalesce(F.col("discounted_revenue"), F.lit(0)).cast("decimal(20,2)").alias("discounted_revenue"),
        safe_fraction(F.col("discounted_revenue"), F.col("revenue")).alias("promo_sales_ratio"),
    )


def repeat_purchase_rate_by(tables: Mapping[str, DataFrame], by: Sequence[str]) -> DataFrame:
    """Distinct customers, those with earlier purchases, and their share, per cell of ``by``."""
    g = customer_totals(star_view(tables, by), by)
    return g.withColumn("repeat_purchase_rate", safe_fraction(F.col("repeat_customers"), F.col("customers")))


def _at_last_purchase(rows: DataFrame, by: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Each cell of ``by`` with its last purchase and the values there; without ``by`` every purchase."""
    if not by:
        return rows.select("purchase_id", *values)
    last = F.max_by(F.struct("purchase_id", *values), "purchase_id")
    return rows.groupBy(*by).agg(last.alias("_last")).select(*by, "_last.*")


def running_total_sales(fact: DataFrame, where: Mapping[str, Sequence], by: Sequence[str] = ()) -> DataFrame:
    """Running revenue by purchase id over the selected rows only.

    With ``by``, each cell shows the selection's running total at the cell's last purchase. For dimension
    attributes, ``fact`` is a :func:`star_view` that has them.
    """
    selected = apply_selection(fact, where).select("purchase_id", AMOUNT, *by)
    running = global_running_sum(selected, [F.col("purchase_id")], AMOUNT, "running_total")
    return _at_last_purchase(running, by, ["running_total"])


def aov_moving_average(
    fact: DataFrame, where: Mapping[str, Sequence] | None, span: int = 100, by: Sequence[str] = ()
) -> DataFrame:
    """For each selected row: rows and mean amount over every fact row with id in [id − span, id].

    The frame ignores the selection: all rows are averaged, only selected rows are reported. With ``by``,
    each cell shows the average at its last selected purchase.
    """
    out = sliding_id_window(
        fact.select(*dict.fromkeys(["purchase_id", AMOUNT, *by, *(where or {})])),
        "purchase_id",
        span,
        {"window_rows": F.count(F.lit(1)), "_window_sum": F.sum(AMOUNT)},
        keep=selection(where),
    )
    average = F.col("_window_sum").cast("double") / F.col("window_rows").cast("double")
    return _at_last_purchase(out.withColumn("moving_aov", average), by, ["window_rows", "moving_aov"])


def category_sales_rank(
    fact: DataFrame, products: DataFrame, by: Sequence[str] = ("season",), where: Mapping[str, Sequence] | None = None
) -> DataFrame:
    """Every category of the product dimension ranked by revenue within every cell of ``by`` under the
    selection ``where``, in which a category filter is ignored. Categories without sales have null revenue
    and rank as 0. Ties share a rank and skip the next.

    Categories are a short list taken from the dimension, products without one are left out; one
    aggregate with a sum for each gives every (cell, category) without pairing rows. Cells are those that have selected rows.
    """
    categories = sorted(r["category"] for r in products.where("category is not null").select("category").distinct().collect())
    selected = apply_selection(fact, where, skip=["category"]).select("product_id", AMOUNT, *by)
    sales = selected.join(products.select("product_id", "category"), "product_id", "left")
    revenues = [F.sum(F.when(F.col("category") == c, F.col(AMOUNT))).alias(f"_revenue_{i}") for i, c in enumerate(categories)]
    cells = [F.struct(F.lit(c).alias("category"), F.col(f"_revenue_{i}").alias("revenue")) for i, c in enumerate(categories)]
    none = F.array().cast("array<struct<category:string,revenue:decimal(20,2)>>")
    wide = sales.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"), *revenues)
    long = wide.select(*by, F.explode(F.array(*cells) if cells else none).alias("_cell")).select(*by, "_cell.*")
    order = Window.partitionBy(*by).orderBy(F.coalesce(F.col("revenue"), F.lit(0)).desc())
    return long.select(
        *by,
        "category",
        F.col("revenue").cast("decimal(20,2)").alias("revenue"),
        F.rank().over(order).cast("int").alias("category_rank"),
    )


def sales_target_status(
    tables: Mapping[str, DataFrame], by: Sequence[str] = ("location_name", "category", "season"), target: float = SALES_TARGET
) -> DataFrame:
    """Revenue per cell against the target, with the status colour (strictly above is met)."""
    view = star_view(tables, list(by))
    g = view.groupBy(*by).agg(F.sum(AMOUNT).cast("decimal(20,2)").alias("total_revenue"))
    met = F.col("total_revenue") > F.lit(target)
    return g.select(
        *by,
        "total_revenue",
        met.alias("target_met"),
        F.when(met, TARGET_MET_COLOR).otherwise(TARGET_MISSED_COLOR).alias("status_color"),
    )


def _label_part(col: str, filtered: bool, all_label: str) -> Column:
    if not filtered:
        return F.lit(all_label)
    return F.when(F.min(col) == F.max(col), F.max(col)).otherwise(F.lit(""))


def selection_label(
    tables: Mapping[str, DataFrame], by: Sequence[str], where: Mapping[str, Sequence] | None
) -> DataFrame:
    """The dashboard title per cell: the single gender and season in view, 'All …' when unfiltered,
    empty text when a filtered cell holds several. Rows whose customer is unknown drop out when
    gender is used."""
    where = dict(where or {})
    used = list(by) + list(where)
    how = "inner" if "gender" in used else "left"
    view = apply_selection(star_view(tables, used, how=how), where)
    gender = _label_part("gender", "gender" in used, ALL_GENDERS)
    season = _label_part("season", "season" in used, ALL_SEASONS)
    title = F.concat(F.lit(TITLE_PREFIX), F.coalesce(gender, F.lit("")), F.lit(" | Season: "), F.coalesce(season, F.lit("")))
    out = view.groupBy(*by).agg(title.alias("title")) if by else view.agg(title.alias("title"))
    return out.select(*by, "title")


def executive_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The unfiltered executive page: title, the core measures over all purchases and the status colour."""
    kpis = evaluate_measures(tables, CORE_MEASURES)
    title = f"{TITLE_PREFIX}{ALL_GENDERS} | Season: {ALL_SEASONS}"
    met = F.col("total_revenue") > F.lit(SALES_TARGET)
    return kpis.select(
        F.lit(title).alias("title"),
        *CORE_MEASURES,
        F.when(met, TARGET_MET_COLOR).otherwise(TARGET_MISSED_COLOR).alias("status_color"),
    )


CUSTOMER_ATTRIBUTES = ["gender", "age_group", "age", "subscription_status"]


def kpi_by_customer_attributes(
    tables: Mapping[str, DataFrame], by: Sequence[str] = ("gender", "age_group")
) -> DataFrame:
    """The eight core measures per cell of customer-dimension attributes ``by``.

    Every measure decomposes over customers, so the fact is first reduced to one row per customer
    (partial sums combined map-side, which collapses the hot guest account in every task); only those
    rows are joined to the customer dimension, one row per customer on each side, and rolled up to the
    cells. Facts with a null or unknown customer fall into the null cell; a null customer id counts as
    one distinct customer, as in :func:`customer_totals`.
    """
    unknown = [c for c in by if c not in CUSTOMER_ATTRIBUTES]
    if unknown:
        raise ValueError(f"not customer attributes: {unknown}")
    totals = purchase_totals()
    per_customer = tables["fact_purchases"].groupBy("customer_id").agg(
        F.max(F.col("previous_purchases") > 0).alias("_repeat"), *[total.alias(name) for name, total in totals.items()]
    )
    cells = per_customer.join(tables["dim_customers"].select("customer_id", *by), "customer_id", "left").groupBy(*by)
    return cells.agg(*over_customers(totals)).select(*by, *[measure_of_totals(m).alias(m) for m in CORE_MEASURES])
