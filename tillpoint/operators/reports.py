"""Business reports over the star schema: revenue concentration, RFM segments, seasonal category ranks,
size and colour demand, promotion and shipping performance, and per-customer and per-item summaries.

Each report aggregates before it windows, so windows only ever run over small aggregated tables or
through the range-partitioned helpers of :mod:`tillpoint.operators.ordering`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.columns import exact_ratio
from tillpoint.operators.ordering import global_row_number, ntile_of, ranged
from tillpoint.session import shared_dir

AMOUNT = "purchase_amount"

# Revenue tiers by customer spend percentile: (upper bound inclusive, label), then the rest.
PARETO_TIERS = [(0.20, "Top 20% (High Value Customers)"), (0.50, "Mid 20%-50% (Core Customers)")]
PARETO_REST = "Bottom 50% (Long Tail Customers)"

# RFM segment rules, first match wins: (rule on r, f, m scores, label).
RFM_CHAMPIONS = "Champions (Frequent, Loyal, High Spend)"
RFM_LOYAL = "Loyal Customers (Regular, Moderate-High Spend)"
RFM_PROMISING = "Promising (Recent Buyers, Low Frequency)"
RFM_AT_RISK = "At-Risk Value (High Value but Inactive)"
RFM_LOST = "Lost Customers (Infrequent, Low Spend)"
RFM_NEEDS_ATTENTION = "Needs Attention (Average/Mixed Profile)"

# Season order for the seasonal report; any other season sorts after Winter.
SEASON_ORDER = ["Spring", "Summer", "Fall", "Winter"]
FIRST_SEASON = "N/A (First Season)"
MOMENTUM_NONE = "N/A"
MOMENTUM_UP = "Rank Up (Growth Trend)"
MOMENTUM_DOWN = "Rank Down (Decline Trend)"
MOMENTUM_FLAT = "Neutral"


def _with_product(fact: DataFrame, products: DataFrame, how: str = "inner") -> DataFrame:
    return fact.join(products.select("product_id", "item_name", "category"), "product_id", how)


def customer_revenue_curve(fact: DataFrame) -> DataFrame:
    """Spend per customer (null customer ids form one group) with the running spend of all groups
    spending at least as much, the company total and the percent rank from the top.

    Groups are first reduced to distinct spend levels; running totals over levels come from a
    range-partitioned pass, so no step orders all customers in one task.
    """
    shared_dir(fact.sparkSession)
    # One row per customer, read twice below; written once so the fact is aggregated once.
    spend = (
        fact.groupBy("customer_id")
        .agg(F.sum(AMOUNT).cast("decimal(20,2)").alias("total_customer_spend"))
        .checkpoint(eager=True)
    )
    levels = spend.groupBy("total_customer_spend").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("total_customer_spend").alias("level_total")
    )
    tagged = ranged(levels, [F.col("total_customer_spend").desc()])
    stats = tagged.groupBy("_order_part").agg(F.sum("groups").alias("g"), F.sum("level_total").alias("t")).collect()
    by_part = {r["_order_part"]: (int(r["g"]), r["t"]) for r in stats}
    parts = max(by_part) + 1 if by_part else 0
    groups_before, money_before, g_acc, t_acc = [], [], 0, 0
    for p in range(parts):
        groups_before.append(g_acc)
        money_before.append(t_acc)
        g, t = by_part.get(p, (0, 0))
        g_acc += g
        t_acc += t
    total_groups, company = g_acc, t_acc
    part = F.col("_order_part") + F.lit(1)
    frame = Window.partitionBy("_order_part").orderBy("_order_pos").rowsBetween(Window.unboundedPreceding, 0)
    g_arr = F.array(*[F.lit(x) for x in groups_before]).cast("array<bigint>") if parts else F.array().cast("array<bigint>")
    t_arr = F.array(*[F.lit(x) for x in money_before]).cast("array<decimal(30,2)>") if parts else F.array().cast("array<decimal(30,2)>")
    curve_levels = tagged.select(
        "total_customer_spend",
        (F.element_at(t_arr, part) + F.sum("level_total").over(frame)).cast("decimal(30,2)").alias("running_spend"),
        (F.element_at(g_arr, part) + F.sum("groups").over(frame) - F.col("groups")).alias("higher_groups"),
    )
    denominator = total_groups - 1
    percentile = (
        F.col("higher_groups").cast("double") / F.lit(float(denominator)) if denominator > 0 else F.lit(0.0)
    )
    return spend.join(curve_levels, "total_customer_spend").select(
        "customer_id",
        "total_customer_spend",
        "running_spend",
        F.lit(company).cast("decimal(30,2)").alias("total_company_revenue"),
        percentile.alias("customer_percentile"),
    )


def pareto_tier(percentile) -> F.Column:
    expr = None
    for bound, label in PARETO_TIERS:
        expr = F.when(percentile <= bound, label) if expr is None else expr.when(percentile <= bound, label)
    return expr.otherwise(PARETO_REST)


def pareto_revenue_tiers(curve: DataFrame) -> DataFrame:
    """Customers in three tiers by spend percentile with count, revenue, revenue share and mean spend."""
    tiers = curve.withColumn("customer_tier", pareto_tier(F.col("customer_percentile")))
    grouped = tiers.groupBy("customer_tier").agg(
        F.count("customer_id").alias("total_customers"),
        F.count(F.lit(1)).alias("groups"),
        F.sum("total_customer_spend").alias("revenue"),
        F.first("total_company_revenue").alias("company"),
    )
    return grouped.select(
        "customer_tier",
        "total_customers",
        F.col("revenue").cast("decimal(20,2)").alias("total_revenue_generated"),
        exact_ratio(F.col("revenue") * F.lit(100), F.col("company")).alias("revenue_contribution_pct"),
        exact_ratio(F.col("revenue"), F.col("groups")).alias("average_spend_per_customer"),
    )


def rfm_segment(r, f, m) -> F.Column:
    return (
        F.when((r >= 3) & (f >= 3) & (m >= 3), RFM_CHAMPIONS)
        .when((r >= 2) & (f >= 3) & (m >= 2), RFM_LOYAL)
        .when((r >= 3) & (f <= 2), RFM_PROMISING)
        .when((r <= 2) & (f >= 3) & (m >= 3), RFM_AT_RISK)
        .when((r <= 1) & (f <= 2), RFM_LOST)
        .otherwise(RFM_NEEDS_ATTENTION)
    )


def rfm_scores(fact: DataFrame, customers: DataFrame, reverse_recency: bool = False) -> DataFrame:
    """Quartile scores of every purchase of a known customer: recency by cadence days, frequency by
    previous purchases, monetary by CLV, each ascending with ties broken by purchase_id.

    Each score is ``NTILE(4)`` computed from a whole-table row number (range-partitioned), so no
    score orders the fact in a single task. ``reverse_recency`` gives frequent buyers the high score.
    """
    joined = fact.join(customers.select("customer_id", "gender"), "customer_id", "inner").select(
        "purchase_id", "customer_id", "gender", "purchase_frequency_days", "previous_purchases", "estimated_clv"
    )
    recency = F.col("purchase_frequency_days")
    recency = recency.desc() if reverse_recency else recency.asc()
    scored = global_row_number(joined, [recency, F.col("purchase_id")], "_r")
    scored = global_row_number(scored, [F.col("previous_purchases"), F.col("purchase_id")], "_f")
    scored = global_row_number(scored, [F.col("estimated_clv"), F.col("purchase_id")], "_m")
    total = scored.count()
    r, f, m = (ntile_of(F.col(c), total, 4) for c in ("_r", "_f", "_m"))
    out = scored.select("purchase_id", "customer_id", "gender", r.alias("r_score"), f.alias("f_score"), m.alias("m_score"))
    return out.withColumn(
        "rfm_combined_code", (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).cast("int")
    ).withColumn("customer_segment", rfm_segment(F.col("r_score"), F.col("f_score"), F.col("m_score")))


def rfm_segment_summary(scores: DataFrame) -> DataFrame:
    """Rows, share of all rows and male and female counts per segment (a customer counts per purchase)."""
    seg = scores.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.count_if(F.col("gender") == "Male").alias("male_count"),
        F.count_if(F.col("gender") == "Female").alias("female_count"),
    )
    everyone = F.sum("customer_count").over(Window.partitionBy())
    return seg.select(
        "customer_segment",
        "customer_count",
        exact_ratio(F.col("customer_count") * F.lit(100), everyone).alias("customer_share_pct"),
        "male_count",
        "female_count",
    )


def season_rank(season) -> F.Column:
    expr = None
    for i, s in enumerate(SEASON_ORDER, start=1):
        expr = F.when(season == s, F.lit(i)) if expr is None else expr.when(season == s, F.lit(i))
    return expr.otherwise(F.lit(len(SEASON_ORDER) + 1))


def seasonal_rank_shift(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Dense revenue rank of each category within each season and its change from the category's
    nearest earlier season with revenue (Spring, Summer, Fall, Winter; no wrap-around)."""
    rev = _with_product(fact, products).groupBy("season", "category").agg(
        F.sum(AMOUNT).cast("decimal(20,2)").alias("current_season_revenue")
    )
    ranked = rev.withColumn(
        "seasonal_rank",
        F.dense_rank().over(Window.partitionBy("season").orderBy(F.col("current_season_revenue").desc())).cast("int"),
    )
    history = Window.partitionBy("category").orderBy(season_rank(F.col("season")), F.col("season"))
    prev_rank = F.lag("seasonal_rank").over(history)
    prev_rev = F.lag("current_season_revenue").over(history)
    withprev = ranked.withColumn("_prev_rank", prev_rank).withColumn("_prev_rev", prev_rev)
    pr = F.col("_prev_rank")
    return withprev.select(
        "season",
        "category",
        "current_season_revenue",
        "seasonal_rank",
        F.coalesce(pr.cast("string"), F.lit(FIRST_SEASON)).alias("previous_season_rank"),
        F.when(pr.isNull(), MOMENTUM_NONE)
        .when(F.col("seasonal_rank") < pr, MOMENTUM_UP)
        .when(F.col("seasonal_rank") > pr, MOMENTUM_DOWN)
        .otherwise(MOMENTUM_FLAT)
        .alias("rank_momentum"),
        (F.col("current_season_revenue") - F.coalesce(F.col("_prev_rev"), F.col("current_season_revenue")))
        .cast("decimal(21,2)")
        .alias("revenue_variance"),
    )


def size_color_demand(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Units, sales and most-bought colour (ties to the first name) per category and size, in one aggregate."""
    return _with_product(fact, products).groupBy("category", "size").agg(
        F.count(F.lit(1)).alias("units_sold"),
        F.round(F.sum(AMOUNT), 2).cast("decimal(20,2)").alias("total_sales"),
        F.mode("color", deterministic=True).alias("top_performing_color"),
    )


def promo_nps_matrix(fact: DataFrame) -> DataFrame:
    """Orders, mean order value, revenue and NPS proxy per loyalty segment and discount flag.

    A rating of at least 4.0 counts as a promoter and at most 3.0 as a detractor; imputed ratings
    count. Means and percentages are rounded once from the exact quotient.
    """
    rating = F.col("review_rating")
    g = fact.groupBy("loyalty_segment", "discount_applied").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(AMOUNT).alias("revenue"),
        (F.count_if(rating >= 4.0) - F.count_if(rating <= 3.0)).alias("net"),
    )
    return g.select(
        "loyalty_segment",
        "discount_applied",
        "total_orders",
        exact_ratio(F.col("revenue"), F.col("total_orders")).alias("average_order_value"),
        F.col("revenue").cast("decimal(20,2)").alias("total_revenue"),
        exact_ratio(F.col("net") * F.lit(100), F.col("total_orders")).alias("nps_proxy_pct"),
    )


def shipping_economics(fact: DataFrame, shipping: DataFrame, customers: DataFrame) -> DataFrame:
    """Volume, mean order value, mean rating and subscribers' share of orders per shipping type."""
    joined = fact.join(shipping.select("shipping_id", "shipping_type"), "shipping_id", "inner").join(
        customers.select("customer_id", "subscription_status"), "customer_id", "inner"
    )
    g = joined.groupBy("shipping_type").agg(
        F.count(F.lit(1)).alias("shipment_volume"),
        F.sum(AMOUNT).alias("revenue"),
        F.sum("review_rating").alias("rating_sum"),
        F.count("review_rating").alias("rated"),
        F.count_if(F.col("subscription_status")).alias("subscribers"),
    )
    return g.select(
        "shipping_type",
        "shipment_volume",
        exact_ratio(F.col("revenue"), F.col("shipment_volume")).alias("average_order_value"),
        exact_ratio(F.col("rating_sum"), F.col("rated")).alias("average_customer_rating"),
        exact_ratio(F.col("subscribers") * F.lit(100), F.col("shipment_volume")).alias("subscriber_ratio_pct"),
    )


def customer_spend_summary(fact: DataFrame) -> DataFrame:
    """Orders, spend, mean order value, discounted orders, CLV and first and last purchase per customer."""
    g = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(AMOUNT).cast("decimal(20,2)").alias("total_spend"),
        F.count_if(F.col("discount_applied")).alias("discounted_orders"),
        F.sum("estimated_clv").cast("decimal(22,2)").alias("total_clv"),
        F.min("purchase_id").alias("first_purchase_id"),
        F.max("purchase_id").alias("last_purchase_id"),
    )
    return g.select(
        "customer_id",
        "orders",
        "total_spend",
        exact_ratio(F.col("total_spend"), F.col("orders")).alias("average_order_value"),
        "discounted_orders",
        "total_clv",
        "first_purchase_id",
        "last_purchase_id",
    )


def top_items_per_category(fact: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling items by revenue per category; ties go to the item name first in code-point order."""
    items = _with_product(fact, products).groupBy("category", "item_name").agg(
        F.sum(AMOUNT).cast("decimal(20,2)").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    order = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("item_name").asc())
    ranked = items.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("category", "rank", "item_name", "revenue", "orders")


def location_category_revenue(fact: DataFrame, locations: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, revenue and distinct customers per store region and category."""
    joined = fact.join(locations.select("location_id", "location_name"), "location_id", "inner")
    joined = _with_product(joined, products)
    return joined.groupBy("location_name", "category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(AMOUNT).cast("decimal(20,2)").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )
