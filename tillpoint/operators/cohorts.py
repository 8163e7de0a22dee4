"""Time-based and customer-level views of the landing and the star schema: revenue that arrived late,
repeat buying by first-purchase month, basket sizes per store visit, the payment mix per season,
what subscribers spend against other customers, how strongly each product leans to a season, and
the review sentiment mix per category.

The landing's business date is the date in each file's name; the star schema has no date, so these
views read the landing where time matters. Each is one or two aggregations with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.columns import SENTIMENT_LABELS, business_date, micros_since_midnight_utc, safe_fraction

GUEST_ACCOUNT = 100000
LATE_HOURS = 48


def late_revenue_by_business_date(purchases: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    """Distinct lines and their revenue per business date, with the part that landed ``late_hours``
    or more after midnight UTC of that date.

    Repeated deliveries count once: lines are reduced to one row per (file, line) with a hash
    aggregate over fixed-width values before anything is grouped by date.
    """
    lines = purchases.groupBy("source_file", "line_number").agg(
        F.min("landed_at").alias("landed_at"), F.min("purchase_amount").alias("purchase_amount")
    )
    day = business_date(F.col("source_file"))
    delay = micros_since_midnight_utc(F.col("landed_at"), day)
    late = delay >= F.lit(late_hours * 3_600_000_000)
    g = lines.groupBy(day.alias("business_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("purchase_amount").cast("decimal(20,2)").alias("revenue"),
        F.count_if(late).cast("bigint").alias("late_lines"),
        F.coalesce(F.sum(F.when(late, F.col("purchase_amount"))), F.lit(0)).cast("decimal(20,2)").alias("late_revenue"),
    )
    return g.withColumn("late_revenue_share", safe_fraction(F.col("late_revenue"), F.col("revenue")))


def cohort_repeat_rate(purchases: DataFrame, exclude: tuple[int, ...] = (GUEST_ACCOUNT,)) -> DataFrame:
    """Customers by the month of their first business date, and the share who bought again in a
    later month. The shared guest account is left out because its rows are many different people."""
    month = F.trunc(business_date(F.col("source_file")), "month")
    per_customer = (
        purchases.where(F.col("customer_id").isNotNull() & ~F.col("customer_id").isin(*exclude))
        .groupBy("customer_id")
        .agg(F.min(month).alias("cohort_month"), F.max(month).alias("last_month"))
    )
    g = per_customer.groupBy("cohort_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count_if(F.col("last_month") > F.col("cohort_month")).cast("bigint").alias("repeat_customers"),
    )
    return g.withColumn("repeat_rate", safe_fraction(F.col("repeat_customers"), F.col("customers")))


def payment_method_mix(fact: DataFrame, payment: DataFrame) -> DataFrame:
    """Orders and revenue per season and payment method, with each method's share of the season's
    orders and revenue. Facts whose payment key is null or unknown form a null method."""
    joined = fact.join(payment.select("payment_id", "payment_method"), "payment_id", "left")
    g = joined.groupBy("season", "payment_method").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("purchase_amount").cast("decimal(20,2)").alias("revenue"),
    )
    season = Window.partitionBy("season")
    return g.select(
        "season",
        "payment_method",
        "orders",
        "revenue",
        safe_fraction(F.col("orders"), F.sum("orders").over(season)).alias("order_share"),
        safe_fraction(F.col("revenue"), F.sum("revenue").over(season)).alias("revenue_share"),
    )


def basket_size_by_location(purchases: DataFrame, exclude: tuple[int, ...] = (GUEST_ACCOUNT,)) -> DataFrame:
    """Store visits per region and how many distinct lines and how much revenue each visit carries.

    A visit is one customer in one region on one business date; the star schema keeps one line per
    purchase and cannot show it. The shared guest account and rows without a customer are left out,
    because their lines belong to many people. Repeated deliveries of a line count once.

    Both steps are aggregations with a map-side combine, so every task sends at most one row per line
    and then one per visit: a line delivered many times, or a very busy visit, never gathers its rows
    in one task. The per-region step then combines the small per-visit rows.
    """
    day = business_date(F.col("source_file")).alias("business_date")
    visit = ["location", "customer_id", "business_date"]
    rows = purchases.where(F.col("customer_id").isNotNull() & ~F.col("customer_id").isin(*exclude)).select(
        "location", "customer_id", day, "source_file", "line_number", "purchase_amount"
    )
    lines = rows.groupBy(*visit, "source_file", "line_number").agg(F.min("purchase_amount").alias("purchase_amount"))
    visits = lines.groupBy(*visit).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("purchase_amount").alias("basket_value")
    )
    g = visits.groupBy("location").agg(
        F.count(F.lit(1)).cast("bigint").alias("visits"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("basket_value").cast("decimal(20,2)").alias("revenue"),
        F.max("lines").cast("bigint").alias("max_lines_per_visit"),
        F.count_if(F.col("lines") > 1).cast("bigint").alias("multi_line_visits"),
    )
    return g.select(
        "location",
        "visits",
        "lines",
        "revenue",
        safe_fraction(F.col("lines"), F.col("visits")).alias("mean_lines_per_visit"),
        safe_fraction(F.col("revenue"), F.col("visits")).alias("mean_basket_value"),
        "max_lines_per_visit",
        "multi_line_visits",
        safe_fraction(F.col("multi_line_visits"), F.col("visits")).alias("multi_line_share"),
    )


def subscription_uplift(cleaned: DataFrame) -> DataFrame:
    """Per product category: orders, mean order value and discount use of subscribers and of other
    customers among the cleaned purchases, and the subscribers' order-value uplift.

    ``subscription_status`` and ``discount_applied`` are the cleaned booleans; rows whose subscription
    flag did not convert are left out. A null discount flag counts as no discount. ``aov_uplift`` is
    subscriber mean order value over the others' minus one, null when either side has no orders.
    One aggregation with map-side combine; the output has one row per category.
    """
    rows = cleaned.where(F.col("subscription_status").isNotNull())
    sub = F.col("subscription_status")
    discounted = F.coalesce(F.col("discount_applied"), F.lit(False))

    def side(flag: F.Column, prefix: str) -> list[F.Column]:
        return [
            F.count_if(flag).cast("bigint").alias(f"{prefix}_orders"),
            F.sum(F.when(flag, F.col("purchase_amount"))).alias(f"_{prefix}_revenue"),
            F.count_if(flag & discounted).cast("bigint").alias(f"_{prefix}_discounted"),
        ]

    g = rows.groupBy("category").agg(*side(sub, "subscriber"), *side(~sub, "other"))
    aov = {p: safe_fraction(F.col(f"_{p}_revenue"), F.col(f"{p}_orders"), None) for p in ("subscriber", "other")}
    out = []
    for prefix in ("subscriber", "other"):
        orders = F.col(f"{prefix}_orders")
        out += [
            orders,
            aov[prefix].alias(f"{prefix}_aov"),
            safe_fraction(F.col(f"_{prefix}_discounted"), orders).alias(f"{prefix}_discount_share"),
        ]
    uplift = F.try_divide(aov["subscriber"], aov["other"]) - F.lit(1.0)
    return g.select("category", *out, uplift.alias("aov_uplift"))


def cohort_revenue_retention(purchases: DataFrame, exclude: tuple[int, ...] = (GUEST_ACCOUNT,)) -> DataFrame:
    """Customers grouped by the month of their first business date, and for every later month how
    many of them bought, how many distinct lines and how much revenue they brought: the retention
    matrix behind the cohort repeat rate.

    The guest account and rows without a customer are left out; repeated deliveries count once.
    Lines, then (customer, month) totals, come from aggregations with a map-side combine, so no
    customer or repeated line gathers its rows in one task. The first month per customer is a window
    over those totals, which hold at most one row per month of a customer.
    """
    month = F.trunc(business_date(F.col("source_file")), "month").alias("month")
    rows = purchases.where(F.col("customer_id").isNotNull() & ~F.col("customer_id").isin(*exclude)).select(
        "customer_id", month, "source_file", "line_number", "purchase_amount"
    )
    lines = rows.groupBy("customer_id", "month", "source_file", "line_number").agg(
        F.min("purchase_amount").alias("purchase_amount")
    )
    active = lines.groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("purchase_amount").alias("revenue")
    )
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    dated = active.withColumn("cohort_month", cohort)
    offset = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cells = dated.groupBy("cohort_month", offset.cast("int").alias("months_since_first")).agg(
        F.count(F.lit(1)).cast("bigint").alias("active_customers"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
    )
    # At most one cell per pair of months, so this window is small.
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return cells.withColumn("cohort_customers", size).select(
        "cohort_month",
        "months_since_first",
        "cohort_customers",
        "active_customers",
        safe_fraction(F.col("active_customers"), F.col("cohort_customers")).alias("retention_rate"),
        "lines",
        "revenue",
    )


def item_seasonality_index(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per product and season, the share of the product's revenue that falls in each season,
    the company's share for the same season, and their quotient: an index above 1 means the product
    sells more than the business as a whole in that season, the signal for seasonal stock planning.

    The fact is first reduced to one row per (product, season) with a map-side combine, so a hot
    product never gathers its rows in one task; product names join that small aggregate. Facts whose
    product key is null form one product with null names; unknown keys keep their id. Season totals
    (company orders and revenue) come from a second aggregate over those rows, which reuses the first
    one's shuffle, so the fact is scanned once, and reach them by an equi-join on season.
    """
    g = fact.groupBy("product_id", "season").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("purchase_amount").cast("decimal(20,2)").alias("revenue"),
    )
    seasons = g.groupBy("season").agg(
        F.sum("orders").cast("bigint").alias("season_orders"), F.sum("revenue").alias("season_revenue")
    )
    seasons = seasons.withColumn("company_revenue", F.sum("season_revenue").over(Window.partitionBy()))
    item_total = F.sum("revenue").over(Window.partitionBy("product_id"))
    cells = (
        g.withColumn("item_season_share", safe_fraction(F.col("revenue"), item_total))
        .join(seasons, g["season"].eqNullSafe(seasons["season"]), "inner")
        .drop(seasons["season"])
        .join(products.select("product_id", "item_name", "category"), "product_id", "left")
    )
    company_share = safe_fraction(F.col("season_revenue"), F.col("company_revenue"))
    return cells.select(
        "product_id",
        "item_name",
        "category",
        "season",
        "orders",
        "revenue",
        "season_orders",
        "item_season_share",
        company_share.alias("company_season_share"),
        safe_fraction(F.col("item_season_share"), company_share).alias("seasonality_index"),
    )


def sentiment_mix_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category: orders, how many carry each review sentiment class (detractor, passive,
    promoter), the promoter and detractor shares and their difference in points, the mean rating, and
    the share of ratings that were filled in by the load rather than given by the customer.

    The classes are the fact's stored ``sentiment_class``, where a rating of exactly 4.0 is passive, so
    the net sentiment differs from the promotion report's NPS proxy, which counts 4.0 as a promoter.

    The fact is reduced to one row per product with a map-side combine before it meets the product
    names, then those rows are summed per category. Facts whose product key is null or unknown form a
    null category.
    """
    sentiment = F.col("sentiment_class")
    detractors, passives, promoters = (F.count_if(sentiment == label) for label in SENTIMENT_LABELS)
    per_product = fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        detractors.alias("detractors"),
        passives.alias("passives"),
        promoters.alias("promoters"),
        F.sum("review_rating").alias("rating_sum"),
        F.count("review_rating").alias("rated"),
        F.count_if(F.col("review_rating_imputed")).alias("imputed"),
    )
    joined = per_product.join(products.select("product_id", "category"), "product_id", "left")
    g = joined.groupBy("category").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("orders", "detractors", "passives", "promoters", "rated", "imputed")],
        F.sum("rating_sum").alias("rating_sum"),
    )
    promoter_share = safe_fraction(F.col("promoters"), F.col("orders"))
    detractor_share = safe_fraction(F.col("detractors"), F.col("orders"))
    return g.select(
        "category",
        "orders",
        "detractors",
        "passives",
        "promoters",
        promoter_share.alias("promoter_share"),
        detractor_share.alias("detractor_share"),
        ((promoter_share - detractor_share) * F.lit(100.0)).alias("net_sentiment_points"),
        safe_fraction(F.col("rating_sum"), F.col("rated"), None).alias("average_rating"),
        safe_fraction(F.col("imputed"), F.col("orders")).alias("imputed_rating_share"),
    )
