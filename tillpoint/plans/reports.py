"""Report and dashboard jobs over the stored star schema. Each takes the session and the folder holding
the tables and returns the report as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators import cohorts, customers
from tillpoint.operators import measures as M
from tillpoint.operators import reports as R
from tillpoint.plans.etl import cleaned
from tillpoint.session import output_dir
from tillpoint.sources.landing import read_landing, read_purchases
from tillpoint.sources.star import read_star, read_table, replace_table, table_path


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def customer_revenue_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per customer with running spend from the top, company revenue and percent rank."""
    return R.customer_revenue_curve(_t(spark, tables_dir, "fact_purchases"))


def pareto_revenue_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers in three revenue tiers with count, revenue, share and mean spend."""
    return R.pareto_revenue_tiers(R.customer_revenue_curve(_t(spark, tables_dir, "fact_purchases")))


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartile RFM scores, combined code and segment of every purchase of a known customer."""
    return R.rfm_scores(_t(spark, tables_dir, "fact_purchases"), _t(spark, tables_dir, "dim_customers"))


def rfm_segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, share and male and female counts of each RFM segment."""
    return R.rfm_segment_summary(rfm_scores(spark, tables_dir))


def seasonal_rank_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category revenue rank per season and its change from the previous season."""
    return R.seasonal_rank_shift(_t(spark, tables_dir, "fact_purchases"), _t(spark, tables_dir, "dim_products"))


def size_color_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, sales and top colour per category and size."""
    return R.size_color_demand(_t(spark, tables_dir, "fact_purchases"), _t(spark, tables_dir, "dim_products"))


def promo_nps_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, mean order value, revenue and NPS proxy per loyalty segment and discount flag."""
    return R.promo_nps_matrix(_t(spark, tables_dir, "fact_purchases"))


def shipping_economics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, mean order value, mean rating and subscriber share per shipping type."""
    return R.shipping_economics(
        _t(spark, tables_dir, "fact_purchases"), _t(spark, tables_dir, "dim_shipping"), _t(spark, tables_dir, "dim_customers")
    )


def customer_spend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, spend, discounted orders, CLV and first and last purchase per customer."""
    return R.customer_spend_summary(_t(spark, tables_dir, "fact_purchases"))


def top_items_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best-selling items by revenue per category."""
    return R.top_items_per_category(_t(spark, tables_dir, "fact_purchases"), _t(spark, tables_dir, "dim_products"))


def location_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue and distinct customers per store region and category."""
    return R.location_category_revenue(
        _t(spark, tables_dir, "fact_purchases"), _t(spark, tables_dir, "dim_locations"), _t(spark, tables_dir, "dim_products")
    )


def kpi_by_category_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight core measures per category and season."""
    return M.kpi_by_category_season(read_star(spark, tables_dir))


def running_total_sales(spark: SparkSession, tables_dir: str, season: str = "Summer") -> DataFrame:
    """Running revenue by purchase id over the purchases of one season."""
    return M.running_total_sales(_t(spark, tables_dir, "fact_purchases"), {"season": [season]})


def aov_moving_average(spark: SparkSession, tables_dir: str, season: str = "Summer") -> DataFrame:
    """Moving mean order value over 101 ids, reported for the purchases of one season."""
    return M.aov_moving_average(_t(spark, tables_dir, "fact_purchases"), {"season": [season]})


def category_sales_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every category's revenue rank within every season."""
    return M.category_sales_rank(_t(spark, tables_dir, "fact_purchases"), _t(spark, tables_dir, "dim_products"))


def sales_target_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per region, category and season against the 50,000 target."""
    return M.sales_target_status(read_star(spark, tables_dir))


def selection_label(spark: SparkSession, tables_dir: str, gender: str = "Female") -> DataFrame:
    """The dashboard title per season with one gender selected."""
    return M.selection_label(read_star(spark, tables_dir), by=["season"], where={"gender": [gender]})


def promo_ratio_filter_replacement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promotion ratio by loyalty segment and discount flag with the discount filter replaced."""
    return M.promo_ratio_filter_replacement(_t(spark, tables_dir, "fact_purchases"))


def repeat_purchase_rate_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of distinct customers with earlier purchases per store region."""
    return M.repeat_purchase_rate_by(read_star(spark, tables_dir), ["location_name"])


def executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unfiltered executive page."""
    return M.executive_summary(read_star(spark, tables_dir))


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue and their shares per season and payment method."""
    return cohorts.payment_method_mix(_t(spark, tables_dir, "fact_purchases"), _t(spark, tables_dir, "dim_payment"))


def late_revenue_by_business_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct landed lines and revenue per business date, with the part that landed two days late or more."""
    typed = read_purchases(spark, table_path(tables_dir, "purchase_records"))
    return cohorts.late_revenue_by_business_date(typed.select("source_file", "line_number", "landed_at", "purchase_amount"))


def cohort_repeat_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by first business month and the share who bought again in a later month."""
    raw = spark.read.parquet(table_path(tables_dir, "purchase_records")).select("customer_id", "source_file")
    return cohorts.cohort_repeat_rate(raw)


def basket_size_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store visits per region (customer, region, business date) with lines and revenue per visit."""
    typed = read_purchases(spark, table_path(tables_dir, "purchase_records"))
    return cohorts.basket_size_by_location(
        typed.select("location", "customer_id", "source_file", "line_number", "purchase_amount")
    )


def subscription_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers' orders, mean order value and discount use against other customers per category."""
    return cohorts.subscription_uplift(cleaned(spark, tables_dir, []))


def kpi_by_gender_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight core measures per customer gender and age group, the dashboard's demographic slicers."""
    return M.kpi_by_customer_attributes(read_star(spark, tables_dir), ["gender", "age_group"])


def cohort_revenue_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active customers, lines and revenue per first-purchase month and months since it."""
    typed = read_purchases(spark, table_path(tables_dir, "purchase_records"))
    return cohorts.cohort_revenue_retention(typed.select("customer_id", "source_file", "line_number", "purchase_amount"))


def item_seasonality_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per product and season with the product's and the company's season shares and their index."""
    return cohorts.item_seasonality_index(_t(spark, tables_dir, "fact_purchases"), _t(spark, tables_dir, "dim_products"))


def sentiment_mix_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review sentiment classes, net sentiment, mean rating and filled-in rating share per category."""
    return cohorts.sentiment_mix_by_category(_t(spark, tables_dir, "fact_purchases"), _t(spark, tables_dir, "dim_products"))


def subscription_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated subscription periods of every customer, stored as a table that replaces the one before."""
    history = customers.subscription_history(read_landing(spark, table_path(tables_dir, "purchase_records")))
    return replace_table(history, output_dir(spark, "subscription_history"))


def product_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs bought by the same customers, for cross-selling."""
    return customers.product_affinity(_t(spark, tables_dir, "fact_purchases"), _t(spark, tables_dir, "dim_products"))
