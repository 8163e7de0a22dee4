"""Declared rules of the star schema: types, lengths, keys and value checks, as data.

The integrity jobs read these tables of rules; changing a rule here changes every check and report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAR_TABLES = ["dim_customers", "dim_products", "dim_locations", "dim_shipping", "dim_payment", "fact_purchases"]
DIMENSIONS = STAR_TABLES[:-1]

# Declared column types of the star schema, in table order.
STAR_SCHEMAS = {
    "dim_customers": [
        ("customer_id", "bigint"), ("age", "int"), ("age_group", "string"), ("gender", "string"),
        ("subscription_status", "boolean"),
    ],
    "dim_products": [("product_id", "bigint"), ("item_name", "string"), ("category", "string")],
    "dim_locations": [("location_id", "bigint"), ("location_name", "string")],
    "dim_shipping": [("shipping_id", "bigint"), ("shipping_type", "string")],
    "dim_payment": [("payment_id", "bigint"), ("payment_method", "string")],
    "fact_purchases": [
        ("purchase_id", "bigint"), ("customer_id", "bigint"), ("product_id", "bigint"),
        ("location_id", "bigint"), ("shipping_id", "bigint"), ("payment_id", "bigint"),
        ("size", "string"), ("color", "string"), ("season", "string"),
        ("review_rating", "decimal(3,2)"), ("review_rating_imputed", "boolean"),
        ("discount_applied", "boolean"), ("purchase_amount", "decimal(10,2)"),
        ("previous_purchases", "int"), ("purchase_frequency_days", "int"),
        ("estimated_clv", "decimal(12,2)"), ("estimated_annual_spend", "decimal(12,2)"),
        ("sentiment_class", "string"), ("loyalty_segment", "string"),
    ],
}

PRIMARY_KEYS = {
    "dim_customers": "customer_id",
    "dim_products": "product_id",
    "dim_locations": "location_id",
    "dim_shipping": "shipping_id",
    "dim_payment": "payment_id",
    "fact_purchases": "purchase_id",
}

# Names that must be unique within their dimension.
UNIQUE_NAMES = [("dim_locations", "location_name"), ("dim_shipping", "shipping_type"), ("dim_payment", "payment_method")]

# Fact foreign key → (dimension, its key). All five may be null.
FOREIGN_KEYS = {
    "customer_id": ("dim_customers", "customer_id"),
    "product_id": ("dim_products", "product_id"),
    "location_id": ("dim_locations", "location_id"),
    "shipping_id": ("dim_shipping", "shipping_id"),
    "payment_id": ("dim_payment", "payment_id"),
}

# Declared VARCHAR limits of the star schema, in characters.
STAR_TEXT_LIMITS = [
    ("dim_customers", "age_group", 50),
    ("dim_customers", "gender", 20),
    ("dim_products", "item_name", 100),
    ("dim_products", "category", 100),
    ("dim_locations", "location_name", 100),
    ("dim_shipping", "shipping_type", 100),
    ("dim_payment", "payment_method", 100),
    ("fact_purchases", "size", 10),
    ("fact_purchases", "color", 50),
    ("fact_purchases", "season", 20),
    ("fact_purchases", "sentiment_class", 20),
    ("fact_purchases", "loyalty_segment", 50),
]

# The same limits applied to the raw landing columns they are loaded from.
LANDING_TEXT_LIMITS = [
    ("item_purchased", 100),
    ("category", 100),
    ("location", 100),
    ("shipping_type", 100),
    ("payment_method", 100),
    ("color", 50),
    ("gender", 20),
    ("season", 20),
    ("size", 10),
]

# Allowed values of the four listed columns.
GENDERS = ["Male", "Female", "Non-Binary", "Other"]
SEASONS = ["Spring", "Summer", "Fall", "Winter"]
SENTIMENTS = ["Detractor", "Passive", "Promoter"]
LOYALTY_SEGMENTS = ["New", "Regular", "Loyal", "Brand Advocate"]


def value_rules() -> list[tuple[str, str, Column]]:
    """The eleven declared checks as (table, rule, predicate that must hold). A null result passes."""
    c = F.col
    return [
        ("dim_customers", "age_range", c("age").between(18, 120)),
        ("dim_customers", "gender_values", c("gender").isin(*GENDERS)),
        ("fact_purchases", "season_values", c("season").isin(*SEASONS)),
        ("fact_purchases", "rating_range", c("review_rating").between(1, 5)),
        ("fact_purchases", "amount_positive", c("purchase_amount") > 0),
        ("fact_purchases", "previous_nonnegative", c("previous_purchases") >= 0),
        ("fact_purchases", "frequency_positive", c("purchase_frequency_days") > 0),
        ("fact_purchases", "clv_nonnegative", c("estimated_clv") >= 0),
        ("fact_purchases", "annual_spend_nonnegative", c("estimated_annual_spend") >= 0),
        ("fact_purchases", "sentiment_values", c("sentiment_class").isin(*SENTIMENTS)),
        ("fact_purchases", "loyalty_values", c("loyalty_segment").isin(*LOYALTY_SEGMENTS)),
    ]


def not_null_columns(table: str) -> list[str]:
    """Columns declared NOT NULL: all but the five fact foreign keys."""
    cols = [name for name, _ in STAR_SCHEMAS[table]]
    if table == "fact_purchases":
        return [c for c in cols if c not in FOREIGN_KEYS]
    return cols
