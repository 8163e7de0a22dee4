"""What customers did over time and together: dated subscription periods, and products bought by the same customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.columns import business_date, yes_no_to_boolean


def subscription_history(landing: DataFrame) -> DataFrame:
    """Periods of equal subscription status per customer: ``valid_from``, ``valid_to`` (null for the latest) and the status.

    A date's status is that of the customer's last line of the date in file order that says exactly Yes or No. Lines are
    first reduced to one per customer and date, in every task, so an account shared by many people stays small.
    """
    status = yes_no_to_boolean(F.col("subscription_status"))
    lines = landing.select("customer_id", business_date(F.col("source_file")).alias("valid_from"), status.alias("subscription_status"),
                           F.struct("source_file", "line_number").alias("place")).where("subscription_status is not null")
    dates = lines.groupBy("customer_id", "valid_from").agg(F.max_by("subscription_status", "place").alias("subscription_status"))
    order = Window.partitionBy("customer_id").orderBy("valid_from")
    before = F.lag("subscription_status").over(order)
    starts = dates.withColumn("before", before).where("before is null or before != subscription_status")
    return starts.select("customer_id", "valid_from", F.lead("valid_from").over(order).alias("valid_to"), "subscription_status")


def product_affinity(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of products that the same customers bought, with support, confidence both ways, and lift.

    Each customer is reduced to the set of products bought, at most the whole product dimension, and equal sets are counted
    before any pair is formed. So the fact is read once and never joined to itself. Purchases without a customer or with an
    unknown product are left out.
    """
    known = fact.where("customer_id is not null").join(products.select("product_id"), "product_id", "left_semi")
    baskets = (known.groupBy("customer_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
               .groupBy("products").agg(F.count("*").alias("customers")))
    # A product paired with itself counts its own customers.
    pairs = F.flatten(F.transform("products", lambda a: F.transform(
        F.filter("products", lambda b: b >= a), lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))))
    counts = (baskets.select("customers", F.explode(pairs).alias("pair")).groupBy("pair.product_a", "pair.product_b")
              .agg(F.sum("customers").alias("customers_both")))
    total = baskets.agg(F.sum("customers")).first()[0] or 0
    single = counts.where("product_a = product_b").join(products, F.col("product_a") == F.col("product_id"))
    side = lambda s: single.select(F.col("product_id").alias(f"product_{s}"), F.col("item_name").alias(f"item_{s}"), F.col("customers_both").alias(f"customers_{s}"))
    both, a, b = F.col("customers_both"), F.col("customers_a"), F.col("customers_b")
    joined = counts.where("product_a < product_b").join(side("a"), "product_a").join(side("b"), "product_b")
    return joined.select(
        "product_a", "product_b", "item_a", "item_b", "customers_both", "customers_a", "customers_b", (both / F.lit(total)).alias("support"),
        (both / a).alias("confidence_a_to_b"), (both / b).alias("confidence_b_to_a"),
        (both.cast("double") * total / (a.cast("double") * b)).alias("lift"))
