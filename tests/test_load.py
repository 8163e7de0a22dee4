"""The whole batch load: all six tables and their CSV copies, or nothing when validation fails."""

import os

import pytest
from pyspark.sql import functions as F

from tillpoint.functions.rules import STAR_TABLES
from tillpoint.operators.cleaning import CLEANING_COLUMNS, ValidationError
from tillpoint.plans import etl
from tillpoint.sources import star as star_io

from .conftest import data_root


def test_load_writes_consistent_star(spark, scratch_dir):
    tables = os.path.join(data_root(), "sf0.001")
    fact = etl.run_etl_to(spark, tables, scratch_dir)
    store = star_io.StarStore(spark, os.path.join(scratch_dir, "tables")).read()
    assert sorted(store) == sorted(STAR_TABLES)
    for name in STAR_TABLES:
        back = star_io.read_star_csv(spark, os.path.join(scratch_dir, "csv"), name)
        assert back.count() == store[name].count()
    ids = [r.purchase_id for r in fact.select("purchase_id").orderBy("purchase_id").collect()]
    assert ids == list(range(1, len(ids) + 1))
    assert fact.count() == store["dim_customers"].count()
    joined = (
        fact.join(store["dim_products"], "product_id", "left")
        .join(store["dim_locations"], "location_id", "left")
        .join(store["dim_shipping"], "shipping_id", "left")
        .join(store["dim_payment"], "payment_id", "left")
    )
    cleaned = etl.clean_purchases(spark, tables)
    assert joined.count() == cleaned.count()
    rebuilt = joined.select(F.col("item_name").alias("item_purchased"), "category", F.col("location_name").alias("location"),
                            "shipping_type", "payment_method", "purchase_amount")
    original = cleaned.select("item_purchased", "category", "location", "shipping_type", "payment_method", "purchase_amount")
    assert rebuilt.exceptAll(original).count() == 0 and original.exceptAll(rebuilt).count() == 0


def test_failed_validation_writes_nothing(spark, scratch_dir):
    raw = spark.read.parquet(star_io.table_path(os.path.join(data_root(), "sf0.001"), "purchase_records"))
    # A made-up bad line: a non-positive amount must stop the load.
    bad = raw.limit(1).withColumn("purchase_amount_usd", F.lit(0.0)).withColumn("line_number", F.lit(999999).cast("bigint"))
    landing = os.path.join(scratch_dir, "in")
    raw.unionByName(bad).write.parquet(star_io.table_path(landing, "purchase_records"))
    target = os.path.join(scratch_dir, "out")
    with pytest.raises(ValidationError):
        etl.run_etl_to(spark, landing, target)
    assert not os.path.exists(target)


def test_cleaning_stores_only_the_columns_a_job_needs(spark):
    tables = os.path.join(data_root(), "sf0.001")
    few, all_columns = etl.cleaned(spark, tables, ["gender"]), etl.clean_purchases(spark, tables)
    assert set(few.columns) == {*CLEANING_COLUMNS, "review_rating_imputed", "gender"}
    assert sorted(few.select("customer_id", "line_number", "gender").collect(), key=str) == sorted(
        all_columns.select("customer_id", "line_number", "gender").collect(), key=str)
