"""Planted violations of every declared rule are counted exactly; loads and deletes honour the rules."""

from decimal import Decimal

import pytest

from tillpoint.functions.rules import STAR_SCHEMAS
from tillpoint.operators import integrity
from tillpoint.plans.quality import delete_customers_from, delete_products_restricted, load_star_into
from tillpoint.sources.star import StarStore


def ddl(table):
    return ", ".join(f"{c} {t}" for c, t in STAR_SCHEMAS[table])


def fact_row(pid, cid=1, prod=1, loc=1, ship=1, pay=1, **kw):
    row = dict(purchase_id=pid, customer_id=cid, product_id=prod, location_id=loc, shipping_id=ship, payment_id=pay,
               size="M", color="Red", season="Spring", review_rating=Decimal("4.00"), review_rating_imputed=False,
               discount_applied=False, purchase_amount=Decimal("10.00"), previous_purchases=3, purchase_frequency_days=30,
               estimated_clv=Decimal("40.00"), estimated_annual_spend=Decimal("121.67"), sentiment_class="Passive",
               loyalty_segment="New")
    row.update(kw)
    return tuple(row[c] for c, _ in STAR_SCHEMAS["fact_purchases"])


@pytest.fixture
def clean_star(spark):
    return {
        "dim_customers": spark.createDataFrame([(1, 30, "Adult", "Female", True), (2, 50, "Middle-aged", "Male", False)], ddl("dim_customers")),
        "dim_products": spark.createDataFrame([(1, "Hat", "Accessories"), (2, "Card", "Gift Cards")], ddl("dim_products")),
        "dim_locations": spark.createDataFrame([(1, "Ohio")], ddl("dim_locations")),
        "dim_shipping": spark.createDataFrame([(1, "Express")], ddl("dim_shipping")),
        "dim_payment": spark.createDataFrame([(1, "Cash")], ddl("dim_payment")),
        "fact_purchases": spark.createDataFrame([fact_row(1), fact_row(2, cid=2), fact_row(3, cid=None)], ddl("fact_purchases")),
    }


@pytest.fixture
def dirty_star(spark, clean_star):
    star = dict(clean_star)
    star["dim_customers"] = spark.createDataFrame(
        [(1, 17, "Young Adult", "female", True), (1, 30, "Adult", "Female", None), (None, 40, "Adult", "Other", False)], ddl("dim_customers"))
    star["dim_locations"] = spark.createDataFrame([(1, "Ohio"), (2, "Ohio"), (3, "x" * 101)], ddl("dim_locations"))
    star["fact_purchases"] = spark.createDataFrame(
        [fact_row(1, prod=9), fact_row(1, cid=77, season="spring"), fact_row(3, review_rating=Decimal("0.50"), size="XXXXXXXXXXL"),
         fact_row(4, purchase_amount=Decimal("0.00"), purchase_frequency_days=0, loyalty_segment=None, cid=None)],
        ddl("fact_purchases"))
    return star


def test_clean_star_passes_every_rule(clean_star):
    report = integrity.star_integrity_report(clean_star).collect()
    assert len(report) == 59 and all(r.violations == 0 for r in report)


def test_planted_violations_are_counted(dirty_star):
    got = {(r.table_name, r.rule): r.violations for r in integrity.star_integrity_report(dirty_star).collect()}
    assert got[("dim_customers", "primary_key:customer_id")] == 2
    assert got[("dim_customers", "not_null:subscription_status")] == 1
    assert got[("dim_customers", "check:age_range")] == 1
    assert got[("dim_customers", "check:gender_values")] == 1
    assert got[("dim_locations", "unique:location_name")] == 1
    assert got[("dim_locations", "max_length:location_name")] == 1
    assert got[("fact_purchases", "primary_key:purchase_id")] == 1
    assert got[("fact_purchases", "check:season_values")] == 1
    assert got[("fact_purchases", "check:rating_range")] == 1
    assert got[("fact_purchases", "check:amount_positive")] == 1
    assert got[("fact_purchases", "check:frequency_positive")] == 1
    assert got[("fact_purchases", "not_null:loyalty_segment")] == 1
    assert got[("fact_purchases", "max_length:size")] == 1
    assert got[("fact_purchases", "foreign_key:product_id")] == 1
    assert got[("fact_purchases", "foreign_key:customer_id")] == 1
    orphans = {(r.column_name, r.missing_id): r.fact_rows for r in integrity.orphan_fact_keys(dirty_star).collect()}
    assert orphans == {("product_id", 9): 1, ("customer_id", 77): 1}
    keys = {(r.table_name, r.column_name): (r.duplicated_values, r.extra_rows) for r in integrity.check_unique_keys(dirty_star).collect()}
    assert keys[("dim_customers", "customer_id")] == (1, 1)
    nulls = {(r.table_name, r.column_name): r.nulls for r in integrity.check_not_null(dirty_star).collect()}
    assert nulls[("dim_customers", "customer_id")] == 1 and ("fact_purchases", "customer_id") not in nulls


def test_load_refuses_then_publishes(spark, dirty_star, clean_star, scratch_dir):
    failed = load_star_into(dirty_star, scratch_dir)
    assert failed.count() > 0 and StarStore(spark, scratch_dir).current_version() is None
    assert load_star_into(clean_star, scratch_dir).count() == 0
    assert StarStore(spark, scratch_dir).read()["fact_purchases"].count() == 3


def test_cascade_delete(spark, clean_star, scratch_dir):
    ids = spark.createDataFrame([(2,), (99,)], "customer_id bigint")
    out = {r.table_name: (r.rows_deleted, r.rows_remaining) for r in delete_customers_from(clean_star, ids, scratch_dir).collect()}
    assert out == {"dim_customers": (1, 1), "fact_purchases": (1, 2)}
    stored = StarStore(spark, scratch_dir).read()
    assert sorted(r.purchase_id for r in stored["fact_purchases"].collect()) == [1, 3]


def test_restricted_delete(spark, clean_star, scratch_dir):
    refused = delete_products_restricted(clean_star, spark.createDataFrame([(1,), (0,)], "product_id bigint"), scratch_dir)
    assert {r.product_id: (r.in_dimension, r.referencing_rows, r.deleted) for r in refused.collect()} == {
        1: (True, 3, False), 0: (False, 0, False)}
    assert StarStore(spark, scratch_dir).current_version() is None
    allowed = delete_products_restricted(clean_star, spark.createDataFrame([(2,), (0,)], "product_id bigint"), scratch_dir)
    assert {r.product_id: r.deleted for r in allowed.collect()} == {2: True, 0: False}
    assert [r.product_id for r in StarStore(spark, scratch_dir).read()["dim_products"].collect()] == [1]


def test_feature_consistency(spark, clean_star):
    star = dict(clean_star)
    star["fact_purchases"] = spark.createDataFrame(
        [fact_row(1), fact_row(2, estimated_clv=Decimal("41.00")), fact_row(3, purchase_frequency_days=0)], ddl("fact_purchases"))
    got = {(r.table_name, r.column_name): (r.checked, r.mismatches) for r in integrity.fact_feature_consistency(star).collect()}
    assert got[("fact_purchases", "estimated_clv")] == (3, 1)
    assert got[("fact_purchases", "estimated_annual_spend")] == (3, 1)
    assert got[("dim_customers", "age_group")] == (2, 0)


def test_conform_to_star(spark):
    # Made-up raw rows: an amount with three decimals, one that overflows decimal(10,2), over-long size text.
    df = spark.createDataFrame(
        [(1, 1.005, "M", 30), (2, 1e12, "M", 30), (3, 5.0, "XXXXXXXXXXL", 30)],
        "purchase_id bigint, purchase_amount double, size string, purchase_frequency_days int",
    )
    ok, rejects = integrity.conform_to_star(df, "fact_purchases")
    rows = ok.collect()
    assert ok.columns == [c for c, _ in STAR_SCHEMAS["fact_purchases"]]
    assert [(r.purchase_id, r.purchase_amount, r.discount_applied, r.previous_purchases) for r in rows] == [
        (1, Decimal("1.01"), False, 0)]
    assert {r.purchase_id: r.rejected_columns for r in rejects.collect()} == {2: ["purchase_amount"], 3: ["size"]}
