"""The daily load on rows made up for the tests, and its promises on the given tables."""

import os
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tillpoint.functions.rules import FOREIGN_KEYS, STAR_SCHEMAS, STAR_TABLES
from tillpoint.operators.daily_load import CheckedLines, GrowingStar, check_lines
from tillpoint.plans import etl
from tillpoint.sources.landing import PURCHASE_TYPES
from tillpoint.sources.star import read_star

from .compare import steps_before_shuffle
from .conftest import data_root

GOOD = {
    "source_file": "landing/2026-01-01/a.csv", "line_number": 1, "landed_at": None, "customer_id": 1, "age": 30, "gender": "Male",
    "item_purchased": "Hat", "category": "Accessories", "purchase_amount": Decimal("10.00"), "location": "North", "size": "M", "color": "Red",
    "season": "Fall", "review_rating": 4.0, "subscription_status": "Yes", "shipping_type": "Free", "discount_applied": "No",
    "promo_code_used": "No", "previous_purchases": 3, "payment_method": "Cash", "frequency_of_purchases": "Weekly",
}


def lines(spark, *changes):
    rows = [{**GOOD, "line_number": n, **change} for n, change in enumerate(changes, 1)]
    return spark.createDataFrame([tuple(r[c] for c, _ in PURCHASE_TYPES) for r in rows], ", ".join(f"{c} {t}" for c, t in PURCHASE_TYPES))


def stored(spark, **tables):
    return {name: spark.createDataFrame(tables.get(name, []), ", ".join(f"{c} {t}" for c, t in STAR_SCHEMAS[name])) for name in STAR_TABLES}


def test_refused_lines_name_every_broken_rule(spark, scratch_dir):
    checked = CheckedLines(spark, scratch_dir)
    checked.store(lines(
        spark, {}, {}, {"line_number": 2}, {"age": 17, "gender": "male", "season": "Autumn"}, {"age": None, "subscription_status": "yes"},
        {"purchase_amount": Decimal("0.00"), "previous_purchases": 101, "size": "x" * 11}, {"review_rating": None, "frequency_of_purchases": None},
        {"review_rating": 5.5, "previous_purchases": -1}))
    assert {r.line_number: sorted(r.broken) for r in checked.refused().collect()} == {
        4: ["age_range", "gender_values", "season_values"], 5: ["not_null:age", "not_null:subscription_status"],
        6: ["amount_positive", "loyalty_values", "max_length:size"], 8: ["loyalty_values", "rating_range"]}
    assert sorted(r.line_number for r in checked.accepted().collect()) == [1, 2, 7]


def test_appended_rows_continue_the_stored_ids(spark, scratch_dir):
    base = stored(
        spark, dim_customers=[(1, 60, "Middle-aged", "Other", False)], dim_products=[(7, "Hat", "Accessories"), (4, "Hat", "Accessories"), (9, "Hat", "Beauty")],
        dim_locations=[(3, "north")], dim_payment=[(2, "Cash")])
    checked = CheckedLines(spark, f"{scratch_dir}/lines")
    day = [{"source_file": "landing/2026-01-02/b.csv", "location": "West"}, {"customer_id": 5, "age": 19}, {"location": "East", "customer_id": 5, "age": 44}]
    checked.store(lines(spark, *day))
    star = GrowingStar(spark, f"{scratch_dir}/star", base)
    first = star.append(checked.accepted()).orderBy("purchase_id").collect()
    # File order: lines 2 and 3 of the earlier file, then line 1 of the later one.
    assert [(r.purchase_id, r.customer_id, r.product_id, r.location_id, r.shipping_id, r.payment_id) for r in first] == [
        (1, 5, 4, 4, 1, 2), (2, 5, 4, 5, 1, 2), (3, 1, 4, 6, 1, 2)]
    assert star.append(checked.accepted()).count() == 0
    checked.store(lines(spark, *day, {"payment_method": "Coins"}))
    assert [(r.purchase_id, r.location_id, r.payment_id) for r in star.append(checked.accepted()).collect()] == [(4, 4, 3)]
    after = star.read()
    assert sorted((r.customer_id, r.age, r.age_group) for r in after["dim_customers"].collect()) == [(1, 60, "Middle-aged"), (5, 19, "Young Adult")]
    assert sorted(tuple(r) for r in after["dim_locations"].collect()) == [(3, "north"), (4, "North"), (5, "East"), (6, "West")]
    assert after["dim_products"].count() == 3 and after["fact_purchases"].count() == 4


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_accepted_line_becomes_a_purchase_with_all_dimensions(spark, scratch_dir, scale):
    tables = os.path.join(data_root(), scale)
    checked = CheckedLines(spark, f"{scratch_dir}/lines")
    checked.store(etl.purchases(spark, tables))
    base = read_star(spark, tables)
    star = GrowingStar(spark, f"{scratch_dir}/star", base)
    fact, after = star.append(checked.accepted()), star.read()
    top = base["fact_purchases"].agg(F.max("purchase_id")).first()[0]
    bounds = fact.agg(F.min("purchase_id"), F.max("purchase_id"), F.count_distinct("purchase_id")).first()
    assert tuple(bounds) == (top + 1, top + checked.accepted().count(), fact.count())
    for key, (table, dimension_key) in FOREIGN_KEYS.items():
        assert fact.join(after[table], fact[key] == after[table][dimension_key], "left_anti").count() == 0
    assert after["dim_products"].exceptAll(base["dim_products"]).select("item_name", "category").distinct().count() == (
        after["dim_products"].count() - base["dim_products"].count())


def test_load_of_csv_exports_equals_that_of_typed_rows(spark, scratch_dir):
    # Made up: values with commas, quotes, line breaks and outer spaces; missing values as empty fields and as NA.
    changes = [{"customer_id": i, "location": name, "review_rating": None if i % 2 else 3.5, "age": None if i == 3 else 40}
               for i, name in enumerate([' a, "b"\nc ', "São", "North", None, "x\r\ny"])]
    typed = lines(spark, *changes)
    names = {"customer_id": "Customer ID", "purchase_amount": "Purchase Amount (USD)"}
    csv = typed.drop("source_file", "line_number", "landed_at")
    missing = {c: F.coalesce(F.col(c).cast("string"), F.lit("NA")) for c in ("review_rating", "location")}
    csv = csv.withColumns(missing).toDF(*[names.get(c, c.replace("_", " ").title()) for c in csv.columns])
    (csv.coalesce(1).write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(f"{scratch_dir}/landing/2026-01-01"))
    got = etl.load_csv_to_star(spark, f"{scratch_dir}/landing", f"{scratch_dir}/one")
    want = etl.load_purchases(typed, f"{scratch_dir}/two")
    assert sorted(got.collect()) == sorted(want.collect()) and got.count() == 5
    os.mkdir(f"{scratch_dir}/empty")
    for folder in ("empty", "absent"):
        with pytest.raises(AnalysisException):
            etl.load_csv_to_star(spark, f"{scratch_dir}/{folder}", f"{scratch_dir}/three")


def test_checked_lines_are_not_sorted_or_combined_before_the_shuffle(spark, capsys):
    checked = check_lines(lines(spark, {}, {"age": 5}, {"line_number": 1}))
    before = steps_before_shuffle(checked, capsys)
    assert "Sort" not in before and "Aggregate" not in before
    assert sorted(r.broken for r in checked.collect()) == [[], ["age_range"]]
