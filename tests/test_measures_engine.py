"""The measure engine under a grouping and a selection, against a brute-force pandas computation."""

import math
import os

import pytest

from tillpoint.operators import measures as M
from tillpoint.sources.star import read_star

from .conftest import data_root


def brute_force(fact, products, locations, category):
    df = fact.merge(products[["product_id", "category"]], on="product_id", how="left")
    df = df.merge(locations[["location_id", "location_name"]], on="location_id", how="left")
    df = df[df["category"] == category]
    out = {}
    for name, g in df.groupby(df["location_name"].fillna("<null>")):
        amount = g["purchase_amount"].astype(float)
        ids = g["customer_id"].astype("object").where(g["customer_id"].notna(), "<null>")
        repeat = ids[g["previous_purchases"] > 0]
        rating = g["review_rating"].astype(float)
        disc = amount[g["discount_applied"]]
        out[None if name == "<null>" else name] = {
            "order_count": len(g),
            "average_order_value": amount.sum() / len(g),
            "promo_sales_ratio": disc.sum() / amount.sum() if amount.sum() else 0.0,
            "repeat_purchase_rate": repeat.nunique() / ids.nunique(),
            "nps_proxy": ((rating >= 4.0).sum() - (rating <= 3.0).sum()) / len(g),
        }
    return out


def test_grouping_and_selection_match_brute_force(spark):
    tables = read_star(spark, os.path.join(data_root(), "odd"))
    got = M.evaluate_measures(
        tables,
        ["order_count", "average_order_value", "promo_sales_ratio", "repeat_purchase_rate", "nps_proxy"],
        by=["location_name"],
        where={"category": ["Clothing"]},
    ).collect()
    expected = brute_force(
        tables["fact_purchases"].toPandas(), tables["dim_products"].toPandas(), tables["dim_locations"].toPandas(), "Clothing"
    )
    assert {r.location_name for r in got} == set(expected)
    for r in got:
        e = expected[r.location_name]
        assert r.order_count == e["order_count"]
        for k in ("average_order_value", "promo_sales_ratio", "repeat_purchase_rate", "nps_proxy"):
            assert math.isclose(r[k], e[k], rel_tol=1e-9, abs_tol=1e-12), (r.location_name, k)


def test_discount_grouping_replaces_filter_brute_force(spark):
    tables = read_star(spark, os.path.join(data_root(), "sf0.001"))
    got = {(r.season, r.discount_applied): r.promo_sales_ratio for r in M.evaluate_measures(
        tables, ["promo_sales_ratio"], by=["season", "discount_applied"]).collect()}
    fact = tables["fact_purchases"].toPandas()
    fact["amount"] = fact["purchase_amount"].astype(float)
    for (season, flag), ratio in got.items():
        cell = fact[(fact["season"] == season) & (fact["discount_applied"] == flag)]["amount"].sum()
        discounted = fact[(fact["season"] == season) & fact["discount_applied"]]["amount"].sum()
        assert math.isclose(ratio, discounted / cell, rel_tol=1e-9)


def test_customer_rollup_agrees_with_row_level_engine(spark):
    for scale in ("odd", "sf0.01"):
        tables = read_star(spark, os.path.join(data_root(), scale))
        by = ["gender", "age_group"]
        rolled = {(r.gender, r.age_group): r.asDict() for r in M.kpi_by_customer_attributes(tables, by).collect()}
        direct = {(r.gender, r.age_group): r.asDict() for r in M.evaluate_measures(tables, M.CORE_MEASURES, by=by).collect()}
        assert rolled.keys() == direct.keys()
        for cell, want in direct.items():
            got = rolled[cell]
            for m in M.CORE_MEASURES:
                a, b = got[m], want[m]
                if isinstance(b, float):
                    assert math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12), (scale, cell, m, a, b)
                else:
                    assert a == b, (scale, cell, m, a, b)


def test_customer_rollup_rejects_other_columns(spark):
    tables = read_star(spark, os.path.join(data_root(), "odd"))
    with pytest.raises(ValueError):
        M.kpi_by_customer_attributes(tables, ["season"])


# Made up: (purchase_id, customer_id, product_id, season, amount, rating, previous purchases, discount).
PURCHASES = [
    (1, 10, 1, "Fall", 10, 4.5, 7, True), (2, 10, 2, "Fall", 20, 2.0, 7, False), (3, 11, 1, None, 30, 4.5, 0, False),
    (4, 12, 1, "Winter", 40, 3.5, 2, True), (5, None, 9, None, 50, 3.0, 1, False),
]


@pytest.fixture(scope="module")
def purchases(spark):
    columns = "purchase_id long, customer_id long, product_id long, season string, amount int, review_rating double, previous_purchases int, discount_applied boolean"
    return spark.createDataFrame(PURCHASES, columns).selectExpr("*", "cast(amount as decimal(10,2)) purchase_amount", "cast(1 as decimal(12,2)) estimated_clv")


def test_conditions_of_measures_replace_filters_on_their_column(purchases):
    tables = {"fact_purchases": purchases}
    nps = M.evaluate_measures(tables, ["order_count", "nps_proxy"], where={"review_rating": [4.5]}).collect()
    assert [tuple(r) for r in nps] == [(2, (2 - 2) / 2)]
    repeat = M.evaluate_measures(tables, ["repeat_purchase_rate"], where={"previous_purchases": [7]}).collect()
    assert [tuple(r) for r in repeat] == [(3 / 1,)]
    cells = M.evaluate_measures(tables, ["nps_proxy", "promo_sales_ratio"], by=["season", "review_rating"], where={"discount_applied": [False]})
    assert {(r.season, r.review_rating): (r.nps_proxy, r.promo_sales_ratio) for r in cells.collect()} == {
        ("Fall", 2.0): (-1.0, 0.0), (None, 4.5): (0.0, 0.0), (None, 3.0): (0.0, 0.0)}


def test_running_measures_per_cell_and_with_a_selected_null(purchases):
    chosen = {"season": ["Fall", None]}
    assert {r.season: (r.purchase_id, int(r.running_total)) for r in M.running_total_sales(purchases, chosen, ["season"]).collect()} == {
        "Fall": (2, 30), None: (5, 110)}
    assert {r.season: (r.window_rows, r.moving_aov) for r in M.aov_moving_average(purchases, chosen, 2, ["season"]).collect()} == {
        "Fall": (2, 15.0), None: (3, 40.0)}
    assert {r.purchase_id for r in M.aov_moving_average(purchases, {"season": [None]}, 2).collect()} == {3, 5}


def test_category_rank_under_a_grouping_and_a_selection(spark, purchases):
    products = spark.createDataFrame([(1, "Hats"), (2, "Bags"), (3, None)], "product_id long, category string")
    got = M.category_sales_rank(purchases, products, ["discount_applied"], {"season": ["Fall", None], "category": ["Hats"]}).collect()
    assert {(r.discount_applied, r.category): (r.revenue and int(r.revenue), r.category_rank) for r in got} == {
        (True, "Hats"): (10, 1), (True, "Bags"): (None, 2), (False, "Hats"): (30, 1), (False, "Bags"): (20, 2)}
