"""Landing-based views on small made-up rows: basket sizes per store visit and subscriber uplift, with
repeated deliveries, the guest account, null keys and flags that do not convert."""

from decimal import Decimal

import pytest

from tillpoint.operators import cohorts

LINES = "source_file string, line_number bigint, customer_id bigint, location string, purchase_amount decimal(10,2)"


def d(x):
    return Decimal(str(x))


def test_basket_size_counts_each_line_once(spark):
    rows = [
        # customer 1 buys two lines in North on 2026-01-05, one of them delivered twice
        ("landing/2026-01-05/pos_export_0000001.csv", 1, 1, "North", d("10.00")),
        ("landing/2026-01-05/pos_export_0000001.csv", 1, 1, "North", d("10.00")),
        ("landing/2026-01-05/pos_export_0000001.csv", 2, 1, "North", d("5.50")),
        # the same customer and region on another day is another visit
        ("landing/2026-01-06/pos_export_0000002.csv", 1, 1, "North", d("7.00")),
        # a visit split across two files of the same business date is still one visit
        ("landing/2026-01-06/pos_export_0000003.csv", 4, 1, "North", d("3.00")),
        # another region, and a null region, are their own groups
        ("landing/2026-01-05/pos_export_0000001.csv", 3, 2, "South", d("20.00")),
        ("landing/2026-01-05/pos_export_0000001.csv", 4, 3, None, d("1.00")),
        # guest checkout and rows without a customer are left out
        ("landing/2026-01-05/pos_export_0000001.csv", 5, 100000, "North", d("99.00")),
        ("landing/2026-01-05/pos_export_0000001.csv", 6, None, "North", d("99.00")),
    ]
    out = {r.location: r for r in cohorts.basket_size_by_location(spark.createDataFrame(rows, LINES)).collect()}
    assert set(out) == {"North", "South", None}
    north = out["North"]
    assert (north.visits, north.lines, north.revenue) == (2, 4, d("25.50"))
    assert (north.max_lines_per_visit, north.multi_line_visits) == (2, 2)
    assert north.mean_lines_per_visit == pytest.approx(2.0)
    assert north.mean_basket_value == pytest.approx(12.75)
    assert north.multi_line_share == pytest.approx(1.0)
    south = out["South"]
    assert (south.visits, south.lines, south.revenue, south.multi_line_visits) == (1, 1, d("20.00"), 0)
    assert out[None].visits == 1


def test_basket_size_of_nothing_is_empty(spark):
    assert cohorts.basket_size_by_location(spark.createDataFrame([], LINES)).count() == 0


CLEANED = "category string, purchase_amount decimal(10,2), subscription_status boolean, discount_applied boolean"


def test_subscription_uplift(spark):
    rows = [
        ("Clothing", d("60.00"), True, True),
        ("Clothing", d("40.00"), True, False),
        ("Clothing", d("25.00"), False, None),
        ("Clothing", d("75.00"), False, True),
        ("Clothing", d("500.00"), None, True),  # unconvertible subscription flag: left out
        ("Footwear", d("30.00"), True, False),  # no other customers: uplift unknown
        (None, d("10.00"), False, False),
    ]
    out = {r.category: r for r in cohorts.subscription_uplift(spark.createDataFrame(rows, CLEANED)).collect()}
    assert set(out) == {"Clothing", "Footwear", None}
    c = out["Clothing"]
    assert (c.subscriber_orders, c.other_orders) == (2, 2)
    assert c.subscriber_aov == pytest.approx(50.0) and c.other_aov == pytest.approx(50.0)
    assert c.subscriber_discount_share == pytest.approx(0.5) and c.other_discount_share == pytest.approx(0.5)
    assert c.aov_uplift == pytest.approx(0.0)
    f = out["Footwear"]
    assert (f.subscriber_orders, f.other_orders, f.other_aov, f.aov_uplift) == (1, 0, None, None)
    assert f.other_discount_share == 0.0
    n = out[None]
    assert (n.subscriber_orders, n.subscriber_aov, n.other_orders) == (0, None, 1)


def test_cohort_retention_across_a_year_end(spark):
    f = "landing/{}/pos_export_0000001.csv"
    rows = [
        # customer 1: first in December, back in January (one line delivered twice) and March
        (f.format("2025-12-30"), 1, 1, "North", d("10.00")),
        (f.format("2026-01-02"), 1, 1, "North", d("4.00")),
        (f.format("2026-01-02"), 1, 1, "North", d("4.00")),
        (f.format("2026-03-01"), 2, 1, "North", d("6.00")),
        # customer 2: December only, two lines
        (f.format("2025-12-01"), 2, 2, "South", d("1.00")),
        (f.format("2025-12-31"), 3, 2, "South", d("2.00")),
        # customer 3: first in January
        (f.format("2026-01-20"), 3, 3, None, d("7.50")),
        # guest checkout and missing customers are left out
        (f.format("2025-12-01"), 4, 100000, "North", d("50.00")),
        (f.format("2025-12-01"), 5, None, "North", d("50.00")),
    ]
    out = {(str(r.cohort_month), r.months_since_first): r for r in
           cohorts.cohort_revenue_retention(spark.createDataFrame(rows, LINES)).collect()}
    assert set(out) == {("2025-12-01", 0), ("2025-12-01", 1), ("2025-12-01", 3), ("2026-01-01", 0)}
    dec = out[("2025-12-01", 0)]
    assert (dec.cohort_customers, dec.active_customers, dec.lines, dec.revenue) == (2, 2, 3, d("13.00"))
    jan = out[("2025-12-01", 1)]
    assert (jan.cohort_customers, jan.active_customers, jan.lines, jan.revenue) == (2, 1, 1, d("4.00"))
    assert jan.retention_rate == pytest.approx(0.5)
    assert out[("2025-12-01", 3)].revenue == d("6.00")
    assert (out[("2026-01-01", 0)].cohort_customers, out[("2026-01-01", 0)].retention_rate) == (1, 1.0)


FACT = "product_id bigint, season string, purchase_amount decimal(10,2)"
PRODUCTS = "product_id bigint, item_name string, category string"


def test_item_seasonality_index(spark):
    fact = [
        # product 1 sells 30 in Winter and 10 in Summer
        (1, "Winter", d("20.00")),
        (1, "Winter", d("10.00")),
        (1, "Summer", d("10.00")),
        # product 2 sells only in Summer
        (2, "Summer", d("40.00")),
        # a null product key and a key with no product row keep their own rows
        (None, "Winter", d("15.00")),
        (9, "Winter", d("5.00")),
        # a zero-revenue product has no share to divide
        (3, "Summer", d("0.00")),
    ]
    products = [(1, "Coat", "Outerwear"), (2, "Sandals", "Footwear"), (3, "Scarf", "Accessories")]
    out = cohorts.item_seasonality_index(spark.createDataFrame(fact, FACT), spark.createDataFrame(products, PRODUCTS))
    rows = {(r.product_id, r.season): r for r in out.collect()}
    assert set(rows) == {(1, "Winter"), (1, "Summer"), (2, "Summer"), (None, "Winter"), (9, "Winter"), (3, "Summer")}
    # company revenue 100: Winter 50, Summer 50
    coat_winter = rows[(1, "Winter")]
    assert (coat_winter.item_name, coat_winter.category, coat_winter.orders) == ("Coat", "Outerwear", 2)
    assert coat_winter.revenue == d("30.00")
    assert coat_winter.item_season_share == pytest.approx(0.75)
    assert coat_winter.company_season_share == pytest.approx(0.5)
    assert coat_winter.seasonality_index == pytest.approx(1.5)
    assert rows[(1, "Summer")].seasonality_index == pytest.approx(0.5)
    assert coat_winter.season_orders == 4
    assert rows[(2, "Summer")].seasonality_index == pytest.approx(2.0)
    assert rows[(None, "Winter")].item_name is None
    assert rows[(None, "Winter")].item_season_share == pytest.approx(1.0)
    assert rows[(9, "Winter")].category is None
    assert rows[(3, "Summer")].item_season_share == 0.0
    assert rows[(3, "Summer")].seasonality_index == 0.0


def test_item_seasonality_of_nothing_is_empty(spark):
    empty = cohorts.item_seasonality_index(spark.createDataFrame([], FACT), spark.createDataFrame([], PRODUCTS))
    assert empty.count() == 0


RATED = "product_id bigint, sentiment_class string, review_rating decimal(3,2), review_rating_imputed boolean"


def test_sentiment_mix_by_category(spark):
    fact = [
        (1, "Promoter", d("4.50"), False),
        (1, "Promoter", d("5.00"), True),
        (2, "Detractor", d("2.00"), False),
        (2, "Passive", d("3.50"), False),
        # an unknown product and a null product share the null category
        (9, "Promoter", d("4.20"), False),
        (None, None, None, False),
    ]
    products = [(1, "Coat", "Outerwear"), (2, "Jacket", "Outerwear"), (3, "Scarf", "Accessories")]
    out = cohorts.sentiment_mix_by_category(spark.createDataFrame(fact, RATED), spark.createDataFrame(products, PRODUCTS))
    rows = {r.category: r for r in out.collect()}
    assert set(rows) == {"Outerwear", None}
    wear = rows["Outerwear"]
    assert (wear.orders, wear.detractors, wear.passives, wear.promoters) == (4, 1, 1, 2)
    assert wear.promoter_share == pytest.approx(0.5)
    assert wear.detractor_share == pytest.approx(0.25)
    assert wear.net_sentiment_points == pytest.approx(25.0)
    assert wear.average_rating == pytest.approx(3.75)
    assert wear.imputed_rating_share == pytest.approx(0.25)
    unknown = rows[None]
    assert (unknown.orders, unknown.promoters) == (2, 1)
    assert unknown.average_rating == pytest.approx(4.2)
