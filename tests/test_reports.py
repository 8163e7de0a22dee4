"""Reports and dashboard measures on small made-up star tables with ties, gaps and empty cells."""

from decimal import Decimal

from pyspark.sql import functions as F

from tillpoint.functions.rules import STAR_SCHEMAS
from tillpoint.operators import measures as M
from tillpoint.operators import reports as R


def ddl(table):
    return ", ".join(f"{c} {t}" for c, t in STAR_SCHEMAS[table])


def fact(spark, rows):
    """Fact rows from (purchase_id, customer_id, product_id, season, amount, rating, discount, loyalty)."""
    full = []
    for pid, cid, prod, season, amount, rating, disc, loyalty in rows:
        full.append((pid, cid, prod, 1, 1, 1, "M", "Red", season, Decimal(str(rating)), False, disc,
                     Decimal(str(amount)), 3, 30, Decimal(str(amount)) * 4, Decimal("0.00"), "Passive", loyalty))
    return spark.createDataFrame(full, ddl("fact_purchases"))


def test_pareto_tiers(spark):
    spends = [100, 100, 80, 60, 40, 20]
    f = fact(spark, [(i, i, 1, "Spring", s, 4.0, False, "New") for i, s in enumerate(spends, start=1)])
    curve = {r.customer_id: r for r in R.customer_revenue_curve(f).collect()}
    assert [curve[i].customer_percentile for i in range(1, 7)] == [0.0, 0.0, 0.4, 0.6, 0.8, 1.0]
    assert curve[1].running_spend == Decimal("200.00") and curve[6].running_spend == Decimal("400.00")
    tiers = {r.customer_tier: r for r in R.pareto_revenue_tiers(R.customer_revenue_curve(f)).collect()}
    top, mid, bottom = (tiers[t] for t in ("Top 20% (High Value Customers)", "Mid 20%-50% (Core Customers)",
                                            "Bottom 50% (Long Tail Customers)"))
    assert (top.total_customers, top.revenue_contribution_pct) == (2, Decimal("50.00"))
    assert (mid.total_customers, mid.revenue_contribution_pct) == (1, Decimal("20.00"))
    assert (bottom.total_customers, bottom.revenue_contribution_pct) == (3, Decimal("30.00"))


def test_single_customer_is_top(spark):
    f = fact(spark, [(1, 5, 1, "Spring", 10, 4.0, False, "New"), (2, 5, 1, "Spring", 10, 4.0, False, "New")])
    assert [r.customer_percentile for r in R.customer_revenue_curve(f).collect()] == [0.0]


def test_rfm_segments():
    rows = [(2, 3, 3, "Loyal Customers (Regular, Moderate-High Spend)"), (1, 3, 3, "At-Risk Value (High Value but Inactive)"),
            (2, 2, 2, "Needs Attention (Average/Mixed Profile)"), (4, 4, 4, "Champions (Frequent, Loyal, High Spend)"),
            (3, 1, 1, "Promising (Recent Buyers, Low Frequency)"), (1, 1, 4, "Lost Customers (Infrequent, Low Spend)")]
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([(r, f, m) for r, f, m, _ in rows], "r int, f int, m int")
    got = [x.s for x in df.select(R.rfm_segment(F.col("r"), F.col("f"), F.col("m")).alias("s")).collect()]
    assert got == [label for *_, label in rows]


def test_seasonal_previous_season_skips_gaps(spark):
    f = fact(spark, [(1, 1, 1, "Spring", 10, 4.0, False, "New"), (2, 1, 1, "Fall", 30, 4.0, False, "New"),
                     (3, 1, 2, "Spring", 20, 4.0, False, "New")])
    products = spark.createDataFrame([(1, "Hat", "Accessories"), (2, "Coat", "Outerwear")], ddl("dim_products"))
    out = {(r.season, r.category): r for r in R.seasonal_rank_shift(f, products).collect()}
    assert out[("Spring", "Accessories")].revenue_variance == Decimal("0.00")
    assert out[("Spring", "Accessories")].previous_season_rank == "N/A (First Season)"
    fall = out[("Fall", "Accessories")]
    assert (fall.previous_season_rank, fall.rank_momentum, fall.revenue_variance) == ("2", "Rank Up (Growth Trend)", Decimal("20.00"))


def test_top_colour_tie_goes_to_first_name(spark):
    rows = []
    for i, colour in enumerate(["Red", "Red", "Blue", "Blue"], start=1):
        rows.append((i, 1, 1, 1, 1, 1, "M", colour, "Spring", Decimal("4.00"), False, False, Decimal("1.00"), 1, 30,
                     Decimal("2.00"), Decimal("12.17"), "Passive", "New"))
    f = spark.createDataFrame(rows, ddl("fact_purchases"))
    products = spark.createDataFrame([(1, "Hat", "Accessories")], ddl("dim_products"))
    assert R.size_color_demand(f, products).first().top_performing_color == "Blue"


def test_nps_and_single_rounding(spark):
    f = fact(spark, [(i, i, 1, "Spring", 10, r, False, "New") for i, r in enumerate([4.0, 5.0, 3.0, 3.5], start=1)])
    assert R.promo_nps_matrix(f).first().nps_proxy_pct == Decimal("25.00")
    tables = {"fact_purchases": f}
    assert M.evaluate_measures(tables, ["nps_proxy"]).first().nps_proxy == 0.25
    many = fact(spark, [(i, i, 1, "Spring", 1.01, 4.0, False, "New") for i in range(1, 10001)]
                + [(i, i, 1, "Spring", 1.00, 4.0, False, "New") for i in range(10001, 20002)])
    assert R.promo_nps_matrix(many).first().average_order_value == Decimal("1.00")


def test_promo_ratio_replaces_discount_filter(spark):
    f = fact(spark, [(1, 1, 1, "Spring", 30, 4.0, True, "New"), (2, 2, 1, "Spring", 60, 4.0, False, "New")])
    tables = {"fact_purchases": f}
    assert abs(M.evaluate_measures(tables, ["promo_sales_ratio"]).first().promo_sales_ratio - 1 / 3) < 1e-12
    cells = {r.discount_applied: r.promo_sales_ratio for r in M.evaluate_measures(tables, ["promo_sales_ratio"], by=["discount_applied"]).collect()}
    assert cells == {True: 1.0, False: 0.5}
    sel = M.evaluate_measures(tables, ["promo_sales_ratio"], where={"discount_applied": [False]}).first()
    assert sel.promo_sales_ratio == 0.5
    direct = {r.discount_applied: r.promo_sales_ratio for r in M.promo_ratio_filter_replacement(f).collect()}
    assert direct == {True: 1.0, False: 0.5}


def test_empty_selection(spark):
    f = fact(spark, [(1, 1, 1, "Spring", 30, 4.0, True, "New")])
    row = M.evaluate_measures({"fact_purchases": f}, where={"season": ["Winter"]}).first()
    assert (row.order_count, row.average_order_value, row.promo_sales_ratio, row.repeat_purchase_rate, row.nps_proxy) == (0, 0.0, 0.0, 0.0, 0.0)
    assert row.total_revenue is None and row.total_clv is None and row.average_clv is None


def test_running_total_keeps_selection(spark):
    f = fact(spark, [(1, 1, 1, "Summer", 10, 4.0, False, "New"), (2, 1, 1, "Winter", 20, 4.0, False, "New"),
                     (3, 1, 1, "Summer", 30, 4.0, False, "New")])
    rt = {r.purchase_id: r.running_total for r in M.running_total_sales(f, {"season": ["Summer"]}).collect()}
    assert rt == {1: Decimal("10.00"), 3: Decimal("40.00")}
    ma = {r.purchase_id: r.moving_aov for r in M.aov_moving_average(f, {"season": ["Summer"]}).collect()}
    assert ma == {1: 10.0, 3: 20.0}


def test_moving_average_spans_101_ids(spark):
    f = fact(spark, [(i, 1, 1, "Summer", i, 4.0, False, "New") for i in range(1, 201)])
    out = {r.purchase_id: r for r in M.aov_moving_average(f, None).collect()}
    assert (out[150].window_rows, out[150].moving_aov) == (101, 100.0)
    assert (out[1].window_rows, out[1].moving_aov) == (1, 1.0)


def test_category_rank_with_ties_and_empty(spark):
    f = fact(spark, [(1, 1, 1, "Spring", 9, 4.0, False, "New"), (2, 1, 2, "Spring", 9, 4.0, False, "New"),
                     (3, 1, 3, "Spring", 5, 4.0, False, "New")])
    products = spark.createDataFrame([(1, "A", "Alpha"), (2, "B", "Beta"), (3, "C", "Gamma"), (4, "D", "Delta")], ddl("dim_products"))
    out = {r.category: (r.revenue, r.category_rank) for r in M.category_sales_rank(f, products).collect()}
    assert out == {"Alpha": (Decimal("9.00"), 1), "Beta": (Decimal("9.00"), 1), "Gamma": (Decimal("5.00"), 3), "Delta": (None, 4)}


def test_target_status(spark):
    f = fact(spark, [(1, 1, 1, "Spring", 50000.00, 4.0, False, "New"), (2, 1, 1, "Summer", 50000.01, 4.0, False, "New")])
    out = {r.season: r.status_color for r in M.sales_target_status({"fact_purchases": f}, by=["season"]).collect()}
    assert out == {"Spring": "#C8102E", "Summer": "#107C41"}


def test_selection_label(spark):
    f = fact(spark, [(1, 1, 1, "Spring", 10, 4.0, False, "New"), (2, 2, 1, "Spring", 10, 4.0, False, "New")])
    customers = spark.createDataFrame([(1, 30, "Adult", "Female", True), (2, 30, "Adult", "Male", False)], ddl("dim_customers"))
    tables = {"fact_purchases": f, "dim_customers": customers}
    assert M.selection_label(tables, [], None).first().title == "Executive Financial Summary - All Genders | Season: All Seasons"
    assert M.selection_label(tables, ["season"], None).first().title == "Executive Financial Summary - All Genders | Season: Spring"
    assert M.selection_label(tables, ["season"], {"gender": ["Female", "Male"]}).first().title == (
        "Executive Financial Summary -  | Season: Spring")


def test_category_rank_with_awkward_names(spark):
    # Made-up category names with a quote, a dot and a backtick.
    f = fact(spark, [(1, 1, 1, "Spring", 9, 4.0, False, "New"), (2, 1, 2, "Spring", 5, 4.0, False, "New")])
    products = spark.createDataFrame([(1, "A", "Kid's"), (2, "B", "Home.Decor"), (3, "C", "Odd`name")], ddl("dim_products"))
    out = {r.category: (r.revenue, r.category_rank) for r in M.category_sales_rank(f, products).collect()}
    assert out == {"Kid's": (Decimal("9.00"), 1), "Home.Decor": (Decimal("5.00"), 2), "Odd`name": (None, 3)}
