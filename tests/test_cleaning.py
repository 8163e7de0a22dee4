"""Cleaning, validation and feature rules on hand-sized inputs, bin edges and nulls included."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillpoint.functions import columns as C
from tillpoint.functions.names import normalize_name, normalized_names
from tillpoint.operators import cleaning
from tillpoint.sources.landing import read_purchases

from .conftest import data_root


def test_column_names():
    assert normalize_name(" Purchase Amount (USD) ") == "purchase_amount_usd"
    assert normalized_names([" Purchase Amount (USD) ", "Customer ID"]) == ["purchase_amount", "customer_id"]


def test_group_then_global_median(spark):
    df = spark.createDataFrame(
        [("A", 2.0), ("A", 4.0), ("A", None), ("B", None), ("C", 5.0)], "category string, review_rating double"
    )
    out = cleaning.impute_review_rating(df).collect()
    filled = {(r.category, r.review_rating_imputed): r.review_rating for r in out}
    assert filled[("A", True)] == 3.0
    assert filled[("B", True)] == 3.5
    assert sum(r.review_rating_imputed for r in out) == 2


def test_null_category_keeps_its_rating(spark):
    df = spark.createDataFrame([(None, 4.5), ("A", 2.0)], "category string, review_rating double")
    out = cleaning.impute_group_median(df).collect()
    assert {r.review_rating for r in out} == {4.5, 2.0}


def test_yes_no(spark):
    df = spark.createDataFrame([("Yes",), ("No",), ("yes",), ("Y",), (None,)], "v string")
    assert [r.b for r in df.select(C.yes_no_to_boolean(F.col("v")).alias("b")).collect()] == [True, False, None, None, None]


def test_missing_tokens(spark):
    df = spark.createDataFrame([("",), ("NA",), ("N/A",), ("NULL",), ("NaN",), ("None",), ("na",), (" NA",)], "v string")
    out = [r.v for r in df.select(C.null_if_missing_token(F.col("v")).alias("v")).collect()]
    assert out == [None] * 6 + ["na", " NA"]


def test_dedupe_keep_first(spark):
    df = spark.createDataFrame(
        [("f1", 1, 7, "x"), ("f1", 2, 8, "y"), ("f1", 3, 7, "z")], "source_file string, line_number bigint, customer_id bigint, v string"
    )
    out = sorted((r.customer_id, r.line_number) for r in cleaning.dedupe_keep_first(df).collect())
    assert out == [(7, 1), (8, 2)]


def test_file_order_is_byte_order(spark):
    # Made-up file names: uppercase sorts before lowercase in byte order.
    df = spark.createDataFrame(
        [("landing/b.csv", 1, 1), ("landing/B.csv", 5, 1), ("landing/a.csv", 9, 2)],
        "source_file string, line_number bigint, customer_id bigint",
    )
    out = {r.customer_id: r.source_file for r in cleaning.dedupe_keep_first(df).collect()}
    assert out == {1: "landing/B.csv", 2: "landing/a.csv"}


def _purchases(spark, rows):
    schema = "age int, purchase_amount decimal(10,2), review_rating double, customer_id bigint, category string"
    return spark.createDataFrame(rows, schema)


def test_validation_counts(spark):
    rows = [(17, Decimal("1"), 3.0, 1, "A"), (18, Decimal("1"), 3.0, 2, "A"), (120, Decimal("1"), 3.0, 3, "A"),
            (121, Decimal("1"), 3.0, 3, "A"), (None, Decimal("1"), 3.0, 4, "A")]
    res = {r.rule: r.violations for r in cleaning.validation_counts(_purchases(spark, rows))}
    assert res == {"age_range": 2, "positive_amount": 0, "rating_range": 0, "duplicate_customers": 1}


def test_non_positive_amount_fails(spark):
    rows = [(30, Decimal("0"), 3.0, 1, "A"), (30, Decimal("-1"), 3.0, 2, "A"), (30, Decimal("0.01"), 3.0, 3, "A"),
            (30, None, 3.0, 4, "A")]
    with pytest.raises(cleaning.ValidationError) as err:
        cleaning.enforce(cleaning.validation_counts(_purchases(spark, rows)))
    assert {r.rule: r.violations for r in err.value.results}["positive_amount"] == 2


def test_rating_range(spark):
    rows = [(30, Decimal("1"), r, i, "A") for i, r in enumerate([0.9, 1.0, 5.0, 5.1])]
    res = {r.rule: r.violations for r in cleaning.validation_counts(_purchases(spark, rows))}
    assert res["rating_range"] == 2


def test_bins(spark):
    ages = spark.createDataFrame([(a,) for a in [25, 26, 40, 41, 60, 61, None]], "age int")
    assert [r.g for r in ages.select(C.age_group_fixed(F.col("age")).alias("g")).collect()] == [
        "Young Adult", "Adult", "Adult", "Middle-aged", "Middle-aged", "Senior", "Senior"]
    ratings = spark.createDataFrame([(x,) for x in [3.0, 3.1, 4.0, 4.1, 0.0, 5.1]], "r double")
    assert [r.s for r in ratings.select(C.sentiment_class(F.col("r")).alias("s")).collect()] == [
        "Detractor", "Passive", "Passive", "Promoter", None, None]
    prev = spark.createDataFrame([(x,) for x in [0, 4, 5, 14, 15, 29, 30, 100, 101, -1]], "p int")
    assert [r.l for r in prev.select(C.loyalty_segment(F.col("p")).alias("l")).collect()] == [
        "New", "New", "Regular", "Regular", "Loyal", "Loyal", "Brand Advocate", "Brand Advocate", None, None]


def test_frequency_days(spark):
    df = spark.createDataFrame([("Bi-Weekly",), ("Every 3 Months",), ("Daily",), (None,)], "f string")
    load = [r.d for r in df.select(C.purchase_frequency_days(F.col("f")).alias("d")).collect()]
    flat_table = [r.d for r in df.select(C.purchase_frequency_days(F.col("f"), default=None).alias("d")).collect()]
    assert load == [14, 90, 30, 30]
    assert flat_table == [14, 90, None, None]


def test_clv_and_annual_spend(spark):
    df = spark.createDataFrame([(Decimal("50.00"), 3, 14)], "a decimal(10,2), p int, d int")
    row = df.select(C.estimated_clv(F.col("a"), F.col("p")).alias("c"), C.estimated_annual_spend(F.col("a"), F.col("d")).alias("s")).first()
    assert row.c == Decimal("200.00")
    assert row.s == Decimal("1303.57")


def test_quartile_age_groups(spark):
    df = spark.createDataFrame([(a,) for a in [20, 30, 40, 50, 60]], "age int")
    out = [r.age_group for r in cleaning.age_group_quartiles(df).orderBy("age").collect()]
    assert out == ["Young Adult", "Young Adult", "Adult", "Middle-aged", "Senior"]
    repeated = spark.createDataFrame([(a,) for a in [30, 30, 30, 30, 60]], "age int")
    with pytest.raises(cleaning.RepeatedEdgesError):
        cleaning.age_group_quartiles(repeated)


def test_exact_ratio_rounds_once(spark):
    df = spark.createDataFrame([(Decimal("10100.00") + Decimal("10001.00"), 20001)], "s decimal(20,2), n bigint")
    assert df.select(C.exact_ratio(F.col("s"), F.col("n")).alias("r")).first().r == Decimal("1.00")
    neg = spark.createDataFrame([(-1, 8), (-3, 8), (1, 8), (0, 3)], "a bigint, b bigint")
    got = [r.r for r in neg.select(C.exact_ratio(F.col("a") * 100, F.col("b")).alias("r")).collect()]
    assert got == [Decimal("-12.50"), Decimal("-37.50"), Decimal("12.50"), Decimal("0.00")]
    zero = spark.createDataFrame([(1, 0)], "a bigint, b bigint")
    assert zero.select(C.exact_ratio(F.col("a"), F.col("b")).alias("r")).first().r is None


def test_median_paths_agree(spark):
    from tillpoint.operators import cleaning as c

    df = spark.createDataFrame(
        [("A", 2.0), ("A", 4.0), ("A", None), ("B", None), ("C", 5.0), (None, 1.0), (None, None), ("C", 4.1), ("C", 4.2)],
        "category string, review_rating double",
    )
    small = sorted(c.impute_review_rating(df).collect(), key=str)
    limit = c.PAIR_LIMIT
    try:
        c.PAIR_LIMIT = 2
        large = sorted(c.impute_review_rating(df).collect(), key=str)
    finally:
        c.PAIR_LIMIT = limit
    assert small == large
    assert c.median_of_counts([(4.1, 1), (4.2, 1)]) == 0.5 * 4.1 + 0.5 * 4.2


@pytest.mark.parametrize("values, median", [([3.0, 1.0, None, 1.0], 1.0), ([4.0, 1.0, 2.0, 2.5, None], 2.25), ([2.0, 2.0, 5.0, 5.0, None], 3.5), ([None], None)])
def test_overall_median_fills_what_is_missing(spark, values, median):
    df = spark.createDataFrame([(v,) for v in values], "review_rating double").repartition(3)
    got = [r.review_rating for r in cleaning.impute_global_median(df).collect()]
    assert sorted(got, key=str) == sorted([median if v is None else v for v in values], key=str)


def _rules_both_ways(df):
    """The four rules counted on the filled rows, and from the counted (category, rating) pairs."""
    direct = cleaning.validation_counts(cleaning.impute_review_rating(df))
    counts = cleaning.value_counts(df, "review_rating", "category", cleaning.fill_independent_rules())
    medians, overall = cleaning.fill_medians(counts)
    distinct = df.select("customer_id").distinct().count()
    return direct, cleaning.rules_from_counts(counts, medians, overall, distinct)


def test_rules_from_counts_with_out_of_range_fills(spark):
    rows = [
        (30, Decimal("5"), 6.0, 1, "A"), (30, Decimal("5"), 6.0, 2, "A"), (30, Decimal("5"), None, 3, "A"),
        (17, Decimal("0"), 2.0, 4, "B"), (None, None, None, 4, "B"), (40, Decimal("1"), None, None, None),
        (40, Decimal("1"), None, None, "C"), (150, Decimal("-2"), 0.5, 5, None),
    ]
    direct, counted = _rules_both_ways(_purchases(spark, rows))
    assert counted == direct
    # A: 6.0, 6.0 and a fill of 6.0; the null-category 0.5. The other fills take 2.0 or the overall 4.0.
    assert {r.rule: r.violations for r in counted} == {
        "age_range": 2, "positive_amount": 2, "rating_range": 4, "duplicate_customers": 2}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_rules_from_counts_on_landing(spark, scale):
    typed = read_purchases(spark, os.path.join(data_root(), scale, "purchase_records.parquet"))
    direct, counted = _rules_both_ways(typed)
    assert counted == direct


def test_rows_that_are_no_first_position_are_dropped_where_they_are_read(spark):
    lines = spark.range(50_000).select((F.col("id") % 2_500).alias("customer_id"), F.concat(F.lit("f"), F.floor(F.col("id") / 100)).alias("source_file"),
                                       (F.col("id") % 100).alias("line_number"), F.col("id").alias("value"))
    firsts = cleaning.first_positions(lines, ["customer_id"])
    near = cleaning.possibly_among(lines, firsts, 50_000)
    assert near.join(firsts, ["customer_id", "source_file", "line_number"], "left_semi").count() == 2_500
    assert near.count() < 2 * 2_500
    filtered, plain = cleaning.dedupe_keep_first(lines, rows=50_000), cleaning.dedupe_keep_first(lines)
    assert sorted(filtered.collect()) == sorted(plain.collect())
    # A wrong size only lets more rows through.
    assert sorted(cleaning.dedupe_keep_first(lines, rows=0).collect()) == sorted(plain.collect())


def test_first_rows_are_shuffled_once(spark, capsys):
    lines = spark.range(1_000).select((F.col("id") % 50).alias("customer_id"), F.lit("f").alias("source_file"), F.col("id").alias("line_number"),
                                      F.col("id").alias("value"))
    # As for tables too large to be sent to every task.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        first = cleaning.dedupe_keep_first(lines)
        first.explain()
        # One shuffle finds the first positions; then each side of the join takes one.
        assert capsys.readouterr().out.count("Exchange hashpartitioning") == 3
        assert sorted(r.value for r in first.collect()) == list(range(50))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_first_positions_shuffle_no_file_names(spark, capsys):
    # Every customer buys in each of 50 files.
    lines = spark.range(1_000).select((F.col("id") % 20).alias("customer_id"), F.concat(F.lit("f"), F.floor(F.col("id") / 20)).alias("source_file"),
                                      (F.col("id") % 20 + 1).alias("line_number"))
    firsts = cleaning.first_positions(lines, ["customer_id"])
    firsts.explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 1 and "source_file" not in shuffles[0]
    assert sorted(map(tuple, firsts.collect())) == [(c, "f0", c + 1) for c in range(20)]


def test_first_positions_do_not_depend_on_the_number_of_files(spark, monkeypatch):
    rows = [(1, "b", 1), (1, "a", 9), (1, "a", 7), (2, "a", None), (2, "b", 1), (3, "b", None), (3, "b", -4), (4, None, 2), (4, "a", 1),
            (None, "b", 3), (None, "c", 1), (5, None, None), (6, "é", 2**40), (6, "z", 2**40 + 1)]
    lines = spark.createDataFrame(rows, "customer_id bigint, source_file string, line_number bigint")
    expected = {(1, "a", 7), (2, "a", None), (3, "b", -4), (4, None, 2), (None, "b", 3), (5, None, None), (6, "z", 2**40 + 1)}
    nothing = lines.where("customer_id = 7")
    assert set(map(tuple, cleaning.first_positions(lines, ["customer_id"]).collect())) == expected
    assert cleaning.first_positions(nothing, ["customer_id"]).collect() == []
    # Line numbers too far apart for one number per position.
    far = lines.unionByName(spark.createDataFrame([(8, "c", 2**63 - 1), (8, "d", -(2**63))], lines.schema))
    assert set(map(tuple, cleaning.first_positions(far, ["customer_id"]).collect())) == expected | {(8, "c", 2**63 - 1)}
    monkeypatch.setattr(cleaning, "MOST_FILES", 2)
    assert set(map(tuple, cleaning.first_positions(lines, ["customer_id"]).collect())) == expected


def test_first_rows_keep_null_customers_and_drop_copies(spark):
    rows = [(None, "a", 1, 5), (None, "a", 1, 5), (None, "a", 2, 6), (0, "a", 3, 7), (0, "a", 3, 7), (1, "b", 1, 8)]
    lines = spark.createDataFrame(rows, "customer_id bigint, source_file string, line_number bigint, value int")
    for size in (None, len(rows)):
        first = cleaning.dedupe_keep_first(lines, rows=size)
        assert sorted(map(tuple, first.collect()), key=str) == sorted([(None, "a", 1, 5), (0, "a", 3, 7), (1, "b", 1, 8)], key=str)
