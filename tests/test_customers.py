"""Subscription periods and product pairs on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tillpoint.operators.customers import product_affinity, subscription_history


def test_periods_follow_the_last_clear_line_of_each_date(spark):
    file = lambda day, n=1: f"landing/2026-01-{day:02}/pos_{n}.csv"
    rows = [
        (1, file(5), 3, "Yes"), (1, file(5), 9, "yes"), (1, file(5), 1, "No"), (1, file(2), 1, "No"), (1, file(3), 1, "No"), (1, file(9, 2), 1, "No"),
        (1, file(9, 1), 7, "Yes"), (1, file(9, 2), 1, "No"), (1, file(12), 1, "No"), (2, file(4), 1, "Y"), (3, file(4), 1, "Yes"), (None, file(4), 2, "No"),
    ]
    got = subscription_history(spark.createDataFrame(rows, "customer_id long, source_file string, line_number long, subscription_status string"))
    day = lambda n: dt.date(2026, 1, n)
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(
        [(1, day(2), day(5), False), (1, day(5), day(9), True), (1, day(9), None, False), (3, day(4), None, True), (None, day(4), None, False)], key=str)


def test_pairs_count_each_customer_once(spark):
    products = spark.createDataFrame([(1, "Belt", "a"), (2, "Belt", "b"), (3, "Hat", "a"), (4, "Gown", "a")], "product_id long, item_name string, category string")
    bought = [(10, 1), (10, 1), (10, 2), (11, 1), (11, 2), (11, 3), (12, 3), (13, 1), (None, 1), (None, 2), (14, None), (14, 99), (15, 4)]
    fact = spark.createDataFrame(bought, "customer_id long, product_id long")
    got = {(r.product_a, r.product_b): tuple(r)[2:] for r in product_affinity(fact, products).collect()}
    assert got == {
        (1, 2): ("Belt", "Belt", 2, 3, 2, 2 / 5, 2 / 3, 1.0, 2 * 5 / 6), (1, 3): ("Belt", "Hat", 1, 3, 2, 1 / 5, 1 / 3, 1 / 2, 5 / 6),
        (2, 3): ("Belt", "Hat", 1, 2, 2, 1 / 5, 1 / 2, 1 / 2, 5 / 4)}
    assert product_affinity(fact.where(F.lit(False)), products).count() == 0
