"""Profiling summaries on small made-up columns: ties, empty and single-value columns, odd spellings."""

import datetime as dt

import numpy as np
import pytest

from tillpoint.operators import profiling


def test_categorical_ties_and_empty(spark):
    df = spark.createDataFrame(
        [("b", None, "x"), ("a", None, "x"), ("b", None, "Y"), ("a", None, "y"), (None, None, "x ")],
        "t string, e string, s string",
    )
    out = {r.column_name: r for r in profiling.describe_categorical(df, ["t", "e", "s"]).collect()}
    assert (out["t"]["count"], out["t"].unique, out["t"].top, out["t"].freq) == (4, 2, "a", 2)
    assert (out["e"]["count"], out["e"].unique, out["e"].top, out["e"].freq) == (0, 0, None, None)
    assert (out["s"].unique, out["s"].top, out["s"].freq) == (4, "x", 2)


def test_numeric_single_and_empty(spark):
    df = spark.createDataFrame([(5, None, 1.0), (None, None, 2.0), (None, None, 3.0), (None, None, 4.0)], "one int, none int, v double")
    out = {r.column_name: r for r in profiling.describe_numeric(df, ["one", "none", "v"]).collect()}
    assert (out["one"]["count"], out["one"].std, out["one"].q25, out["one"].q75) == (1, None, 5.0, 5.0)
    assert out["none"]["count"] == 0 and out["none"].mean is None and out["none"].q50 is None
    assert (out["v"].q25, out["v"].q50, out["v"].q75) == (1.75, 2.5, 3.25)


def test_exact_quantiles_against_brute_force(spark):
    rows = [(float(i % 37), None if i % 5 == 0 else float(i % 11), None) for i in range(500)]
    df = spark.createDataFrame(rows, "a double, b double, nothing double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    found = profiling.exact_quantiles_many(df, ["b", "a", "nothing"], probs)
    for i, name in enumerate(("a", "b")):
        assert found[name] == pytest.approx(np.quantile([r[i] for r in rows if r[i] is not None], probs).tolist())
    assert found["nothing"] == [None] * len(probs)


def test_late_files_and_audits(spark):
    # Made-up landing rows: one file on time, one two days late, odd Yes/No spellings.
    rows = [
        ("landing/2026-05-01/a.csv", 1, dt.datetime(2026, 5, 1, 23, 0), "Yes", "yes", "Weekly", "Hat"),
        ("landing/2026-05-01/b.csv", 1, dt.datetime(2026, 5, 3, 0, 0), "No", " No", "", "x" * 101),
        ("landing/2026-05-01/b.csv", 2, dt.datetime(2026, 5, 3, 0, 0), None, "No", None, "Hat"),
    ]
    df = spark.createDataFrame(rows, "source_file string, line_number bigint, landed_at timestamp, subscription_status string, "
                                     "discount_applied string, frequency_of_purchases string, item_purchased string")
    late = profiling.late_landed_files(df).collect()
    assert [(r.source_file, r.delay_hours, r.row_count) for r in late] == [("landing/2026-05-01/b.csv", 48, 2)]
    audit = {(r.column_name, r.raw_value): r.row_count for r in profiling.yes_no_value_audit(df, ["subscription_status", "discount_applied"]).collect()}
    assert audit == {("subscription_status", None): 1, ("discount_applied", "yes"): 1, ("discount_applied", " No"): 1}
    labels = {r.label: r.row_count for r in profiling.unmapped_frequency_labels(df).collect()}
    assert labels == {"": 1, None: 1}
    long = profiling.overlong_text_values(df, [("item_purchased", 100)]).collect()
    assert [(r.length, r.row_count) for r in long] == [(101, 1)]
