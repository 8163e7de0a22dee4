"""Approximate answers stay inside their stated error against brute force; samples are reproducible;
learned models are checked on held-out customers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tillpoint.operators import approximate
from tillpoint.sources.star import table_path

from .conftest import data_root


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.01")


def test_approx_describe_keeps_exact_moments(spark, tables):
    from tillpoint.plans import quality

    exact = {r.column_name: r for r in quality.describe_numeric(spark, tables).collect()}
    approx = {r.column_name: r for r in quality.approx_describe_numeric(spark, tables).collect()}
    for c, e in exact.items():
        a = approx[c]
        assert (a["count"], a.min, a.max) == (e["count"], e.min, e.max)
        assert math.isclose(a.mean, e.mean, rel_tol=1e-12) and math.isclose(a.std, e.std, rel_tol=1e-9)


def test_sample_per_stratum_fractions(spark):
    df = spark.range(0, 20000).withColumn("s", F.when(F.col("id") % 2 == 0, "even").otherwise("odd"))
    out = approximate.stratified_sample(df, "s", {"even": 0.5}, seed=3, key="id")
    counts = {r.s: r["count"] for r in out.groupBy("s").count().collect()}
    assert "odd" not in counts and abs(counts["even"] - 5000) < 4 * math.sqrt(2500) + 2


def auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))
