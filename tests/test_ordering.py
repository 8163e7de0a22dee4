"""The whole-table ordering helpers agree with Spark's plain global windows for any partition count."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillpoint.operators.ordering import global_row_number, global_running_sum, ntile_of, sliding_id_window


@pytest.fixture(scope="module")
def keyed(spark):
    rnd = random.Random(5)
    # Made-up keys with heavy ties on the first column and a unique tie-breaker.
    rows = [(rnd.choice(["a", "b", "b", "b", "c"]), i, rnd.randint(1, 1000)) for i in range(1, 2001)]
    return spark.createDataFrame(rows, "k string, id bigint, v bigint")


@pytest.mark.parametrize("partitions", [1, 3, 8, 17])
def test_row_number_matches_window(spark, keyed, partitions):
    mine = global_row_number(keyed, [F.col("k"), F.col("id")], "rn", partitions).select("id", "rn")
    plain = keyed.select("id", F.row_number().over(Window.orderBy("k", "id")).alias("rn"))
    assert sorted(mine.collect()) == sorted(plain.collect())


def test_row_number_descending_and_empty(spark, keyed):
    mine = global_row_number(keyed, [F.col("v").desc(), F.col("id")], "rn", 5).select("id", "rn")
    plain = keyed.select("id", F.row_number().over(Window.orderBy(F.col("v").desc(), "id")).alias("rn"))
    assert sorted(mine.collect()) == sorted(plain.collect())
    empty = keyed.limit(0)
    assert global_row_number(empty, [F.col("id")], "rn", 4).count() == 0


def test_ntile_formula_matches_spark(spark):
    for n in range(1, 40):
        df = spark.range(1, n + 1).withColumnRenamed("id", "i")
        mine = df.select("i", ntile_of(F.col("i"), n, 4).alias("t"))
        plain = df.select("i", F.ntile(4).over(Window.orderBy("i")).alias("t"))
        assert sorted(mine.collect()) == sorted(plain.collect()), n


def test_ntile_six_rows(spark):
    df = spark.range(1, 7).withColumnRenamed("id", "i")
    assert [r.t for r in df.select(ntile_of(F.col("i"), 6, 4).alias("t")).orderBy("t").collect()] == [1, 1, 2, 2, 3, 4]


@pytest.mark.parametrize("partitions", [1, 4, 9])
def test_running_sum_matches_window(spark, keyed, partitions):
    mine = global_running_sum(keyed, [F.col("id")], "v", "rs", partitions, result_type="bigint").select("id", "rs")
    frame = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    plain = keyed.select("id", F.sum("v").over(frame).alias("rs"))
    assert sorted(mine.collect()) == sorted(plain.collect())


def test_sliding_window_matches_range_frame(spark):
    rnd = random.Random(9)
    # Made-up ids with dense runs and large gaps, as purchase ids have.
    ids = sorted(set(list(range(1, 400)) + [rnd.randint(1000, 5000) for _ in range(300)] + list(range(10_000, 10_250))))
    df = spark.createDataFrame([(i, float(i % 97)) for i in ids], "pid bigint, amt double")
    aggs = {"n": F.count(F.lit(1)), "s": F.sum("amt")}
    mine = sliding_id_window(df, "pid", 100, aggs, block=128).select("pid", "n", "s")
    frame = Window.orderBy("pid").rangeBetween(-100, 0)
    plain = df.select("pid", F.count(F.lit(1)).over(frame).alias("n"), F.sum("amt").over(frame).alias("s"))
    assert sorted(mine.collect()) == sorted(plain.collect())


def test_no_single_task_window(spark, keyed):
    out = global_row_number(keyed, [F.col("k"), F.col("id")], "rn", 4)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
