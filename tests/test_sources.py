"""Reading raw exports, round trips of the CSV export, the season layout and the versioned store."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillpoint.functions.rules import STAR_SCHEMAS, STAR_TABLES
from tillpoint.operators.ordering import ranged
from tillpoint.sources import star as star_io
from tillpoint.operators.cleaning import dedupe_keep_first
from tillpoint.sources.landing import PURCHASE_COLUMNS, read_purchases_csv, with_source_order

from .conftest import data_root


def test_raw_csv_export_is_typed_by_name(spark, scratch_dir):
    # A made-up export with headers in a different order, quoted fields and missing-value tokens.
    text = (
        'Purchase Amount (USD),Customer ID,Item Purchased,Review Rating,Category,Gender,Frequency of Purchases\n'
        '12.345,7,"Shirt, ""slim""",4.5,Clothing,NA,Weekly\n'
        '3,8, Belt ,NA,N/A,Female,\n'
    )
    path = os.path.join(scratch_dir, "landing/2026-01-01/pos_export_0000001.csv")
    os.makedirs(os.path.dirname(path))
    with open(path, "w") as fh:
        fh.write(text)
    df = read_purchases_csv(spark, os.path.join(scratch_dir, "landing"))
    assert df.columns == PURCHASE_COLUMNS
    rows = {r.customer_id: r for r in df.collect()}
    assert rows[7].item_purchased == 'Shirt, "slim"'
    assert rows[7].purchase_amount == Decimal("12.35")
    assert rows[7].gender is None and rows[8].category is None and rows[8].review_rating is None
    assert rows[8].item_purchased == " Belt " and (rows[7].line_number, rows[8].line_number) == (1, 2)
    assert rows[7].source_file == "landing/2026-01-01/pos_export_0000001.csv" and rows[7].landed_at is not None
    assert dedupe_keep_first(df).count() == 2
    assert rows[8].frequency_of_purchases is None and rows[7].source_file.endswith("pos_export_0000001.csv")


def test_csv_copies_keep_spaces_at_either_end(spark, scratch_dir):
    products = spark.createDataFrame([(1, " Belt ", "Accessories"), (2, "Scarf", " Beauty")], "product_id bigint, item_name string, category string")
    target = os.path.join(scratch_dir, "csv")
    star_io.export_star_csv({n: products if n == "dim_products" else spark.createDataFrame([], ", ".join(f"`{c}` {t}" for c, t in star_io.STAR_SCHEMAS[n]))
                             for n in star_io.STAR_TABLES}, target)
    assert sorted(star_io.read_star_csv(spark, target, "dim_products").collect()) == sorted(products.collect())


def test_source_order_ignores_file_split(spark, scratch_dir):
    tables = os.path.join(data_root(), "sf0.001")
    raw = spark.read.parquet(star_io.table_path(tables, "purchase_records")).select("source_file", "line_number")
    split = os.path.join(scratch_dir, "split")
    raw.repartition(7).write.parquet(split)
    a = with_source_order(raw, partitions=3)
    b = with_source_order(spark.read.parquet(split), partitions=11)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.agg(F.max("src_row")).first()[0] == raw.count()


def test_source_order_splits_many_copies_of_one_line(spark):
    hot = [("landing/2026-01-02/pos_export_0000002.csv", 5)] * 600
    rest = [(f"landing/2026-01-0{d}/pos_export_000000{d}.csv", n) for d in (1, 3) for n in range(1, 51)]
    df = spark.createDataFrame(hot + rest, "source_file string, line_number bigint").repartition(6)
    numbered = sorted((r.src_row, r.source_file, r.line_number) for r in with_source_order(df, partitions=4).collect())
    assert [r[0] for r in numbered] == list(range(1, 701))
    assert [r[1:] for r in numbered] == sorted(hot + rest)
    # The 600 copies are numbered 51..650 and spread over more than one range partition.
    tagged = df.withColumn("_copy", F.monotonically_increasing_id())
    parts = ranged(tagged, [F.col("source_file"), F.col("line_number"), F.col("_copy")], 4)
    hot_parts = parts.where(F.col("line_number") == 5).where(F.col("source_file").contains("0000002"))
    assert hot_parts.select("_order_part").distinct().count() > 1


def test_csv_export_round_trip(spark, scratch_dir):
    tables = star_io.read_star(spark, os.path.join(data_root(), "odd"))
    counts = {r.table_name: r.rows_written for r in star_io.export_star_csv(tables, scratch_dir).collect()}
    for name in STAR_TABLES:
        back = star_io.read_star_csv(spark, scratch_dir, name)
        assert counts[name] == tables[name].count()
        assert back.exceptAll(tables[name]).count() == 0 and tables[name].exceptAll(back).count() == 0
    folder = os.path.join(star_io.VersionedFolder(spark, scratch_dir).current_folder(), "dim_products")
    with open(next(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".csv"))) as fh:
        assert fh.readline().strip() == "product_id,item_name,category"


def test_fact_layout_prunes_seasons(spark, scratch_dir):
    fact = star_io.read_table(spark, os.path.join(data_root(), "sf0.001"), "fact_purchases")
    summary = {r.season: r for r in star_io.write_fact_layout(fact, f"{scratch_dir}/layout", partitions=4).collect()}
    assert sum(r.rows_written for r in summary.values()) == fact.count()
    stored = star_io.read_fact_layout(spark, f"{scratch_dir}/layout")
    assert stored.exceptAll(fact).count() == 0 and fact.exceptAll(stored).count() == 0
    summer = stored.where(F.col("season") == "Summer")
    plan = summer._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(season" in plan and "= Summer)" in plan
    assert summer.count() == summary["Summer"].rows_written
    folder = os.path.join(star_io.VersionedFolder(spark, f"{scratch_dir}/layout").current_folder(), "season=Summer")
    for name in (f for f in os.listdir(folder) if f.endswith(".parquet")):
        amounts = [r.purchase_amount for r in spark.read.parquet(os.path.join(folder, name)).select("purchase_amount").collect()]
        assert amounts == sorted(amounts)
    star_io.write_fact_layout(fact.where("season = 'Fall'"), f"{scratch_dir}/layout")
    assert star_io.read_fact_layout(spark, f"{scratch_dir}/layout").count() == summary["Fall"].rows_written


def test_store_publishes_whole_versions(spark, scratch_dir):
    tables = star_io.read_star(spark, os.path.join(data_root(), "sf0.001"))
    store = star_io.StarStore(spark, scratch_dir)
    assert store.current_version() is None
    v1 = store.commit(tables)
    smaller = dict(tables)
    smaller["fact_purchases"] = tables["fact_purchases"].limit(10)
    v2 = store.commit(smaller)
    assert v2 > v1 and store.current_version() == v2
    assert store.read()["fact_purchases"].count() == 10
    assert [c for c, _ in STAR_SCHEMAS["fact_purchases"]] == store.read()["fact_purchases"].columns


def test_replace_table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "flat")
    first = star_io.replace_table(spark.range(5), path)
    assert star_io.replace_table(spark.range(3), path).count() == 3
    assert first.count() == 5, "an earlier version stays readable"
    with pytest.raises(Exception):
        spark.read.parquet(os.path.join(scratch_dir, "missing")).count()


def test_bucketed_tables_join_without_shuffle(spark, scratch_dir):
    tables = star_io.read_star(spark, os.path.join(data_root(), "sf0.01"))
    fact = star_io.write_bucketed(tables["fact_purchases"], "fact_by_customer", os.path.join(scratch_dir, "f"), "customer_id", 8)
    customers = star_io.write_bucketed(tables["dim_customers"], "customers_by_customer", os.path.join(scratch_dir, "c"), "customer_id", 8)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = fact.join(customers, "customer_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == tables["fact_purchases"].join(tables["dim_customers"], "customer_id").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_views_answer_sql_like_the_dataframes(spark, capsys):
    tables = star_io.read_star(spark, os.path.join(data_root(), "odd"))
    assert star_io.register_views(tables) == sorted(STAR_TABLES)
    by_sql = {
        r.category: (r.orders, r.revenue)
        for r in spark.sql(
            "SELECT p.category, count(*) AS orders, sum(f.purchase_amount) AS revenue "
            "FROM fact_purchases f JOIN dim_products p ON f.product_id = p.product_id GROUP BY p.category"
        ).collect()
    }
    joined = tables["fact_purchases"].join(tables["dim_products"], "product_id")
    by_frames = {
        r.category: (r.orders, r.revenue)
        for r in joined.groupBy("category").agg(F.count(F.lit(1)).alias("orders"), F.sum("purchase_amount").alias("revenue")).collect()
    }
    assert by_sql == by_frames and by_sql
    spark.sql("SELECT purchase_id FROM fact_purchases WHERE season = 'Summer'").explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(season), EqualTo(season,Summer)]" in plan
    assert "ReadSchema: struct<purchase_id:bigint,season:string>" in plan


def test_lines_of_several_exports_are_numbered_without_a_shuffle(spark, scratch_dir, capsys):
    # Made-up exports of three, one and two lines.
    for name, count in (("a", 3), ("b", 1), ("c", 2)):
        os.makedirs(os.path.join(scratch_dir, "landing", name))
        with open(os.path.join(scratch_dir, "landing", name, "x.csv"), "w") as fh:
            fh.write("Customer ID,Age\n" + "".join(f"{i},30\n" for i in range(1, count + 1)))
    df = read_purchases_csv(spark, os.path.join(scratch_dir, "landing"))
    found = sorted((r.source_file, r.line_number, r.customer_id) for r in df.collect())
    assert found == [(f"landing/{name}/x.csv", i, i) for name, count in (("a", 3), ("b", 1), ("c", 2)) for i in range(1, count + 1)]
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    assert "Window" not in plan and "Exchange hashpartitioning" not in plan
