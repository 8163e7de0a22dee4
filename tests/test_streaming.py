"""Streaming jobs over a landing folder the test builds: several micro-batches, a restart after more
files land (a late one and repeated deliveries included), and a final result equal to one pass over
all rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillpoint.sources.landing import LANDING_SCHEMA, type_purchases
from tillpoint.streaming import landing_stream as S

from .compare import normalize, steps_before_shuffle


def landing_rows():
    """Made-up landing lines: three business days, one file landing 20 days late, one copied line,
    a guest account on many rows, odd spellings and nulls."""
    rows = []
    files = [
        ("landing/2026-03-01/pos_export_0000001.csv", dt.datetime(2026, 3, 1, 20, 0)),
        ("landing/2026-03-02/pos_export_0000002.csv", dt.datetime(2026, 3, 2, 21, 0)),
        ("landing/2026-03-03/pos_export_0000003.csv", dt.datetime(2026, 3, 3, 19, 30)),
        ("landing/2026-03-02/pos_export_0000004.csv", dt.datetime(2026, 3, 22, 8, 15)),
    ]
    for f_i, (name, landed) in enumerate(files):
        for line in range(1, 7):
            cust = 100000 if line % 2 == 0 else 500 + f_i * 10 + line
            age = [15, 30, None, 45, 130, 61][line - 1]
            sub = ["Yes", "No", "yes", " Yes", None, "No"][line - 1]
            freq = ["Weekly", "Irregular", None, "Monthly", "", "Annually"][line - 1]
            rating = None if line == 3 else 1.0 + line * 0.5
            rows.append((name, line, landed, cust, age, "Female", "Shirt", "Clothing", 10.0 + line + f_i, "Ohio", "M",
                         "Red", ["Spring", "Summer"][line % 2], rating, sub, "Express", "Yes", "Yes", line, "Cash", freq))
    rows.append(rows[1])
    rows.append(rows[19])
    return rows


@pytest.fixture
def landing(spark, scratch_dir):
    rows = landing_rows()
    folder = os.path.join(scratch_dir, "landing")
    by_landing = {}
    for r in rows:
        by_landing.setdefault(r[2], []).append(r)
    batches = [by_landing[k] for k in sorted(by_landing)]
    return spark, folder, batches, rows


def drop_batch(spark, folder, rows, i):
    spark.createDataFrame(rows, LANDING_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part={i}"))


def run_in_two_phases(spark, folder, batches, job):
    """Land the first half of the files, run, land the rest, run again on the same checkpoint."""
    half = len(batches) // 2
    for i in range(half):
        drop_batch(spark, folder, batches[i], i)
    job(S.landing_stream(spark, folder + "/*", max_files_per_trigger=1))
    for i in range(half, len(batches)):
        drop_batch(spark, folder, batches[i], i)
    return job(S.landing_stream(spark, folder + "/*", max_files_per_trigger=1))


def as_set(df):
    return sorted(tuple(normalize(x) for x in r) for r in df.collect())


def whole(spark, rows):
    return type_purchases(spark.createDataFrame(rows, LANDING_SCHEMA))


def test_ingest_keeps_each_line_once(landing, scratch_dir):
    spark, folder, batches, rows = landing
    paths = S.StreamPaths.under(os.path.join(scratch_dir, "ingest"))
    out = run_in_two_phases(spark, folder, batches, lambda raw: S.ingest(raw, paths))
    expected = whole(spark, rows).dropDuplicates(["source_file", "line_number"])
    assert out.count() == 24
    assert as_set(out) == as_set(expected)
    again = S.ingest(S.landing_stream(spark, folder + "/*"), paths)
    assert again.count() == 24


def test_revenue_by_business_date_updates_late_days(landing, scratch_dir):
    spark, folder, batches, rows = landing
    paths = S.StreamPaths.under(os.path.join(scratch_dir, "revenue"))
    out = run_in_two_phases(spark, folder, batches, lambda raw: S.revenue_by_business_date(raw, paths))
    lines = whole(spark, rows).dropDuplicates(["source_file", "line_number"])
    day = F.to_date(F.split_part("source_file", F.lit("/"), F.lit(2)))
    expected = lines.groupBy(day.alias("business_date")).agg(
        F.count_distinct("source_file").cast("bigint").alias("files"), F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("purchase_amount").cast("decimal(20,2)").alias("revenue"))
    assert as_set(out) == as_set(expected)
    assert {r.business_date.day: r.files for r in out.collect()}[2] == 2


def test_new_customers_first_in_landing_order(landing, scratch_dir):
    spark, folder, batches, rows = landing
    paths = S.StreamPaths.under(os.path.join(scratch_dir, "new"))
    out = run_in_two_phases(spark, folder, batches, lambda raw: S.new_customers(raw, paths))
    got = {r.customer_id: (r.first_source_file, r.first_line_number) for r in out.collect()}
    assert got[100000] == ("landing/2026-03-01/pos_export_0000001.csv", 2)
    assert len(got) == len({r[3] for r in rows})


def test_new_customers_are_right_when_files_arrive_newest_first(spark, scratch_dir):
    """Made-up deliveries against landing order, over a restart."""
    rows = sorted(landing_rows(), key=lambda r: (r[2], r[0], r[1]), reverse=True)
    folder, paths = os.path.join(scratch_dir, "landing"), S.StreamPaths.under(os.path.join(scratch_dir, "new"))
    out = run_in_two_phases(spark, folder, [rows[i : i + 6] for i in range(0, len(rows), 6)], lambda raw: S.new_customers(raw, paths))
    first = {r[3]: (r[0], r[1]) for r in rows}
    assert sorted((r.customer_id, r.first_source_file, r.first_line_number) for r in out.collect()) == sorted((c, *f) for c, f in first.items())


def test_kpis_and_validation_counts(landing, scratch_dir):
    spark, folder, batches, rows = landing
    kp = S.StreamPaths.under(os.path.join(scratch_dir, "kpi"))
    out = run_in_two_phases(spark, folder, batches, lambda raw: S.kpis_by_season(raw, kp))
    assert sum(r.orders for r in out.collect()) == 24
    assert sum(r.missing_ratings for r in out.collect()) == 4
    vp = S.StreamPaths.under(os.path.join(scratch_dir, "checks"))
    folder2 = folder + "2"
    counts = run_in_two_phases(spark, folder2, batches, lambda raw: S.validation_counts(raw, vp))
    got = {r.rule: r.violations for r in counts.collect()}
    assert got == {"age_range": 8, "missing_rating": 4, "unmapped_frequency": 12, "bad_yes_no": 12, "repeated_delivery": 2}


def test_customer_dimension_merge_is_order_free(landing, scratch_dir):
    spark, folder, batches, rows = landing
    paths = S.StreamPaths.under(os.path.join(scratch_dir, "dim"))
    out = run_in_two_phases(spark, folder, batches, lambda raw: S.upsert_customer_dimension(raw, paths))
    one_pass = S.merge_customer_dimension(S.first_line_dimension(whole(spark, rows))).select(*S.DIMENSION_COLUMNS)
    assert as_set(out) == as_set(one_pass)
    part = S.first_line_dimension(whole(spark, batches[0]))
    twice = S.merge_customer_dimension(part.unionByName(part).unionByName(S.first_line_dimension(whole(spark, rows))))
    assert as_set(twice.select(*S.DIMENSION_COLUMNS)) == as_set(one_pass)


def test_line_delivered_many_times_in_one_batch_is_kept_once(spark, scratch_dir):
    """A made-up line copied 400 times across several files of one micro-batch, beside ordinary lines."""
    rows = landing_rows()
    hot = rows[0]
    folder = os.path.join(scratch_dir, "landing")
    for part in range(4):
        drop_batch(spark, folder, [hot] * 100 + rows[part * 6 + 1:part * 6 + 6], part)
    paths = S.StreamPaths.under(os.path.join(scratch_dir, "ingest"))
    out = S.ingest(S.landing_stream(spark, folder + "/*", max_files_per_trigger=None), paths)
    assert out.count() == 21
    assert out.where((F.col("source_file") == hot[0]) & (F.col("line_number") == hot[1])).count() == 1


def test_lines_delivered_in_any_order_over_a_restart_are_all_kept(spark, scratch_dir):
    """Made-up deliveries, newest first, with lines of one file spread over batches and repeated later."""
    rows = landing_rows()
    batches = [rows[i::5] for i in range(5)][::-1] + [rows[3:9]]
    folder = os.path.join(scratch_dir, "landing")
    paths = S.StreamPaths.under(os.path.join(scratch_dir, "ingest"))
    out = run_in_two_phases(spark, folder, batches, lambda raw: S.ingest(raw, paths))
    assert as_set(out) == as_set(whole(spark, rows).dropDuplicates(["source_file", "line_number"]))
    customers = S.StreamPaths.under(os.path.join(scratch_dir, "customers"))
    stored = S.new_customers(S.landing_stream(spark, folder + "/*", max_files_per_trigger=1), customers)
    assert stored.count() == stored.select("customer_id").distinct().count() == len({r[3] for r in rows})
    dimension = S.StreamPaths.under(os.path.join(scratch_dir, "dimension"))
    stored = S.upsert_customer_dimension(S.landing_stream(spark, folder + "/*", max_files_per_trigger=1), dimension)
    assert stored.count() == len({r[3] for r in rows})


def test_lines_are_not_sorted_or_combined_before_the_shuffle(spark, capsys):
    lines = S.distinct_lines(spark.createDataFrame(landing_rows(), LANDING_SCHEMA), ["season", "purchase_amount"])
    before = steps_before_shuffle(lines, capsys)
    assert "Sort" not in before and "Aggregate" not in before
    assert lines.count() == 24 and lines.where("deliveries = 2").count() == 2


def test_only_lines_with_copies_are_shuffled_with_their_values(spark, scratch_dir, monkeypatch):
    """Made-up lines: one copied in its batch, two without a number, and one delivered again in the next batch."""
    dealt, combine = [], S.distinct_lines
    monkeypatch.setattr(S, "distinct_lines", lambda batch, columns: dealt.append(batch.count()) or combine(batch, columns))
    rows = landing_rows()[:24]
    unnumbered = (rows[0][0], None, *rows[0][2:])
    store = S.line_store(spark, scratch_dir, ["season"])
    for batch_id, batch in enumerate([[*rows[:20], rows[3], unnumbered, unnumbered], [*rows[20:], rows[5]]]):
        S.store_lines(store, spark.createDataFrame(batch, LANDING_SCHEMA), batch_id, ["season"])
    assert dealt == [4, 1]
    kept = store.read().where("is_new")
    assert kept.count() == kept.select("source_file", "line_number").distinct().count() == 25
    assert store.read().agg(F.sum("deliveries")).first()[0] == 28
