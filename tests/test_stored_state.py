"""State that micro-batches keep in storage, on small made-up tables: partial rewrites, replays and restarts."""

import os

from pyspark.sql import functions as F

from tillpoint.streaming.stored_state import AppendedRows, KeyedTable, smallest, sums

TOTALS = "day string, amount decimal(20,2), rows bigint"


def changes(spark, *rows):
    return spark.createDataFrame(list(rows), "day string, amount double, rows bigint")


def stored(table):
    return {r.day: (float(r.amount), r.rows) for r in table.read().collect()}


def test_batch_rewrites_only_the_buckets_of_its_keys(spark, scratch_dir):
    table = KeyedTable(spark, scratch_dir, TOTALS, sums, buckets=16)
    assert table.read().count() == 0
    table.merge(0, changes(spark, *[(f"d{i}", 1.0, 1) for i in range(40)], (None, 5.0, 1)))
    before = dict(table.folders.committed())
    table.merge(1, changes(spark, ("d3", 2.5, 1)))
    after = table.folders.committed()
    assert sum(before[b] != after[b] for b in before) == 1
    assert stored(table) == {**{f"d{i}": (1.0, 1) for i in range(40)}, None: (5.0, 1), "d3": (3.5, 2)}


def test_replayed_batch_counts_once_after_a_restart(spark, scratch_dir):
    first = KeyedTable(spark, scratch_dir, TOTALS, sums, buckets=4)
    first.merge(0, changes(spark, ("a", 1.0, 1), ("b", 1.0, 1)))
    first.merge(1, changes(spark, ("a", 2.0, 1)))
    # The run ended before its progress was noted, so the next one gets batch 1 again.
    second = KeyedTable(spark, scratch_dir, TOTALS, sums, buckets=4)
    second.merge(1, changes(spark, ("a", 2.0, 1)))
    second.merge(2, changes(spark, ("b", 4.0, 1)))
    expected = {"a": (3.0, 2), "b": (5.0, 2)}
    assert stored(second) == expected
    assert stored(KeyedTable(spark, scratch_dir, TOTALS, sums, buckets=4)) == expected


def test_smallest_keeps_one_whole_row_for_each_key(spark):
    rows = spark.createDataFrame([(1, "b", 1), (1, "a", 9), (None, "c", 2), (None, "c", 1)], "k int, name string, n int")
    assert {tuple(r) for r in smallest(rows, ["k"], ["name", "n"]).collect()} == {(1, "a", 9), (None, "c", 1)}


def test_appended_rows_of_a_replayed_batch_replace_its_first_attempt(spark, scratch_dir):
    def rows(*values):
        return spark.createDataFrame(list(values), "n int, day string")

    store = AppendedRows(spark, os.path.join(scratch_dir, "rows"), "n int, day string", by="day")
    assert store.earlier(0) is None
    store.append(0, rows((1, "x"), (2, None)))
    store.append(1, rows((3, "x")))
    again = AppendedRows(spark, os.path.join(scratch_dir, "rows"), "n int, day string", by="day")
    assert again.earlier(1).agg(F.sum("n")).first()[0] == 3
    assert again.append(1, rows((3, "x"))).count() == 1
    assert again.append(2, rows((4, "y")).where("n > 4")).count() == 0
    assert sorted(tuple(r) for r in again.read().collect()) == [(1, "x"), (2, None), (3, "x")]
