"""Structured Streaming jobs over the landing folder.

Every job reads the landing files as a stream and keeps its state in storage. A line counts once however often,
late or out of order it is delivered: lines that occur once are stored where they are read, and the copies of all others
are combined and marked new or not by a join with the lines stored earlier for the same business dates. Nothing is forgotten after a time, so no line
can come too late. Totals are stored too: each batch adds what its new lines contribute.

Progress lives in a checkpoint folder that belongs to the stored table, so results survive restarts: a batch that is
replayed starts from what the batches before it stored. Each job returns its table read back from storage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions.columns import FREQUENCY_DAYS, age_group_fixed, business_date, yes_no_to_boolean
from tillpoint.operators.cleaning import dedupe_keep_first, possibly_among
from tillpoint.sources.landing import LANDING_SCHEMA, PURCHASE_COLUMNS, PURCHASE_TYPES, type_purchases
from tillpoint.streaming.stored_state import AppendedRows, KeyedTable, smallest, sums

CUSTOMER_BUCKETS = 64
LINE_KEY = ["source_file", "line_number"]


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its output table and its checkpoint."""

    table: str
    checkpoint: str

    @staticmethod
    def under(root: str) -> "StreamPaths":
        root = root.rstrip("/")
        return StreamPaths(table=f"{root}/table", checkpoint=f"{root}/checkpoint")


def landing_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """The landing files as a stream of raw rows with the declared schema. A backlog is taken at most
    ``max_files_per_trigger`` files per micro-batch, which bounds the size of one batch."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path)


def _run(writer, once: bool = True) -> None:
    query = (writer.trigger(availableNow=True) if once else writer).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def line_store(spark: SparkSession, root: str, columns: list[str]) -> AppendedRows:
    """Where a job keeps the lines it has seen, with ``columns`` of their values.

    One row for each line and micro-batch that delivered it, with ``deliveries`` (its copies there) and ``is_new``,
    true for exactly one row of each line. Rows keep the order of the landing files, which is close to that of business
    dates, so a batch that looks for the dates it touches skips most of what is stored.
    """
    types = dict(PURCHASE_TYPES)
    kept = ", ".join(f"{c} {types[c]}" for c in [*LINE_KEY, *columns])
    return AppendedRows(spark, root, f"{kept}, deliveries bigint, is_new boolean, business_date date")


def repeated_lines(lines: DataFrame) -> DataFrame:
    """The keys that occur more than once in ``lines``, and incomplete ones. Only keys are shuffled."""
    counts = lines.select(*LINE_KEY).repartition(*LINE_KEY).groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where((F.col("_n") > 1) | F.isnull("source_file") | F.isnull("line_number")).select(*LINE_KEY)


def distinct_lines(batch: DataFrame, columns: list[str]) -> DataFrame:
    """A batch's lines once each, typed, with ``columns`` and the number of ``deliveries``.

    Few lines have copies, so combining them before the shuffle would only sort whole input files in memory. Lines are
    dealt out by their key first, and each task sorts its share.
    """
    dealt = type_purchases(batch).select(*LINE_KEY, *columns).repartition(*LINE_KEY)
    return dealt.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("deliveries"), F.min(F.struct(*columns)).alias("_row")
    ).select(*LINE_KEY, "_row.*", "deliveries", business_date(F.col("source_file")).alias("business_date"))


def store_lines(store: AppendedRows, batch: DataFrame, batch_id: int, columns: list[str]) -> tuple[DataFrame, DataFrame | None]:
    """Store a batch's lines. Returns them as stored, and the lines known before of the same business dates.

    Only lines that may have a copy, in the batch or stored earlier, are shuffled with their values.
    """
    keys = batch.select(*LINE_KEY)
    earlier = store.earlier(batch_id)
    if earlier is not None:
        # At most one row for each day that the batch has files of.
        dates = [r[0] for r in batch.select(business_date(F.col("source_file"))).distinct().collect()]
        earlier = earlier.where(F.col("is_new") & (F.col("business_date").isin(dates) | F.col("business_date").isNull()))
        keys = keys.unionByName(earlier.select(*LINE_KEY))
    repeated = repeated_lines(keys).persist()
    try:
        # So many bits for each repeated line that about one in a hundred other lines is taken for one.
        size = 50 * repeated.count()
        single = type_purchases(possibly_among(batch, repeated, size, "left_anti")).select(
            *LINE_KEY, *columns, F.lit(1).cast("bigint").alias("deliveries"), business_date(F.col("source_file")).alias("business_date"),
            F.lit(True).alias("is_new"))
        marked = distinct_lines(possibly_among(batch, repeated, size), columns)
        if earlier is None:
            marked = marked.withColumn("is_new", F.lit(True))
        else:
            seen = earlier.select(*LINE_KEY, F.lit(False).alias("is_new"))
            marked = marked.join(seen, LINE_KEY, "left").withColumn("is_new", F.coalesce("is_new", F.lit(True)))
        return store.append(batch_id, single.unionByName(marked)), earlier
    finally:
        repeated.unpersist()


def ingest(raw: DataFrame, paths: StreamPaths) -> DataFrame:
    """Every line of the landing once, typed."""
    columns = [c for c in PURCHASE_COLUMNS if c not in LINE_KEY]
    store = line_store(raw.sparkSession, paths.table, columns)

    def write(batch: DataFrame, batch_id: int) -> None:
        store_lines(store, batch, batch_id, columns)

    _run(raw.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(write))
    return store.read().where("is_new").select(*PURCHASE_COLUMNS)


def running_totals(
    raw: DataFrame, paths: StreamPaths, schema: str, columns: list[str], contribution: Callable[[DataFrame, DataFrame | None], DataFrame]
) -> DataFrame:
    """Stored totals per key, to which every batch adds its ``contribution``: rows with the columns of ``schema``
    (key first), computed from the batch's stored lines and the lines known before of the same dates.

    ``columns`` are the line values it needs; only these are stored with the lines.
    """
    spark = raw.sparkSession
    lines = line_store(spark, f"{paths.table}/lines", columns)
    totals = KeyedTable(spark, f"{paths.table}/totals", schema, sums, buckets=1)

    def write(batch: DataFrame, batch_id: int) -> None:
        totals.merge(batch_id, contribution(*store_lines(lines, batch, batch_id, columns)))

    _run(raw.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(write))
    return totals.read()


def revenue_by_business_date(raw: DataFrame, paths: StreamPaths) -> DataFrame:
    """Files, distinct lines and revenue per business date, late files updating their own day."""

    def contribution(lines: DataFrame, earlier: DataFrame | None) -> DataFrame:
        files = lines.where("is_new").groupBy("business_date", "source_file").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("purchase_amount").alias("revenue"))
        if earlier is None:
            files = files.withColumn("files", F.lit(1))
        else:
            # A file whose other lines came in an earlier batch is counted already.
            known = earlier.select("source_file", F.lit(0).alias("files")).distinct()
            files = files.join(known, "source_file", "left").withColumn("files", F.coalesce("files", F.lit(1)))
        return sums(files, ["business_date"], ["files", "lines", "revenue"])

    schema = "business_date date, files bigint, lines bigint, revenue decimal(20,2)"
    return running_totals(raw, paths, schema, ["purchase_amount"], contribution)


def new_customers(raw: DataFrame, paths: StreamPaths, buckets: int = CUSTOMER_BUCKETS) -> DataFrame:
    """Each customer's first row in landing order (landed_at, source_file, line_number), in whatever order files arrive."""
    schema = "customer_id bigint, first_landed_at timestamp, first_source_file string, first_line_number bigint"
    table = KeyedTable(raw.sparkSession, paths.table, schema, smallest, buckets)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = type_purchases(batch).select("customer_id", "landed_at", "source_file", "line_number").toDF(*table.columns)
        table.merge(batch_id, smallest(rows, ["customer_id"], table.columns[1:]))

    _run(raw.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(write))
    return table.read()


def kpis_by_season(raw: DataFrame, paths: StreamPaths) -> DataFrame:
    """Distinct lines, revenue, mean order value and missing ratings per season."""

    def contribution(lines: DataFrame, earlier: DataFrame | None) -> DataFrame:
        return lines.where("is_new").groupBy("season").agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("purchase_amount").alias("revenue"),
            F.count_if(F.col("review_rating").isNull()).alias("missing_ratings"),
        )

    schema = "season string, orders bigint, revenue decimal(20,2), missing_ratings bigint"
    totals = running_totals(raw, paths, schema, ["season", "purchase_amount", "review_rating"], contribution)
    mean = F.col("revenue").cast("double") / F.col("orders").cast("double")
    return totals.select("season", "orders", "revenue", mean.alias("average_order_value"), "missing_ratings")


VALIDATION_RULES = ["age_range", "missing_rating", "unmapped_frequency", "bad_yes_no", "repeated_delivery"]


def validation_counts(raw: DataFrame, paths: StreamPaths) -> DataFrame:
    """Running quality counts: rule violations over distinct lines, and repeated deliveries as rows beyond the
    first per line."""
    new = F.col("is_new")
    age = F.col("age")
    freq = F.col("frequency_of_purchases")
    yes_no = F.col("subscription_status").isin("Yes", "No") & F.col("discount_applied").isin("Yes", "No")

    def contribution(lines: DataFrame, earlier: DataFrame | None) -> DataFrame:
        counts = lines.agg(
            F.count_if(new & ((age < 18) | (age > 120))).alias("age_range"),
            F.count_if(new & F.col("review_rating").isNull()).alias("missing_rating"),
            F.count_if(new & (freq.isNull() | ~freq.isin(*FREQUENCY_DAYS))).alias("unmapped_frequency"),
            F.count_if(new & ~F.coalesce(yes_no, F.lit(False))).alias("bad_yes_no"),
            (F.coalesce(F.sum("deliveries"), F.lit(0)) - F.count_if(new)).alias("repeated_delivery"),
        )
        return counts.unpivot([], VALIDATION_RULES, "rule", "violations")

    columns = ["age", "review_rating", "frequency_of_purchases", "subscription_status", "discount_applied"]
    return running_totals(raw, paths, "rule string, violations bigint", columns, contribution)


def first_line_dimension(batch: DataFrame) -> DataFrame:
    """Per customer, the attributes of its first line in file order within ``batch``, with that
    line's position kept so that later merges can compare. Uses the same skew-safe keep-first
    aggregation as the batch load."""
    first = dedupe_keep_first(
        batch.select("customer_id", "source_file", "line_number", "age", "gender", "subscription_status")
    )
    return first.select(
        "customer_id",
        F.col("source_file").alias("first_file"),
        F.col("line_number").alias("first_line"),
        "age",
        age_group_fixed(F.col("age")).alias("age_group"),
        "gender",
        yes_no_to_boolean(F.col("subscription_status")).alias("subscription_status"),
    )


DIMENSION_COLUMNS = ["customer_id", "age", "age_group", "gender", "subscription_status"]


def merge_customer_dimension(parts: DataFrame) -> DataFrame:
    """Merge first-line rows (from any number of batches, in any order, repeats included): each
    customer keeps the attributes of its earliest line in file order. The merge is a minimum, so it
    does not depend on batch boundaries and a repeated batch changes nothing."""
    return smallest(parts, ["customer_id"], ["first_file", "first_line", "age", "age_group", "gender", "subscription_status"])


def upsert_customer_dimension(raw: DataFrame, paths: StreamPaths, buckets: int = CUSTOMER_BUCKETS) -> DataFrame:
    """Keep the customer dimension current as landing files arrive. Every micro-batch merges its customers' first
    lines into the stored dimension and rewrites only the buckets that hold them."""
    schema = (
        "customer_id bigint, first_file string, first_line bigint, age int, age_group string, gender string, "
        "subscription_status boolean"
    )
    table = KeyedTable(raw.sparkSession, paths.table, schema, smallest, buckets)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, first_line_dimension(type_purchases(batch)))

    _run(raw.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(write))
    return table.read().select(*DIMENSION_COLUMNS)
