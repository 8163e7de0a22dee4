"""Batch jobs over the landing table: typing, file order, cleaning, features, the star schema and the
full load. Each job takes the session and the folder holding the tables."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators import cleaning
from tillpoint.operators import star as star_ops
from tillpoint.operators.daily_load import CheckedLines, GrowingStar
from tillpoint.operators.star import LOOKUP_DIMENSIONS, build_star, lookup_dimension, lookup_dimensions
from tillpoint.session import output_dir
from tillpoint.sources import star as star_io
from tillpoint.sources.landing import read_purchases as read_typed
from tillpoint.sources.landing import read_purchases_csv
from tillpoint.sources.landing import with_source_order as number_lines

log = logging.getLogger(__name__)

LANDING = "purchase_records"


def purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_typed(spark, star_io.table_path(tables_dir, LANDING))


def read_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed purchases: normalised names, missing-value text nulled, amount as money; every row kept."""
    return purchases(spark, tables_dir)


def with_source_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line with its 1-based position in file order."""
    return number_lines(purchases(spark, tables_dir).select("source_file", "line_number"))


def impute_review_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings filled by category median, then overall median, with the imputation flag."""
    filled = cleaning.impute_review_rating(purchases(spark, tables_dir))
    return filled.select("source_file", "line_number", "category", "review_rating", "review_rating_imputed")


def dedupe_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's first line in file order."""
    raw = spark.read.parquet(star_io.table_path(tables_dir, LANDING)).select(
        "customer_id", "source_file", "line_number", F.col("purchase_amount_usd").alias("purchase_amount"), "item_purchased"
    )
    return cleaning.dedupe_keep_first(raw)


def validate_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four business rules of the load as (rule, severity, violations, passed); never raises."""
    _, results = cleaning.fill_and_validate(purchases(spark, tables_dir))
    return spark.createDataFrame(
        [(r.rule, r.severity, r.violations, r.passed) for r in results],
        "rule string, severity string, violations bigint, passed boolean",
    )


def cleaned(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Cleaned purchases, stored by the cleaning step so that the many consumers downstream read them.

    With ``columns``, only these and the ones that cleaning works on are shuffled and stored.
    """
    rows = purchases(spark, tables_dir)
    if columns is not None:
        rows = rows.select(*dict.fromkeys([*cleaning.CLEANING_COLUMNS, *columns]))
    return cleaning.clean_purchases(rows)


CLEAN_COLUMNS = [
    "customer_id", "source_file", "line_number", "age", "gender", "item_purchased", "category",
    "purchase_amount", "location", "size", "color", "season", "review_rating", "review_rating_imputed",
    "subscription_status", "shipping_type", "discount_applied", "previous_purchases", "payment_method",
    "frequency_of_purchases",
]


def clean_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleaned row per customer; raises when an error rule fails."""
    return cleaned(spark, tables_dir).select(*CLEAN_COLUMNS)


FEATURE_COLUMNS = [
    "customer_id", "age_group", "purchase_frequency_days", "estimated_clv", "estimated_annual_spend",
    "sentiment_class", "loyalty_segment",
]


def purchase_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The derived columns of each cleaned purchase."""
    return cleaning.purchase_features(cleaned(spark, tables_dir, cleaning.FEATURE_INPUTS)).select(*FEATURE_COLUMNS)


def build_dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension of the cleaned purchases: one row per customer."""
    return star_ops.build_dim_customers(cleaning.purchase_features(cleaned(spark, tables_dir, ["gender", *cleaning.FEATURE_INPUTS])))


def build_dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (item, category) pairs numbered by first appearance in file order."""
    table, id_name, pairs = LOOKUP_DIMENSIONS[0]
    return lookup_dimension(cleaned(spark, tables_dir, [p for p, _ in pairs]), id_name, pairs)


def build_lookup_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location, shipping and payment dimensions as (dimension, id, name) rows."""
    names = [p for _, _, pairs in LOOKUP_DIMENSIONS[1:] for p, _ in pairs]
    dims = lookup_dimensions(cleaned(spark, tables_dir, names), LOOKUP_DIMENSIONS[1:])
    parts = []
    for table, id_name, pairs in LOOKUP_DIMENSIONS[1:]:
        dim = dims[table]
        label = table.removeprefix("dim_").replace("locations", "location")
        parts.append(dim.select(F.lit(label).alias("dimension"), F.col(id_name).alias("id"), F.col(pairs[0][1]).alias("name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_purchases(raw: DataFrame, target: str) -> DataFrame:
    """The whole batch load of typed purchases into ``target``: validate, derive, split into the star schema,
    write the six tables (a new committed version of the store at ``target/tables``) and CSV copies
    (``target/csv``). Writes nothing when validation fails. Returns the written fact."""
    log.info("input rows: %d", raw.count())
    star = build_star(cleaning.purchase_features(cleaning.clean_purchases(raw)))
    store = star_io.StarStore(raw.sparkSession, f"{target}/tables")
    store.commit(star.tables())
    written = store.read()
    exported = star_io.export_star_csv(written, f"{target}/csv")
    for row in exported.collect():
        log.info("%s rows: %d", row["table_name"], row["rows_written"])
    return written["fact_purchases"]


def run_etl_to(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """The whole batch load of the landing table into ``target``."""
    return load_purchases(purchases(spark, tables_dir), target)


def load_csv_to_star(spark: SparkSession, exports: str, target: str) -> DataFrame:
    """The whole batch load of the raw CSV exports below the folder ``exports`` into ``target``.

    The exports are parsed once; all steps read the stored typed rows. A folder without exports is an error.
    """
    return load_purchases(read_purchases_csv(spark, exports), target)


def quarantine_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every landed line against the star schema's rules and store accepted and refused lines; each broken rule by line."""
    checked = CheckedLines(spark, output_dir(spark, "checked_lines"))
    checked.store(purchases(spark, tables_dir))
    return checked.refused().select("source_file", "line_number", F.explode("broken").alias("rule"))


def append_purchases_to_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add all landed lines that pass the checks to the stored star schema, in a new folder; the added fact rows."""
    target = f"{output_dir(spark, 'append_purchases_to_star')}/{uuid.uuid4().hex}"
    checked = CheckedLines(spark, f"{target}/lines")
    checked.store(purchases(spark, tables_dir))
    return GrowingStar(spark, f"{target}/star", star_io.read_star(spark, tables_dir)).append(checked.accepted())


def run_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch load into the session's output folder for this job."""
    return run_etl_to(spark, tables_dir, output_dir(spark, "run_etl"))


def prepare_customer_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat-table preparation over every typed row; replaces the customer_flat table and returns it."""
    flat = cleaning.prepare_customer_flat(purchases(spark, tables_dir))
    return star_io.replace_table(flat, f"{output_dir(spark, 'prepare_customer_flat')}/customer_flat")


def age_group_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of the customer dimension labelled by exact age quartile."""
    customers = star_io.read_table(spark, tables_dir, "dim_customers").select("customer_id", "age")
    edges = cleaning.quartile_edges(customers, "age")
    if edges is None:
        return customers.select(
            "customer_id", "age", *[F.lit(None).cast("double").alias(q) for q in ("q1", "q2", "q3")],
            F.lit(None).cast("string").alias("age_group_q"),
        )
    return customers.select(
        "customer_id",
        "age",
        F.lit(edges[1]).alias("q1"),
        F.lit(edges[2]).alias("q2"),
        F.lit(edges[3]).alias("q3"),
        cleaning.quartile_labels(F.col("age"), edges).alias("age_group_q"),
    )
