"""Data-quality, integrity and profiling jobs, plus the validated load, deletes and stored layouts.

Jobs that write go to the session's output folder for the job (see :func:`tillpoint.session.output_dir`).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions.rules import STAR_TABLES
from tillpoint.operators import cleaning, integrity, profiling
from tillpoint.session import output_dir
from tillpoint.sources import star as star_io
from tillpoint.sources.landing import NUMERIC_COLUMNS, TEXT_COLUMNS
from tillpoint.sources.landing import read_purchases as read_typed

log = logging.getLogger(__name__)

LANDING = "purchase_records"


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_typed(spark, star_io.table_path(tables_dir, LANDING))


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(star_io.table_path(tables_dir, LANDING))


# Star schema checks.


def conform_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest value and rows over the limit for each declared text column of the star schema."""
    return integrity.conform_star_schema(star_io.read_star(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls in every NOT NULL column of the star schema."""
    return integrity.check_not_null(star_io.read_star(spark, tables_dir))


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the eleven declared value rules."""
    return integrity.check_constraints(star_io.read_star(spark, tables_dir))


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicated primary keys and unique names."""
    return integrity.check_unique_keys(star_io.read_star(spark, tables_dir))


def orphan_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys that point at no dimension row."""
    return integrity.orphan_fact_keys(star_io.read_star(spark, tables_dir))


def star_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared rule with its violation count."""
    return integrity.star_integrity_report(star_io.read_star(spark, tables_dir))


def fact_feature_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored derived columns recomputed from each row's own values, with the disagreements counted."""
    return integrity.fact_feature_consistency(star_io.read_star(spark, tables_dir))


def load_star_into(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Check every rule; publish the six tables as a new version of the store at ``target`` only if
    all pass. Returns the failed rules (empty when the load happened)."""
    report = integrity.star_integrity_report(tables).checkpoint(eager=True)
    failed = report.where(F.col("violations") > 0)
    if failed.limit(1).count() == 0:
        star_io.StarStore(next(iter(tables.values())).sparkSession, target).commit(tables)
    else:
        log.warning("load refused: %d rules fail", failed.count())
    return failed


def load_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated full refresh of the stored star schema from the tables in ``tables_dir``."""
    return load_star_into(star_io.read_star(spark, tables_dir), output_dir(spark, "load_star"))


def export_star_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six tables as CSV folders with a header, replacing earlier output; rows written per table."""
    return star_io.export_star_csv(star_io.read_star(spark, tables_dir), output_dir(spark, "export_star_csv"))


def write_fact_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact stored per season, sorted by amount; rows and amount written per season."""
    fact = star_io.read_table(spark, tables_dir, "fact_purchases")
    return star_io.write_fact_layout(fact, output_dir(spark, "write_fact_layout"))


def delete_customers_from(tables: dict[str, DataFrame], ids: DataFrame, target: str) -> DataFrame:
    """Cascade-delete customers; both rewritten tables are published together as a new store version,
    and the remaining rows are counted from what was written."""
    after = integrity.delete_customers(tables, ids)
    store = star_io.StarStore(ids.sparkSession, target)
    store.commit({name: after[name] for name in STAR_TABLES})
    written = store.read()
    rows = []
    for name in ("dim_customers", "fact_purchases"):
        before, remaining = tables[name].count(), written[name].count()
        rows.append((name, before - remaining, remaining))
    return ids.sparkSession.createDataFrame(rows, "table_name string, rows_deleted bigint, rows_remaining bigint")


def delete_customers_cascade(spark: SparkSession, tables_dir: str, customer_ids: DataFrame) -> DataFrame:
    """Delete the customers in ``customer_ids`` (one ``customer_id`` column) with their purchases."""
    tables = star_io.read_star(spark, tables_dir)
    return delete_customers_from(tables, customer_ids, output_dir(spark, "delete_customers_cascade"))


def delete_products_restricted(tables: dict[str, DataFrame], ids: DataFrame, target: str) -> DataFrame:
    """Delete products unless any is referenced; when allowed, publish the new dimension version."""
    probe, products = integrity.delete_restricted(tables["dim_products"], tables["fact_purchases"], "product_id", ids)
    if probe.where(F.col("deleted")).limit(1).count() > 0:
        staged = dict(tables)
        staged["dim_products"] = products
        star_io.StarStore(ids.sparkSession, target).commit(staged)
    return probe.select("product_id", "in_dimension", "referencing_rows", "deleted")


def delete_dimension_restrict(spark: SparkSession, tables_dir: str, product_ids: DataFrame) -> DataFrame:
    """Try to delete the products in ``product_ids`` (one ``product_id`` column); refused while any is
    referenced by a purchase."""
    tables = star_io.read_star(spark, tables_dir)
    return delete_products_restricted(tables, product_ids, output_dir(spark, "delete_dimension_restrict"))


# Landing profiles and audits.


def preview_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten landed lines in file order."""
    return profiling.preview(_typed(spark, tables_dir))


def schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each typed column with its type and non-null count."""
    return profiling.schema_profile(_typed(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact summary statistics of the numeric purchase columns."""
    return profiling.describe_numeric(_typed(spark, tables_dir), NUMERIC_COLUMNS)


def approx_describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric summary with approximate quartiles."""
    return profiling.describe_numeric(_typed(spark, tables_dir), NUMERIC_COLUMNS, approximate=True)


def describe_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, distinct count, top value and its frequency of the text purchase columns."""
    return profiling.describe_categorical(_typed(spark, tables_dir), TEXT_COLUMNS)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per column before and after the category-median rating fill."""
    return profiling.null_counts(_typed(spark, tables_dir), cleaning.impute_group_median)


def promo_discount_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the promo flag always equals the discount flag as stored."""
    return profiling.columns_equal(_raw(spark, tables_dir), "discount_applied", "promo_code_used")


def star_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the landing table and the six star tables."""
    tables = {LANDING: _raw(spark, tables_dir)}
    tables.update(star_io.read_star(spark, tables_dir))
    return profiling.row_counts(tables)


def duplicate_customer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with several landed rows and where their first line is."""
    return profiling.duplicate_customer_report(_raw(spark, tables_dir))


def unmapped_frequency_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cadence labels the load does not know, with their row counts."""
    return profiling.unmapped_frequency_labels(_raw(spark, tables_dir))


def yes_no_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw Yes/No spellings that do not convert, with their row counts."""
    return profiling.yes_no_value_audit(_raw(spark, tables_dir))


def overlong_text_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text values longer than their declared limits."""
    return profiling.overlong_text_values(_raw(spark, tables_dir))


def late_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that landed two days or more after their business date."""
    return profiling.late_landed_files(_raw(spark, tables_dir))
