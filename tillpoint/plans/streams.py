"""Streaming jobs over the landing table, run until the available input is processed.

Each job keeps its checkpoint and output under the session's output folder, in a sub-folder derived
from the landing path, so running a job again resumes from its checkpoint instead of starting over,
and different landings never share state.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tillpoint.session import output_dir
from tillpoint.sources import star as star_io
from tillpoint.streaming import landing_stream as S

LANDING = "purchase_records"


def landing_path(tables_dir: str) -> str:
    """The landing table as a file-stream source path (a glob matches a single file or a folder)."""
    return star_io.table_path(tables_dir, LANDING) + "*"


def _paths(spark: SparkSession, job: str, source: str) -> S.StreamPaths:
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return S.StreamPaths.under(f"{output_dir(spark, job)}/{tag}")


def ingest_purchase_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed landing lines, each once, appended to a table that survives restarts."""
    src = landing_path(tables_dir)
    return S.ingest(S.landing_stream(spark, src), _paths(spark, "ingest_purchase_stream", src))


def stream_revenue_by_business_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, distinct lines and revenue per business date, kept current over the landing stream."""
    src = landing_path(tables_dir)
    return S.revenue_by_business_date(S.landing_stream(spark, src), _paths(spark, "stream_revenue_by_business_date", src))


def stream_new_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's first appearance in the landing stream."""
    src = landing_path(tables_dir)
    return S.new_customers(S.landing_stream(spark, src), _paths(spark, "stream_new_customers", src))


def stream_kpis_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue, mean order value and missing ratings per season over the landing stream."""
    src = landing_path(tables_dir)
    return S.kpis_by_season(S.landing_stream(spark, src), _paths(spark, "stream_kpis_by_season", src))


def stream_validation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running data-quality counts over the landing stream."""
    src = landing_path(tables_dir)
    return S.validation_counts(S.landing_stream(spark, src), _paths(spark, "stream_validation_counts", src))


def upsert_dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension kept current as landing files arrive, merged batch by batch."""
    src = landing_path(tables_dir)
    return S.upsert_customer_dimension(S.landing_stream(spark, src), _paths(spark, "upsert_dim_customers", src))
