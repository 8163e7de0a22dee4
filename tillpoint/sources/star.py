"""Reading and writing the star schema.

Stored tables are Parquet folders. A full refresh writes all six tables into a new version folder and
only then appends one row to the store's manifest; readers resolve the newest committed version, so
they see either all old or all new tables, never a mix. Old versions are kept; how long to keep them
is left to the operator of the store.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions.rules import DIMENSIONS, STAR_SCHEMAS, STAR_TABLES
from tillpoint.session import in_parallel

MANIFEST = "_manifest"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a stored table in a folder of Parquet tables named ``<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table. Star tables are read with their declared schema."""
    path = table_path(tables_dir, name)
    if name in STAR_SCHEMAS:
        ddl = ", ".join(f"`{c}` {t}" for c, t in STAR_SCHEMAS[name])
        return spark.read.schema(ddl).parquet(path)
    return spark.read.parquet(path)


def read_star(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The six star tables of a folder of Parquet tables."""
    return {name: read_table(spark, tables_dir, name) for name in STAR_TABLES}


def register_views(tables: dict[str, DataFrame]) -> list[str]:
    """Register each table as a temporary view under its name, so reports can be written as Spark SQL
    (``spark.sql("SELECT ... FROM fact_purchases JOIN dim_products USING (product_id)")``). The views
    are plans over the stored files, so filters and column choices still reach the Parquet scan."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


class VersionedFolder:
    """A folder holding versions of written output and a manifest of the committed ones.

    Replacing output means committing a newer version: nothing that lies in the folder is deleted, and a
    write that fails halfway leaves the version before it in use.
    """

    MANIFEST_SCHEMA = "version string, committed_at timestamp"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current_version(self) -> str | None:
        """The newest committed version, or None when nothing was committed yet."""
        try:
            manifest = self.spark.read.schema(self.MANIFEST_SCHEMA).parquet(f"{self.root}/{MANIFEST}")
            return manifest.agg(F.max("version")).first()[0]
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def versions(self) -> list[str]:
        """All committed versions, oldest first."""
        if self.current_version() is None:
            return []
        manifest = self.spark.read.schema(self.MANIFEST_SCHEMA).parquet(f"{self.root}/{MANIFEST}")
        return [r.version for r in manifest.orderBy("version").collect()]

    def current_folder(self) -> str:
        """Where the newest committed version lies."""
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed version in {self.root}")
        return f"{self.root}/v={version}"

    def publish(self, write: Callable[[str], None]) -> str:
        """Let ``write`` fill a new version's folder, then commit that version."""
        stamp = dt.datetime.now(dt.timezone.utc)
        version = f"{stamp:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        write(f"{self.root}/v={version}")
        entry = self.spark.createDataFrame([(version, stamp.replace(tzinfo=None))], self.MANIFEST_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/{MANIFEST}")
        return version


class StarStore(VersionedFolder):
    """Versions of the six star tables."""

    def read(self) -> dict[str, DataFrame]:
        """The tables of the newest committed version."""
        folder = self.current_folder()
        return {name: self.spark.read.parquet(f"{folder}/{name}") for name in STAR_TABLES}

    def commit(self, tables: dict[str, DataFrame]) -> str:
        """Write the six tables (dimensions first, then the fact) into a new version, then publish it."""

        def write(folder: str) -> None:
            in_parallel([lambda n=name: tables[n].write.parquet(f"{folder}/{n}") for name in DIMENSIONS])
            tables["fact_purchases"].write.parquet(f"{folder}/fact_purchases")

        return self.publish(write)


def export_star_csv(tables: dict[str, DataFrame], target_dir: str) -> DataFrame:
    """Write each table as a CSV folder with a header row, as a new version that replaces earlier output.

    Fields holding the delimiter, quotes or line breaks are quoted with quotes doubled; null is an
    empty field; decimals keep their scale; text is UTF-8. Returns (table_name, rows_written); the
    writer emits one line per input row, so the count is taken from the input (for Parquet input,
    from file metadata) instead of parsing the written text again.
    """
    spark = next(iter(tables.values())).sparkSession

    def write(folder: str) -> None:
        in_parallel([
            lambda n=name: tables[n].write.option("header", True)
            .option("escape", '"')
            .option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(f"{folder}/{n}")
            for name in STAR_TABLES
        ])

    VersionedFolder(spark, target_dir).publish(write)
    counts = in_parallel([lambda n=name: (n, tables[n].count()) for name in STAR_TABLES])
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def read_star_csv(spark: SparkSession, csv_dir: str, name: str) -> DataFrame:
    """Read a table of the newest :func:`export_star_csv` in ``csv_dir`` back with its declared types."""
    ddl = ", ".join(f"`{c}` {t}" for c, t in STAR_SCHEMAS[name])
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .schema(ddl)
        .csv(f"{VersionedFolder(spark, csv_dir).current_folder()}/{name}")
    )


def write_fact_layout(fact: DataFrame, target_dir: str, partitions: int | None = None) -> DataFrame:
    """Store the fact with one folder per season and rows sorted by amount within each file.

    Rows are range-partitioned on (season, purchase_amount, purchase_id), so a season or a price with
    most of the rows is still spread over many tasks, and each task's rows are sorted by the same key;
    the writer then needs no extra sort. The result replaces the version before it in ``target_dir``. Returns rows and
    amount per season, read back from what was written.
    """
    spark = fact.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        fact.repartitionByRange(n, "season", "purchase_amount", "purchase_id")
        .sortWithinPartitions("season", "purchase_amount", "purchase_id")
    )
    VersionedFolder(spark, target_dir).publish(ordered.write.partitionBy("season").parquet)
    written = read_fact_layout(spark, target_dir)
    return (
        written.groupBy("season")
        .agg(F.count(F.lit(1)).alias("rows_written"), F.sum("purchase_amount").cast("decimal(20,2)").alias("total_amount"))
    )


def read_fact_layout(spark: SparkSession, target_dir: str) -> DataFrame:
    """Read the newest season-partitioned fact; a season filter prunes to that season's folder."""
    ddl = ", ".join(f"`{c}` {t}" for c, t in STAR_SCHEMAS["fact_purchases"])
    folder = VersionedFolder(spark, target_dir).current_folder()
    stored = spark.read.schema(ddl).option("basePath", folder).parquet(folder)
    return stored.select(*[c for c, _ in STAR_SCHEMAS["fact_purchases"]])


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the new version of the flat table at ``path`` and return what was stored."""
    table = VersionedFolder(df.sparkSession, path)
    table.publish(df.write.parquet)
    return df.sparkSession.read.parquet(table.current_folder())


def write_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` as a new catalog table in a folder of its own below ``path``, bucketed and sorted by ``key``.

    Tables bucketed by the same key into the same number of buckets join on that key without a
    shuffle: each bucket of one meets the matching bucket of the other in one task. Useful for the
    fact and the customer dimension, which both grow with the data and join on customer_id.
    """
    (
        df.write.mode("errorifexists")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", f"{path.rstrip('/')}/{uuid.uuid4().hex}")
        .saveAsTable(table)
    )
    return df.sparkSession.table(table)
