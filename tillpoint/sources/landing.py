"""The raw landing of point-of-sale exports: reading, typing and file order.

Each landed file is ``landing/YYYY-MM-DD/pos_export_NNNNNNN.csv``; every data line becomes one row,
tagged with its file, its 1-based line number and the time the file landed. Repeated deliveries of a
line are exact copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.functions.columns import null_if_missing_token
from tillpoint.functions.names import normalized_names
from tillpoint.operators.ordering import global_row_number
from tillpoint.session import stored

# The landing table as stored: provenance columns, then the CSV columns with normalised names.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("item_purchased", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("purchase_amount_usd", T.DoubleType()),
        T.StructField("location", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("review_rating", T.DoubleType()),
        T.StructField("subscription_status", T.StringType()),
        T.StructField("shipping_type", T.StringType()),
        T.StructField("discount_applied", T.StringType()),
        T.StructField("promo_code_used", T.StringType()),
        T.StructField("previous_purchases", T.IntegerType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("frequency_of_purchases", T.StringType()),
    ]
)

# Typed purchases: the landing columns after name normalisation, with the amount as money.
PURCHASE_TYPES = [
    ("source_file", "string"),
    ("line_number", "bigint"),
    ("landed_at", "timestamp"),
    ("customer_id", "bigint"),
    ("age", "int"),
    ("gender", "string"),
    ("item_purchased", "string"),
    ("category", "string"),
    ("purchase_amount", "decimal(10,2)"),
    ("location", "string"),
    ("size", "string"),
    ("color", "string"),
    ("season", "string"),
    ("review_rating", "double"),
    ("subscription_status", "string"),
    ("shipping_type", "string"),
    ("discount_applied", "string"),
    ("promo_code_used", "string"),
    ("previous_purchases", "int"),
    ("payment_method", "string"),
    ("frequency_of_purchases", "string"),
]
PURCHASE_COLUMNS = [name for name, _ in PURCHASE_TYPES]
TEXT_COLUMNS = [n for n, t in PURCHASE_TYPES if t == "string" and n != "source_file"]
NUMERIC_COLUMNS = ["customer_id", "age", "purchase_amount", "review_rating", "previous_purchases"]
FILE_ORDER = ["source_file", "line_number"]


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Scan the landing table with its declared schema; Parquet binds columns by name."""
    return spark.read.schema(LANDING_SCHEMA).parquet(path)


def type_purchases(raw: DataFrame) -> DataFrame:
    """Normalise column names, null out empty and missing-token text, and type every column.

    The dollar amount becomes ``decimal(10,2)`` rounded half away from zero. Other values are kept as
    they are: no trimming or case change. Rows are neither added nor removed.
    """
    df = raw.toDF(*normalized_names(raw.columns))
    present = dict(df.dtypes)
    cols = []
    for name, dtype in PURCHASE_TYPES:
        c = F.col(name) if name in present else F.lit(None)
        if present.get(name) == "string" and name != "source_file":
            c = null_if_missing_token(c)
        if name == "purchase_amount":
            c = F.round(c.cast("double"), 2).cast(dtype)
        else:
            c = c.cast(dtype)
        cols.append(c.alias(name))
    return df.select(*cols)


def read_purchases(spark: SparkSession, path: str) -> DataFrame:
    """The typed purchases of a landing table stored as Parquet."""
    return type_purchases(read_landing(spark, path))


def read_purchases_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed purchases from raw CSV exports with a header row (``Customer ID``, ``Purchase Amount (USD)``, …),
    read from every file under ``path`` (for example ``landing/YYYY-MM-DD/*.csv``).

    Every field is read as text, missing-value tokens are nulled, and columns are cast by name, so
    header order does not matter and columns the export lacks come back null. Files without the
    provenance columns get them from the scan: ``source_file`` is the last three parts of the path,
    ``line_number`` counts the data lines of the file, ``landed_at`` is when the file was last changed.
    The text is parsed once and the typed rows are stored, so a line that cannot be parsed is an error here.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", True)
        .csv(path)
    )
    if "source_file" in [c.strip().lower() for c in raw.columns]:
        return stored(type_purchases(raw))
    # A multi-line CSV file is read by one task from top to bottom, so ids ascend with its lines.
    found = raw.select("*", F.substring_index("_metadata.file_path", "/", -3).alias("source_file"),
                       F.col("_metadata.file_modification_time").alias("landed_at")).withColumn("line_number", F.monotonically_increasing_id())
    lines = stored(type_purchases(found))
    # One row for each file, as in the list of files that the scan starts from.
    starts = stored(lines.groupBy("source_file").agg(F.min("line_number").alias("_start")))
    numbered = lines.join(F.broadcast(starts), "source_file")
    return numbered.withColumn("line_number", F.col("line_number") - F.col("_start") + 1).select(*PURCHASE_COLUMNS)


def with_source_order(purchases: DataFrame, name: str = "src_row", partitions: int | None = None) -> DataFrame:
    """Add ``src_row``: the 1-based position of every row in file order (source_file byte order, then
    line_number). Copies of a repeated delivery take consecutive numbers. The numbering does not depend
    on how the table is split into files or partitions.

    Copies share their file and line, so a per-row id breaks the tie: range partitioning can then
    split even a line delivered very many times over several tasks. The copies are identical, so which
    copy takes which of their consecutive numbers does not change the result.
    """
    tagged = purchases.withColumn("_copy", F.monotonically_increasing_id())
    order = [F.col("source_file"), F.col("line_number"), F.col("_copy")]
    return global_row_number(tagged, order, name, partitions).drop("_copy")
