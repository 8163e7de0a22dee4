"""State that micro-batches keep in storage: appended rows, and tables with one row per key.

A batch writes to a new folder and then commits it to a log. Nothing stored is overwritten or deleted, so a
batch that is replayed after a failure starts from what the batches before it committed, and its second result
takes the place of its first.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "bucket"


class CommittedFolders:
    """For each numbered slot, the folder that the latest batch committed for it."""

    LOG_SCHEMA = "batch bigint, slot bigint, folder string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._current: dict[int, str] | None = None

    def new_folder(self, batch_id: int) -> str:
        """Name of a folder not used before; names of one batch ascend with time."""
        return f"written={batch_id}-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"

    def committed(self, before: int | None = None) -> dict[int, str]:
        """Slot to folder, as the batches before ``before`` left them. Read from the log once for each run."""
        if self._current is None:
            log = self._log()
            if log is None:
                self._current = {}
            else:
                rows = log if before is None else log.where(F.col("batch") < before)
                latest = rows.groupBy("slot").agg(F.max(F.struct("batch", "folder")).alias("last"))
                self._current = {r.slot: r.folder for r in latest.select("slot", "last.folder").collect()}
        return self._current

    def commit(self, batch_id: int, slots: Sequence[int], folder: str) -> None:
        entries = self.spark.createDataFrame([(batch_id, slot, folder) for slot in slots], self.LOG_SCHEMA)
        entries.coalesce(1).write.mode("append").parquet(f"{self.root}/_log")
        self._current = {**self.committed(batch_id), **{slot: folder for slot in slots}}

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(self.LOG_SCHEMA).parquet(f"{self.root}/_log")
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return None
            raise


class AppendedRows:
    """Rows that batches append. ``schema`` is the DDL of all columns.

    With ``by``, each task sorts its rows by that column, so that a filter on it skips most of what is stored. Without
    it rows are written as they come, which takes no memory.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, by: str | None = None):
        self.folders = CommittedFolders(spark, root)
        self.spark, self.schema, self.by = spark, schema, by

    def earlier(self, batch_id: int) -> DataFrame | None:
        """What the batches before this one appended, or None if there is nothing."""
        return self._read(self.folders.committed(batch_id).values())

    def read(self) -> DataFrame:
        """Everything appended."""
        stored = self._read(self.folders.committed().values())
        return self.spark.createDataFrame([], self.schema) if stored is None else stored

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Store the rows of one batch and return them as stored."""
        folder = self.folders.new_folder(batch_id)
        ordered = rows if self.by is None else rows.sortWithinPartitions(self.by)
        ordered.write.parquet(f"{self.folders.root}/{folder}")
        self.folders.commit(batch_id, [batch_id], folder)
        return self._read([folder])

    def _read(self, folders) -> DataFrame | None:
        paths = [f"{self.folders.root}/{folder}" for folder in folders]
        if not paths:
            return None
        stored = self.spark.read.schema(self.schema).option("basePath", self.folders.root).parquet(*paths)
        return stored.drop("written")


Combine = Callable[[DataFrame, list[str], list[str]], DataFrame]


def sums(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row for each key, every value summed."""
    return rows.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def smallest(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row for each key: the one whose values, compared from left to right, are smallest."""
    return rows.groupBy(*keys).agg(F.min(F.struct(*values)).alias("_row")).select(*keys, "_row.*")


class KeyedTable:
    """A stored table with one row for each ``key``, cut into hash buckets.

    A batch reads and rewrites only the buckets that its keys fall in, so its cost follows the batch as long as it
    touches few of them. Choose ``buckets`` so that one holds at most some million rows; a stored table keeps its
    number. ``schema`` is the DDL of the columns, the key first; a null key is a key like any other.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, combine: Combine, buckets: int):
        self.folders = CommittedFolders(spark, f"{root.rstrip('/')}/of={buckets}")
        self.spark, self.schema, self.combine, self.buckets = spark, schema, combine, buckets
        self.types = dict(field.split(" ") for field in schema.split(", "))
        self.columns = list(self.types)

    def merge(self, batch_id: int, changes: DataFrame) -> None:
        """Combine ``changes``, with the table's columns, with the stored rows of the same keys."""
        key, *values = self.columns
        bucket = F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")
        changes = changes.select(*self.columns).withColumn(BUCKET, bucket).persist()
        try:
            touched = [r[0] for r in changes.select(BUCKET).distinct().collect()]
            stored = self._read(batch_id, touched)
            rows = changes if stored is None else stored.unionByName(changes)
            merged = self.combine(rows.repartition(BUCKET), [BUCKET, key], values)
            folder = self.folders.new_folder(batch_id)
            merged = merged.select(BUCKET, *[F.col(c).cast(t) for c, t in self.types.items()])
            merged.write.partitionBy(BUCKET).parquet(f"{self.folders.root}/{folder}")
            self.folders.commit(batch_id, touched, folder)
        finally:
            changes.unpersist()

    def read(self) -> DataFrame:
        """The table as the last batch left it."""
        stored = self._read(None, range(self.buckets))
        return self.spark.createDataFrame([], self.schema) if stored is None else stored.drop(BUCKET)

    def _read(self, before: int | None, buckets) -> DataFrame | None:
        committed = self.folders.committed(before)
        paths = [f"{self.folders.root}/{committed[b]}/{BUCKET}={b}" for b in buckets if b in committed]
        if not paths:
            return None
        reader = self.spark.read.schema(f"{self.schema}, {BUCKET} int").option("basePath", self.folders.root)
        return reader.parquet(*paths).select(*self.columns, BUCKET)
