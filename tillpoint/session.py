"""Session helpers: building a session and finding the shared folder for durable intermediates.

Jobs that cut lineage (``DataFrame.checkpoint``) or write tables need a folder every executor can
reach. On a cluster that folder is named by ``spark.checkpoint.dir``; it is read from the session and
never replaced. Only when a session has no such setting (a laptop or a test) is a private folder made.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
OUTPUT_DIR_KEY = "spark.tillpoint.output.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "tillpoint") -> SparkSession:
    """A session for running the jobs on one machine, with adaptive execution on and the UI off."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and written tables that all executors share.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the session has it. A
    session on a local master without one gets a private folder, recorded in the session so every
    job agrees; on a cluster the setting is required, since a machine-local folder would not be shared.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; on a cluster it must name a folder all executors share"
            )
        configured = tempfile.mkdtemp(prefix="tillpoint-")
        spark.conf.set(CHECKPOINT_DIR_KEY, configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to a new folder below the shared one, as Parquet, and read back.

    Parquet takes a fraction of a checkpoint's space, and later steps read only the columns they need.
    """
    folder = f"{shared_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def output_dir(spark: SparkSession, job: str) -> str:
    """Where a job writes its tables: ``spark.tillpoint.output.dir`` if set, else under the shared folder."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None) or f"{shared_dir(spark)}/tillpoint-output"
    return f"{root.rstrip('/')}/{job}"


def in_parallel(tasks: list[Callable[[], T]], max_workers: int = 8) -> list[T]:
    """Run independent driver-side actions concurrently and return their results in order.

    Spark schedules jobs submitted from several threads side by side, so small independent jobs
    (writing several tables, numbering several dimensions) overlap instead of queueing.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))
