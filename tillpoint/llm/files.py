"""Writing binary files from tasks into the folder all executors share, and reading them back with Spark.

A task that is lost and run again leaves files of its first attempt behind. File names are therefore never
reused, and the table of files that the finished attempts returned (the manifest, checkpointed once) says
which ones count.
"""

from __future__ import annotations

import uuid

import pyarrow.fs as fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.session import output_dir


def _system(folder: str) -> tuple[fs.FileSystem, str]:
    path = folder.removeprefix("file:")
    return fs.FileSystem.from_uri("file://" + path if path.startswith("/") and not path.startswith("//") else folder)


def new_folder(spark: SparkSession, job: str) -> str:
    """Make a folder of its own for one run of ``job``."""
    folder = f"{output_dir(spark, job)}/{uuid.uuid4().hex}"
    system, path = _system(folder)
    system.create_dir(path, recursive=True)
    return folder


def write_file(folder: str, suffix: str, parts: list[bytes]) -> str:
    """Write ``parts`` one after another into a new file of ``folder`` and return its name."""
    system, path = _system(folder)
    name = f"{uuid.uuid4().hex}{suffix}"
    with system.open_output_stream(f"{path}/{name}", compression=None) as out:
        for part in parts:
            out.write(part)
    return name


def read_file(folder: str, name: str) -> bytes:
    """The bytes of one file that ``write_file`` made."""
    system, path = _system(folder)
    with system.open_input_file(f"{path}/{name}") as file:
        return file.read()


def remove_file(folder: str, name: str) -> None:
    """Delete a file that the same task made by ``write_file`` and has no more use for."""
    system, path = _system(folder)
    system.delete_file(f"{path}/{name}")


def read_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Every file of ``folder`` that ends in ``suffix``, as its name and its bytes."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}").load(folder)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
