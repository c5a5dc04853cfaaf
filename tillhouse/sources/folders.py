"""Scratch storage on the file system shared by all executors.

Intermediate results are written under `spark.checkpoint.dir`, so they survive the loss of an
executor.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the URI of this application's checkpoint folder, configuring it if needed."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir and not current_dir.startswith(
        f"{to_absolute_uri(spark, configured_dir).rstrip('/')}/"
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_temp_folder_uri(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder URI in shared scratch storage."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame as temporary Parquet files for the duration of a `with` block.

    Unlike a checkpoint, this supports column pruning, provides row counts from footer metadata
    and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    folder = new_temp_folder_uri(spark, "temporary")
    try:
        rows.write.parquet(folder)
        yield spark.read.schema(rows.schema).parquet(folder)
    finally:
        file_system, path = _get_fs_and_path(spark, folder)
        file_system.delete(path, True)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted URIs under `folder` that match a glob pattern."""
    file_system, path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def to_absolute_uri(spark: SparkSession, location: str) -> str:
    """Resolve a path to a fully qualified URI on its file system."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
