"""Utilities for inspecting and publishing files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Sibling directory holding an output's previous versions. Spark readers ignore names with a leading underscore.
ARCHIVE_DIR = "_replaced"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def _require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if the existing content is not Spark output, so a mistyped path cannot replace unrelated files."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) and not is_write_complete(spark, path):
        for status in fs.listStatus(hadoop_path):
            name = status.getPath().getName()
            if not name.startswith(("part-", "_temporary", ".spark-staging")):
                raise FileExistsError(
                    f"{path} holds {name}, which is no earlier output; choose another path."
                )


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def archive_output(spark: SparkSession, path: str) -> None:
    """Move any existing output to :data:`ARCHIVE_DIR`. Archived output is never deleted."""
    if exists(spark, path):
        parent, separator, name = path.rstrip("/").rpartition("/")
        version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        _move(spark, path, f"{parent}{separator}{ARCHIVE_DIR}/{version}/{name}")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a sibling staging path that replaces ``path`` only if the block succeeds."""
    _require_replaceable(spark, path)
    parent, separator, _ = path.rstrip("/").rpartition("/")
    staging_path = f"{parent}{separator}_draft-{uuid.uuid4().hex}"
    try:
        yield staging_path
    except BaseException:
        delete_run_folder(spark, staging_path)
        raise
    archive_output(spark, path)
    _move(spark, staging_path, path)


def delete_run_folder(spark: SparkSession, run_dir: str) -> None:
    """Recursively delete a uniquely named directory created by this run."""
    fs, hadoop_path = _get_fs_and_path(spark, run_dir)
    fs.delete(hadoop_path, True)


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(path).select("path", "length", "modificationTime")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a short hash that changes when a file is added, removed or rewritten. Reads only file metadata."""
    digest = _list_files(spark, path).agg(F.bit_xor(F.xxhash64("*"))).first()[0] or 0
    return f"{digest % (1 << 64):016x}"
