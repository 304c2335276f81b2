"""Persist intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.files import delete_run_folder, get_size_bytes

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MIN_PARTITION_BYTES = 1 << 20

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="holdfast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def unique_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active scratch directory or the checkpoint root."""
    parent = _scratch_dir.get() or f"{get_checkpoint_root(spark).rstrip('/')}/holdfast"
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a new scratch directory and delete it on exit.

    Published output is kept. A DataFrame returned by a job may read scratch tables, so use it inside the block.
    """
    scratch_path = unique_checkpoint_path(spark, "scratch")
    token = _scratch_dir.set(scratch_path)
    try:
        yield
    finally:
        _scratch_dir.reset(token)
        delete_run_folder(spark, scratch_path)


def is_single_partition(checkpointed_df: DataFrame) -> bool:
    """Return whether a checkpointed DataFrame has at most one partition."""
    return checkpointed_df.rdd.getNumPartitions() <= 1


def is_well_partitioned_parquet(df: DataFrame) -> bool:
    """Return whether ``df`` is backed by Parquet and has enough partitions to use more than half of the cores."""
    files = df.inputFiles()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        bool(files)
        and all(name.endswith(".parquet") for name in files)
        and 2 * df.rdd.getNumPartitions() > n_cores
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, preserving its partitioning."""
    get_checkpoint_root(df.sparkSession)
    checkpointed_df = df.checkpoint()
    # coalesce(1) moves no data here. It tells the planner that grouping or sorting the result needs no shuffle.
    return (
        checkpointed_df.coalesce(1)
        if is_single_partition(checkpointed_df)
        else checkpointed_df
    )


def compact(df: DataFrame, partition_bytes: int = MIN_PARTITION_BYTES) -> DataFrame:
    """Like :func:`checkpoint`, but coalesce into partitions of roughly ``partition_bytes`` or more.

    This avoids many near-empty downstream tasks when a small result inherits a wide input's partition count.
    """
    get_checkpoint_root(df.sparkSession)
    checkpointed_df = df.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    return checkpointed_df.coalesce(
        get_size_bytes(df.sparkSession, checkpoint_path) // partition_bytes + 1
    )


def cleanup_shuffle_files(df: DataFrame) -> None:
    """Delete the shuffle files of a DataFrame that has been collected or checkpointed.

    Spark otherwise keeps them until driver garbage collection, so they accumulate in iterative jobs.
    """
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)


def compact_and_cleanup(df: DataFrame) -> DataFrame:
    """Run :func:`compact`, then delete the upstream shuffle files to free disk space."""
    compacted_df = compact(df)
    cleanup_shuffle_files(df)
    return compacted_df


def materialize(df: DataFrame) -> DataFrame:
    """Write a wide DataFrame to Parquet and read it back, so later passes benefit from column pruning."""
    path = unique_checkpoint_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
