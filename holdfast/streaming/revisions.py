"""Assign a revision number to each stream refresh so that it processes only newly logged rows."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.sources.files import exists
from holdfast.sources.tables import create_small_df
from holdfast.streaming.files import append_available_now

_COMMIT_SCHEMA = "revision int"


class Revision(NamedTuple):
    """A refresh's revision number, the full log with its ``revision`` column, and whether this revision has rows."""

    number: int
    log: DataFrame
    has_rows: bool


@contextmanager
def next_revision(stream: DataFrame, output_dir: str, name: str) -> Iterator[Revision]:
    """Append all available data to the log ``name`` and yield the revision for processing.

    The revision is committed only if the block succeeds. After a failure, the next call reuses the same number
    for the uncommitted rows and any new ones, so the block must be idempotent.
    """
    spark = stream.sparkSession
    path = f"{output_dir}/revisions/{name}"
    last_committed = (
        exists(spark, path)
        and spark.read.schema(_COMMIT_SCHEMA)
        .parquet(path)
        .agg(F.max("revision"))
        .first()[0]
    )
    number = (last_committed or 0) + 1
    log = append_available_now(
        stream.withColumn("revision", F.lit(number)), output_dir, name, "revision"
    )
    revision = Revision(
        number, log, not log.filter(F.col("revision") == number).isEmpty()
    )
    yield revision
    if revision.has_rows:
        create_small_df(spark, [(number,)], _COMMIT_SCHEMA).write.mode(
            "append"
        ).parquet(path)
