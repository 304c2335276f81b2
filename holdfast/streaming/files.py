"""Streaming Parquet file sources and append sinks with exactly-once semantics."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.sources.tables import require_columns

MAX_FILES_PER_BATCH = 10_000

_STATE_STORE = "spark.sql.streaming.stateStore"
# Deduplication state is unbounded and would outgrow the heap, so use RocksDB and upload only its changelog.
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def arriving(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    require_columns(spark, path, schema)
    # The file source requires a directory or a glob, so wrap the name as "{name}", a glob that matches it exactly.
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", MAX_FILES_PER_BATCH
    )
    # By default, the file source ignores files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{parent}{separator}{{{name}}}"
    )


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset state store settings while a query starts."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def append_available_now(
    stream: DataFrame, output_dir: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Append all available data to the table ``name`` under ``output_dir`` and return the full table."""
    spark = stream.sparkSession
    path = f"{output_dir}/{name}"
    writer = stream.writeStream.option(
        "checkpointLocation", f"{output_dir}/progress/{name}"
    )
    with _state_store_defaults(spark):
        query = writer.trigger(availableNow=True).start(
            path, "parquet", "append", partition_by
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return spark.read.schema(stream.schema).parquet(path)
