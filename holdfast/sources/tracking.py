"""Training run tracking and the model registry, stored as two Parquet tables that retain full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import schemas
from holdfast.operators.metrics import METRICS
from holdfast.operators.reshape import conform_to_schema
from holdfast.schemas import DOUBLE, INT, STRING
from holdfast.sources.files import exists
from holdfast.sources.tables import read_table, overwrite_partitions, create_small_df

_RUN_COLUMNS = {
    "stage": STRING,
    "model_name": STRING,
    "settings": STRING,
    "model_path": STRING,
}
RUNS_SCHEMA = schemas.struct(
    **_RUN_COLUMNS, metric=STRING, metric_value=DOUBLE, run_id=STRING
)
REGISTRY_SCHEMA = schemas.struct(
    run_id=STRING,
    run_name=STRING,
    **_RUN_COLUMNS,
    **dict.fromkeys(METRICS, DOUBLE),
    version=INT
)


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per run, candidate and metric, or an empty DataFrame if no runs are logged."""
    return (
        read_table(spark, path, RUNS_SCHEMA)
        if exists(spark, path)
        else create_small_df(spark, [], RUNS_SCHEMA)
    )


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per promoted model, or an empty DataFrame if none are registered."""
    return (
        read_table(spark, path, REGISTRY_SCHEMA)
        if exists(spark, path)
        else create_small_df(spark, [], REGISTRY_SCHEMA)
    )


def log_run(candidates: DataFrame, metrics: list[str], path: str, run_id: str) -> None:
    """Log a run's candidate models and the given ``metrics`` columns to the runs table.

    Each run overwrites its own partition, so retrying after a failure is idempotent.
    """
    id_columns = [name for name in _RUN_COLUMNS if name in candidates.columns]
    df = candidates.unpivot(id_columns, metrics, "metric", "metric_value").withColumn(
        "run_id", F.lit(run_id)
    )
    overwrite_partitions(
        conform_to_schema(df, RUNS_SCHEMA, {name: df[name] for name in df.columns}),
        path,
        "run_id",
    )


def register_model(best_candidate: DataFrame, path: str, run_id: str) -> int:
    """Register a run's best candidate as the next model version and return that version.

    An already registered run keeps its version. Concurrent registration is not supported.
    """
    run_version = F.max(F.when(F.col("run_id") == run_id, F.col("version")))
    existing, latest = (
        read_registry(best_candidate.sparkSession, path)
        .agg(run_version, F.max("version"))
        .first()
    )
    if existing is not None:
        return existing
    version = (latest or 0) + 1
    entry = best_candidate.withColumns(
        {"run_id": F.lit(run_id), "version": F.lit(version)}
    )
    overwrite_partitions(
        conform_to_schema(
            entry, REGISTRY_SCHEMA, {name: entry[name] for name in entry.columns}
        ),
        path,
        "version",
    )
    return version
