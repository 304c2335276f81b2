"""Streaming monitors for uploads. Late-arriving rows update the month they belong to."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import schemas
from holdfast.functions.values import number, percent, missing_to_null
from holdfast.operators.drift import feature_means, classify_mean_drift
from holdfast.operators.reshape import summarize
from holdfast.sources.files import fingerprint
from holdfast.sources.stages import StageCheckpoints
from holdfast.sources.tables import read_table, write_table
from holdfast.streaming.files import arriving, append_available_now
from holdfast.streaming.subtotals import deduplicate_stream, partial_sums
from holdfast.workforce.monitoring import KEY_DRIFT_FEATURES

DRIFT_TABLE = "monthly_drift.parquet"
MISSING_RATES_TABLE = "missing_rates.parquet"


def _read_deduplicated_stream(
    spark: SparkSession, batches_path: str, columns: Sequence[str | Column]
) -> DataFrame:
    """Read and deduplicate the upload stream, selecting only the ID, month and ``columns`` before the shuffle."""
    stream_df = arriving(spark, batches_path, schemas.EMPLOYEE_BATCHES)
    return deduplicate_stream(
        stream_df.select("batch_row_id", "batch_month", *columns), "batch_row_id"
    )


def _monthly_partial_sums(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    return partial_sums(
        df.withColumns(measures).select("batch_month", *measures), ["batch_month"]
    )


def _get_baseline_means(
    spark: SparkSession, baseline_path: str, output_dir: str
) -> DataFrame:
    """Return the baseline feature means, recomputing them only when the baseline files have changed."""
    baseline_df = read_table(spark, baseline_path, schemas.EMPLOYEE_MASTER)
    stages = StageCheckpoints(
        spark, f"{output_dir}/stages/{fingerprint(spark, baseline_path)}"
    )
    return stages.result(
        "baseline_means",
        lambda: feature_means(baseline_df, KEY_DRIFT_FEATURES, "reference_mean"),
    )


def update_monthly_drift(
    spark: SparkSession, batches_path: str, baseline_path: str, output_dir: str
) -> DataFrame:
    """Ingest new upload rows and refresh the monthly drift table for the key features."""
    measures, aggregations = {}, {}
    for feature in KEY_DRIFT_FEATURES:
        value = number(feature)
        n_values = F.sum(f"n_{feature}")
        measures |= {feature: value, f"n_{feature}": value.isNotNull().cast("long")}
        aggregations[feature] = {
            "n_values": n_values,
            "batch_mean": F.try_divide(F.sum(feature), n_values),
        }
    subtotals_stream = _monthly_partial_sums(
        _read_deduplicated_stream(spark, batches_path, KEY_DRIFT_FEATURES), measures
    )
    subtotals_df = append_available_now(
        subtotals_stream, output_dir, "drift_subtotals.parquet"
    )

    batch_means_df = summarize(subtotals_df, aggregations, ["batch_month"], "feature")
    drift_df = classify_mean_drift(
        batch_means_df, _get_baseline_means(spark, baseline_path, output_dir)
    )
    columns = [
        "batch_month",
        "feature",
        "n_values",
        "reference_mean",
        "batch_mean",
        "relative_drift",
        "status",
    ]
    return write_table(drift_df.select(columns), f"{output_dir}/{DRIFT_TABLE}")


def update_missing_rates(
    spark: SparkSession, batches_path: str, output_dir: str
) -> DataFrame:
    """Ingest new upload rows and refresh the table of missing-value rates per month and field."""
    fields = schemas.BASE_FIELDS
    # Pack each row's missing-value flags into a bitmask, one bit per field, to reduce shuffle size.
    null_mask = sum(
        F.shiftleft(missing_to_null(field).isNull().cast("long"), bit)
        for bit, field in enumerate(fields)
    )
    measures = {
        field.name: F.shiftright("gaps", bit).bitwiseAND(1)
        for bit, field in enumerate(fields)
    }
    measures["n_rows"] = F.lit(1).cast("long")
    subtotals_stream = _monthly_partial_sums(
        _read_deduplicated_stream(spark, batches_path, [null_mask.alias("gaps")]),
        measures,
    )
    subtotals_df = append_available_now(
        subtotals_stream, output_dir, "missing_subtotals.parquet"
    )

    aggregations = {
        name: {"n_rows": F.sum("n_rows"), "missing_count": F.sum(name)}
        for name in fields.names
    }
    counts_df = summarize(subtotals_df, aggregations, ["batch_month"]).filter(
        F.col("missing_count") > 0
    )
    rates_df = counts_df.withColumn(
        "missing_pct", percent(F.col("missing_count"), F.col("n_rows"))
    )
    return write_table(rates_df, f"{output_dir}/{MISSING_RATES_TABLE}")
