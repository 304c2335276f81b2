"""Batch and streaming queries that monitor uploads, turnover and the production model."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import drift
from holdfast.plans.monitoring import gate_uploads, monitor_production, report_drift
from holdfast.sources.tables import load, table_path
from holdfast.sources.workspace import unique_checkpoint_path
from holdfast.streaming import predictions, requests, uploads
from holdfast.workforce.monitoring import (
    DRIFT_FEATURES,
    model_quality_by_month,
    turnover_by_month,
    deduplicate_uploads,
)


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift of six feature means per monthly upload and write a CSV report."""
    baseline_path = table_path(data_dir, "employee_master")
    batches_path = table_path(data_dir, "employee_batches")
    return report_drift(
        spark,
        baseline_path,
        f"{unique_checkpoint_path(spark, 'drift')}/drift.csv",
        batches_path,
    )


def five_number_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the min, quartiles and max of the drift features in each monthly upload with the baseline."""
    batches_df = deduplicate_uploads(
        load(spark, data_dir, "employee_batches"), DRIFT_FEATURES
    )
    baseline_df = load(spark, data_dir, "employee_master")
    return drift.five_number_comparison(
        baseline_df, batches_df, DRIFT_FEATURES, ["batch_month"]
    )


def validate_incoming_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run six data quality checks on each monthly upload and write only the uploads that pass."""
    return gate_uploads(
        spark,
        table_path(data_dir, "employee_batches"),
        unique_checkpoint_path(spark, "uploads"),
    )


def turnover_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's annualized company-wide turnover rate with the baseline."""
    return turnover_by_month(
        load(spark, data_dir, "employee_batches"), load(spark, data_dir, "exit_records")
    )


def performance_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly ranking metrics for production scores against subsequent resignations."""
    metrics_df = model_quality_by_month(
        load(spark, data_dir, "prediction_log"), load(spark, data_dir, "exit_records")
    )
    return metrics_df.select(
        "month_start",
        "n_scored",
        "n_positive",
        "roc_auc",
        "precision_at_20",
        "precision_at_50",
    )


def monitor_production_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift, turnover, model quality, data integrity and the resulting alerts per upload month."""
    tables = ("employee_master", "employee_batches", "prediction_log", "exit_records")
    return monitor_production(
        spark,
        *[table_path(data_dir, name) for name in tables],
        unique_checkpoint_path(spark, "monitors"),
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the request stream, routing each request as scored, rejected or quarantined."""
    source_path = table_path(data_dir, "api_requests")
    model_path = table_path(data_dir, "linear_model")
    return requests.score_arriving_requests(
        spark, source_path, model_path, unique_checkpoint_path(spark, "stream")
    )


def stream_monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly drift in income, experience and tenure from the upload stream."""
    source_path = table_path(data_dir, "employee_batches")
    baseline_path = table_path(data_dir, "employee_master")
    return uploads.update_monthly_drift(
        spark, source_path, baseline_path, unique_checkpoint_path(spark, "stream")
    )


def stream_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per month and field, from the stream of upload rows."""
    return uploads.update_missing_rates(
        spark,
        table_path(data_dir, "employee_batches"),
        unique_checkpoint_path(spark, "stream"),
    )


def stream_current_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's latest score and risk band from the prediction log stream."""
    return predictions.update_current_risk(
        spark,
        table_path(data_dir, "prediction_log"),
        unique_checkpoint_path(spark, "stream"),
    )


def stream_selection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly selection rates per demographic group from the prediction log stream."""
    source_path = table_path(data_dir, "prediction_log")
    master_path = table_path(data_dir, "employee_master")
    return predictions.update_selection_rates(
        spark, source_path, master_path, unique_checkpoint_path(spark, "stream")
    )
