"""Jobs that validate the monthly uploads and monitor the production model."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast import schemas
from holdfast.functions.dates import month_start
from holdfast.operators.drift import five_number_comparison, mean_drift
from holdfast.operators.parallel import run_concurrently
from holdfast.operators.profiling import missing_values
from holdfast.operators.validation import run_checks, build_validation_reports
from holdfast.sources.files import archive_output
from holdfast.sources.tables import (
    read_available_columns,
    read_table,
    overwrite_partitions,
    write_csv,
    write_table,
)
from holdfast.sources.workspace import checkpoint, materialize
from holdfast.workforce.checks import UPLOAD_CHECKS
from holdfast.workforce.monitoring import (
    DRIFT_FEATURES,
    monthly_alerts,
    model_quality_by_month,
    turnover_by_month,
    deduplicate_uploads,
)

logger = logging.getLogger(__name__)

UPLOAD_REPORTS = "upload_validation.json"
ACCEPTED_UPLOADS = "accepted_uploads.parquet"
MONTHLY_SUMMARY = "monthly_summary.parquet"


def report_drift(
    spark: SparkSession,
    baseline_path: str,
    report_path: str,
    batches_path: str | None = None,
) -> DataFrame:
    """Classify each monthly batch's drift from the baseline and write a formatted CSV report.

    Features missing from either input are skipped. A file without ``batch_month`` is treated as a single
    batch. If ``batches_path`` is omitted, the baseline is compared with itself.
    """
    baseline = read_available_columns(spark, baseline_path, schemas.EMPLOYEE_MASTER)
    batches = (
        read_available_columns(spark, batches_path, schemas.EMPLOYEE_BATCHES)
        if batches_path
        else baseline
    )
    features = [
        name
        for name in DRIFT_FEATURES
        if name in baseline.columns and name in batches.columns
    ]
    if not features:
        raise ValueError(
            f"Baseline and batches share none of the features {list(DRIFT_FEATURES)}"
        )
    if "batch_month" not in batches.columns:
        batches = batches.withColumn("batch_month", F.lit(None).cast("date"))
    if "batch_row_id" in batches.columns:
        batches = deduplicate_uploads(batches, features)
    drift = checkpoint(mean_drift(baseline, batches, features, ["batch_month"]))

    format_specs = {
        "reference_mean": ("%.2f", F.col("reference_mean")),
        "batch_mean": ("%.2f", F.col("batch_mean")),
        "relative_drift": ("%.2f%%", F.col("relative_drift") * 100),
    }
    formatted_cols = {
        name: F.when(value.isNotNull(), F.format_string(fmt, value))
        for name, (fmt, value) in format_specs.items()
    }
    write_csv(
        drift.withColumns(formatted_cols).orderBy("batch_month", "feature"), report_path
    )
    return drift


def gate_uploads(spark: SparkSession, batches_path: str, output_dir: str) -> DataFrame:
    """Validate each monthly upload, write a JSON report for each, and save only those that pass.

    Reports and rows are partitioned by month, so rerunning a month overwrites only its partition.
    If the rerun fails validation, that month's existing partition is archived out of the accepted table.
    """
    uploads = read_table(spark, batches_path, schemas.EMPLOYEE_BATCHES)
    deduplicated = deduplicate_uploads(
        uploads, sorted({check.column for check in UPLOAD_CHECKS})
    )
    results = run_checks(deduplicated, UPLOAD_CHECKS, ["batch_month"], details=False)
    batch_passed = F.bool_and("passed").over(Window.partitionBy("batch_month"))
    results = checkpoint(results.withColumn("batch_passed", batch_passed))

    passed_by_month = dict(
        results.select("batch_month", "batch_passed").distinct().collect()
    )
    accepted_months = sorted(
        month for month, has_passed in passed_by_month.items() if has_passed
    )
    for month in sorted(passed_by_month.keys() - accepted_months):
        logger.warning("Refused the upload for %s", month)
        archive_output(spark, f"{output_dir}/{ACCEPTED_UPLOADS}/batch_month={month}")
    overwrite_partitions(
        build_validation_reports(results, ["batch_month"]),
        f"{output_dir}/{UPLOAD_REPORTS}",
        "batch_month",
        "json",
    )
    if accepted_months:
        accepted_uploads = uploads.filter(
            F.col("batch_month").isin(accepted_months)
        ).distinct()
        overwrite_partitions(
            accepted_uploads, f"{output_dir}/{ACCEPTED_UPLOADS}", "batch_month"
        )
    return results.select(
        "batch_month", "check_name", "column_name", "n_failed", "passed", "batch_passed"
    )


def monitor_production(
    spark: SparkSession,
    baseline_path: str,
    batches_path: str,
    log_path: str,
    exits_path: str,
    output_dir: str,
) -> DataFrame:
    """Measure feature drift, turnover, model decay and data integrity for every upload month, and raise alerts.

    Writes each monitor's table and a summary with one row per month to ``output_dir``, and returns the summary.
    The data is not cleaned, and months that fail validation are still included.
    """
    baseline = read_table(spark, baseline_path, schemas.EMPLOYEE_MASTER)
    prediction_log = read_table(spark, log_path, schemas.PREDICTION_LOG)
    exits = read_table(spark, exits_path, schemas.EXIT_RECORDS)
    uploads = read_table(spark, batches_path, schemas.EMPLOYEE_BATCHES)
    # Five of the six monitors read the uploads, so deduplicate them once up front.
    uploads = materialize(
        deduplicate_uploads(uploads, ["employee_number", *schemas.BASE_FIELDS.names])
    )
    uploads, group_cols = uploads.withColumn(
        "month_start", month_start("batch_month")
    ), ["month_start"]
    monitors = {
        "feature_drift": lambda: mean_drift(
            baseline, uploads, DRIFT_FEATURES, group_cols
        ),
        "turnover_drift": lambda: turnover_by_month(uploads, exits),
        "performance_decay": lambda: model_quality_by_month(prediction_log, exits),
        "upload_checks": lambda: run_checks(
            uploads, UPLOAD_CHECKS, group_cols, details=False
        ),
        "missing_values": lambda: missing_values(
            uploads.select(*group_cols, *schemas.BASE_FIELDS.names), group_cols
        ),
        "five_numbers": lambda: five_number_comparison(
            baseline, uploads, DRIFT_FEATURES, group_cols
        ),
    }

    def publish(name: str, monitor: Callable[[], DataFrame]) -> DataFrame:
        return write_table(monitor(), f"{output_dir}/{name}.parquet")

    steps = [partial(publish, name, monitor) for name, monitor in monitors.items()]
    drift, turnover, decay, checks, missing_counts, _ = run_concurrently(spark, steps)
    summary = write_table(
        monthly_alerts(drift, turnover, decay, checks, missing_counts),
        f"{output_dir}/{MONTHLY_SUMMARY}",
    )
    for month, alerts in sorted(
        summary.filter(F.size("alerts") > 0).select(*group_cols, "alerts").collect()
    ):
        logger.warning("Alerts for %s: %s", month, ", ".join(alerts))
    return summary
