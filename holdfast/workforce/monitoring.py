"""Workforce drift and production model performance monitoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import month_start
from holdfast.functions.values import matching_names
from holdfast.models.selection import PROMOTION_AUC_THRESHOLD
from holdfast.operators.dedup import first_per_key, last_per_key, deduplicate_by_id
from holdfast.operators.drift import ALERT, STABLE, STATUSES, with_drift
from holdfast.operators.metrics import evaluate
from holdfast.sources.workspace import checkpoint
from holdfast.workforce.exits import (
    INVOLUNTARY,
    VOLUNTARY,
    get_latest_exits,
    with_exit_labels,
)
from holdfast.workforce.outreach import PREDICTION_ORDER, filter_valid_predictions

# Features in the monthly drift report, and the three that are also monitored as rows arrive.
DRIFT_FEATURES = (
    "monthly_income",
    "age",
    "distance_from_home",
    "total_working_years",
    "years_at_company",
    "years_in_current_role",
)
KEY_DRIFT_FEATURES = ("monthly_income", "total_working_years", "years_at_company")
BASELINE_TURNOVER = 0.161


def deduplicate_uploads(uploads: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate uploads by row ID, selecting the month and ``columns``. Corrections count as new rows."""
    return deduplicate_by_id(uploads, "batch_row_id", ["batch_month", *columns])


def turnover_by_month(
    uploads: DataFrame, exit_records: DataFrame, baseline: float = BASELINE_TURNOVER
) -> DataFrame:
    """Compute headcount, exits, annualized turnover and its drift from ``baseline`` for each uploaded month."""
    headcounts = uploads.groupBy(month_start("batch_month").alias("month_start")).agg(
        F.count_distinct("employee_number").alias("headcount")
    )
    exits = (
        get_latest_exits(exit_records)
        .groupBy(month_start("exit_date").alias("month_start"))
        .agg(
            F.count("*").alias("n_exits"),
            F.count_if(~F.col("is_involuntary")).alias("n_voluntary"),
        )
    )
    monthly_counts = headcounts.join(exits, "month_start", "left").fillna(
        0, ["n_exits", "n_voluntary"]
    )
    rates = monthly_counts.withColumn(
        "annual_rate", F.try_divide(12 * F.col("n_exits"), "headcount")
    )
    return with_drift(rates, F.col("annual_rate"), F.lit(baseline))


def model_quality_by_month(
    prediction_log: DataFrame, exit_records: DataFrame
) -> DataFrame:
    """Evaluate each month's latest scores against resignations on or after the scoring date.

    Involuntary exits and scores logged after an exit are excluded, as they do not reflect model quality.
    """
    scores = filter_valid_predictions(prediction_log).withColumn(
        "month_start", month_start("scored_at")
    )
    latest = last_per_key(scores, ["month_start", "employee_number"], PREDICTION_ORDER)
    has_exited = F.col("exit_date").isNotNull()
    resigned_later = ~F.col("is_involuntary") & (
        F.col("exit_date") >= F.col("scored_at").cast("date")
    )
    outcomes = (
        latest.join(get_latest_exits(exit_records), "employee_number", "left")
        .filter(~has_exited | resigned_later)
        .select(
            "month_start",
            "employee_number",
            "risk_score",
            has_exited.cast("int").alias("actual"),
        )
    )
    return evaluate(
        checkpoint(outcomes), ["month_start"], "employee_number"
    ).withColumnRenamed("n_rows", "n_scored")


def monthly_alerts(
    drift: DataFrame,
    turnover: DataFrame,
    quality: DataFrame,
    checks: DataFrame,
    missing_counts: DataFrame,
) -> DataFrame:
    """Summarize the monitoring tables as one row per uploaded ``month_start``, with any triggered ``alerts``."""
    month, status = "month_start", F.col("status")
    summary = missing_counts.groupBy(month).agg(
        F.max("n_rows").alias("n_rows"), F.sum("missing_count").alias("n_missing")
    )
    failures = checks.groupBy(month).agg(
        F.count_if(~F.col("passed")).cast("int").alias("n_failed_checks")
    )
    feature_drift = (
        drift.filter(F.col("feature").isin(*KEY_DRIFT_FEATURES))
        .groupBy(month)
        .agg(
            F.max_by(status, F.array_position(F.lit(list(STATUSES)), status)).alias(
                "feature_status"
            ),
            F.sort_array(
                F.collect_list(F.when(status != STABLE, F.col("feature")))
            ).alias("drifted_features"),
        )
    )
    rates = turnover.select(month, "annual_rate", status.alias("turnover_status"))
    for metrics in (
        failures,
        feature_drift,
        rates,
        quality.select(month, "roc_auc", "precision_at_20", "precision_at_50"),
    ):
        summary = summary.join(metrics, month, "left")
    alerts = {
        "feature_drift": F.col("feature_status") == ALERT,
        "target_drift": F.col("turnover_status") == ALERT,
        "performance_decay": F.col("roc_auc") < PROMOTION_AUC_THRESHOLD,
        "data_integrity": F.col("n_failed_checks") > 0,
    }
    return summary.withColumn("alerts", matching_names(alerts))


def compute_summary_metrics(raw: DataFrame, test_scores: DataFrame) -> DataFrame:
    """Return one row with the raw file's headcount and turnover, and ranking metrics for one model's test scores."""
    labeled = with_exit_labels(raw).select(
        "employee_number", "row_no", "termination_type"
    )
    headcount = F.count("*")
    n_voluntary, n_involuntary = (
        F.count_if(F.col("termination_type") == t) for t in (VOLUNTARY, INVOLUNTARY)
    )
    metrics = evaluate(test_scores, ["data_split"], "employee_number").first()
    return first_per_key(labeled, ["employee_number"], ["row_no"]).agg(
        headcount.alias("headcount"),
        n_voluntary.alias("n_voluntary"),
        n_involuntary.alias("n_involuntary"),
        F.try_divide(n_voluntary + n_involuntary, headcount).alias("turnover_rate"),
        F.try_divide(n_voluntary, headcount).alias("voluntary_turnover_rate"),
        F.lit(metrics.roc_auc if metrics else None).cast("double").alias("roc_auc"),
        F.lit(metrics.precision_at_20 if metrics else 0.0).alias("precision_at_20"),
    )
