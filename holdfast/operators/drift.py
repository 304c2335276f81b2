"""Measure feature drift between incoming batches and a baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.values import first_match, number
from holdfast.operators.quantiles import quantiles_from_counts
from holdfast.operators.reshape import summarize, value_counts
from holdfast.sources.workspace import checkpoint

# A status applies when relative drift is below its threshold. Anything else, including null drift, is an alert.
STABLE, MODERATE, ALERT = STATUSES = ("Stable", "Moderate Drift", "High Drift Alert")
STATUS_THRESHOLDS = {STABLE: 0.10, MODERATE: 0.20}
FIVE_NUMBER_QUANTILES = {"min": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "max": 1.0}


def with_drift(df: DataFrame, current: Column, baseline: Column) -> DataFrame:
    """Add ``relative_drift`` (0 when the baseline is 0) and its ``status``."""
    abs_diff = F.abs(current - baseline)
    drift = F.when(
        abs_diff.isNotNull(),
        F.coalesce(F.try_divide(abs_diff, F.abs(baseline)), F.lit(0.0)),
    )
    status = first_match(
        ((drift < threshold, name) for name, threshold in STATUS_THRESHOLDS.items()),
        ALERT,
    )
    return df.withColumns({"relative_drift": drift, "status": status})


def feature_means(
    df: DataFrame,
    features: Sequence[str],
    output_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and feature, with the mean in ``output_col``."""
    return summarize(
        df,
        {feature: {output_col: F.avg(number(feature))} for feature in features},
        group_cols,
        "feature",
    )


def classify_mean_drift(
    batch_means_df: DataFrame, baseline_means_df: DataFrame
) -> DataFrame:
    """Classify the drift of ``batch_mean`` from ``reference_mean``. The baseline must have one row per feature."""
    joined_df = batch_means_df.join(F.broadcast(baseline_means_df), "feature")
    return with_drift(joined_df, F.col("batch_mean"), F.col("reference_mean"))


def mean_drift(
    baseline_df: DataFrame,
    batches_df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Compute and classify the drift of each feature's mean in each batch."""
    batch_means_df = feature_means(batches_df, features, "batch_mean", group_cols)
    drift_df = classify_mean_drift(
        batch_means_df, feature_means(baseline_df, features, "reference_mean")
    )
    return drift_df.select(
        *group_cols,
        "feature",
        "reference_mean",
        "batch_mean",
        "relative_drift",
        "status",
    )


def five_number_comparison(
    baseline_df: DataFrame,
    batches_df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Compare each feature's min, max and exact quartiles in each batch with the baseline."""
    values = {feature: number(feature) for feature in features}

    def compute_summary(df: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
        counts_df = value_counts(df, values, keys).withColumnRenamed(
            "column_name", "feature"
        )
        quantiles = {
            f"{prefix}_{name}": quantile
            for name, quantile in FIVE_NUMBER_QUANTILES.items()
        }
        return quantiles_from_counts(
            checkpoint(counts_df), [*keys, "feature"], quantiles
        )

    baseline_summary_df = F.broadcast(compute_summary(baseline_df, [], "reference"))
    stat_cols = [
        f"{prefix}_{name}"
        for prefix in ("reference", "batch")
        for name in FIVE_NUMBER_QUANTILES
    ]
    joined_df = compute_summary(batches_df, group_cols, "batch").join(
        baseline_summary_df, "feature", "left"
    )
    return joined_df.select(*group_cols, "feature", *stat_cols)
