"""Queries that evaluate candidate models from their stored scores."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.selection import (
    CANDIDATE_KEY,
    compute_candidate_metrics,
    filter_by_split,
    get_primary_scores,
    compare_baseline_and_tuned,
)
from holdfast.operators import metrics
from holdfast.plans.training import log_candidates, promote_candidate
from holdfast.sources import reports
from holdfast.sources.tables import load, table_path
from holdfast.sources.workspace import unique_checkpoint_path
from holdfast.workforce.monitoring import compute_summary_metrics


def _load_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_split(load(spark, data_dir, "candidate_scores"), "test")


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's confusion matrix, accuracy, precision, recall and F1."""
    return metrics.confusion(_load_test_scores(spark, data_dir), CANDIDATE_KEY)


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's exact area under the ROC curve."""
    return metrics.roc_auc(_load_test_scores(spark, data_dir), CANDIDATE_KEY)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fast ROC-AUC approximation per candidate and split, with guaranteed bounds."""
    return metrics.roc_auc_bounds(
        load(spark, data_dir, "candidate_scores"), [*CANDIDATE_KEY, "data_split"]
    )


def precision_recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's precision@k and recall@k for k = 20, 30 and 50."""
    return metrics.precision_recall_at(
        _load_test_scores(spark, data_dir), CANDIDATE_KEY, "employee_number"
    )


def baseline_vs_tuned_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare baseline and tuned metrics for each model family, and save the result as CSV."""
    comparison = compare_baseline_and_tuned(
        compute_candidate_metrics(load(spark, data_dir, "candidate_scores"))
    )
    return reports.publish_report(
        comparison, reports.COMPARISON, unique_checkpoint_path(spark, "comparison")
    )


def select_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best candidate by ROC-AUC, and register it if it meets the promotion threshold."""
    scores_path = table_path(data_dir, "candidate_scores")
    registry_path = unique_checkpoint_path(spark, "registry")
    best_df = promote_candidate(spark, scores_path, registry_path, uuid.uuid4().hex)
    return best_df.select("run_name", *CANDIDATE_KEY, "roc_auc", "promoted")


def log_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each candidate's eleven test metrics to a run table, and return them."""
    scores_path = table_path(data_dir, "candidate_scores")
    run_table_path = unique_checkpoint_path(spark, "runs")
    return log_candidates(spark, scores_path, run_table_path, uuid.uuid4().hex).select(
        *CANDIDATE_KEY, "metric", "metric_value"
    )


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary KPIs: headcount, turnover and the primary model's ranking metrics."""
    return compute_summary_metrics(
        load(spark, data_dir, "employee_raw"),
        get_primary_scores(_load_test_scores(spark, data_dir)),
    )
