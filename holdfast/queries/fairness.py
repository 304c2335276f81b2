"""Queries that audit fairness and mitigate disparities by marital status."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.selection import CANDIDATE_KEY, filter_by_split, get_primary_scores
from holdfast.operators import fairness, thresholds
from holdfast.operators.fairness import MITIGATED_ATTRIBUTE
from holdfast.plans.audit import publish_mitigation, save_parity_rules
from holdfast.sources import reports
from holdfast.sources.tables import load
from holdfast.sources.workspace import unique_checkpoint_path
from holdfast.workforce.exits import labelled_employees

KEY = "employee_number"


def _load_primary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_primary_scores(load(spark, data_dir, "candidate_scores"))


def _apply_threshold_rules(scores: DataFrame, rules: DataFrame) -> DataFrame:
    predictions = thresholds.apply_rules(scores, rules, MITIGATED_ATTRIBUTE, KEY)
    return predictions.select(
        KEY,
        "data_split",
        MITIGATED_ATTRIBUTE,
        "predicted_before",
        "flag_chance",
        "predicted_after",
    )


def fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the primary model's test metrics by gender, marital status and age group, and save them as CSV."""
    audit = fairness.audit(
        filter_by_split(_load_primary_scores(spark, data_dir), "test")
    )
    return reports.publish_report(
        audit, reports.FAIRNESS, unique_checkpoint_path(spark, "fairness")
    )


def selection_rate_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which audited selection rates differ by more than the sampling error for their group size."""
    return fairness.rate_uncertainty(
        filter_by_split(_load_primary_scores(spark, data_dir), "test")
    )


def fairness_gaps_by_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's fairness gaps on the test split, excluding groups below the minimum size."""
    return fairness.compute_fairness_gaps(
        filter_by_split(load(spark, data_dir, "candidate_scores"), "test"),
        CANDIDATE_KEY,
    )


def fit_parity_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save threshold rules that maximize accuracy subject to demographic parity by marital status."""
    return save_parity_rules(
        _load_primary_scores(spark, data_dir), unique_checkpoint_path(spark, "rules")
    )


def apply_parity_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's prediction under the global threshold and under their group's parity rule."""
    scores = _load_primary_scores(spark, data_dir)
    return _apply_threshold_rules(
        scores,
        thresholds.fit_parity_rules(
            filter_by_split(scores, "train"), MITIGATED_ATTRIBUTE
        ),
    )


def mitigation_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the parity gap and accuracy on the test split before and after mitigation, and save the result as CSV."""
    return publish_mitigation(
        _load_primary_scores(spark, data_dir),
        KEY,
        unique_checkpoint_path(spark, "mitigation"),
    )


def fit_equalized_odds_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit threshold rules that maximize accuracy subject to equal TPR and FPR across marital statuses."""
    return thresholds.fit_equalized_odds_rules(
        filter_by_split(_load_primary_scores(spark, data_dir), "train"),
        MITIGATED_ATTRIBUTE,
    )


def apply_equalized_odds_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's prediction under the global threshold and under their group's equalized-odds rule."""
    return _apply_threshold_rules(
        _load_primary_scores(spark, data_dir),
        fit_equalized_odds_thresholds(spark, data_dir),
    )


def group_reweighing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample weights that give each marital status the same total weight."""
    employees = labelled_employees(load(spark, data_dir, "employee_master")).select(
        KEY, MITIGATED_ATTRIBUTE
    )
    return fairness.with_group_weights(employees, MITIGATED_ATTRIBUTE)
