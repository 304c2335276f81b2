"""Queries that explain the saved models' scores."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.models import explanations
from holdfast.plans.audit import KEY, publish_case_studies
from holdfast.plans.scoring import explain_pairs
from holdfast.queries.scoring import (
    load_records_and_forest,
    load_records_and_linear_model,
)
from holdfast.sources.tables import table_path
from holdfast.sources.workspace import unique_checkpoint_path


def linear_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each record's log-odds under the primary model into exact contributions of the 37 features."""
    return explanations.explode_contributions(
        *load_records_and_linear_model(spark, data_dir), KEY
    )


def forest_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each record's forest probability into exact Shapley values of the 37 features."""
    return explanations.explode_contributions(
        *load_records_and_forest(spark, data_dir), KEY
    )


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary model's top features by mean absolute and mean signed contribution."""
    return explanations.compute_feature_importance(
        *load_records_and_linear_model(spark, data_dir)
    )


def forest_global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the challenger forest's top features by mean absolute and mean signed contribution."""
    return explanations.compute_feature_importance(
        *load_records_and_forest(spark, data_dir)
    )


def contribution_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contribution at each value of the primary model's most important feature."""
    return explanations.dependence(*load_records_and_linear_model(spark, data_dir))


def top_risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's top eight contributions by absolute value, with their rank and direction."""
    explained = explanations.with_reasons(
        *load_records_and_linear_model(spark, data_dir)
    )
    reasons = explanations.explode_reasons(explained, [KEY, "risk_score", "predicted"])
    return reasons.select(
        KEY,
        "feature_rank",
        "feature",
        "contribution",
        "direction",
        "risk_score",
        "predicted",
    )


def ranking_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five features whose contributions differ most between the two highest-risk records."""
    records, model = load_records_and_linear_model(spark, data_dir)
    return explanations.ranking_difference(
        records, model, KEY, explanations.get_highest_risk_keys(records, model, KEY, 2)
    )


def explain_record_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five features whose contributions changed most since each employee's previous upload."""
    uploads_path = table_path(data_dir, "employee_batches")
    model_path = table_path(data_dir, "linear_model")
    return explain_pairs(
        spark, uploads_path, model_path, unique_checkpoint_path(spark, "pairs")
    )


def curated_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit case studies: the five highest-risk records and three misclassified records."""
    return publish_case_studies(
        *load_records_and_linear_model(spark, data_dir),
        unique_checkpoint_path(spark, "cases")
    )


def explanation_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a human-readable explanation of each record's risk score."""
    records, model = load_records_and_linear_model(spark, data_dir)
    explained = explanations.with_reasons(records, model)
    mean_risk = explanations.mean_risk(records, model)
    return explanations.with_narratives(explained, mean_risk, KEY).select(
        KEY,
        "risk_score",
        "mean_risk",
        "versus_mean",
        "actual_status",
        "predicted_status",
        "driver_lines",
        "narrative",
    )
