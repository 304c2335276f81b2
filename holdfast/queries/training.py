"""Queries that split data, fit models and run the training jobs."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.encoding import fit_term_table
from holdfast.models.tree_training import BOOSTED, FOREST, TREE
from holdfast.operators.sampling import with_folds, with_split
from holdfast.plans import training
from holdfast.plans.audit import compare_models, explain_and_audit
from holdfast.plans.retraining import retrain_on_outcomes
from holdfast.plans.risk_list import build_risk_list
from holdfast.sources.tables import load, table_path
from holdfast.sources.workspace import unique_checkpoint_path
from holdfast.workforce.exits import labelled_employees

KEY = "employee_number"


def _load_labelled_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_employees(load(spark, data_dir, "employee_master"))


def _master_and_output_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "employee_master"), unique_checkpoint_path(
        spark, "model"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled employees to an exact 80/20 train/test split, stratified by label."""
    return with_split(
        _load_labelled_employees(spark, data_dir).select(KEY, "label"), KEY
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled employees to five equal-sized folds, stratified by label."""
    return with_folds(
        _load_labelled_employees(spark, data_dir).select(KEY, "label"), KEY
    )


def fit_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the medians, means, standard deviations and categories used to preprocess the base features."""
    terms = fit_term_table(
        _load_labelled_employees(spark, data_dir), training.BASE_FEATURES
    )
    return terms.select(
        "term", "feature", "category", "fill_value", "center", "spread", "share"
    )


def fit_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the primary model, a class-balanced regularised logistic regression, and return its weights."""
    return training.train_logistic(spark, *_master_and_output_paths(spark, data_dir))


def tune_logistic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a random search over 20 regularisation settings, scored by five-fold cross-validated ROC-AUC."""
    return training.tune_logistic(spark, *_master_and_output_paths(spark, data_dir))


def train_parity_constrained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores from models trained with and without a demographic parity constraint on marital status."""
    return training.train_with_parity(spark, *_master_and_output_paths(spark, data_dir))


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-balanced decision tree and score every labelled employee."""
    return training.train_trees(spark, *_master_and_output_paths(spark, data_dir), TREE)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the challenger model, a 370-tree random forest, and score every labelled employee."""
    return training.train_trees(
        spark, *_master_and_output_paths(spark, data_dir), FOREST
    )


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train class-balanced gradient-boosted trees and score every labelled employee."""
    return training.train_trees(
        spark, *_master_and_output_paths(spark, data_dir), BOOSTED
    )


def train_select_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline and tuned test metrics for four model families, with the best model flagged."""
    return training.train_and_promote(
        spark,
        table_path(data_dir, "employee_raw"),
        unique_checkpoint_path(spark, "selection"),
    )


def explain_and_audit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the primary model, write the audit reports and return the fairness audit."""
    return explain_and_audit(
        spark,
        table_path(data_dir, "employee_raw"),
        unique_checkpoint_path(spark, "audit"),
    )


def compare_audited_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every modeling row with both audited models and report whether the challenger wins on the test set."""
    return compare_models(
        spark,
        table_path(data_dir, "employee_raw"),
        unique_checkpoint_path(spark, "comparison"),
    )


def retrain_on_exit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every uploaded employee with the saved model and with one retrained on their exit outcomes."""
    paths = [
        table_path(data_dir, name)
        for name in ("employee_batches", "exit_records", "linear_model")
    ]
    return retrain_on_outcomes(
        spark, *paths, unique_checkpoint_path(spark, "retraining")
    )


def raw_to_risk_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the raw file and return the 50 highest-risk current employees with their risk factors."""
    return build_risk_list(
        spark,
        table_path(data_dir, "employee_raw"),
        unique_checkpoint_path(spark, "risk-list"),
    )
