"""Job that explains the models, audits their fairness and publishes the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import schemas
from holdfast.functions.draws import DEFAULT_SEED
from holdfast.models import explanations
from holdfast.models.encoding import fit_terms
from holdfast.models.linear import LinearModel
from holdfast.models.logistic import fit_logistic
from holdfast.models.selection import filter_by_split, is_better, evaluate_score_columns
from holdfast.models.storage import save_model
from holdfast.models.tree_training import FOREST, STANDARD_SETTINGS, fit_trees
from holdfast.models.trees import Forest
from holdfast.operators import fairness, thresholds
from holdfast.operators.fairness import MITIGATED_ATTRIBUTE, SENSITIVE_ATTRIBUTES
from holdfast.operators.parallel import run_concurrently, spread
from holdfast.operators.sampling import with_split
from holdfast.plans.cleaning import prepare_modeling_rows
from holdfast.session import compiled_projections
from holdfast.sources import reports
from holdfast.sources.tables import write_csv, write_table, write_text
from holdfast.sources.workspace import checkpoint, materialize

CASE_NARRATIVES = "case_studies.txt"
DEPENDENCE = "dependence.csv"
PARITY_RULES = "parity_rules.parquet"
KEY = "record_id"
ROLES = {"logistic": "primary", "forest": "challenger"}


def publish_case_studies(
    records: DataFrame, model: LinearModel, output_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write the case studies as CSV and as text, and return one row per case and reason."""
    cases = checkpoint(explanations.case_studies(records, model, KEY, seed))
    case_text = F.format_string("Case %d (%s)\n%s\n", "case_no", "tag", "narrative")
    write_text(cases, "case_no", case_text, f"{output_dir}/{CASE_NARRATIVES}")
    reasons = explanations.explode_reasons(
        cases, ["case_no", KEY, "tag", "risk_score", "actual", "predicted"]
    )
    return reports.publish_report(reasons, reports.EXPLANATIONS, output_dir)


def save_parity_rules(scores: DataFrame, output_dir: str) -> DataFrame:
    """Fit the marital-status parity rules on the training scores and save them for use in scoring."""
    rules = thresholds.fit_parity_rules(
        filter_by_split(scores, "train"), MITIGATED_ATTRIBUTE
    )
    return write_table(rules, f"{output_dir}/{PARITY_RULES}")


def publish_mitigation(
    scores: DataFrame, key_col: str, output_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit parity rules on the training scores and report their effect on the test set's parity gap and accuracy."""
    rules = save_parity_rules(scores, output_dir)
    flags = thresholds.apply_rules(
        filter_by_split(scores, "test"), rules, MITIGATED_ATTRIBUTE, key_col, seed
    )
    return reports.publish_report(
        fairness.compare_mitigation(flags, MITIGATED_ATTRIBUTE),
        reports.MITIGATION,
        output_dir,
    )


def _publish_model_explanations(
    test: DataFrame, model: LinearModel | Forest, name: str, output_dir: str
) -> None:
    save_model(test.sparkSession, model, f"{output_dir}/{name}_model.parquet")
    write_csv(
        explanations.compute_feature_importance(test, model).orderBy("abs_rank"),
        f"{output_dir}/{name}_importance.csv",
    )


def _fit_models(
    spark: SparkSession, input_path: str, output_dir: str, seed: int
) -> tuple[DataFrame, LinearModel, Forest]:
    """Return the split dataset and the primary and challenger models fitted on its training set."""
    dataset = with_split(
        prepare_modeling_rows(spark, input_path, output_dir), "row_no", seed
    )
    dataset = dataset.withColumnRenamed("row_no", KEY).withColumn(
        "actual", F.col("label")
    )
    train = filter_by_split(dataset, "train")
    terms = fit_terms(train, schemas.FEATURES.names)
    settings = STANDARD_SETTINGS[FOREST]
    fit_steps = [
        lambda: fit_logistic(train, terms).model,
        lambda: fit_trees(train, terms, settings, KEY, seed),
    ]
    return dataset, *run_concurrently(spark, fit_steps)


def _score_with_both_models(
    dataset: DataFrame, primary: LinearModel, challenger: Forest
) -> DataFrame:
    score_cols = {
        "primary_score": primary.probability(),
        "challenger_score": challenger.probability(),
    }
    return checkpoint(
        spread(dataset)
        .withColumns(score_cols)
        .select(KEY, "label", "data_split", *score_cols)
    )


def _publish_model_metrics(scored: DataFrame, output_dir: str) -> DataFrame:
    metrics = evaluate_score_columns(
        scored,
        KEY,
        "model_name",
        {name: f"{role}_score" for name, role in ROLES.items()},
    )
    return reports.publish_report(metrics, reports.MODEL_QUALITY, output_dir)


def compare_models(
    spark: SparkSession, input_path: str, output_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Evaluate the audit's primary and challenger models on the same test set and write the metrics.

    Returns every modeling row with both scores, both models' test accuracy and ROC-AUC, and
    ``challenger_wins``: whether the forest has a strictly higher test ROC-AUC than the logistic model.
    """
    with compiled_projections(spark):
        scored = _score_with_both_models(
            *_fit_models(spark, input_path, output_dir, seed)
        )
    metrics_by_role = {
        ROLES[row.model_name]: row
        for row in _publish_model_metrics(scored, output_dir).collect()
    }
    metric_cols = {
        f"{role}_{metric}": F.lit(metrics_by_role[role][metric]).cast("double")
        for metric in ("accuracy", "roc_auc")
        for role in ROLES.values()
    }
    metric_cols["challenger_wins"] = F.lit(
        is_better(
            metrics_by_role["challenger"].roc_auc, metrics_by_role["primary"].roc_auc
        )
    )
    return scored.withColumnRenamed(KEY, "row_no").withColumns(metric_cols)


def explain_and_audit(
    spark: SparkSession, input_path: str, output_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit, compare and explain the primary and challenger models, audit and mitigate bias, and write all reports.

    ``input_path`` is the raw or the cleaned employee table. Returns the fairness audit of the primary
    model on the test set.
    """
    dataset, model, forest = _fit_models(spark, input_path, output_dir, seed)
    test = filter_by_split(dataset, "test")
    risk = model.probability().alias("risk_score")
    scores = materialize(
        dataset.select(KEY, "data_split", "actual", *SENSITIVE_ATTRIBUTES, risk)
    )
    steps = [
        lambda: reports.publish_report(
            fairness.audit(filter_by_split(scores, "test")),
            reports.FAIRNESS,
            output_dir,
        ),
        lambda: publish_mitigation(scores, KEY, output_dir, seed),
        lambda: publish_case_studies(test, model, output_dir, seed),
        lambda: write_csv(
            explanations.dependence(test, model), f"{output_dir}/{DEPENDENCE}"
        ),
        lambda: _publish_model_metrics(
            _score_with_both_models(test, model, forest), output_dir
        ),
        lambda: _publish_model_explanations(test, model, "logistic", output_dir),
        lambda: _publish_model_explanations(spread(test), forest, "forest", output_dir),
    ]
    return run_concurrently(spark, steps)[0]
