"""Compare candidate models on their test metrics and select the best one."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.values import recode
from holdfast.models.search import FAMILIES, LOGISTIC
from holdfast.operators.metrics import evaluate
from holdfast.sources.workspace import checkpoint

CANDIDATE_KEY = ("stage", "model_name")
BASELINE, TUNED = STAGES = ("baseline", "tuned")
# Minimum test ROC-AUC for promotion; fixed before any results are seen.
PROMOTION_AUC_THRESHOLD = 0.70


def filter_by_split(df: DataFrame, data_split: str) -> DataFrame:
    """Return the rows in the given split (train or test)."""
    return df.filter(F.col("data_split") == data_split)


def get_primary_scores(scores_df: DataFrame) -> DataFrame:
    """Return the scores of the primary model, the tuned logistic regression."""
    return scores_df.filter(
        (F.col("stage") == TUNED) & (F.col("model_name") == LOGISTIC)
    )


def compute_candidate_metrics(
    scores_df: DataFrame, key: str = "employee_number"
) -> DataFrame:
    """Compute and checkpoint the test metrics, with one row per candidate."""
    return checkpoint(evaluate(filter_by_split(scores_df, "test"), CANDIDATE_KEY, key))


def evaluate_score_columns(
    scored_df: DataFrame, key: str, name_col: str, score_cols: Mapping[str, str]
) -> DataFrame:
    """Return one row of test metrics per score column of a labelled DataFrame, with its alias in ``name_col``."""
    aliased_cols = [F.col(column).alias(alias) for alias, column in score_cols.items()]
    test_df = filter_by_split(scored_df, "test").select(
        key, F.col("label").alias("actual"), *aliased_cols
    )
    return checkpoint(
        evaluate(
            test_df.unpivot([key, "actual"], list(score_cols), name_col, "risk_score"),
            [name_col],
            key,
        )
    )


def is_better(roc_auc: float | None, other_auc: float | None) -> bool:
    """Return whether ``roc_auc`` exceeds ``other_auc``, or False if either is None."""
    return None not in (roc_auc, other_auc) and roc_auc > other_auc


def compare_baseline_and_tuned(metrics_df: DataFrame) -> DataFrame:
    """Pivot baseline and tuned metrics into one row for each model family that has both."""
    agg_exprs = [
        F.max(F.when(F.col("stage") == stage, F.col(metric))).alias(f"{stage}_{metric}")
        for metric in ("accuracy", "roc_auc", "precision_at_20")
        for stage in STAGES
    ]
    pivoted_df = (
        metrics_df.groupBy("model_name")
        .agg(*agg_exprs)
        .dropna(subset=[f"{s}_accuracy" for s in STAGES])
    )
    return pivoted_df.withColumn(
        "roc_auc_improvement", F.col("tuned_roc_auc") - F.col("baseline_roc_auc")
    )


def select_best_candidate(
    metrics_df: DataFrame, threshold: float = PROMOTION_AUC_THRESHOLD
) -> DataFrame:
    """Return the candidate with the highest non-null ROC-AUC, if any, adding ``run_name`` and ``promoted``.

    Ties favour the simpler model: baseline before tuned, then the order of ``FAMILIES``.
    """
    family_order = recode(
        F.col("model_name"), {name: i for i, name in enumerate(FAMILIES)}, len(FAMILIES)
    )
    best_df = (
        metrics_df.dropna(subset="roc_auc")
        .orderBy(F.desc("roc_auc"), "stage", family_order, "model_name")
        .limit(1)
    )
    return best_df.withColumns(
        {
            "run_name": F.concat_ws("_", *CANDIDATE_KEY),
            "promoted": F.col("roc_auc") >= threshold,
        }
    )
