"""Evaluation metrics for risk scores. Inputs have a ``risk_score`` and a 0/1 ``actual``; results are per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.risk import predicted
from holdfast.functions.values import ratio_or_zero
from holdfast.operators.ordering import running_totals, top_per_group

TOP_K = (20, 30, 50)
METRICS = [
    "accuracy",
    "precision",
    "recall",
    "f1",
    "roc_auc",
    *[f"{metric}_at_{k}" for metric in ("precision", "recall") for k in TOP_K],
]


def _outcome_counts(df: DataFrame, group_cols: Sequence[str | Column]) -> DataFrame:
    is_positive = F.col("actual") == 1
    return df.groupBy(*group_cols).agg(
        F.count_if(is_positive).alias("pos"), F.count_if(~is_positive).alias("neg")
    )


def _ranked_scores(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return outcome counts per distinct score, with the number of lower-scoring negatives."""
    return running_totals(
        _outcome_counts(df, [*group_cols, "risk_score"]),
        group_cols,
        ["risk_score"],
        ["neg"],
    )


def _concordant_pair_fraction(tie_weight: float) -> Column:
    """Return the fraction of positive-negative pairs ranked correctly, counting each tie as ``tie_weight``."""
    # Pair counts overflow 64 bits at a few billion rows; decimals keep them exact.
    positives = F.col("pos").cast("decimal(17,0)")
    doubled_concordance = 2 * F.col("neg_before") + round(2 * tie_weight) * F.col("neg")
    n_pairs = F.sum(positives) * F.sum("neg")
    return F.try_divide(
        F.sum(positives * doubled_concordance).cast("double"),
        2 * n_pairs.cast("double"),
    )


def _confusion_aggregates(is_flagged: Column) -> list[Column]:
    def sum_where(outcome_col: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(outcome_col)).otherwise(0))

    tp = sum_where("pos", is_flagged)
    fp = sum_where("neg", is_flagged)
    fn = sum_where("pos", ~is_flagged)
    tn = sum_where("neg", ~is_flagged)
    metrics = {
        "tp": tp,
        "fp": fp,
        "fn": fn,
        "tn": tn,
        "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }
    return [metric.alias(name) for name, metric in metrics.items()]


def _count_top_k_hits(
    df: DataFrame, group_cols: Sequence[str], key_col: str, k_values: Sequence[int]
) -> DataFrame:
    """Count the positives in each group's top K scores as ``hits_K``, breaking ties by ascending key."""
    scores = df.select(*group_cols, key_col, "risk_score", "actual")
    top_scores = top_per_group(
        scores, group_cols, [F.desc("risk_score"), key_col], max(k_values), "rank"
    )
    hits = [
        F.count_if((F.col("rank") <= k) & (F.col("actual") == 1)).alias(f"hits_{k}")
        for k in k_values
    ]
    return top_scores.groupBy(*group_cols).agg(*hits)


def confusion(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1. Division by zero returns 0."""
    counts = _outcome_counts(
        df, [*group_cols, predicted(F.col("risk_score")).alias("flag")]
    )
    return counts.groupBy(*group_cols).agg(*_confusion_aggregates(F.col("flag") == 1))


def roc_auc(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC-AUC, counting ties as 0.5. The result is null if either class is absent."""
    return (
        _ranked_scores(df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("pos").alias("n_positive"),
            F.sum("neg").alias("n_negative"),
            _concordant_pair_fraction(0.5).alias("roc_auc"),
        )
    )


def roc_auc_bounds(
    df: DataFrame, group_cols: Sequence[str], n_bins: int = 4096
) -> DataFrame:
    """Approximate ROC-AUC from a histogram of scores in [0, 1], with bounds on the exact value.

    Only pairs in the same bin have an unknown order. The lower bound counts them all as discordant,
    and the upper bound as concordant.
    """
    counts = _outcome_counts(
        df, [*group_cols, F.floor(F.col("risk_score") * n_bins).alias("bin")]
    )
    neg_before = F.sum("neg").over(
        Window.partitionBy(*group_cols).orderBy("bin")
    ) - F.col("neg")
    return (
        counts.withColumn("neg_before", neg_before)
        .groupBy(*group_cols)
        .agg(
            F.sum(F.col("pos") + F.col("neg")).alias("n_rows"),
            _concordant_pair_fraction(0.5).alias("approx_auc"),
            _concordant_pair_fraction(0).alias("auc_low"),
            _concordant_pair_fraction(1).alias("auc_high"),
        )
    )


def precision_recall_at(
    df: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    k_values: Sequence[int] = TOP_K,
) -> DataFrame:
    """Compute precision and recall per group and ``k``. Precision divides by ``k`` even if the group is smaller."""
    hits = _count_top_k_hits(df, group_cols, key_col, k_values).join(
        _outcome_counts(df, group_cols), list(group_cols)
    )
    hits_per_k = F.array(
        *[
            F.struct(F.lit(k).alias("k"), F.col(f"hits_{k}").alias("hits"))
            for k in k_values
        ]
    )
    return hits.select(*group_cols, "pos", F.inline(hits_per_k)).select(
        *group_cols,
        "k",
        "hits",
        (F.col("hits") / F.col("k")).alias("precision_at_k"),
        F.try_divide("hits", "pos").alias("recall_at_k"),
    )


def evaluate(df: DataFrame, group_cols: Sequence[str], key_col: str) -> DataFrame:
    """Compute all :data:`METRICS` in two passes over the scores, returning one row per group."""
    overall = (
        _ranked_scores(df, group_cols)
        .groupBy(*group_cols)
        .agg(
            *_confusion_aggregates(predicted(F.col("risk_score")) == 1),
            _concordant_pair_fraction(0.5).alias("roc_auc"),
            F.sum(F.col("pos") + F.col("neg")).alias("n_rows"),
            F.sum("pos").alias("n_positive"),
        )
    )
    precision = {f"precision_at_{k}": F.col(f"hits_{k}") / k for k in TOP_K}
    recall = {f"recall_at_{k}": F.try_divide(f"hits_{k}", "n_positive") for k in TOP_K}
    joined = overall.join(
        _count_top_k_hits(df, group_cols, key_col, TOP_K), list(group_cols)
    )
    return joined.withColumns(precision | recall).select(
        *group_cols, "n_rows", "n_positive", *METRICS
    )
