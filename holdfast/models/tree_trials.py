"""Cross-validate tree hyperparameters in a single Spark job, with one trial per candidate and fold.

Spark ML runs one job per tree level, or tens of thousands per search. A bounded sample is enough to rank
candidates, so Spark bins the sample per fold and distributes it to tasks that run the trials in parallel.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.matrices import to_matrix
from holdfast.functions.values import number
from holdfast.models.tree_growth import (
    N_BINS,
    ExhaustiveSplitter,
    BinnedFeatures,
    RandomSubsetSplitter,
    fit_predict_tree,
)
from holdfast.models.tree_training import FOREST, TREE, TreeSettings
from holdfast.schemas import numeric_columns, text_columns

# Reserved for final model fits, whose many small jobs would otherwise queue behind the entire search.
SPARE_CORES = 1


def bin_features_by_fold(
    df: DataFrame, features: Sequence[str], key: str, n_folds: int
) -> DataFrame:
    """Return each row once per ``held_out`` fold, with quantile-binned ``numbers`` and hashed ``categories``.

    Imputation medians and bins are learned from the training folds only. Null categories are encoded as 0.
    """
    schema = df.select(*features).schema
    hashes = [
        F.when(F.isnull(name), 0).otherwise(F.xxhash64(name))
        for name in text_columns(schema)
    ]
    values = F.array(*map(number, numeric_columns(schema))).cast("array<double>")
    categories = F.array(*hashes).cast("array<long>").alias("categories")
    df = df.select(
        F.col(key).alias("key"), "label", "fold", values.alias("values"), categories
    )
    df = df.withColumn("held_out", F.explode(F.sequence(F.lit(1), F.lit(n_folds))))

    window = Window.partitionBy("held_out", "position")
    is_train = F.col("fold") != F.col("held_out")
    quantile_rank = F.count_if(is_train).over(window.orderBy("value")) / (
        F.count_if(is_train).over(window) + 1
    )
    numeric_bins_df = (
        df.select(
            "held_out",
            "key",
            "fold",
            F.posexplode_outer("values").alias("position", "value"),
        )
        .withColumn(
            "value",
            F.coalesce(
                "value", F.median(F.when(is_train, F.col("value"))).over(window)
            ),
        )
        .withColumn("bin", F.floor(N_BINS * quantile_rank).cast("byte"))
        .groupBy("held_out", "key")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "bin")))["bin"].alias(
                "numbers"
            )
        )
    )
    base_df = df.select(
        "held_out", "key", "label", is_train.alias("is_fitted"), "categories"
    )
    return base_df.join(numeric_bins_df, ["held_out", "key"])


def _build_binned_features(
    numeric_bins: np.ndarray, categories: np.ndarray
) -> BinnedFeatures:
    columns, terms, offset = [], [], 1
    for col_index, values in enumerate([*numeric_bins.T, *categories.T]):
        levels, codes = np.unique(values, return_inverse=True)
        if col_index < numeric_bins.shape[1]:
            columns.append(offset + codes)
            terms.append((col_index, offset, offset + len(levels) - 1))
        else:
            columns.append(np.where(values == 0, 0, offset + codes))
            terms += [
                (col_index, offset + code, offset + code)
                for code in np.flatnonzero(levels)
            ]
        offset += len(levels)
    return BinnedFeatures(np.array(columns, np.int32), np.array(terms))


def _fit_predict_ranking_scores(
    data: BinnedFeatures,
    label: np.ndarray,
    train_mask: np.ndarray,
    settings: TreeSettings,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit a class-balanced model on the ``train_mask`` rows and return raw scores that rank all rows by risk."""
    weight = (train_mask.sum() / np.maximum(2 * np.bincount(label, train_mask, 2), 1))[
        label
    ]
    limits = settings.max_depth, settings.min_leaf, settings.min_split
    if settings.family == FOREST:
        random_splitter = RandomSubsetSplitter(data, rng)
        bootstraps = (rng.poisson(train_mask) for _ in range(settings.n_trees))
        predictions = (
            fit_predict_tree(data, random_splitter, label, weight, counts, *limits)
            for counts in bootstraps
            if counts.any()
        )
        return sum(predictions, np.zeros(len(label)))
    splitter = ExhaustiveSplitter(data)
    signed_label = 2 * label - 1
    if settings.family == TREE:
        return fit_predict_tree(data, splitter, label, weight, train_mask, *limits)
    margin = fit_predict_tree(data, splitter, signed_label, weight, train_mask, *limits)
    for _ in range(settings.n_trees - 1):
        residual = 2 * (signed_label - np.tanh(margin))
        margin += settings.learning_rate * fit_predict_tree(
            data, splitter, residual, weight, train_mask, *limits
        )
    return margin


def compute_held_out_scores(
    binned_df: DataFrame, candidates: Sequence[TreeSettings], n_folds: int, seed: int
) -> DataFrame:
    """Return each row's ``fold``, ``actual`` label and out-of-fold ``risk_score`` for each candidate ``position``."""

    def run_trial(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("key").combine_chunks().to_batches()[0]
        candidate_index = rows["position"][0].as_py()
        fold = rows["fold"][0].as_py()
        data = _build_binned_features(
            to_matrix(rows["numbers"]), to_matrix(rows["categories"])
        )
        train_mask = np.array(rows["is_fitted"])
        rng = np.random.default_rng([abs(seed), candidate_index, fold])
        scores = _fit_predict_ranking_scores(
            data,
            rows["actual"].to_numpy(),
            train_mask,
            candidates[candidate_index],
            rng,
        )
        scored = pa.table(rows.select(["position", "fold", "actual"])).append_column(
            "risk_score", [scores]
        )
        return scored.filter(~train_mask)

    trials_df = binned_df.withColumnsRenamed({"held_out": "fold", "label": "actual"})
    trials_df = trials_df.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.lit(len(candidates) - 1)))
    )
    n_cores = binned_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(len(candidates) * n_folds, max(n_cores - SPARE_CORES, 1))
    # Assign trials round-robin by descending cost to balance the load. Results do not depend on the partitioning.
    cost_ranks = np.argsort(
        np.argsort([-settings.n_trees * settings.max_depth for settings in candidates])
    ).tolist()
    trials_df = trials_df.withColumn(
        "task", F.lit(cost_ranks)[F.col("position")] * n_folds + F.col("fold")
    )
    grouped_trials = trials_df.repartitionById(n_tasks, "task").groupBy("task")
    return grouped_trials.applyInArrow(
        run_trial, "position int, fold int, actual int, risk_score double"
    )
