"""Train class-balanced tree models and convert them to node tables. Uses Spark ML except for large forests and trees."""

import math
import random
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Literal, get_args

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.functions.draws import DEFAULT_SEED
from holdfast.functions.values import lookup_number
from holdfast.models.balance import balanced_weight, label_counts
from holdfast.models.encoding import NUMBER, Term, group_by_feature
from holdfast.models.forest_branches import grow_deep_trees
from holdfast.models.forest_levels import (
    bin_rows,
    grow_forest,
    build_growth_config,
    finalize_nodes,
)
from holdfast.models.trees import LEAF, MAX_NODES, BoostedTrees, Forest, ForestTable
from holdfast.operators.parallel import run_concurrently
from holdfast.sources.tables import collect_bounded
from holdfast.sources.workspace import cached, checkpoint, unique_checkpoint_path

TreeFamily = Literal["tree", "forest", "boosted"]
TREE, FOREST, BOOSTED = TREE_FAMILIES = get_args(TreeFamily)
# Maximum tree depth supported by Spark ML.
MAX_DEPTH = 30
# Spark ML samples per task, so the task count must depend only on the row count for training to be reproducible.
MIN_ROWS_PER_TASK = 8_000
MAX_ROWS_PER_TASK = 250_000
USUAL_TASKS = 64
# Boosting runs one job per level of each tree, so fewer tasks per job reduce overhead on large datasets.
MIN_BOOSTED_ROWS_PER_TASK = 40_000
# Spark ML's bookkeeping is single-threaded per fit, so forests are trained as concurrent batches of trees (groves).
TREES_PER_GROVE = 50
# From this row count on, Spark ML's per-row, per-tree cost dominates, so forests are grown level-wise instead.
# That stores one byte per row and term, so it is unsuitable for wide data. Deeper trees are finished branch by branch.
MIN_LEVELWISE_ROWS = 100_000
MAX_LEVELWISE_TERMS = 512
MAX_LEVELWISE_DEPTH = 12

_ROUNDING_NOISE = 1e-12


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a decision tree, random forest or gradient-boosted model."""

    family: TreeFamily
    max_depth: int
    n_trees: int = 1
    min_leaf: int = 1
    min_split: int = 2
    learning_rate: float | None = None


# Per-family defaults used outside hyperparameter search. The forest is the challenger to the primary model.
STANDARD_SETTINGS = {
    TREE: TreeSettings(TREE, max_depth=6, min_leaf=19),
    FOREST: TreeSettings(FOREST, max_depth=9, n_trees=370, min_leaf=4),
    BOOSTED: TreeSettings(BOOSTED, max_depth=3, n_trees=100, learning_rate=0.1),
}


def _compute_node_depths(nodes: pd.DataFrame) -> np.ndarray:
    depths = np.zeros(len(nodes), dtype=np.int32)
    is_split = is_parent = nodes["kind"] != LEAF
    while is_parent.any():
        is_child = nodes["node_id"].isin(
            nodes.loc[is_parent, ["left_id", "right_id"]].to_numpy().ravel()
        )
        depths += is_child.to_numpy()
        is_parent = is_child & is_split
    return depths


def _with_split_features(nodes: pd.DataFrame, terms: Sequence[Term]) -> pd.DataFrame:
    term_lookup = pd.DataFrame([*terms, Term(LEAF, "")])[
        ["kind", "feature", "category", "fill_value"]
    ]
    nodes = nodes.join(term_lookup, on="term")
    return nodes.assign(
        threshold=nodes["threshold"].where(nodes["kind"] == NUMBER, 0.0)
    )


def _annotate_nodes(nodes: pd.DataFrame, terms: Sequence[Term]) -> pd.DataFrame:
    """Add each node's depth and the split feature details for its ``term``."""
    nodes = _with_split_features(nodes, terms)
    return nodes.assign(node_depth=_compute_node_depths(nodes))


@dataclass(frozen=True)
class TreeTrainer:
    """Fits multiple tree models on the same prepared training data."""

    design: DataFrame
    terms: Sequence[Term]
    seed: int

    def fit(self, settings: TreeSettings) -> Forest | BoostedTrees:
        """Train a model with the given settings."""
        if settings.family == BOOSTED:
            return BoostedTrees(self._boosted_nodes(settings))
        batch_jobs = [
            partial(self._grove_nodes, settings, i)
            for i in range(0, settings.n_trees, TREES_PER_GROVE)
        ]
        forest = Forest(
            pd.concat(run_concurrently(self.design.sparkSession, batch_jobs))
        )
        return forest.pruned(settings.n_trees, settings.max_depth, settings.min_split)

    def _grove_nodes(self, settings: TreeSettings, tree_offset: int) -> pd.DataFrame:
        """Fit a batch of trees and return their nodes. A decision tree is a one-tree forest using all rows and terms.

        Regression on a 0/1 label picks the same splits as Gini impurity. The classifier would also merge
        sibling leaves that predict the same class, losing the risk differences needed for ranking.
        """
        is_forest = settings.family == FOREST
        model = RandomForestRegressor(
            weightCol="weight",
            numTrees=min(settings.n_trees - tree_offset, TREES_PER_GROVE),
            bootstrap=is_forest,
            featureSubsetStrategy="sqrt" if is_forest else "all",
            cacheNodeIds=is_forest,
            minInfoGain=_ROUNDING_NOISE,
            seed=random.Random(f"{self.seed}/{tree_offset}").getrandbits(31),
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_leaf,
        ).fit(self.design)
        risk = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0))
        return self._nodes(model, risk.alias(Forest.value_column), tree_offset)

    def _boosted_nodes(self, settings: TreeSettings) -> pd.DataFrame:
        model = GBTClassifier(
            weightCol="weight",
            maxIter=settings.n_trees,
            stepSize=settings.learning_rate,
            seed=self.seed,
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_leaf,
        ).fit(self.design)
        # Spark ML gives the first tree full weight, and its margin is half the log-odds.
        weight = F.when(F.col("tree") == 0, 1.0).otherwise(settings.learning_rate)
        return self._nodes(
            model, (2 * weight * F.col("prediction")).alias(BoostedTrees.value_column)
        )

    def _nodes(
        self, model: MLWritable, value: Column, tree_offset: int = 0
    ) -> pd.DataFrame:
        """Save a Spark ML ensemble, read back its nodes and annotate them with their split features."""
        spark = self.design.sparkSession
        path = unique_checkpoint_path(spark, "trees")
        model.save(path)
        saved_df = (
            spark.read.parquet(f"{path}/data")
            .toDF("tree", "node")
            .select("tree", "node.*")
        )
        tree_id = F.col("tree").cast("long") + tree_offset + 1
        is_split = F.col("leftChild") >= 0

        def global_node_id(local_id: str) -> Column:
            return F.shiftleft(tree_id, 32) + F.when(
                is_split, F.col(local_id)
            ).otherwise(F.col("id"))

        nodes_df = saved_df.where(F.col("rawCount") > 0).select(
            global_node_id("id").alias("node_id"),
            tree_id.alias("tree_id"),
            global_node_id("leftChild").alias("left_id"),
            global_node_id("rightChild").alias("right_id"),
            F.col("rawCount").alias("cover"),
            F.when(is_split, F.col("split.featureIndex"))
            .otherwise(len(self.terms))
            .alias("term"),
            F.get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
            value,
        )
        return _annotate_nodes(
            collect_bounded(nodes_df, MAX_NODES, "The tree model").to_pandas(),
            self.terms,
        )


def _with_feature_vectors(rows: DataFrame, terms: Sequence[Term]) -> DataFrame:
    """Assemble the terms into a ``features`` vector, which is sparse when most category indicators are zero."""
    inputs, one_hot_cols = {}, {}
    for feature, feature_terms in group_by_feature(terms).items():
        if feature_terms[0].kind == NUMBER:
            inputs[feature] = feature_terms[0].raw().alias(feature)
        else:
            # The encoder drops the last index, which is reserved for null and unseen categories.
            index = F.coalesce(
                lookup_number(
                    F.col(feature), {t.category: i for i, t in enumerate(feature_terms)}
                ),
                F.lit(len(feature_terms)),
            )
            inputs[feature] = index.alias(
                feature,
                metadata={
                    "ml_attr": {"type": "nominal", "num_vals": len(feature_terms) + 1}
                },
            )
            one_hot_cols[feature] = f"_{feature}_indicators"
    rows = rows.select("label", *inputs.values())
    if one_hot_cols:
        rows = (
            OneHotEncoder(
                inputCols=list(one_hot_cols), outputCols=list(one_hot_cols.values())
            )
            .fit(rows)
            .transform(rows)
        )
    input_cols = [one_hot_cols.get(feature, feature) for feature in inputs]
    return VectorAssembler(inputCols=input_cols, outputCol="features").transform(rows)


@contextmanager
def tree_trainer(
    rows: DataFrame,
    terms: Sequence[Term],
    key: str,
    seed: int = DEFAULT_SEED,
    rows_per_task: int = MIN_ROWS_PER_TASK,
) -> Iterator[TreeTrainer]:
    """Yield a trainer for ``rows``, which must contain the terms' features and a 0/1 ``label``.

    Numeric features are imputed but not standardised: trees are scale-invariant, and thresholds stay
    in the original units. Spark ML samples by position, so rows are first partitioned and sorted by ``key``
    to make the model independent of the input layout and cluster size.
    """
    counts = label_counts(rows)
    n_rows, terms = sum(counts.values()), [
        term for group in group_by_feature(terms).values() for term in group
    ]
    n_tasks = max(
        min(n_rows // rows_per_task, USUAL_TASKS), math.ceil(n_rows / MAX_ROWS_PER_TASK)
    )
    columns = [
        F.col("features").alias(
            "features", metadata={"ml_attr": {"num_attrs": len(terms)}}
        ),
        F.col("label")
        .cast("double")
        .alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}),
        balanced_weight(counts).alias("weight"),
    ]
    partitioned_df = (
        rows.select(key, "label", *group_by_feature(terms))
        .repartition(n_tasks, key)
        .sortWithinPartitions(key)
    )
    with cached(
        checkpoint(_with_feature_vectors(partitioned_df, terms).select(columns))
    ) as train_df:
        yield TreeTrainer(train_df, terms, seed)


def _fit_deep_forest(
    rows: DataFrame,
    terms: Sequence[Term],
    settings: TreeSettings,
    key: str,
    counts: dict[int, int],
    seed: int,
) -> ForestTable:
    n_rows = sum(counts.values())
    schema = to_arrow_schema(Forest.schema)
    blocks, edges = bin_rows(rows, terms, key, n_rows)
    config = build_growth_config(
        edges,
        counts,
        settings.min_leaf,
        settings.min_split,
        settings.family == FOREST,
        seed,
    )

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes in (batch.to_pandas() for batch in batches):
            annotated = _with_split_features(
                finalize_nodes(nodes, edges, config.weights), terms
            ).assign(node_depth=nodes["depth"])
            yield pa.RecordBatch.from_pandas(annotated, schema, preserve_index=False)

    nodes = grow_deep_trees(
        blocks, config, n_rows, settings.n_trees, settings.max_depth
    ).coalesce(USUAL_TASKS)
    return ForestTable(
        nodes.mapInArrow(annotate_batches, Forest.schema), settings.n_trees
    )


def fit_trees(
    rows: DataFrame,
    terms: Sequence[Term],
    settings: TreeSettings,
    key: str,
    seed: int = DEFAULT_SEED,
) -> Forest | BoostedTrees:
    """Train a class-balanced tree model."""
    counts = label_counts(rows)
    size_limits = (settings.n_trees, settings.max_depth)
    is_large = all(counts.values()) and sum(counts.values()) >= MIN_LEVELWISE_ROWS
    if (
        is_large
        and settings.family != BOOSTED
        and 0 < len(terms) <= MAX_LEVELWISE_TERMS
    ):
        if settings.max_depth > MAX_LEVELWISE_DEPTH:
            return _fit_deep_forest(rows, terms, settings, key, counts, seed)
        if settings.family == FOREST and settings.max_depth > 0:
            nodes = grow_forest(
                rows, terms, key, counts, *size_limits, settings.min_leaf, seed
            )
            return Forest(_annotate_nodes(nodes, terms)).pruned(
                *size_limits, settings.min_split
            )
    rows_per_task = (
        MIN_BOOSTED_ROWS_PER_TASK
        if is_large and settings.family == BOOSTED
        else MIN_ROWS_PER_TASK
    )
    with tree_trainer(rows, terms, key, seed, rows_per_task) as trainer:
        return trainer.fit(settings)
