"""Tree models stored as one table row per node, with preprocessing embedded in the nodes."""

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast import schemas
from holdfast.functions.matrices import map_to_arrays, map_to_scalars
from holdfast.functions.values import logistic
from holdfast.models.encoding import CATEGORY, Term
from holdfast.models.tree_paths import (
    NEGLIGIBLE,
    TreeNodes,
    build_padded_trees,
    leaf_sums,
    compute_shapley_values,
)
from holdfast.operators.reshape import stack
from holdfast.sources.tables import collect_bounded
from holdfast.sources.workspace import checkpoint

LEAF = "leaf"
MAX_NODES = 10_000_000
MAX_SHARED_BYTES = 512 << 20
MAX_GATHERED_CELLS = 3_000_000
NODES_PER_TURN = 1_000_000


class TreeEnsemble:
    """Base class for ensembles that combine leaf values into a probability.

    A numeric split sends a record left if its value (``fill_value`` when missing) is at most
    ``threshold``. A categorical split sends it right if its value equals ``category``.
    """

    schema: StructType
    value_column: str

    def __init__(self, nodes: pd.DataFrame) -> None:
        if nodes.empty:
            raise ValueError("A tree model needs at least one node")
        self.nodes = nodes[self.schema.names].sort_values(
            ["tree_id", "node_id"], ignore_index=True
        )
        self.n_trees = int((nodes["node_depth"] == 0).sum())

    @classmethod
    def from_table(cls, table: DataFrame) -> "TreeEnsemble":
        """Load a model from its node table."""
        return cls(collect_bounded(table, MAX_NODES, "The tree model").to_pandas())

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a node table."""
        return spark.createDataFrame(pa.Table.from_pandas(self.nodes), self.schema)

    def pruned(
        self, n_trees: int, max_depth: int, min_split: int = 0
    ) -> "TreeEnsemble":
        """Return the first ``n_trees`` trees, pruned at ``max_depth`` and at nodes with under ``min_split`` rows."""
        nodes = self.nodes[
            self.nodes["tree_id"].isin(self.nodes["tree_id"].unique()[:n_trees])
        ]
        is_split = (
            (nodes["kind"] != LEAF)
            & (nodes["node_depth"] < max_depth)
            & (nodes["cover"] >= min_split)
        )
        child_ids = pd.concat([nodes["left_id"][is_split], nodes["right_id"][is_split]])
        leaves = nodes[
            ~is_split & ((nodes["node_depth"] == 0) | nodes["node_id"].isin(child_ids))
        ]
        leaf_defaults = {
            "feature": "",
            "category": "",
            "threshold": 0.0,
            "fill_value": 0.0,
        }
        leaves = leaves.assign(
            kind=LEAF,
            left_id=leaves["node_id"],
            right_id=leaves["node_id"],
            **leaf_defaults,
        )
        return type(self)(pd.concat([nodes[is_split], leaves]))

    @cached_property
    def _tests(self) -> tuple[list[Term], np.ndarray]:
        """The distinct split terms (numeric features and single categories) and each node's index into them."""
        is_split = (self.nodes["kind"] != LEAF).to_numpy()
        splits_by_term = self.nodes[is_split].groupby(["kind", "feature", "category"])
        term_indices = np.zeros(len(self.nodes), dtype=np.intp)
        term_indices[is_split] = splits_by_term.ngroup()
        return [
            Term(*term_key) for term_key in splits_by_term.size().index
        ], term_indices

    @cached_property
    def _arrays(self) -> TreeNodes:
        nodes = self.nodes
        get_indices = pd.Index(self.nodes["node_id"]).get_indexer
        is_category = (nodes["kind"] == CATEGORY).to_numpy()
        return TreeNodes(
            roots=np.flatnonzero(nodes["node_depth"] == 0),
            children=np.column_stack(
                [get_indices(nodes["left_id"]), get_indices(nodes["right_id"])]
            ),
            input_row=2 * self._tests[1]
            + (nodes["fill_value"] > nodes["threshold"]).to_numpy(),
            threshold=np.where(is_category, 0.5, nodes["threshold"]),
            cover=nodes["cover"].to_numpy(dtype=float),
            value=nodes[self.value_column].to_numpy(),
            depth=int(nodes["node_depth"].max()),
        )

    @cached_property
    def _shared_arrays(self) -> Broadcast:
        """The node arrays, broadcast once per executor instead of being sent with every task."""
        n_bytes = sum(np.asarray(array).nbytes for array in self._arrays)
        if n_bytes > MAX_SHARED_BYTES:
            raise ValueError(
                f"The tree model takes {n_bytes:,} bytes, more than {MAX_SHARED_BYTES:,}"
            )
        return SparkSession.active().sparkContext.broadcast(tuple(self._arrays))

    @cached_property
    def _shared_full_trees(self) -> Broadcast | None:
        padded_trees = build_padded_trees(self._arrays)
        return padded_trees and SparkSession.active().sparkContext.broadcast(
            padded_trees
        )

    def _inputs(self) -> Column:
        """Return the split term values. Missing values are not imputed because each node has its own fill value."""
        values = [
            t.raw() if t.kind == CATEGORY else F.col(t.feature).cast("double")
            for t in self._tests[0]
        ]
        return F.array(*values).cast("array<double>")

    def _leaf_sum(self) -> Column:
        if padded_trees := self._shared_full_trees:
            return map_to_scalars(
                self._inputs(), lambda x: padded_trees.value.leaf_sums(x)
            )
        arrays = self._shared_arrays
        return map_to_scalars(
            self._inputs(), lambda x: leaf_sums(TreeNodes(*arrays.value), x)
        )


class BoostedTrees(TreeEnsemble):
    """Gradient-boosted trees whose leaf values sum to the log-odds of attrition."""

    schema = schemas.BOOSTED_NODES
    value_column = "node_log_odds"

    def probability(self) -> Column:
        """Return each row's attrition probability, which is never null."""
        return logistic(self._leaf_sum())


class Forest(TreeEnsemble):
    """One or more trees whose leaf probabilities are averaged."""

    schema = schemas.FOREST_NODES
    value_column = "node_risk"

    def probability(self) -> Column:
        """Return each row's attrition probability, which is never null."""
        return self._leaf_sum() / self.n_trees

    @property
    def features(self) -> list[str]:
        """The features that receive a contribution: the standard features plus any others used in a split."""
        return sorted(
            {*schemas.FEATURES.names, *(term.feature for term in self._tests[0])}
        )

    @property
    def base_value(self) -> float:
        """The mean training probability, used as the baseline for contributions."""
        leaves = self.nodes[self.nodes["kind"] == LEAF]
        cover_fractions = leaves["cover"] / leaves.groupby("tree_id")[
            "cover"
        ].transform("sum")
        return float(cover_fractions @ leaves["node_risk"]) / self.n_trees

    def contributions(self) -> Column:
        """Return an array of exact Shapley contributions to the probability, in :attr:`features` order."""
        arrays = self._shared_arrays
        features = self.features
        feature_indices = [features.index(term.feature) for term in self._tests[0]]
        averaging_matrix = np.eye(len(features))[feature_indices] / self.n_trees

        def compute_contributions(x: np.ndarray) -> np.ndarray:
            values = (
                compute_shapley_values(TreeNodes(*arrays.value), x) @ averaging_matrix
            )
            return np.where(np.abs(values) < NEGLIGIBLE, 0.0, values)

        # Deeper trees have larger lookup tables, so they need larger batches to amortise the cost.
        batch_size = min(
            128 << self._arrays.depth,
            MAX_GATHERED_CELLS // max(len(feature_indices), len(features)),
        )
        return map_to_arrays(self._inputs(), compute_contributions, batch_size)


class ForestTable(Forest):
    """A DataFrame-backed forest. Neither saving nor :meth:`with_probability` collects all nodes at once."""

    def __init__(self, table: DataFrame, n_trees: int) -> None:
        self._table, self.n_trees = table, n_trees

    @cached_property
    def nodes(self) -> pd.DataFrame:
        return Forest.from_table(self._table).nodes

    @classmethod
    def from_table(cls, table: DataFrame) -> "ForestTable":
        return cls(table, table.where(F.col("node_depth") == 0).count())

    def to_table(self, spark: SparkSession) -> DataFrame:
        return self._table

    def pruned(self, n_trees: int, max_depth: int, min_split: int = 0) -> TreeEnsemble:
        return Forest(self.nodes).pruned(n_trees, max_depth, min_split)

    def with_probability(self, df: DataFrame, name: str) -> DataFrame:
        """Add each row's attrition probability, evaluating the trees in batches to limit memory use."""
        df = checkpoint(df.withColumn("_row", F.monotonically_increasing_id()))
        tree_ids, node_counts = np.array(
            sorted(self._table.groupBy("tree_id").count().collect())
        ).T
        batch_ids = (node_counts.cumsum() - node_counts) // NODES_PER_TURN
        partial_sums = []
        for batch_id in np.unique(batch_ids):
            subforest = Forest.from_table(
                self._table.where(
                    F.col("tree_id").isin(tree_ids[batch_ids == batch_id].tolist())
                )
            )
            partial_sums.append(
                checkpoint(df.select("_row", subforest._leaf_sum().alias("part")))
            )
            subforest._shared_arrays.unpersist()
        # Sum in sorted order so the floating-point result is deterministic.
        total = F.aggregate(
            F.sort_array(F.collect_list("part")), F.lit(0.0), lambda acc, x: acc + x
        )
        means_df = (
            stack(partial_sums)
            .repartition("_row")
            .groupBy("_row")
            .agg((total / self.n_trees).alias(name))
        )
        return df.join(means_df.hint("merge"), "_row").drop("_row")
