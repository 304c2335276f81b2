import numpy as np
import pytest

from holdfast.models import forest_levels, tree_training
from holdfast.models.encoding import CATEGORY, NUMBER, Term
from holdfast.models.storage import load_model, save_model
from holdfast.models.tree_paths import build_padded_trees, leaf_sums
from holdfast.models.tree_training import FOREST, TreeSettings, fit_trees
from tests.support import to_pandas

TERMS = [
    Term(NUMBER, "age", fill_value=40.0),
    Term(NUMBER, "pay"),
    *[Term(CATEGORY, "team", name) for name in "01"],
]


@pytest.fixture(scope="module")
def rows(spark):
    employees_df = spark.range(6000).selectExpr(
        "id",
        "if(id % 50 = 0, null, 20 + pmod(xxhash64(id, 1), 40)) as age",
        "pmod(xxhash64(id, 2), 5) as pay",
        "nullif(string(pmod(xxhash64(id, 3), 3)), '2') as team",
    )
    risk_expr = "5 + if(age < 30, 35, 0) + if(team = '1', 25, 0)"
    return employees_df.selectExpr(
        "*", f"int(pmod(xxhash64(id, 4), 100) < {risk_expr}) as label"
    )


def test_large_dataset_uses_levelwise_training_and_approximates_spark_ml(
    spark, rows, monkeypatch, tmp_path
):
    settings = TreeSettings(FOREST, max_depth=4, n_trees=50, min_leaf=40)
    expected = fit_trees(rows, TERMS, settings, "id")
    monkeypatch.setattr(tree_training, "MIN_LEVELWISE_ROWS", 1000)
    monkeypatch.delattr(tree_training, "RandomForestRegressor")
    save_model(spark, fit_trees(rows, TERMS, settings, "id"), str(tmp_path))
    forest = load_model(spark, str(tmp_path))
    scores = to_pandas(
        rows.select(
            forest.probability().alias("own"), expected.probability().alias("expected")
        )
    )
    assert (scores.own - scores.expected).abs().mean() < 0.025

    nodes = forest.nodes
    splits = nodes[nodes.kind != "leaf"]
    cover = nodes.set_index("node_id").cover
    assert forest.n_trees == nodes.groupby("tree_id").node_risk.sum().nunique() == 50
    assert nodes.node_depth.max() == 4 and cover.min() >= 40
    assert (
        splits.cover
        == cover[splits.left_id].to_numpy() + cover[splits.right_id].to_numpy()
    ).all()
    np.testing.assert_allclose(
        nodes[nodes.node_depth == 0][["cover", "node_risk"]].mean(),
        [6000, 0.5],
        rtol=0.01,
    )


def test_levelwise_forest_is_independent_of_partitioning_with_null_and_duplicate_keys(
    rows, monkeypatch
):
    monkeypatch.setattr(tree_training, "MIN_LEVELWISE_ROWS", 1000)
    rows, settings = rows.selectExpr("*", "nullif(id % 7, 0) as key"), TreeSettings(
        FOREST, max_depth=2, n_trees=5
    )
    first, second = (
        fit_trees(rows.repartition(n), TERMS, settings, "key").nodes for n in (1, 5)
    )
    assert first.equals(second)


def test_trees_are_single_leaves_when_min_leaf_prevents_splits(rows, monkeypatch):
    monkeypatch.setattr(tree_training, "MIN_LEVELWISE_ROWS", 1000)
    forest = fit_trees(
        rows, TERMS, TreeSettings(FOREST, max_depth=3, n_trees=2, min_leaf=5000), "id"
    )
    assert list(forest.nodes.kind) == ["leaf", "leaf"]


def test_sibling_subtraction_and_bitwise_scoring_preserve_exact_results(
    rows, monkeypatch
):
    monkeypatch.setattr(tree_training, "MIN_LEVELWISE_ROWS", 1000)
    settings = TreeSettings(FOREST, max_depth=6, n_trees=6, min_leaf=60)
    with monkeypatch.context() as subtraction_patch:
        subtraction_patch.setattr(forest_levels, "MIN_ROWS_TO_SUBTRACT", 1)
        subtraction_patch.delattr(forest_levels, "_level_nodes")
        forest = fit_trees(rows, TERMS, settings, "id")
    monkeypatch.setattr(forest_levels, "MAX_SUBTRACTED_LEVELS", 0)
    assert forest.nodes.equals(fit_trees(rows, TERMS, settings, "id").nodes)
    x = np.random.default_rng(0).choice(
        [np.nan, np.inf, 0, 0.5, 1, 3, 25, 29.5, 55], size=(1003, len(TERMS))
    )
    np.testing.assert_array_equal(
        build_padded_trees(forest._arrays).leaf_sums(x), leaf_sums(forest._arrays, x)
    )
