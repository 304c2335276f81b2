import numpy as np
import pytest

from holdfast.models import forest_branches, storage, tree_training, trees
from holdfast.models.encoding import CATEGORY, NUMBER, Term
from holdfast.models.storage import load_model, save_model, with_saved_probability
from holdfast.models.tree_training import FOREST, TREE, TreeSettings, fit_trees
from tests.support import to_pandas

TERMS = [
    Term(NUMBER, "age", fill_value=30.0),
    Term(NUMBER, "pay"),
    *[Term(CATEGORY, "team", name) for name in "01"],
]


@pytest.fixture(scope="module")
def rows(spark):
    features_df = spark.range(3000).selectExpr(
        "id",
        "if(id % 50 = 0, null, 20 + pmod(xxhash64(id, 1), 25)) as age",
        "pmod(xxhash64(id, 2), 7) as pay",
        "nullif(string(pmod(xxhash64(id, 3), 3)), '2') as team",
    )
    return features_df.selectExpr(
        "*",
        "int(pmod(xxhash64(id, 4), 100) < 10 + if(age < 30, 35, 0) + 3 * pay) as label",
    )


def force_distributed_training(monkeypatch) -> None:
    monkeypatch.setattr(tree_training, "MIN_LEVELWISE_ROWS", 1000)
    monkeypatch.setattr(forest_branches, "BRANCH_ROWS", 1500)
    monkeypatch.delattr(tree_training, "RandomForestRegressor")


def test_distributed_deep_tree_matches_spark_ml(rows, monkeypatch):
    settings = TreeSettings(TREE, max_depth=13, min_leaf=3, min_split=12)
    expected = fit_trees(rows, TERMS, settings, "id")
    force_distributed_training(monkeypatch)
    tree = fit_trees(rows, TERMS, settings, "id")
    scores = to_pandas(
        rows.select(
            tree.probability().alias("own"), expected.probability().alias("expected")
        )
    )
    assert np.isclose(scores.own, scores.expected).mean() > 0.98
    assert tree.nodes.node_depth.max() == 13 and tree.nodes.cover.min() >= 3


def test_deep_forest_is_saved_and_scored_without_collecting_all_nodes(
    spark, rows, monkeypatch, tmp_path
):
    force_distributed_training(monkeypatch)
    settings = TreeSettings(FOREST, max_depth=30, n_trees=4)
    expected = fit_trees(rows, TERMS, settings, "id")
    splits = expected.nodes[expected.nodes.kind != "leaf"]
    cover = expected.nodes.set_index("node_id").cover
    assert (
        splits.cover
        == cover[splits.left_id].to_numpy() + cover[splits.right_id].to_numpy()
    ).all()
    assert len(cover) == 2 * len(splits) + 4

    with monkeypatch.context() as patch:
        patch.setattr(forest_branches, "CELLS_PER_TURN", 3 * 3000 * len(TERMS))
        patch.setattr(trees, "MAX_NODES", len(cover) - 1)
        for module in (trees, storage):
            patch.setattr(module, "NODES_PER_TURN", len(cover) // 3)
        save_model(
            spark, fit_trees(rows.repartition(5), TERMS, settings, "id"), str(tmp_path)
        )
        scored = with_saved_probability(rows.union(rows), str(tmp_path), "own")
    scores = to_pandas(scored.select("own", expected.probability().alias("expected")))
    np.testing.assert_allclose(scores.own, scores.expected, atol=1e-12)
    assert len(scores) == 6000 and load_model(spark, str(tmp_path)).nodes.equals(
        expected.nodes
    )
