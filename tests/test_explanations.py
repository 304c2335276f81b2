import gc
import math
import weakref
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from holdfast import schemas
from holdfast.models import explanations
from holdfast.models.trees import Forest
from holdfast.plans import audit
from holdfast.queries import explanations as queries
from holdfast.queries.scoring import load_records_and_linear_model, score_records_forest
from holdfast.sources import reports
from tests.support import (
    read_csv_parts,
    to_pandas,
    stored,
    df_from_dicts,
    read_text_parts,
)

KEY = "record_id"
SPLIT_FEATURES = [
    ("age", ""),
    ("job_level", ""),
    ("gender", "Male"),
    ("gender", "Female"),
]


def random_trees(depth: int) -> dict[int, dict]:
    """Generate three random trees (one a single leaf) that split repeatedly on the same few features."""
    rng, nodes = np.random.default_rng(depth), {}

    def build_subtree(tree_id: int, node_depth: int, max_depth: int) -> dict:
        node_id = len(nodes) + 1
        node = nodes[node_id] = dict(
            node_id=node_id,
            tree_id=tree_id,
            node_depth=node_depth,
            node_risk=rng.random(),
        )
        node.update(threshold=float(rng.integers(4)), fill_value=float(rng.integers(5)))
        if node_depth == max_depth or (node_depth > 1 and rng.random() < 0.25):
            cover = int(rng.integers(1, 50))
            node.update(
                kind="leaf",
                feature="",
                category="",
                left_id=node_id,
                right_id=node_id,
                cover=cover,
            )
        else:
            feature, category = SPLIT_FEATURES[rng.integers(len(SPLIT_FEATURES))]
            left = build_subtree(tree_id, node_depth + 1, max_depth)
            right = build_subtree(tree_id, node_depth + 1, max_depth)
            node.update(
                kind="category" if category else "number",
                feature=feature,
                category=category,
            )
            node.update(
                left_id=left["node_id"],
                right_id=right["node_id"],
                cover=left["cover"] + right["cover"],
            )
        return node

    for tree_id, max_depth in enumerate([depth, 2, 0]):
        build_subtree(tree_id, 0, min(max_depth, depth))
    return nodes


def coalition_value(nodes: dict[int, dict], record: dict, coalition: set) -> float:
    def expected_value(node: dict) -> float:
        if node["kind"] == "leaf":
            return node["node_risk"]
        left = nodes[node["left_id"]]
        right = nodes[node["right_id"]]
        feature_value = record[node["feature"]]
        if (node["feature"], node["category"]) not in coalition:
            return (
                left["cover"] * expected_value(left)
                + right["cover"] * expected_value(right)
            ) / node["cover"]
        if node["kind"] == "category":
            return expected_value(right if feature_value == node["category"] else left)
        return expected_value(
            left
            if (node["fill_value"] if feature_value is None else feature_value)
            <= node["threshold"]
            else right
        )

    return np.mean(
        [expected_value(node) for node in nodes.values() if node["node_depth"] == 0]
    )


def brute_force_shapley(nodes: dict[int, dict], record: dict) -> dict[str, float]:
    values = dict.fromkeys(schemas.FEATURES.names, 0.0)
    n = len(SPLIT_FEATURES)
    for feature in SPLIT_FEATURES:
        for size in range(n):
            for coalition in combinations(set(SPLIT_FEATURES) - {feature}, size):
                marginal = coalition_value(
                    nodes, record, {feature, *coalition}
                ) - coalition_value(nodes, record, set(coalition))
                values[feature[0]] += marginal / (n * math.comb(n - 1, size))
    return values


@pytest.mark.parametrize("depth", [0, 3, 7])
def test_forest_contributions_match_brute_force_shapley_values(spark, depth):
    nodes = random_trees(depth)
    rows = [
        (1, 0, 4, "Male"),
        (2, 3, 1, "Female"),
        (3, None, 2, None),
        (4, 2, None, "male"),
    ]
    records = [dict(zip([KEY, "age", "job_level", "gender"], row)) for row in rows]
    forest = Forest(pd.DataFrame(nodes.values()).sample(frac=1, random_state=0))
    result = to_pandas(
        explanations.explode_contributions(
            df_from_dicts(spark, schemas.SCORING_RECORDS, records), forest, KEY
        )
    )
    for record in records:
        record_rows = result[result[KEY] == record[KEY]]
        assert dict(
            zip(record_rows.feature, record_rows.contribution)
        ) == pytest.approx(brute_force_shapley(nodes, record))
        assert record_rows.base_value.iloc[0] == pytest.approx(
            coalition_value(nodes, record, set())
        )


def test_forest_contributions_sum_to_prediction_and_match_global_importance(
    spark, awkward_dir
):
    contributions = to_pandas(queries.forest_contributions(spark, awkward_dir))
    scores = to_pandas(score_records_forest(spark, awkward_dir), KEY)
    np.testing.assert_allclose(
        contributions.groupby(KEY).contribution.sum() + contributions.base_value[0],
        scores.probability,
    )

    importance = to_pandas(
        queries.forest_global_importance(spark, awkward_dir), "feature"
    )
    mean_abs = contributions.contribution.abs().groupby(contributions.feature).mean()
    mean_signed = contributions.contribution.groupby(contributions.feature).mean()
    assert set(importance.index) == {
        *mean_abs.nlargest(15).index,
        *mean_signed.abs().nlargest(15).index,
    }
    np.testing.assert_allclose(importance.mean_signed, mean_signed[importance.index])
    assert (
        importance.abs_rank == mean_abs.rank(ascending=False)[importance.index]
    ).all()


def test_narratives_list_top_contributions(spark, awkward_dir):
    narratives = to_pandas(queries.explanation_narratives(spark, awkward_dir), KEY)
    drivers = to_pandas(queries.top_risk_drivers(spark, awkward_dir)).sort_values(
        "feature_rank"
    )
    np.testing.assert_allclose(narratives.mean_risk, narratives.risk_score.mean())
    assert (
        (narratives.versus_mean == "above")
        == (narratives.risk_score >= narratives.mean_risk)
    ).all()
    actual = stored(awkward_dir, "scoring_records", KEY).actual
    assert list(narratives.actual_status) == [
        {1: "Left", 0: "Stayed"}.get(value) for value in actual
    ]
    for record_id, record_drivers in drivers.groupby(KEY):
        lines = [
            f"{r.feature_rank}. {r.feature}: {r.contribution:+.3f} ({r.direction})"
            for r in record_drivers.itertuples()
        ]
        assert list(narratives.driver_lines[record_id]) == lines
        assert all(
            part in narratives.narrative[record_id] for part in [*lines, "log-odds"]
        )


def test_case_studies_include_five_highest_risk_and_three_misclassified_records(
    spark, awkward_dir, tmp_path
):
    records, model = load_records_and_linear_model(spark, awkward_dir)
    rows = to_pandas(audit.publish_case_studies(records, model, str(tmp_path)))
    cases = rows.groupby("case_no").first()
    labelled = to_pandas(
        records.select(KEY, "actual", model.log_odds().alias("log_odds"))
    ).query("actual in (0, 1)")
    assert list(cases[KEY][:5]) == list(
        labelled.sort_values(["log_odds", KEY], ascending=[False, True])[KEY][:5]
    )
    misclassified = cases[cases.tag == "wrong_pred"]
    assert (
        len(misclassified) == 3
        and (misclassified.actual != misclassified.predicted).all()
    )
    assert cases[KEY].is_unique
    assert (
        len(rows)
        == len(read_csv_parts(tmp_path / reports.EXPLANATIONS.file_name))
        == 8 * len(cases)
    )
    headings = [
        line
        for line in read_text_parts(tmp_path / audit.CASE_NARRATIVES).splitlines()
        if line.startswith("Case")
    ]
    assert headings == [
        f"Case {case_no} ({tag})" for case_no, tag in enumerate(cases.tag, start=1)
    ]


def test_ranking_difference_is_empty_for_single_record(spark, small_dir):
    records, model = load_records_and_linear_model(spark, small_dir)
    assert (
        explanations.ranking_difference(
            records, model, KEY, [records.first()[KEY]]
        ).count()
        == 0
    )


def test_forest_contributions_release_batch_after_processing(spark, monkeypatch):
    monkeypatch.setattr(
        "holdfast.models.trees.map_to_arrays", lambda inputs, function, *_: function
    )
    compute_contributions = Forest(
        pd.DataFrame(random_trees(7).values())
    ).contributions()
    batch = np.ones((2000, len(SPLIT_FEATURES)))
    batch_ref = weakref.ref(batch)
    gc.disable()
    try:
        assert compute_contributions(batch).shape == (2000, len(schemas.FEATURES))
        del batch
        assert batch_ref() is None
    finally:
        gc.enable()
