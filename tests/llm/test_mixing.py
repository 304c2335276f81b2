from collections import Counter

import pytest

from holdfast.llm import queries
from holdfast.llm.mixing import apply_mixture, plan_mixture, allocate_source_targets
from holdfast.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_worker,
    with_conflicting_columns,
    words_of,
)
from tests.support import to_pandas, stored

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_weights_df(spark, weights: dict):
    return create_small_df(spark, weights.items(), "source string, weight double")


def reference_capped_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, target in targets.items()
            if target > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"empty": 0, "tiny": 10, "small": 95, "large": 900, None: 30}
    weights = {"empty": 5.0, "tiny": 5.0, "small": 2.0, "large": 1.0, None: 1.0}
    rows = [(source, sizes[source], weights[source]) for source in sizes]
    targets = allocate_source_targets(
        create_small_df(spark, rows, "source string, source_size long, weight double"),
        1035,
    )
    assert dict(targets.select("source", "target").collect()) == pytest.approx(
        reference_capped_targets(sizes, weights)
    )


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs = documents(
        spark, [(1, "", source) for source in [None, "😀", "\uff5e", "a", "Z", "a", ""]]
    )
    assert dict(queries.cycled_weights(docs).collect()) == {
        "": 5,
        "Z": 2,
        "a": 1,
        "\uff5e": 5,
        "😀": 2,
        None: 1,
    }


def test_deep_sampling_tree_meets_targets_and_preserves_probabilities(spark):
    docs = documents(
        spark, [(n, "w " * [1, 4, 16][n % 3], "ab"[n % 2]) for n in range(3000)]
    )
    weights = make_weights_df(spark, {"a": 0.85, "b": 0.15})
    plan = to_pandas(plan_mixture(docs, weights, fan_in=8), "doc_id")
    assert plan.equals(
        to_pandas(plan_mixture(docs.repartition(5), weights, fan_in=8), "doc_id")
    )
    for (_, group), expected in zip(plan.groupby("source"), (1.7, 0.3)):
        assert abs(group.copies @ group["size"] - group.target.iloc[0]) <= 16 / 2
        assert set(group.copies) == {int(expected), int(expected) + 1}
        assert list(group.groupby("size").copies.mean()) == pytest.approx(
            [expected] * 3, abs=0.06
        )


def test_mixture_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "a b", "twice"), (None, "a b", "twice"), (9, "w " * 99, "out")]
    docs = with_conflicting_columns(
        documents(spark, rows), "copies", "weight", "target"
    )
    plan = plan_mixture(
        docs, make_weights_df(spark, {None: 1.0, "twice": 1.0, "absent": 9.0})
    )
    assert plan.where("doc_id is null").select("size", "copies").collect() == [(4, 3)]
    mixed = apply_mixture(docs, plan)
    assert mixed.columns == docs.columns and not uses_python_worker(mixed)
    expected_rows = [
        row for row in docs.collect() if words_of(row.text) and row.source != "out"
    ]
    assert Counter(mixed.collect()) == Counter(3 * expected_rows)


def test_empty_input_returns_empty_mixture(spark):
    docs = documents(spark, [])
    assert (
        apply_mixture(docs, plan_mixture(docs, queries.cycled_weights(docs))).collect()
        == []
    )


def test_query_meets_each_target_within_half_the_largest_document(spark, medium_dir):
    docs = stored(medium_dir, "documents", "doc_id")
    sizes = docs.text.map(words_of).map(len)
    source_sizes = sizes.groupby(docs.source).sum().to_dict()
    weights = {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(source_sizes))
    }
    targets = reference_capped_targets(source_sizes, weights)
    mix = to_pandas(queries.source_mixture(spark, medium_dir), "doc_id")
    assert mix["size"].equals(sizes) and (mix.taken <= 3 * sizes).all()
    for source, group in mix.groupby("source"):
        assert set(group.source_size) == {
            source_sizes[source]
        } and group.target.mean() == pytest.approx(targets[source])
        assert abs(group.taken.sum() - targets[source]) <= group["size"].max() / 2
