import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import queries
from holdfast.llm.candidates import find_rare_shingle_pairs
from holdfast.llm.components import connected_components
from holdfast.llm.minhash import TensoredBands, build_shingle_sets
from holdfast.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from holdfast.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import stored

pytestmark = pytest.mark.usefixtures("many_partitions", "many_batches")


def reference_shingles(text: str | None, shingle_size: int) -> set:
    words = words_of(text, lower=True)
    return {
        tuple(words[n : n + shingle_size])
        for n in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def is_near_duplicate(a: set, b: set) -> bool:
    return (
        bool(a)
        and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
        and 100 * len(a & b) >= 80 * len(a | b)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def assert_matches_brute_force(groups, texts: dict, shingle_size: int) -> None:
    shingles = {
        doc_id: reference_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    component_ids = reference_connected_components(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_near_duplicate(shingles[a], shingles[b])
        ],
    )
    assert sorted(groups.collect()) == [
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n)
        for n in sorted(shingles)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_connected_components_on_chain_star_and_random_graphs(spark, monkeypatch):
    monkeypatch.setattr("holdfast.llm.components.BATCHES_AT_ONCE", 2)
    rng = random.Random(1)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *[(999, n) for n in range(900, 999)], (5000, 5000)]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    component_ids = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_small_df(spark, edges, "a long, b long").repartition(4)
    )
    assert sorted(actual.collect()) == sorted(
        (node, root) for node, root in component_ids.items() if node != root
    )


def test_half_key_collision_rate_matches_theory():
    bands = TensoredBands()
    texts = [generate_text(n, size, 1000) for n in range(400) for size in (80, 100)]
    keys = bands.half_keys(build_shingle_sets(pa.array(texts), 1))
    n_collisions = (keys[::2] == keys[1::2]).sum(axis=1)
    collision_prob = 0.8**3
    assert (
        n_collisions.mean() == pytest.approx(20 * collision_prob, rel=0.04)
        and n_collisions.min() >= 2
    )
    assert np.var(n_collisions) == pytest.approx(
        20 * collision_prob * (1 - collision_prob), rel=0.25
    )
    assert bands.miss_chance(0.8) < 1 / 75_000


def test_similarity_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = generate_text(1, 140, 1000).split()
    sizes = {1: 81, 2: 101, 3: 126, 4: 64}
    groups = collect_by_id(
        group_near_duplicates(
            documents(spark, [(n, " ".join(words[:k])) for n, k in sizes.items()]), 2
        )
    )
    assert {n: row.component_id for n, row in groups.items()} == {
        1: 1,
        2: 1,
        3: 1,
        4: 4,
    }


def test_grouping_with_skewed_buckets_matches_brute_force(spark):
    rng = random.Random(2)
    passage = generate_text("passage", 60)
    revisions = [generate_text("drift", 100)]
    for _ in range(40):
        revisions.append(apply_random_edits(revisions[-1], 3, rng))
    texts = [
        *revisions,
        *[
            apply_random_edits(generate_text("base", 100), rng.randint(1, 7), rng)
            for _ in range(120)
        ],
    ]
    texts += [
        f"{passage} {generate_text(n % 90, rng.randint(3, 40), 1000)}"
        for n in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        generate_text("long", 30_000),
        apply_random_edits(generate_text("long", 30_000), 500, rng),
    ]
    texts = dict(enumerate(rng.sample(texts, len(texts))))
    assert_matches_brute_force(
        group_near_duplicates(documents(spark, texts.items()), 2), texts, 2
    )


def test_no_candidate_pairs_from_common_passage_or_same_component(spark):
    passage_shingles = list(range(70))
    duplicate_shingles = list(range(100, 200))
    rows = [
        (n, n, passage_shingles + list(range(1000 * n, 1000 * n + 15)))
        for n in range(1, 100)
    ]
    rows += [(n, 500, [*duplicate_shingles, 1000 * n]) for n in range(500, 600)] + [
        (700, 700, rows[0][2][1:])
    ]
    pairs = find_rare_shingle_pairs(
        create_small_df(spark, rows, "node long, root long, shingles array<long>"), 80
    )
    assert pairs.distinct().collect() == [(1, 700)]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (None, text),
        (7, text),
        (7, text),
        (8, apply_random_edits(text, 1, random.Random(3))),
        (8, other_text),
        (9, None),
        (10, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, generate_text(3, 9))]), "kept", "node"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert deduplicated.orderBy("doc_id").select("doc_id", "text").collect() == [
        (None, generate_text(3, 9)),
        (7, text),
        *rows[4:],
    ]


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, medium_dir):
    texts = stored(medium_dir, "documents", "doc_id").text.to_dict()
    assert_matches_brute_force(
        queries.near_duplicate_groups(spark, medium_dir), texts, 2
    )
