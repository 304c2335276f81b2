import math
import pickle
import random
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import language_model, maxent, model_parts, queries
from holdfast.llm.language_model import Training, fit_language_model, score_texts
from holdfast.llm.model_parts import WordTree
from holdfast.sources.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import to_pandas, stored

SMALL_TRAINING_CONFIG = Training(hash_bits=10, min_shards=3)


def reference_tokenize(text: str | None) -> list:
    return [*words_of(text, lower=True), None]


def assert_unigram_scores(rows, texts: dict, training_texts, score_column: str) -> None:
    counts = Counter(
        token for text in training_texts for token in reference_tokenize(text)
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    for row in rows:
        token_counts = [
            counts[token] for token in reference_tokenize(texts[row.doc_id])
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert getattr(row, score_column) == pytest.approx(
            sum(math.log10((n + 0.1) / total) for n in token_counts), rel=1e-9
        )


def patterned(seed: int) -> str:
    """Generate word triples where the first word determines the third, a pattern only skip-gram features can learn."""
    rng = random.Random(seed)
    return " ".join(
        f"open{n} noise{rng.randrange(5000)} close{n}"
        for n in rng.choices(range(8), k=60)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, [(n, patterned(n)) for n in range(600)])


@pytest.fixture(scope="module")
def model(corpus):
    return fit_language_model(corpus, SMALL_TRAINING_CONFIG)


def test_skip_gram_feature_generalizes_to_unseen_text(spark, model):
    words = patterned(-1).split()
    words[2::3] = words[2::3][::-1]
    scores = collect_by_id(
        score_texts(documents(spark, [(1, patterned(-1)), (2, " ".join(words))]), model)
    )
    assert scores[1].unigram_score == pytest.approx(scores[2].unigram_score)
    assert (
        scores[1].score > scores[1].unigram_score + 30
        and scores[1].score > scores[2].score + 15
    )


def test_next_slot_probabilities_sum_to_one(model):
    one_per_slot = np.concatenate(
        [
            model.maxent.own_words,
            maxent.N_SHARED_SLOTS + np.arange(maxent.N_SHARED_SLOTS),
        ]
    )
    context = np.resize(model.maxent.own_words[:2], (maxent.N_SLOTS, 2))
    tokens = np.column_stack([context, one_per_slot]).ravel()
    log_probs = model.maxent.log10_chance_per_count(
        tokens, np.arange(0, len(tokens) + 1, 3)
    )[2::3]
    assert 10**log_probs @ model.maxent.slot_counts == pytest.approx(1, abs=1e-5)
    n_pseudo_counts = model.n_words + maxent.N_SHARED_SLOTS
    assert model.maxent.slot_counts.sum() == pytest.approx(
        model.n_tokens + 0.1 * n_pseudo_counts
    )


def test_context_disambiguates_words_in_same_slot_and_every_word_has_a_leaf(spark):
    words = [f"word{n}" for n in range(600)]
    slots = maxent.tokenize_texts(pa.array(words))[0][::2] % maxent.N_SHARED_SLOTS
    first, second = (
        words[n] for n in np.flatnonzero(slots == np.bincount(slots).argmax())[:2]
    )
    texts = [" ".join(words), *[f"left {first}", f"right {second}"] * 200]
    model = fit_language_model(
        documents(spark, enumerate(texts)), Training(10, 1, 2, max_common_words=1)
    )
    pairs = [f"left {first}", f"left {second}", f"right {second}", f"right {first}"]
    scores = collect_by_id(score_texts(documents(spark, enumerate(pairs)), model))
    assert (
        scores[0].score > scores[1].score + 0.7
        and scores[2].score > scores[3].score + 0.7
    )
    assert sum(len(tree.words) // 8 for tree in model.parts.collect()) == model.n_words


@pytest.mark.parametrize("n_words", [1, 31, 32, 1500])
def test_word_probabilities_within_slot_sum_to_one(n_words):
    rng = np.random.default_rng(n_words)
    tokens = np.zeros(9000, [("word", "i8"), ("earlier", "u4", 3)])
    tokens["word"], tokens["earlier"] = rng.integers(n_words, size=9000), rng.integers(
        3, size=(9000, 3)
    )
    words, counts = np.unique(tokens["word"], return_counts=True)
    tree = WordTree(words, counts)
    vocab_tokens = np.zeros(len(words) + 1, tokens.dtype)
    tree.descend(tokens)
    vocab_tokens["word"] = [*words, -1]
    probability_ratios = 10 ** tree.log10_gains(vocab_tokens)
    assert np.average(
        probability_ratios, weights=np.append(counts, 0) + 0.1
    ) == pytest.approx(1, abs=1e-5)
    assert WordTree(words, 64 * counts).weights.size == 64 * tree.weights.size


def test_model_size_scales_with_token_count():
    sizes = [
        language_model._choose_model_size(n, Training())
        for n in (0, 10**6, 3 * 10**6, 10**8, 10**10)
    ]
    assert sizes == [(14, 0), (15, 0), (17, 0), (17, 250), (17, 25_000)]


def test_sharded_refinements_improve_undersized_broadcast_model(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(language_model, "REFINEMENT_TOKENS", 40_000)
    model = fit_language_model(
        corpus, Training(rounds=1, min_shards=2, max_broadcast_bits=5)
    )
    unseen_docs = documents(spark, [(1, patterned(-1))])
    refined_score, unrefined_score = (
        score_texts(unseen_docs, variant).first().score
        for variant in (model, model._replace(n_refinements=0))
    )
    assert model.n_refinements == 3 and refined_score > unrefined_score + 30


@pytest.mark.parametrize("n_different", [1, 40, 10**6])
def test_gradients_are_summed_per_weight_row(n_different):
    rng = np.random.default_rng(n_different)
    rows = rng.integers(n_different, size=300)
    values = rng.normal(size=(300, maxent.WIDTH)).astype(np.float32)
    unique_rows, counts, sums = maxent.sum_by_row(rows, values)
    assert dict(zip(unique_rows, counts)) == Counter(rows)
    np.testing.assert_allclose(
        sums, [values[rows == row].sum(axis=0) for row in unique_rows], atol=1e-4
    )


def test_training_is_independent_of_partitioning_and_aggregation_depth(
    corpus, model, monkeypatch
):
    np.testing.assert_array_equal(
        fit_language_model(corpus.repartition(5), SMALL_TRAINING_CONFIG).maxent.weights,
        model.maxent.weights,
    )
    monkeypatch.setattr(language_model, "FAN_IN", 2)
    np.testing.assert_allclose(
        fit_language_model(corpus, SMALL_TRAINING_CONFIG).maxent.weights,
        model.maxent.weights,
        atol=0.02,
    )


@pytest.mark.parametrize("max_common_words", [1, 10**9])
def test_edge_case_scores_match_reference_with_broadcast_or_joined_counts(
    spark, max_common_words
):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, "A a É é", "a " * 50_000, generate_text(1, 30)])
    ) | {None: "one unseen"}
    training_rows = [*list(texts.items())[:-1], (3, "one")]
    model = fit_language_model(
        documents(spark, training_rows),
        Training(8, 1, 2, max_common_words=max_common_words),
    )
    scores = score_texts(
        with_conflicting_columns(
            documents(spark, [*texts.items()] * 2), "score", "rare"
        ),
        model,
    ).collect()
    assert len(scores) == 2 * len(texts) and all(
        -math.inf < row.score < 0 for row in scores
    )
    assert_unigram_scores(
        scores, texts, [text for _, text in training_rows], "unigram_score"
    )


def test_training_and_scoring_handle_empty_input(spark, model):
    assert score_texts(documents(spark, []), model).collect() == []
    row = score_texts(
        documents(spark, [(1, "a b")]),
        fit_language_model(documents(spark, []), SMALL_TRAINING_CONFIG),
    ).first()
    assert (row.n_tokens, row.n_known, row.unigram_score) == (
        3,
        0,
        pytest.approx(0),
    ) and row.score < 0


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    texts = stored(medium_dir, "documents", "doc_id").text.to_dict()
    training_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 10
    }
    scores = to_pandas(queries.language_model_scores(spark, medium_dir))
    assert set(scores.doc_id[scores.held_out]) == texts.keys() - training_texts.keys()
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert_unigram_scores(
        scores.itertuples(), texts, training_texts.values(), "base_score"
    )
    held_out = scores[scores.held_out].sum()
    assert held_out.score > held_out.base_score + 0.1 * held_out.n_tokens


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_multi_pass_unstored_parts_match_stored_scores_and_clean_up_shuffle_files(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(language_model, "REFINEMENT_TOKENS", 40_000)
    corpus = materialize(corpus)
    training_kwargs = {"rounds": 1, "min_shards": 2, "max_broadcast_bits": 5}
    existing_files = list_shuffle_files(spark)
    multi_pass_scores = score_texts(
        corpus,
        fit_language_model(corpus, Training(**training_kwargs, store_parts=False)),
    )
    assert (
        sum(file.stat().st_size for file in list_shuffle_files(spark) - existing_files)
        < 100_000
    )
    monkeypatch.setattr(model_parts, "N_TURNS", 1)
    single_pass_scores = collect_by_id(
        score_texts(corpus, fit_language_model(corpus, Training(**training_kwargs)))
    )
    expected = {doc_id: row.score for doc_id, row in single_pass_scores.items()}
    assert {
        row.doc_id: row.score for row in multi_pass_scores.collect()
    } == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("dtype", ["f2", "f4", "f8"])
def test_weight_compression_reduces_size_and_is_lossless(dtype):
    weights = np.random.default_rng(0).normal(size=(500, maxent.WIDTH)).astype(dtype)
    assert len(maxent.compress_array(weights)) < weights.nbytes
    np.testing.assert_array_equal(
        maxent.decompress_array(maxent.compress_array(weights), dtype), weights.ravel()
    )


def test_training_task_holds_single_copy_of_weights():
    weights = maxent.zero_weights(16)
    untrained = maxent.MaxEnt(np.arange(3), np.ones(maxent.N_SLOTS), weights)
    initial_state = language_model._serialize_initial_state(
        untrained, np.zeros(len(weights))
    )
    shard = pa.record_batch(
        {
            "shard": [0] * 20,
            "ticket": list(range(20)),
            "text": list(map(patterned, range(20))),
        }
    )
    tracemalloc.start()
    try:
        updates = language_model._train_shard(iter([shard]), initial_state)
        n_updates = sum(
            maxent.decompress_array(block["uses"][0].as_py(), "f4").sum()
            for block in updates
        )
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_updates == 20 * 181 * 2 * len(maxent.CONTEXT_OFFSETS)
    assert peak < 1.3 * weights.size * np.float32().itemsize


def test_input_is_not_rescanned_on_every_pass(spark, corpus, monkeypatch):
    monkeypatch.setattr(language_model, "REFINEMENT_TOKENS", 40_000)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = materialize(corpus).mapInArrow(count_rows, corpus.schema)
    model = fit_language_model(
        docs, Training(rounds=1, min_shards=2, max_broadcast_bits=5, store_parts=False)
    )
    rows_read_during_fit = rows_read.value
    assert len(score_texts(docs, model).collect()) == 600
    assert rows_read.value - rows_read_during_fit <= 3 * 600


@pytest.mark.parametrize("store_parts", [False, True])
def test_training_counts_every_duplicate_of_scored_and_unscored_texts(
    spark, monkeypatch, store_parts
):
    monkeypatch.setattr(language_model, "REFINEMENT_TOKENS", 4000)
    monkeypatch.setattr(model_parts, "N_TURNS", 2)
    training_texts = [
        *map(patterned, [*range(40), *[0] * 9, *[39] * 4]),
        None,
        "",
        "open1",
    ]
    texts = dict(
        enumerate([*map(patterned, [0, 0, 1, 1000]), None, "open1 unseen close1"])
    )
    config = Training(
        rounds=1, min_shards=2, max_broadcast_bits=5, store_parts=store_parts
    )
    model = fit_language_model(documents(spark, enumerate(training_texts)), config)
    scores = collect_by_id(score_texts(documents(spark, texts.items()), model))
    assert_unigram_scores(scores.values(), texts, training_texts, "unigram_score")
    # Reference scores from tokenizing each duplicate and sending it to the model parts separately.
    expected = [-99.537513, -99.537513, -259.028390, -324.724456, -2.107246, -7.690978]
    assert [scores[doc_id].score for doc_id in texts] == pytest.approx(
        expected, rel=1e-5
    )


def test_refinement_scores_are_unchanged_above_logit_cache_limit(monkeypatch):
    rng = np.random.default_rng(0)
    tokens = np.zeros(9000, [("word", "i8"), ("earlier", "u4", 3)])
    tokens["word"], tokens["earlier"] = rng.integers(700, size=9000), rng.integers(
        9, size=(9000, 3)
    )
    weights = rng.normal(size=maxent.zero_weights(6).shape).astype("f2")
    base_model = maxent.MaxEnt(np.arange(300), np.ones(maxent.N_SLOTS), weights)
    copies = rng.integers(3, size=9000)

    def compute_gains() -> np.ndarray:
        return model_parts.Refinement(
            base_model, maxent.zero_weights(8)
        ).learn_and_score(tokens, copies, np.arange(9000))

    gains_with_cache = compute_gains()
    monkeypatch.setattr(model_parts, "MAX_KEPT_TOKENS", 100)
    np.testing.assert_array_equal(compute_gains(), gains_with_cache)


def finite_float16_values() -> np.ndarray:
    values = np.arange(1 << 16, dtype=np.uint16).view(np.float16)
    return np.sort(values[np.isfinite(values)].astype("f4")).astype("f2")


def test_to_float32_is_exact_for_all_finite_float16_values():
    assert (
        maxent.to_float32(finite_float16_values()).tobytes()
        == finite_float16_values().astype("f4").tobytes()
    )


def test_round_to_half_matches_numpy_cast_including_ties():
    exact = finite_float16_values().astype("f4")
    ties = (exact[1:] + exact[:-1]) / 2
    weights = np.concatenate(
        [exact, ties, np.nextafter(ties, np.inf), np.nextafter(ties, -np.inf)]
    )
    expected = weights.astype("f2")
    maxent.round_to_half(weights)
    np.testing.assert_array_equal(weights, expected)


def test_unpickled_and_copied_weights_are_cache_line_aligned():
    weights = (
        np.random.default_rng(0).normal(size=maxent.zero_weights(8).shape).astype("f2")
    )
    unpickled = pickle.loads(
        pickle.dumps(maxent.MaxEnt(np.arange(3), np.ones(maxent.N_SLOTS), weights))
    )
    for copy in (unpickled.weights, maxent.copy_aligned(weights)):
        np.testing.assert_array_equal(copy, weights)
        assert copy.ctypes.data % 128 == 0


@pytest.mark.parametrize("region", [1, 3000, 1 << 22])
def test_sum_by_row_aggregates_all_features_in_one_call(region):
    rng = np.random.default_rng(region)
    rows = rng.integers(region, size=(4, 4000)) + region * np.arange(4)[:, None]
    values = rng.normal(size=(4000, 6)).astype(np.float32)
    unique_rows, inverse, counts = np.unique(
        rows.ravel(), return_inverse=True, return_counts=True
    )
    sums = np.zeros((len(unique_rows), 6), np.float32)
    np.add.at(sums, inverse, np.tile(values, (4, 1)))
    np.testing.assert_equal(
        maxent.sum_by_row(rows, values), (unique_rows, counts, sums)
    )


def test_texts_with_md5_collision_are_scored_separately(spark):
    # Synthetic test input based on a published MD5 collision.
    template = (
        "TEXTCOLLBYfGiJUETHQ4h{}cKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak"
    )
    texts = {1: template.format("A"), 2: template.format("E")}
    model = fit_language_model(
        documents(spark, [(1, texts[1])]), Training(8, 1, 2, store_parts=False)
    )
    scores = score_texts(documents(spark, texts.items()), model).collect()
    assert {row.doc_id: row.n_known for row in scores} == {1: 2, 2: 1}


def measure_peak_memory(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_batch_tokenization_has_bounded_peak_memory():
    texts = [*map(patterned, range(2000)), None, "", "Long " * 30_000, "last"]
    tokens, offsets = maxent.tokenize_texts(pa.array(texts))
    expected = [
        maxent.tokenize_texts(pa.array([text], pa.string()))[0] for text in texts
    ]
    np.testing.assert_equal(np.split(tokens, offsets[1:-1]), expected)
    assert (
        measure_peak_memory(lambda: maxent.tokenize_texts(pa.array(texts)))
        < 4 * tokens.nbytes
    )


def test_gradient_step_does_not_copy_gradients_per_weight_row():
    weights = maxent.zero_weights(14).astype("f4")
    tokens = np.arange(maxent.BATCH_TOKENS)
    model = maxent.MaxEnt(np.arange(3), np.ones(maxent.N_SLOTS), weights)
    update_counts = np.zeros(len(weights))
    model.log10_chance_per_count(tokens, np.array([0, len(tokens)]))
    peak = measure_peak_memory(
        lambda: model.descend(tokens, np.array([0, len(tokens)]), update_counts)
    )
    assert peak < (1 + len(maxent.CONTEXT_OFFSETS)) * len(tokens) * weights[0].nbytes


@pytest.mark.parametrize(
    ("n_tokens", "region", "width"),
    [(1, 5, 2), (3000, 1, 6), (4096, 5000, maxent.WIDTH)],
)
def test_gradient_step_matches_reference_formula(n_tokens, region, width):
    rng = np.random.default_rng(region)
    rows = rng.zipf(1.2, size=(4, n_tokens)) % region + region * np.arange(4)[:, None]
    weights = rng.normal(size=(4 * region, width)).astype("f4")
    priors = rng.normal(size=(9, width)).astype("f4")
    priors[0, 0], priors[1, 0] = -90, 90
    nodes = rng.integers(9, size=n_tokens)
    outcomes = rng.integers(width, size=n_tokens)
    exp_logits = np.exp(np.clip(weights[rows].sum(axis=0) + priors[nodes], -40, 40))
    gradients = np.zeros(weights.shape)
    np.add.at(
        gradients,
        rows.ravel(),
        np.tile(
            exp_logits / exp_logits.sum(axis=1, keepdims=True)
            - np.eye(width)[outcomes],
            (4, 1),
        ),
    )
    counts = np.bincount(rows.ravel(), minlength=len(weights))
    update_counts = np.full(len(weights), 2.5)
    learning_rates = np.minimum(
        maxent.LEARNING_RATE
        / np.sqrt(maxent.INITIAL_ACCUMULATOR + update_counts + counts),
        1 / np.maximum(counts, 1),
    )
    expected = weights - learning_rates[:, None] * gradients
    maxent.SoftmaxBatch(rows, priors, nodes, outcomes).step(weights, update_counts)
    np.testing.assert_allclose(weights, expected, atol=1e-5)
    np.testing.assert_array_equal(update_counts, 2.5 + counts)


def test_plan_batches_makes_tokens_contiguous_and_preserves_batch_contents():
    copies = np.append(np.random.default_rng(0).integers(3, size=9000), 500)
    order, batches = model_parts._plan_batches(copies)
    token_indices = np.arange(len(copies)).repeat(copies)
    n_batches = model_parts.MIN_STEPS
    np.testing.assert_equal(
        [order[batch] for batch in batches],
        [token_indices[n::n_batches] for n in range(n_batches)],
    )
    np.testing.assert_array_equal(
        np.concatenate(model_parts._plan_batches(np.ones(9000, int))[1]),
        np.arange(9000),
    )


def test_float16_and_float32_weights_give_identical_scores():
    rng = np.random.default_rng(0)
    shape = maxent.zero_weights(8).shape
    weights = (rng.normal(size=shape) * 10.0 ** rng.integers(-7, 1, size=shape)).astype(
        "f2"
    )
    model = maxent.MaxEnt(np.arange(300), rng.uniform(1, 100, maxent.N_SLOTS), weights)
    tokenized_text = rng.integers(700, size=9000), np.array([0, 9000])
    expected = model._replace(weights=weights.astype("f4")).log10_chance_per_count(
        *tokenized_text
    )
    np.testing.assert_array_equal(
        model.log10_chance_per_count(*tokenized_text), expected
    )


def test_to_float16_matches_numpy_cast_including_ties():
    exact = finite_float16_values().astype("f4")
    ties = (exact[1:] + exact[:-1]) / 2
    deltas = np.concatenate(
        [exact, ties, np.nextafter(ties, np.inf), np.nextafter(ties, -np.inf)]
    )
    assert maxent.to_float16(deltas).tobytes() == deltas.astype("f2").tobytes()
