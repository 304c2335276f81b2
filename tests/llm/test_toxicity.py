"""Tests for toxicity scoring. The abusive sentences and foreign-language insults are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import grammar, queries
from holdfast.llm.grammar import CASCADE, Grammar, Symbol
from holdfast.llm.lexicon import Lexicon, learn_lexicon, tokenize
from holdfast.llm.toxicity import (
    PRIOR_WEIGHTS,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from holdfast.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_pandas, pairwise_auc, stored

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def machine():
    return Grammar()


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("What a nice day.", 0),
        ("Idiot", 1),
        ("You’re such an IDIOT!", grammar.TARGETED * grammar.INTENSIFIED),
        ("You aren't an idiot.", grammar.TARGETED * grammar.NEGATED),
        ("I am not sure, you idiot.", grammar.TARGETED),
        ("I will kill you.", grammar.THREAT),
        ("I will never hurt you.", grammar.THREAT * grammar.NEGATED),
        ("I will kill the process for you.", 0),
        ("The witness said, you moron.", grammar.TARGETED * grammar.REPORTED),
        ("The word “loser” stings. Loser!", grammar.REPORTED + 1),
    ],
)
def test_match_weight_depends_on_clause_context(machine, text, weight):
    lexicon = Lexicon()
    symbols = lexicon.symbols[lexicon.entries(tokenize(pa.array([text])))]
    assert machine.match_weights(symbols).sum() == pytest.approx(weight)


def test_composed_tables_match_sequential_transducers(machine):
    symbols = np.random.default_rng(1).integers(0, Symbol.SENTENCE_END + 1, 20_000)
    tape = list(map(Symbol, symbols))
    weights = np.ones(len(symbols))
    for state, transition in CASCADE:
        for pos, symbol in enumerate(tape):
            state, tape[pos], weight = transition(state, symbol)
            weights[pos] *= weight
    np.testing.assert_allclose(
        machine.match_weights(symbols), weights * np.equal(tape, Symbol.MATCH)
    )


def test_flags_threat_at_end_of_long_text_but_not_edge_case_rows(spark):
    benign_texts = [
        *EDGE_CASE_TEXTS,
        "You are not an idiot.",
        f"Take out the trash. {generate_text(1, 900)}",
    ]
    rows = [
        *enumerate(benign_texts),
        *[(None, f"{generate_text(2, 60_000)} I will kill you, you idiot")] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score", "n_words")
    scores = score_toxicity(docs, ToxicityModel(Lexicon())).orderBy("doc_id").collect()
    assert [row.predicted for row in scores] == [1, 1] + [0] * len(benign_texts)
    assert len({row.score for row in scores[2:-2]}) == 1 and all(
        0 < row.score < 1 for row in scores
    )


def test_flags_unseen_variants_of_learned_insult_but_not_duplicated_context(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {f'grolsk{n}a and grolsk{n}o' if n % 4 == 0 else ''}",
        )
        for n in range(200)
    ]
    rows += [(n, f"{generate_text(0, 30)} grolsky {n}") for n in range(1000, 1040, 4)]
    labels = [(n, int(n % 4 == 0)) for n, _ in rows] + [(1, None), (None, 1), (4, 1)]
    model = fit_toxicity(
        with_conflicting_columns(documents(spark, rows), "toxic"),
        create_small_df(spark, labels, LABEL_SCHEMA),
    )
    texts = [
        f"{generate_text('new', 40)} grolskest",
        f"{generate_text('new', 40)} not grolskest",
        generate_text(0, 30),
    ]
    scores = collect_by_id(score_toxicity(documents(spark, enumerate(texts)), model))
    assert [scores[n].predicted for n in range(3)] == [1, 0, 0]


def test_spurious_terms_do_not_displace_rare_insult_and_exceeding_max_terms_raises(
    spark,
):
    texts = [
        f"grol {generate_text('copied', 30) if n < 5 else ''} {n}" for n in range(40)
    ] + ["zurk 100", "zurk 101"]
    rows = [(text, 1) for text in texts] + [(generate_text(n, 9), 0) for n in range(60)]
    labelled = create_small_df(spark, rows, "text string, toxic int")
    lexicon = learn_lexicon(labelled, max_terms=2)
    assert (
        list(lexicon.symbols[lexicon.entries(tokenize(pa.array(["grol zurk"])))][:2])
        == [Symbol.INSULT] * 2
    )
    with pytest.raises(ValueError, match="max_terms"):
        learn_lexicon(labelled, max_terms=1)


def test_falls_back_to_default_model_without_both_classes(spark):
    model = fit_toxicity(
        documents(spark, []), create_small_df(spark, [(1, 1)], LABEL_SCHEMA)
    )
    assert (
        model.weights == PRIOR_WEIGHTS
        and score_toxicity(documents(spark, []), model).collect() == []
    )


def test_query_detects_toxic_documents_in_held_out_set(spark, large_dir):
    scores = to_pandas(queries.toxicity_scores(spark, large_dir))
    held_out = scores[scores.held_out].merge(stored(large_dir, "labels"))
    assert (
        len(scores) == len(stored(large_dir, "documents"))
        and pairwise_auc(held_out.score, held_out.toxic) > 0.95
    )
    assert (
        held_out.toxic[held_out.predicted == 1].mean() > 0.9
        and held_out.predicted[held_out.toxic == 1].mean() > 0.9
    )
