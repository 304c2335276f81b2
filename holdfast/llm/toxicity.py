"""Score text toxicity by matching clauses against a weighted finite-state grammar."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.values import logistic
from holdfast.llm.grammar import Grammar, Symbol
from holdfast.llm.lexicon import MAX_TERMS, Lexicon, learn_lexicon, tokenize
from holdfast.llm.tables import Columns, passthrough_columns, map_texts, text_or_empty
from holdfast.llm.words import row_sums
from holdfast.operators.lookup import join_lookup
from holdfast.operators.parallel import spread
from holdfast.sources.workspace import compact

THRESHOLD = 0.7
# Log-odds per unit of each feature; used as defaults without labels, and as the prior when fitting.
PRIOR_WEIGHTS = (-6.0, 3.0, 2.0)
NEWTON_STEPS = 200


class ToxicityModel(NamedTuple):
    """A lexicon and the logistic regression weights that convert clause scores to a probability."""

    lexicon: Lexicon
    weights: tuple[float, ...] = PRIOR_WEIGHTS


def _score_clauses(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``text`` with its word count, matched clause count, and total and maximum clause scores."""
    grammar = Grammar()

    def score_batch(batch: pa.RecordBatch) -> Columns:
        tokens = tokenize(batch["text"])
        entries = lexicon.entries(tokens)
        symbols = lexicon.symbols[entries]
        clause_bounds = np.append(0, np.flatnonzero(symbols >= Symbol.CLAUSE_END) + 1)
        # Fixed-point sums (in thousandths) are exact, so a text's score does not depend on other rows in the batch.
        clause_scores = row_sums(
            np.rint(1000 * grammar.match_weights(symbols) * lexicon.weights[entries]),
            clause_bounds,
        )
        text_bounds = np.searchsorted(clause_bounds, tokens.bounds)
        return passthrough_columns(batch) | {
            "n_words": row_sums(tokens.is_word, tokens.bounds),
            "matched_clauses": row_sums(clause_scores > 0, text_bounds),
            "total_weight": row_sums(clause_scores, text_bounds) / 1000,
            "worst_clause": np.maximum.reduceat(clause_scores, text_bounds[:-1]) / 1000,
        }

    score_schema = (
        "n_words long, matched_clauses long, total_weight double, worst_clause double"
    )
    return map_texts(
        texts, score_batch, f"{texts.drop('text').schema.toDDL()}, {score_schema}"
    )


def _features() -> list[Column]:
    """Return the intercept, log1p of matched weight per thousand words, and log1p of the squared top clause score."""
    per_thousand_words = 1000 * F.col("total_weight") / (F.col("n_words") + 50)
    return [
        F.lit(1.0),
        F.log1p(per_thousand_words),
        F.log1p(F.col("worst_clause") ** 2),
    ]


def _calibrate(scores: DataFrame) -> tuple[float, ...]:
    """Fit logistic regression weights, regularised towards the prior, on the counts of all rows per feature bin.

    The features are logarithms of values bounded by text length, so only a few thousand bins are collected at any scale.
    """
    feature_bin = F.array(*[F.round(feature, 1) for feature in _features()]).alias(
        "cell"
    )
    bin_counts = sorted(
        scores.groupBy(feature_bin).agg(F.count("*"), F.sum("toxic")).collect()
    )
    x, n_rows, n_toxic = (np.array(column, dtype=float) for column in zip(*bin_counts))
    weights = prior = np.array(PRIOR_WEIGHTS)
    for _ in range(NEWTON_STEPS):
        probability = np.exp(-np.logaddexp(0.0, -x @ weights))
        gradient = x.T @ (n_toxic - n_rows * probability) - (weights - prior)
        step = np.linalg.solve(
            x.T * (n_rows * probability * (1 - probability)) @ x + np.eye(len(prior)),
            gradient,
        )
        weights = weights + step / max(1.0, 2 * np.abs(step).max())
    return tuple(weights.tolist())


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_terms: int = MAX_TERMS
) -> ToxicityModel:
    """Learn additional insult terms and calibrate scores on all documents whose ``toxic`` label is 0 or 1.

    Duplicate texts count once, as toxic if any copy is labelled toxic. Null labels and null ids are ignored.
    Unless both classes are present, returns the built-in English model, ``ToxicityModel(Lexicon())``.
    """
    labels = labels.filter(
        F.col("toxic").cast("int").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    labelled_df = join_lookup(
        docs.select("doc_id", text_or_empty().alias("text")), labels, ["doc_id"]
    ).dropna(subset="toxic")
    labelled_df = spread(
        compact(labelled_df.groupBy("text").agg(F.max("toxic").alias("toxic")))
    )
    if labelled_df.select("toxic").distinct().count() < 2:
        return ToxicityModel(Lexicon())
    lexicon = learn_lexicon(labelled_df, max_terms)
    return ToxicityModel(lexicon, _calibrate(_score_clauses(labelled_df, lexicon)))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each row independently on its full text, in one pass without a shuffle.

    Returns ``doc_id``, ``score`` from 0 to 1, ``predicted`` (1 if ``score >= threshold``), the number of
    ``matched_clauses`` and the weight of the ``worst_clause``. A null or empty text has no matches and
    scores the same as any harmless text. Duplicate rows get identical scores, and extra columns are ignored.
    """
    texts = spread(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    score = logistic(
        sum(weight * feature for weight, feature in zip(model.weights, _features()))
    )
    predicted = (score >= threshold).cast("int").alias("predicted")
    return _score_clauses(texts, model.lexicon).select(
        "doc_id", score.alias("score"), predicted, "matched_clauses", "worst_clause"
    )
