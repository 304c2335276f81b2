"""Lexicon for the toxicity grammar: built-in cues, plus insults learned from labelled texts in any language."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.grammar import CUES, Symbol
from holdfast.llm.tables import (
    Columns,
    join_per_key,
    map_texts,
    build_membership_filter,
)
from holdfast.llm.words import (
    Texts,
    byte_lookup_table,
    differs_from_previous,
    expand,
    hash_bytes,
    look_up,
)
from holdfast.sources.tables import collect_bounded, create_small_df
from holdfast.sources.workspace import compact

# A term is a whole word or a prefix (stem) of one of these byte lengths, so that inflected forms also match.
STEM_BYTES = (4, 5, 6)
MAX_TERMS = 50_000
MIN_TOXIC_TEXTS = 2
MIN_PURITY = 0.6
# Minimum credit for a learned term, both as a number of toxic texts and as a fraction of those containing it.
MIN_CREDIT, MIN_CREDIT_SHARE = 1.0, 0.05

_IS_PUNCTUATION = byte_lookup_table('.!?\n,;:"')
_IS_LETTER = byte_lookup_table("abcdefghijklmnopqrstuvwxyz0123456789") | (
    np.arange(256) > 127
)
_NORMALISATION_RULES = {
    "[“”„«»]": '"',
    "n['’]t\\b": " not",
    r"[\x{A0}-\x{BF}\x{2000}-\x{2BFF}\x{1F000}-\x{1FAFF}]": " ",
}


class Tokens(NamedTuple):
    """Word and punctuation tokens for a batch of texts.

    ``terms[kinds[i]]`` holds the full hash of token ``i``, followed by its stem hashes (0 where it is too short).
    """

    kinds: np.ndarray
    terms: np.ndarray
    is_word: np.ndarray
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return expand(np.diff(self.bounds))[0]


def tokenize(column: pa.Array) -> Tokens:
    """Lowercase texts and split them into word and punctuation tokens. Every text ends with a newline token."""
    column = pc.utf8_lower(column)
    for pattern, replacement in _NORMALISATION_RULES.items():
        column = pc.replace_substring_regex(column, pattern, replacement)
    texts = Texts(column)
    is_letter = _IS_LETTER[texts.data]
    is_punctuation = _IS_PUNCTUATION[texts.data]
    starts = np.flatnonzero(is_punctuation | (is_letter & ~np.roll(is_letter, 1)))
    ends = np.flatnonzero(is_punctuation | (is_letter & ~np.roll(is_letter, -1))) + 1
    token_hashes, token_ids = np.unique(
        hash_bytes(texts.data, starts, ends), return_inverse=True
    )
    representative_indices = np.zeros(len(token_hashes), np.intp)
    representative_indices[token_ids] = np.arange(len(token_ids))
    offsets = starts[representative_indices]
    lengths = (ends - starts)[representative_indices]
    stem_hashes = [
        np.where(
            lengths > n,
            ~hash_bytes(texts.data, offsets, offsets + np.minimum(lengths, n)),
            0,
        )
        for n in STEM_BYTES
    ]
    return Tokens(
        token_ids,
        np.column_stack([token_hashes, *stem_hashes]),
        is_letter[starts],
        np.searchsorted(starts, texts.bounds),
    )


class Lexicon:
    """Map terms (signed 64-bit hashes) to a symbol and weight. Built-in cues take precedence over learned insults."""

    def __init__(self, insults: Iterable[tuple[int, float]] = ()) -> None:
        entries = {term: (Symbol.INSULT, weight) for term, weight in insults}
        for symbol, cues in CUES.items():
            tokens = tokenize(pa.array(cues.split(" ")))
            terms = tokens.terms[tokens.kinds[tokens.bounds[:-1]], 0].view(np.int64)
            entries |= dict.fromkeys(terms.tolist(), (symbol, 1.0))
        self.terms = np.array(sorted(entries), np.int64)
        # Append a sentinel entry for unknown words, whose lookup index is -1.
        self.symbols = np.array(
            [*(entries[term][0] for term in self.terms), Symbol.WORD], np.int8
        )
        self.weights = np.array([*(entries[term][1] for term in self.terms), 0.0])

    def entries(self, tokens: Tokens) -> np.ndarray:
        """Return the lexicon index of each token's highest-weighted term, or -1 if none matches."""
        indices = look_up(tokens.terms.view(np.int64).ravel(), self.terms).reshape(
            tokens.terms.shape
        )
        return indices[np.arange(len(indices)), self.weights[indices].argmax(axis=1)][
            tokens.kinds
        ]


def _distinct_pairs(
    text_indices: np.ndarray, item_ids: np.ndarray, n_items: int
) -> tuple[np.ndarray, np.ndarray]:
    pair_keys = np.sort((text_indices * n_items + item_ids).ravel())
    return np.divmod(pair_keys[differs_from_previous(pair_keys)], n_items)


def _count_terms(batch: pa.RecordBatch) -> Columns:
    tokens = tokenize(batch["text"])
    terms, term_ids = np.unique(tokens.terms, return_inverse=True)
    text_indices = tokens.owners
    is_toxic = batch["toxic"].to_numpy()[text_indices] == 1

    def count_occurrences(token_ids: np.ndarray) -> np.ndarray:
        token_counts = np.bincount(token_ids, minlength=len(term_ids))
        return np.bincount(
            term_ids.ravel(), np.repeat(token_counts, term_ids.shape[1]), len(terms)
        ).astype(np.int64)

    toxic_term_ids = _distinct_pairs(
        text_indices[is_toxic, None], term_ids[tokens.kinds[is_toxic]], len(terms)
    )[1]
    return {
        "term": terms.view(np.int64),
        "uses": count_occurrences(tokens.kinds),
        "toxic_uses": count_occurrences(tokens.kinds[is_toxic]),
        "toxic_texts": np.bincount(toxic_term_ids, minlength=len(terms)),
    }


def _find_candidate_terms(labelled: DataFrame) -> DataFrame:
    """Return the terms that occur mostly in toxic texts, each with an ``evidence`` score."""
    count_columns = ["uses", "toxic_uses", "toxic_texts"]
    counts = map_texts(
        labelled,
        _count_terms,
        "term long, " + ", ".join(f"{name} long" for name in count_columns),
    )
    counts = (
        counts.filter(F.col("term") != 0)
        .groupBy("term")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
    )
    purity = F.col("toxic_uses") / (F.col("uses") + 1)
    evidence = (F.col("toxic_texts") - 1) * -F.log1p(-purity)
    candidates = counts.filter(
        (F.col("toxic_texts") >= MIN_TOXIC_TEXTS) & (purity >= MIN_PURITY)
    )
    return candidates.select(
        "term", "toxic_texts", purity.alias("purity"), evidence.alias("evidence")
    )


def _extract_toxic_terms(labelled: DataFrame, cues: Lexicon) -> DataFrame:
    """Return one row per ``term`` of each distinct ``word`` in each toxic text.

    Stems of cue words are skipped because the cue takes precedence over them.
    """

    def extract_terms(batch: pa.RecordBatch) -> Columns:
        tokens = tokenize(batch["text"])
        text_indices, token_ids = _distinct_pairs(
            tokens.owners, tokens.kinds, len(tokens.terms)
        )
        terms = tokens.terms.view(np.int64)[token_ids]
        terms[look_up(terms[:, 0], cues.terms) >= 0, 1:] = 0
        word_indices, positions = np.nonzero(terms)
        text_ids = batch["text_no"].take(text_indices[word_indices])
        return {
            "text_no": text_ids,
            "word": terms[word_indices, 0],
            "place": positions,
            "term": terms[word_indices, positions],
        }

    toxic_texts = compact(
        labelled.filter(F.col("toxic") == 1).withColumn(
            "text_no", F.monotonically_increasing_id()
        )
    )
    return map_texts(
        toxic_texts, extract_terms, "text_no long, word long, place long, term long"
    )


def _assign_credits(
    labelled: DataFrame, candidates: DataFrame, cues: Lexicon, cue_evidence: float
) -> DataFrame:
    """Split one unit of ``credit`` per toxic text among its terms in proportion to evidence, and sum by term.

    Each word contributes only its highest-evidence candidate or built-in insult.
    """
    builtin_insults = [
        (term, cue_evidence)
        for term in cues.terms[cues.symbols[:-1] == Symbol.INSULT].tolist()
    ]
    builtin_insults = create_small_df(
        labelled.sparkSession, builtin_insults, "term long, evidence double"
    )
    insults = candidates.select(builtin_insults.columns).union(builtin_insults)
    matches = join_per_key(
        _extract_toxic_terms(labelled, cues).filter(
            build_membership_filter(insults.select("term"))
        ),
        insults,
        ["term"],
    )
    best_match = F.max(
        F.struct("evidence", (-F.col("place")).alias("priority"), "term")
    ).alias("best")
    best_terms = (
        matches.groupBy("text_no", "word")
        .agg(best_match)
        .select("text_no", "best.term", "best.evidence")
        .distinct()
    )
    shares = best_terms.withColumn(
        "share",
        F.col("evidence") / F.sum("evidence").over(Window.partitionBy("text_no")),
    )
    return shares.groupBy("term").agg(F.round(F.sum("share"), 6).alias("credit"))


def learn_lexicon(labelled: DataFrame, max_terms: int = MAX_TERMS) -> Lexicon:
    """Learn insult terms from texts with a 0/1 ``toxic`` label, weighting each term by its purity.

    Terms that only co-occur with stronger candidates, such as the rare words of one heavily duplicated
    text, receive too little credit and are dropped. The lexicon is sent to every task, so learning more than
    ``max_terms`` terms raises an error; it is never truncated.
    """
    cues = Lexicon()
    candidates = compact(_find_candidate_terms(labelled))
    max_evidence = candidates.agg(F.max("evidence")).first()[0]
    if max_evidence is None:
        return cues
    scored_terms = join_per_key(
        candidates, _assign_credits(labelled, candidates, cues, max_evidence), ["term"]
    )
    has_min_credit = F.col("credit") >= F.greatest(
        F.lit(MIN_CREDIT), MIN_CREDIT_SHARE * F.col("toxic_texts")
    )
    learned_terms = scored_terms.filter(
        has_min_credit & ~F.col("term").isin(cues.terms.tolist())
    ).select("term", "purity")
    insults = collect_bounded(
        learned_terms, max_terms, "The lexicon, which max_terms bounds,"
    )
    return Lexicon(zip(*insults.to_pydict().values()))
