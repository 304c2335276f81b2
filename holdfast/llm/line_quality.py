"""Quality rules based on the per-host document frequency of each line.

Menus, footers and notices repeat across a host's pages while content does not. Lines above the frequency
thresholds are removed as boilerplate, and documents with too little remaining content are rejected.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.tables import (
    Columns,
    annotate,
    passthrough_columns,
    join_per_key,
    let,
    map_texts,
    alias_columns,
    text_or_empty,
)
from holdfast.llm.words import (
    Texts,
    Words,
    to_list_array,
    byte_lookup_table,
    combine,
    range_mask,
    expand,
    hash_bytes,
    hash_ranges,
    look_up,
    row_sums,
)
from holdfast.operators.parallel import spread
from holdfast.sources.workspace import compact

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
SKETCH_WINDOW = 5
# Near-duplicates usually share a sketch, so their ratio of distinct sketches to documents is far below this value.
MIN_DISSIMILAR_SHARE = 1 / 3
METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_IS_SYMBOL = byte_lookup_table(SYMBOLS)
_HOST_TEXT_KEY = ["digest", "host"]
_PROFILE_SCHEMA = (
    f"host string, digest binary, sketch long, {', '.join(f'{name} long' for name in METRIC_COLUMNS)}, "
    "lines array<struct<line_no: int, line: long, line_words: long>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate removal and document filtering.

    A line is boilerplate if its document frequency within a host exceeds both ``max_line_documents`` and
    ``max_line_share`` of the host's documents. Regardless of host size, a line of at least ``long_line_words``
    words is also boilerplate if it appears in more than ``max_long_line_documents`` dissimilar documents,
    unless most documents containing it are near-duplicates, which are left to deduplication.

    A document fails the base rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent``
    percent of its words are in repeated n-grams. It is ``depleted`` if removing boilerplate leaves fewer than
    ``min_words_left`` words or less than ``min_share_left`` of the original word count.
    """

    max_line_documents: int = 5
    max_line_share: float = 0.005
    min_words: int = 20
    max_repeat_percent: int = 30
    min_words_left: int = 10
    min_share_left: float = 0.4
    long_line_words: int = 5
    max_long_line_documents: int = 20


def _compute_minhash_sketches(words: Words) -> np.ndarray:
    """Return each text's minimum n-gram hash. Two texts match with probability equal to their Jaccard similarity."""
    text_indices, _, hashes = words.windows(SKETCH_WINDOW)
    min_hashes = np.full(len(words.bounds) - 1, np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, text_indices, hashes.view(np.int64))
    return min_hashes


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    text_indices, starts, hashes = words.windows(REPEAT_WINDOW)
    keys = combine(text_indices, hashes)
    sorted_keys = np.sort(keys)
    starts = starts[
        look_up(keys, sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]) >= 0
    ]
    return row_sums(
        range_mask(starts, starts + REPEAT_WINDOW, len(words.hashes)), words.bounds
    )


def _normalised_line_hashes(texts: pa.Array) -> np.ndarray:
    """Hash each line after normalising case, whitespace and numbers."""
    normalised = Texts(pc.replace_substring_regex(pc.utf8_lower(texts), "[0-9]+", "0"))
    words = normalised.words()
    word_bounds = np.searchsorted(words.starts, normalised.line_bounds())
    return hash_ranges(words.hashes, word_bounds[:-1], word_bounds[1:]).view(np.int64)


def _profile_batch(batch: pa.RecordBatch) -> Columns:
    """Compute quality metrics for each text and list its non-blank lines."""
    texts = Texts(batch["text"])
    words = texts.words()
    line_bounds = texts.line_bounds()
    line_word_counts = np.diff(np.searchsorted(words.starts, line_bounds))
    nonblank_lines = np.flatnonzero(line_word_counts)
    text_indices, line_numbers = (
        values[nonblank_lines]
        for values in expand(np.diff(np.searchsorted(line_bounds, texts.bounds)))
    )
    bounds = np.searchsorted(text_indices, np.arange(batch.num_rows + 1))

    raw_line_keys = combine(
        text_indices,
        hash_bytes(
            texts.data, line_bounds[nonblank_lines], line_bounds[nonblank_lines + 1]
        ),
    )
    n_distinct_lines = np.bincount(
        text_indices[np.unique(raw_line_keys, return_index=True)[1]],
        minlength=batch.num_rows,
    )
    fields = [
        line_numbers.astype(np.int32),
        _normalised_line_hashes(batch["text"])[nonblank_lines],
        line_word_counts[nonblank_lines],
    ]
    n_continuation_bytes = texts.count((texts.data & 0xC0) == 0x80)
    return passthrough_columns(batch) | {
        "sketch": _compute_minhash_sketches(words),
        "n_words": np.diff(words.bounds),
        "word_chars": row_sums(words.ends - words.starts, words.bounds)
        - n_continuation_bytes,
        "n_symbols": texts.count(_IS_SYMBOL[texts.data]),
        "n_dup_lines": np.diff(bounds) - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "lines": to_list_array(
            pa.StructArray.from_arrays(fields, ["line_no", "line", "line_words"]),
            bounds,
        ),
    }


def _find_boilerplate(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the ``line`` hashes that exceed the document frequency thresholds within their ``host``."""
    host_counts = profiles.groupBy("host").agg(F.count("*").alias("host_documents"))
    is_long = F.col("line_words") >= rules.long_line_words
    unnumbered_lines = F.transform("lines", lambda line: line.dropFields("line_no"))
    lines = profiles.select(
        "host", "sketch", F.inline(F.array_distinct(unnumbered_lines))
    )
    sketch_counts = lines.groupBy(
        "line", "host", F.when(is_long, F.col("sketch")).alias("sketch")
    ).count()
    line_counts = sketch_counts.groupBy("line", "host").agg(
        F.sum("count").alias("count"), F.count("sketch").alias("unlike")
    )
    line_counts = line_counts.filter(F.col("count") > rules.max_line_documents)
    exceeds_host_share = F.col("count") > rules.max_line_share * F.col("host_documents")
    exceeds_long_line_limit = F.col("unlike") > F.greatest(
        F.lit(rules.max_long_line_documents), MIN_DISSIMILAR_SHARE * F.col("count")
    )
    return (
        join_per_key(line_counts, host_counts, ["host"])
        .filter(exceeds_host_share | exceeds_long_line_limit)
        .select("line", "host")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(line_numbers.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )


def _build_quality_columns(metrics: Column, rules: QualityRules) -> dict[str, Column]:
    n_words = metrics["n_words"]
    removed_words = F.coalesce(metrics["removed_words"], F.lit(0))
    is_repetitive = 100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    min_remaining_words = F.greatest(
        F.lit(rules.min_words_left), rules.min_share_left * n_words
    )
    depleted = (removed_words > 0) & (n_words - removed_words < min_remaining_words)
    return {name: metrics[name] for name in METRIC_COLUMNS} | {
        "base_failed": base_failed,
        "kept": ~base_failed & ~depleted,
        "depleted": depleted,
        "removed_lines": F.coalesce(
            F.array_size(metrics["line_numbers"]), F.lit(0)
        ).cast("long"),
        "removed_words": removed_words,
        "clean_text": _remove_lines(text_or_empty(), metrics["line_numbers"]),
    }


def evaluate_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove each host's boilerplate lines and flag the documents that pass the quality rules.

    Every row is returned with these columns added, replacing any of the same name:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier
      line) and ``n_repeat_words`` (words in repeated 8-grams), all computed on the original text;
    - ``base_failed``, ``depleted`` and ``kept``, as described in :class:`QualityRules`;
    - ``removed_lines``, ``removed_words`` and ``clean_text``. Texts are shuffled only if ``clean_text`` is read.

    Identical texts count as one document per host, so duplicate rows and exact copies do not inflate line
    frequencies. All null hosts are treated as one host. A null or empty text has no words and fails the base rules.
    """
    join_key = {
        "host": F.col(host).cast("string"),
        "digest": F.unhex(F.md5(text_or_empty())),
    }
    texts = spread(docs.select(*alias_columns(join_key), text_or_empty().alias("text")))
    profiles = compact(
        map_texts(texts, _profile_batch, _PROFILE_SCHEMA).dropDuplicates(_HOST_TEXT_KEY)
    )
    lines = profiles.select(*_HOST_TEXT_KEY, F.inline("lines"))
    removals = (
        join_per_key(
            lines, _find_boilerplate(profiles, rules), ["line", "host"], "left_semi"
        )
        .groupBy(*_HOST_TEXT_KEY)
        .agg(
            F.collect_list("line_no").alias("line_numbers"),
            F.sum("line_words").alias("removed_words"),
        )
    )
    text_metrics = join_per_key(
        profiles.drop("lines"), removals, _HOST_TEXT_KEY, "left"
    )
    return annotate(
        docs,
        join_key,
        text_metrics,
        lambda metrics: _build_quality_columns(metrics, rules),
    )
