"""Passage-level deduplication across the corpus, using sliding windows of sentences (spans).

A span starts at every sentence. Spans are matched across the whole corpus by a 64-bit hash of their
words, and every sentence covered by a span that occurred earlier is removed. Where sentences are so
long that a duplicate passage might not contain a full span, partial sentences are matched as well.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.tables import (
    ROW_KEY,
    Columns,
    annotate,
    let,
    alias_columns,
    row_key,
    text_slices,
    text_or_empty,
)
from holdfast.llm.words import (
    Texts,
    Words,
    byte_lookup_table,
    combine,
    differs_from_previous,
    expand,
    hash_ranges,
)
from holdfast.operators.parallel import spread

# Approximate bytes of input text per hash bucket when matching and merging spans.
BUCKET_BYTES = 8 << 20
DEALING_SPANS = 400_000

_ENDS_SENTENCE = byte_lookup_table(".!?")
_CLOSES_QUOTE = byte_lookup_table("\"')]")
_RANGE = np.dtype(
    [("doc_key", "i8"), ("text_key", "i8"), ("start", "i4"), ("end", "i4")]
)
_SPAN = np.dtype([("span", "i8"), *_RANGE.descr, ("seen_in_batch", "?")])
_PARCELS = "bucket long, records binary"


@dataclass(frozen=True)
class SpanConfig:
    """Settings that control span length.

    A span has ``sentences`` sentences and is extended until it has ``min_words`` words, because runs of
    very short sentences repeat by chance. It ends early once it has ``enough_words`` words, so that a
    passage of one or two long sentences is also detected.

    With ``part_sentences``, a passage of twice ``enough_words`` is detected regardless of sentence boundaries, at
    the cost of sometimes removing part of a long sentence. Without it, only whole sentences are removed.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 25
    part_sentences: bool = True


class _Sentences(NamedTuple):
    """The text index, word boundaries and hash of each sentence."""

    owners: np.ndarray
    word_bounds: np.ndarray
    hashes: np.ndarray


def _split_sentences(texts: Texts, words: Words) -> _Sentences:
    """Split texts at line ends and after words ending in terminal punctuation, allowing a closing quote or bracket."""
    last_byte = texts.data[words.ends - 1]
    second_last_byte = texts.data[words.ends - 2]
    sentence_ends = (
        np.flatnonzero(
            _ENDS_SENTENCE[last_byte]
            | (_CLOSES_QUOTE[last_byte] & _ENDS_SENTENCE[second_last_byte])
        )
        + 1
    )
    bounds = np.sort(
        np.concatenate(
            [sentence_ends, np.searchsorted(words.starts, texts.line_bounds())]
        )
    )
    bounds = bounds[differs_from_previous(bounds)]
    text_indices = np.searchsorted(words.bounds, bounds[:-1], side="right") - 1
    return _Sentences(
        text_indices, bounds, hash_ranges(words.hashes, bounds[:-1], bounds[1:])
    )


def _span_ranges(
    sentences: _Sentences, shape: SpanConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end sentence indices of every span that fits within its text."""
    bounds = sentences.word_bounds
    starts = np.arange(len(sentences.owners))
    default_ends = np.maximum(
        starts + shape.sentences, np.searchsorted(bounds, bounds[:-1] + shape.min_words)
    )
    ends = np.minimum(
        default_ends, np.searchsorted(bounds, bounds[:-1] + shape.enough_words)
    )
    in_bounds = ends <= np.searchsorted(
        sentences.owners, sentences.owners, side="right"
    )
    return starts[in_bounds], ends[in_bounds]


def _window_argmin(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum hash in each window of ``width``, taking the leftmost on ties."""
    min_indices = starts
    for offset in range(1, width):
        min_indices = np.where(
            hashes[starts + offset] < hashes[min_indices], starts + offset, min_indices
        )
    return min_indices


def _select_anchor_starts(
    sentences: _Sentences, words: Words, width: int
) -> np.ndarray:
    """Select starts of ``width``-word anchors so that any passage twice as long contains an anchor or a full span.

    Selection depends only on the passage's content, so all occurrences get the same anchor. If a sentence starts in
    the passage's first half, the anchor starts there. If the first sentence start is in its second half, the anchor
    ends there. If the passage lies within one sentence, the anchor starts at the minimum-hash word of its first half.
    """
    bounds = sentences.word_bounds
    starts, ends = bounds[:-1], bounds[1:]
    is_eligible = ~differs_from_previous(sentences.owners) & (
        starts + width <= words.bounds[sentences.owners + 1]
    )
    eligible_indices = np.flatnonzero(is_eligible)
    context_lengths = (
        bounds[np.searchsorted(bounds, starts[eligible_indices] + width)]
        - starts[eligible_indices - 1]
    )
    prefix_anchors = starts[eligible_indices[context_lengths >= 2 * width]]
    suffix_anchors = ends[ends - starts > width] - width
    long_sentences, offsets = expand(np.maximum(ends - starts - 2 * width + 1, 0))
    interior_anchors = _window_argmin(
        words.hashes, starts[long_sentences] + offsets, width + 1
    )
    return np.unique(np.concatenate([prefix_anchors, suffix_anchors, interior_anchors]))


def _word_ranges(texts: Texts, words: Words, shape: SpanConfig) -> list[np.ndarray]:
    """Return each span's hash, start word index and exclusive end word index."""
    sentences = _split_sentences(texts, words)
    starts, ends = _span_ranges(sentences, shape)
    span_groups = [
        (
            hash_ranges(sentences.hashes, starts, ends),
            sentences.word_bounds[starts],
            sentences.word_bounds[ends],
        )
    ]
    if shape.part_sentences:
        starts = _select_anchor_starts(sentences, words, shape.enough_words)
        span_groups.append(
            (
                words.window_hashes(starts, shape.enough_words),
                starts,
                starts + shape.enough_words,
            )
        )
    return [np.concatenate(column) for column in zip(*span_groups)]


def _extract_spans(batch: pa.RecordBatch, shape: SpanConfig) -> Columns:
    """Extract a batch's spans with their byte ranges, flagging duplicates within the batch."""
    texts = Texts(batch["text"])
    words = texts.words()
    hashes, starts, ends = _word_ranges(texts, words, shape)
    text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    end_bytes = np.minimum(
        np.append(words.starts, len(texts.data))[ends],
        texts.bounds[text_indices + 1] - 1,
    )
    spans = {
        "span": hashes.view(np.int64),
        **{name: batch[name].to_numpy()[text_indices] for name in ROW_KEY},
        "start": words.starts[starts] - texts.bounds[text_indices],
    }
    order = np.lexsort(list(spans.values())[::-1])
    order = order[differs_from_previous(*[column[order] for column in spans.values()])]
    spans = {
        name: column[order]
        for name, column in (
            spans | {"end": end_bytes - texts.bounds[text_indices]}
        ).items()
    }
    return spans | {"seen_in_batch": ~differs_from_previous(spans["span"])}


def _to_records(columns: Columns | np.ndarray, record: np.dtype) -> np.ndarray:
    return np.asarray(
        np.rec.fromarrays([columns[name] for name in record.names], record)
    )


def _document_hashes(records: np.ndarray) -> np.ndarray:
    return combine(*[records[name] for name in ROW_KEY]).view(np.int64)


def _serialize_by_bucket(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize the records into one binary row per non-empty bucket."""
    sort_keys = np.sort(buckets << 32 | np.arange(len(buckets)))
    bucket_starts = np.flatnonzero(differs_from_previous(sort_keys >> 32))
    payloads = [
        chunk.tobytes()
        for chunk in np.split(records.take(sort_keys & 0xFFFFFFFF), bucket_starts)[1:]
    ]
    return pa.record_batch(
        {
            "bucket": sort_keys[bucket_starts] >> 32,
            "records": pa.array(payloads, pa.binary()),
        }
    )


def _deserialize_records(serialized: pa.Table, record: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(serialized["records"].to_pylist()), record)


def _partition_spans(texts: DataFrame, shape: SpanConfig, n_buckets: int) -> DataFrame:
    """Hash-partition all spans into binary blocks; one row per span would cost more than extracting and matching them.

    Only the first occurrence in each batch needs to be compared across batches. The rest are partitioned by
    document, so a passage shared by a third of the corpus does not become a hot key in one task.
    """

    def serialize_buffer(span_arrays: list[np.ndarray]) -> pa.RecordBatch:
        spans = np.frombuffer(b"".join(span_arrays), _SPAN)
        return _serialize_by_bucket(
            spans,
            np.where(spans["seen_in_batch"], _document_hashes(spans), spans["span"])
            % n_buckets,
        )

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in chain.from_iterable(map(text_slices, batches)):
            buffer.append(_to_records(_extract_spans(chunk, shape), _SPAN))
            if sum(map(len, buffer)) >= DEALING_SPANS:
                yield serialize_buffer(buffer)
                buffer = []
        yield serialize_buffer(buffer)

    return texts.mapInArrow(partition_batches, _PARCELS)


def _repeats(bucketed_spans: DataFrame, n_buckets: int) -> DataFrame:
    """Return the byte ranges of all span occurrences after the first, serialized and bucketed by document."""

    def find_duplicates(serialized: pa.Table) -> pa.Table:
        spans = _deserialize_records(serialized, _SPAN)
        spans = spans.take(np.argsort(spans["span"]))
        is_group_start = differs_from_previous(spans["span"])
        group_starts = np.flatnonzero(is_group_start)
        group_ids = np.cumsum(is_group_start) - 1
        is_earliest = ~spans["seen_in_batch"]
        for values in (spans[name].copy() for name in [*ROW_KEY, "start"]):
            is_earliest &= (
                values
                == np.minimum.reduceat(
                    np.where(is_earliest, values, values.max()), group_starts
                )[group_ids]
            )
        ranges = _to_records(spans, _RANGE).compress(~is_earliest)
        return pa.table(
            _serialize_by_bucket(ranges, _document_hashes(ranges) % n_buckets)
        )

    return bucketed_spans.groupBy("bucket").applyInArrow(find_duplicates, _PARCELS)


def _merge_repeated_spans(duplicate_spans: DataFrame) -> DataFrame:
    """Merge duplicate spans into disjoint byte ranges, so a duplicated text is one row instead of one per sentence."""

    def merge_ranges(serialized: pa.Table) -> pa.Table:
        ranges = _deserialize_records(serialized, _RANGE)
        doc_codes, text_codes = (
            np.unique(ranges[name], return_inverse=True)[1] for name in ROW_KEY
        )
        doc_offsets = (
            np.unique(doc_codes << 32 | text_codes, return_inverse=True)[1] << 32
        )
        order = np.argsort(doc_offsets + ranges["start"])
        ranges, doc_offsets = ranges.take(order), doc_offsets.take(order)
        running_max_end = np.maximum.accumulate(doc_offsets + ranges["end"])
        group_starts = np.flatnonzero(
            doc_offsets + ranges["start"] > np.append(-1, running_max_end[:-1])
        )
        passages = {name: ranges[name][group_starts] for name in _RANGE.names}
        return pa.table(
            passages | {"end": np.maximum.reduceat(ranges["end"], group_starts)}
        )

    return duplicate_spans.groupBy("bucket").applyInArrow(
        merge_ranges, "doc_key long, text_key long, start int, end int"
    )


def _collect_removal_ranges(passages: DataFrame) -> DataFrame:
    """Collect each document's duplicate byte ranges into a sorted array."""
    return passages.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts")
    )


def _remove_ranges(text: Column, ranges: Column) -> Column:
    def concat_remaining(text_bytes: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), ranges["end"])
        ends = F.concat(ranges["start"], F.array(F.octet_length(text_bytes)))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return F.array_join(parts, "")

    return F.when(ranges.isNull(), text).otherwise(
        let(text.cast("binary"), concat_remaining)
    )


def remove_repeated_spans(
    docs: DataFrame, shape: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove from each ``text`` the sentences covered by a span that occurred earlier in any document.

    Occurrences are ordered by ``doc_id`` (nulls last), then by position; texts that share an id are
    ordered by their hash. Matching ignores spacing but is sensitive to case and punctuation. Every row is
    returned with the updated ``text`` plus ``removed_passages`` and ``removed_bytes``, overwriting any
    existing columns with those names. A sentence is removed along with its trailing whitespace.

    With the default ``shape``, no duplicate of 50 or more words is left intact, and only duplicated words are removed.

    A null text or one without duplicates is unchanged, and a fully duplicated text becomes empty. A text too short
    for one span is unchanged. Duplicate rows count as one document and are not deduplicated against each other.
    """
    if min(shape.sentences, shape.enough_words) < 1:
        raise ValueError("A span needs at least one sentence and one word")
    texts = spread(
        docs.select(*alias_columns(row_key()), text_or_empty().alias("text"))
    )
    n_buckets = (
        docs.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0
    ) // BUCKET_BYTES + 1
    removal_ranges = _collect_removal_ranges(
        _merge_repeated_spans(
            _repeats(_partition_spans(texts, shape, n_buckets), n_buckets)
        )
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        n_bytes = F.aggregate(
            match["cuts"],
            F.lit(0),
            lambda acc, passage: acc + passage["end"] - passage["start"],
        )
        return {
            "text": _remove_ranges(F.col("text").cast("string"), match["cuts"]),
            "removed_passages": F.coalesce(F.array_size(match["cuts"]), F.lit(0)).cast(
                "long"
            ),
            "removed_bytes": F.coalesce(n_bytes, F.lit(0)).cast("long"),
        }

    return annotate(docs, row_key(), removal_ranges, build_output_columns)
