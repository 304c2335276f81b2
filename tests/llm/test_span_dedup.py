import random
import re

import pytest

from holdfast.llm import queries, span_dedup
from holdfast.llm.span_dedup import SpanConfig, remove_repeated_spans
from holdfast.llm.tables import alias_columns, row_key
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

PASSAGE = generate_text("passage", 56)


def reference_split_sentences(text: str) -> list[list[str]]:
    """Split text into sentences, each a list of (word, trailing whitespace) pairs."""
    sentences = [[]]
    for word, space in re.findall(r"([^\x20\x09-\x0D]+)([\x20\x09-\x0D]*)", text):
        sentences[-1].append((word, space))
        if "\n" in space or re.search(r"[.!?][\"')\]]?\Z", word):
            sentences.append([])
    return [sentence for sentence in sentences if sentence]


def deduplicate_sequentially(texts: list[str]) -> list[str]:
    seen, results = set(), []
    for text in texts:
        sentences, removed = reference_split_sentences(text), set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(
                    tuple(word for word, _ in sentence)
                    for sentence in sentences[start:end]
                )
                if sum(map(len, span)) >= (20 if len(span) >= 3 else 25):
                    removed.update(range(start, end) if span in seen else ())
                    seen.add(span)
                    break
        remaining = [
            word + space
            for n, sentence in enumerate(sentences)
            if n not in removed
            for word, space in sentence
        ]
        results.append(re.match(r"[\x20\x09-\x0D]*", text)[0] + "".join(remaining))
    return results


def test_keeps_only_first_occurrence_of_passage(spark):
    respaced = PASSAGE.replace(". ", ".\n").replace(" ", "  ")
    rows = [
        (
            n,
            f"{generate_text(n, 16)} {respaced if n % 2 else PASSAGE} {generate_text(-n - 1000, 16)}",
        )
        for n in range(3, 60)
    ]
    cleaned = collect_by_id(
        remove_repeated_spans(documents(spark, [*rows, (None, PASSAGE)]))
    )
    assert (cleaned[3].text, cleaned[3].removed_passages) == (rows[0][1], 0)
    assert all(
        cleaned[n].text == f"{generate_text(n, 16)} {generate_text(-n - 1000, 16)}"
        for n in range(4, 60)
    )
    assert cleaned[None][1:] == ("", "web", 1, len(PASSAGE.encode()))


def test_removes_intra_document_and_long_sentence_duplicates_but_keeps_short_ones(
    spark,
):
    run_on = generate_text("run-on", 30, sentence_words=30)
    texts = [
        f"{PASSAGE} Between. {PASSAGE}",
        *["Yes. No. Maybe. So."] * 2,
        run_on,
        f"New. {run_on} End.",
    ]
    cleaned = collect_by_id(remove_repeated_spans(documents(spark, enumerate(texts))))
    assert [cleaned[n].text for n in range(5)] == [
        f"{PASSAGE} Between. ",
        *texts[1:4],
        "New. End.",
    ]


def test_edge_case_and_duplicate_rows_are_unchanged(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 60_000)]),
        *[(99, PASSAGE)] * 40,
        (99, generate_text(2, 40)),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "span", "cuts", "removed_bytes"
    )
    cleaned = remove_repeated_spans(docs)
    assert cleaned.columns == [*docs.columns, "removed_passages"]
    results = cleaned.select("doc_id", "text", "span", "removed_bytes").collect()
    assert sorted(map(tuple, results), key=repr) == sorted(
        [(*row, "extra", 0) for row in rows], key=repr
    )
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def generate_punctuated_words(
    seed: str, n_words: int, mean_sentence_len: int
) -> list[str]:
    rng = random.Random(seed)
    return [
        word + "." * (rng.randrange(mean_sentence_len) == 0)
        for word in generate_text(seed, n_words, n_words + 1).split()
    ]


def test_detects_fifty_word_duplicates_at_any_offset_and_preserves_unique_text(spark):
    parts = {}
    for n in range(400):
        mean_sentence_len = (4, 15, 40, 500)[n % 4]
        passage = generate_punctuated_words(f"shared {n}", 50, mean_sentence_len)
        for doc_id in (n, n + 1000):
            prefix = generate_punctuated_words(
                f"before {doc_id}", doc_id % 7 * 6, mean_sentence_len
            )
            parts[doc_id] = (
                prefix,
                passage,
                generate_punctuated_words(
                    f"after {doc_id}", doc_id % 9 * 5, mean_sentence_len
                ),
            )
    rows = [
        (doc_id, " ".join(sum(doc_parts, []))) for doc_id, doc_parts in parts.items()
    ]
    cleaned = collect_by_id(remove_repeated_spans(documents(spark, rows)))
    for doc_id, (prefix, passage, suffix) in parts.items():
        remaining = cleaned[doc_id].text.split()
        assert [word for word in remaining if word not in passage] == prefix + suffix
        n_shared_remaining = len(remaining) - len(prefix + suffix)
        assert n_shared_remaining == 50 if doc_id < 1000 else n_shared_remaining <= 30


def test_deduplicates_long_text_without_sentence_boundaries(spark):
    cleaned = remove_repeated_spans(documents(spark, [(1, "la " * 40_000)])).first()
    assert (cleaned.text, cleaned.removed_passages) == ("la ", 1)


def test_sentence_level_dedup_matches_sequential_reference(spark, medium_dir):
    texts = stored(medium_dir, "documents", "doc_id").text
    docs = queries.read_corpus_table(spark, medium_dir)
    cleaned = collect_by_id(
        remove_repeated_spans(docs, SpanConfig(part_sentences=False))
    )
    assert [cleaned[doc_id].text for doc_id in texts.index] == deduplicate_sequentially(
        list(texts)
    )


def count_repeated_words(texts: list[str], ngram_size: int) -> list[int]:
    """Count the words in each text covered by a previously seen n-gram of ``ngram_size`` words."""
    seen, counts = set(), []
    for words in map(words_of, texts):
        repeated = set()
        for start in range(len(words) - ngram_size + 1):
            ngram_hash = hash(tuple(words[start : start + ngram_size]))
            repeated.update(
                range(start, start + ngram_size) if ngram_hash in seen else ()
            )
            seen.add(ngram_hash)
        counts.append(len(repeated))
    return counts


def test_query_removes_all_long_duplicates_without_over_deleting(spark, medium_dir):
    texts = stored(medium_dir, "documents", "doc_id").text
    cleaned = collect_by_id(queries.texts_without_repeats(spark, medium_dir))
    bounds = zip(
        deduplicate_sequentially(list(texts)),
        count_repeated_words(list(texts), 50),
        count_repeated_words(list(texts), 20),
    )
    for (doc_id, text), (reference_text, n_long, n_short) in zip(texts.items(), bounds):
        n_remaining = len(words_of(cleaned[doc_id].text))
        assert n_remaining <= len(words_of(reference_text))
        assert min(n_long, 20) <= len(words_of(text)) - n_remaining <= n_short
    assert (
        0 < sum(row.removed_passages > 0 for row in cleaned.values()) < len(texts) / 3
    )


def test_duplicate_texts_shuffle_few_rows_and_result_is_independent_of_bucket_count(
    spark, monkeypatch
):
    texts = [
        f"{generate_text(n, 16)} {generate_text('copied', 8000)} {generate_text(-n - 1, 16)}"
        for n in range(30)
    ]
    docs = documents(spark, enumerate(texts))
    bucketed_spans = span_dedup._partition_spans(
        docs.select(*alias_columns(row_key()), "text").repartition(3), SpanConfig(), 5
    )
    assert bucketed_spans.count() == 3 * 5
    assert (
        span_dedup._merge_repeated_spans(span_dedup._repeats(bucketed_spans, 5)).count()
        == len(texts) - 1
    )
    monkeypatch.setattr(span_dedup, "BUCKET_BYTES", 100_000)
    cleaned = collect_by_id(remove_repeated_spans(docs))
    assert [cleaned[n].text for n in range(len(texts))] == deduplicate_sequentially(
        texts
    )
