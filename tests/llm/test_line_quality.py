import re
from collections import Counter

import pytest

from holdfast.llm import queries
from holdfast.llm.line_quality import METRIC_COLUMNS, QualityRules, evaluate_quality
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

MENU_TEXT = generate_text("menu", 30)


def measures_of(text: str | None) -> list[int]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_edge_case_metrics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 9,
        "#a* <b>\n \n \nx\nx \nx",
        generate_text(1, 8) + "\n" + generate_text(1, 8),
        generate_text(2, 60_000),
    ]
    results = collect_by_id(
        evaluate_quality(
            with_conflicting_columns(
                documents(spark, enumerate(texts)), "kept", "n_words", "host", "lines"
            )
        )
    )
    assert [
        [results[n][name] for name in METRIC_COLUMNS] for n in range(len(texts))
    ] == list(map(measures_of, texts))
    assert [results[n].kept for n in range(len(texts))] == [False] * (
        len(texts) - 1
    ) + [True]
    assert [(results[n].clean_text, results[n].host) for n in range(len(texts))] == [
        (t or "", "extra") for t in texts
    ]


def test_base_rules_at_threshold_boundaries(spark):
    repeated_text = f"{generate_text('twice', 15)} {generate_text('twice', 15)}"
    texts = [
        generate_text(1, 19),
        generate_text(1, 20),
        f"{repeated_text} {generate_text(2, 70)}",
        f"{repeated_text} {generate_text(2, 69)}",
    ]
    results = collect_by_id(evaluate_quality(documents(spark, enumerate(texts))))
    assert [results[n].base_failed for n in range(4)] == [True, False, False, True]


def test_removes_boilerplate_per_host_and_rejects_depleted_documents(spark):
    rows = [
        (
            n,
            f"{MENU_TEXT}\n{generate_text(n, 40)}\n\n{'PAGE ' if n % 2 else 'Page'} {n}1 of 99",
            None,
        )
        for n in range(6)
    ]
    rows += [
        (6, f"{MENU_TEXT}\n{generate_text(6, 12)}", None),
        *[(n, f"{MENU_TEXT}\n{generate_text(n, 40)}", "other") for n in range(10, 15)],
    ]
    results = collect_by_id(evaluate_quality(documents(spark, rows)))
    assert all(
        (results[n].clean_text, results[n].removed_words)
        == (generate_text(n, 40) + "\n", 34)
        for n in range(6)
    )
    assert {n for n, row in results.items() if not row.kept} == {6} and results[
        6
    ].depleted
    assert all(results[n].clean_text == results[n].text for n in range(10, 15))


def test_line_is_removed_only_above_max_line_share(spark):
    docs = documents(
        spark,
        [
            (n, f"{MENU_TEXT if n < 6 else ''}\n{generate_text(n, 40)}")
            for n in range(24)
        ],
    )
    for share, n_removed in ((0.25, 0), (0.24, 6)):
        results = evaluate_quality(docs, rules=QualityRules(max_line_share=share))
        assert sum(row.removed_lines for row in results.collect()) == n_removed


def test_removes_long_footer_from_large_host_but_keeps_short_lines_and_near_duplicates(
    spark,
):
    texts = [
        f"{generate_text(n, 40)}\nThank you\n{generate_text('footer', 8)}"
        for n in range(40)
    ]
    texts += [
        f"{generate_text('copied', 90)}\n{generate_text(n, 3)}" for n in range(40, 80)
    ]
    texts += [generate_text(n, 3) for n in range(80, 10_000)]
    results = collect_by_id(
        evaluate_quality(documents(spark, enumerate(texts))).filter("doc_id < 80")
    )
    assert all(
        results[n].clean_text == f"{generate_text(n, 40)}\nThank you" for n in range(40)
    )
    assert all(
        results[n].kept and results[n].clean_text == texts[n] for n in range(40, 80)
    )


def test_duplicate_texts_and_rows_count_as_one_document(spark):
    results = evaluate_quality(
        documents(spark, [(n, MENU_TEXT) for n in [*range(20), 1, 1, None]])
    ).collect()
    assert [(row.kept, row.clean_text) for row in results] == [(True, MENU_TEXT)] * 23
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_quality_verdicts_does_not_shuffle_text(spark, small_dir, capsys):
    queries.quality_verdicts(spark, small_dir).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "text#" in columns for columns in exchange_inputs
    )


def test_query_computes_metrics_for_all_documents_and_keeps_most(spark, medium_dir):
    results = collect_by_id(queries.quality_verdicts(spark, medium_dir))
    for doc in stored(medium_dir, "documents").itertuples():
        assert [results[doc.doc_id][name] for name in METRIC_COLUMNS] == measures_of(
            doc.text
        )
    assert sum(row.kept for row in results.values()) > 0.98 * sum(
        not row.base_failed for row in results.values()
    )
