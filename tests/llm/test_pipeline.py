import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from holdfast.llm.tokens import read_vocabulary
from holdfast.sources.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MENU = "Home | About | Contact"
PASSAGE = generate_text("passage", 56)


def make_corpus_df(spark, rows):
    return documents(spark, rows).withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.lit(None).cast("long")}
    )


@pytest.fixture(scope="module")
def results(spark):
    rows = [
        (n, f"{MENU}\n{generate_text(n, 160)}", ["a", "b", None][n % 3])
        for n in range(30)
    ]
    rows += [
        rows[1],
        (30, generate_text(2, 160), "b"),
        (31, generate_text(3, 157), "b"),
        (None, generate_text("no id", 20_000), "a"),
    ]
    rows += [
        (32, f"{generate_text(32, 80)} {PASSAGE}", "a"),
        (33, f"{PASSAGE} {generate_text(33, 80)}", "b"),
        (34, PASSAGE, "b"),
    ]
    rows += [(40 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs = make_corpus_df(spark, rows)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_outputs[name] = materialize(
            stage(
                spark,
                with_conflicting_columns(docs, "kept", "copies", "clean_text"),
                "unused",
            )
        )
    return stage_outputs


def test_each_filter_takes_effect_and_keeps_clean_documents(results):
    filtered, deduplicated, span_deduplicated = (
        collect_by_id(results[name]) for name, _ in corpus_pipeline.STAGES[:3]
    )
    assert set(filtered) == {None, *range(35)} and filtered[5].text == generate_text(
        5, 160
    )
    assert set(deduplicated) == set(filtered) - {30, 31} and results[
        "near_dedup"
    ].count() == len(deduplicated)
    assert span_deduplicated == {
        n: row for n, row in deduplicated.items() if n != 34
    } | {33: span_deduplicated[33]}
    assert (span_deduplicated[33].text, span_deduplicated[33].n_chars) == (
        generate_text(33, 80),
        len(generate_text(33, 80)),
    )
    assert all(
        results[name].columns == COLUMNS for name, _ in corpus_pipeline.STAGES[:-1]
    )


def test_packs_all_mixture_rows_including_upsampled_duplicates(results):
    tokenizer = Tokenizer.from_str(read_vocabulary())
    mixed = results["mixing"].collect()
    assert set(mixed) <= set(results["substring_dedup"].collect()) and len(
        set(mixed)
    ) < len(mixed)
    expected = [
        token_id
        for row in mixed
        for token_id in (*tokenizer.encode(row.text, add_special_tokens=False).ids, 1)
    ]
    packed = np.frombuffer(
        b"".join(piece.ids for piece in results["packing"].collect()), "<u4"
    )
    assert sorted(packed.tolist()) == sorted(expected)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:3]])
def test_deduplication_stages_keep_edge_case_rows(spark, stage):
    docs = make_corpus_df(spark, [*enumerate(EDGE_CASE_TEXTS), (None, None, None)])
    assert stage(spark, docs, "unused").count() == len(EDGE_CASE_TEXTS) + 1


def test_empty_input_returns_empty_output(spark, tmp_path):
    make_corpus_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
