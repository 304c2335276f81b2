import random

import pytest
import xxhash
from pyspark.sql import functions as F

from holdfast.llm.winnowing import (
    Winnowing,
    format_fingerprints,
    jaccard_similarity,
    with_fingerprints,
)
from holdfast.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    uses_python_worker,
    with_conflicting_columns,
)


def rotate_left(value: int, bits: int) -> int:
    return (value << bits | value >> (64 - bits)) % 2**64


def reference_winnow(tokens: list[str], k: int, window: int) -> list[tuple[int, int]]:
    """Compute fingerprints by updating a rolling hash per token and scanning every window."""
    hashes, rolling_hash, kgram_hashes = (
        [xxhash.xxh64_intdigest(token.encode(), 42) for token in tokens],
        0,
        [],
    )
    for n, token_hash in enumerate(hashes):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ token_hash
            ^ (rotate_left(hashes[n - k], k) if n >= k else 0)
        )
        kgram_hashes += [(rolling_hash + 2**63) % 2**64 - 2**63] * (n >= k - 1)
    windows = [
        range(start, min(start + window, len(kgram_hashes)))
        for start in range(max(len(kgram_hashes) - window + 1, 1))
    ]
    selected = {
        min(positions, key=lambda pos: (kgram_hashes[pos] >> 30, -pos))
        for positions in windows
    }
    return [(kgram_hashes[pos], pos) for pos in sorted(selected)]


@pytest.mark.parametrize(("k", "window"), [(4, 8), (1, 1), (3, 5), (7, 6)])
def test_fingerprints_are_rightmost_minima_of_rolling_hash(spark, k, window):
    rng = random.Random(k)
    texts = [
        rng.choices(["a", "b", "cé", "面"][: rng.randint(1, 4)], k=rng.randint(k, 60))
        for _ in range(80)
    ]
    results = collect_by_id(
        with_fingerprints(
            documents(spark, enumerate(map(" ".join, texts))), Winnowing(k, window)
        )
    )
    assert [results[n].fingerprints for n in range(80)] == [
        reference_winnow(tokens, k, window) for tokens in texts
    ]


def test_match_at_guarantee_threshold_is_detected_at_correct_offset(spark):
    def make_text(n: int, shift: int) -> str:
        return " ".join(
            [
                generate_text(f"before {n} {shift}", 20 + 7 * shift),
                generate_text(n, 11),
                generate_text(f"after {n} {shift}", 9),
            ]
        )

    rows = [
        (2 * n + shift, make_text(n, shift)) for n in range(100) for shift in (0, 1)
    ]
    positions = {
        n: dict(row.fingerprints)
        for n, row in collect_by_id(with_fingerprints(documents(spark, rows))).items()
    }
    for first, second in ((positions[2 * n], positions[2 * n + 1]) for n in range(100)):
        assert {
            second[shared_hash] - first[shared_hash]
            for shared_hash in first.keys() & second.keys()
        } == {7}


def test_fingerprints_edge_case_rows_without_python_worker_or_shuffle(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000)]
    docs = with_fingerprints(
        with_conflicting_columns(
            documents(spark, [*enumerate(texts), (None, "ONE!")]), "fingerprints"
        )
    )
    results = collect_by_id(docs)
    assert [len(results[n].fingerprints) for n in range(7)] == [
        0,
        0,
        0,
        1,
        1,
        1,
        1,
    ] and not uses_python_worker(docs)
    assert len(results[7].fingerprints) == pytest.approx(100_000 * 2 / 9, rel=0.03)
    assert results[None].fingerprints == results[3].fingerprints
    assert with_fingerprints(documents(spark, [])).collect() == []


def test_jaccard_similarity_decreases_with_edited_fraction(spark):
    text = generate_text(1, 2000)
    variants = [
        text.replace(".", " ;"),
        f"{generate_text(1, 1000)} {generate_text(2, 1000)}",
        generate_text(2, 9),
    ]
    pairs = create_small_df(
        spark,
        [*[(text, variant) for variant in variants], (None, "")],
        "a string, b string",
    )
    first, second = (Winnowing().fingerprints(F.col(name)) for name in "ab")
    result_df = pairs.select(
        jaccard_similarity(first, second),
        format_fingerprints(first) == format_fingerprints(second),
    )
    assert result_df.collect() == [
        (1, True),
        (pytest.approx(1 / 3, abs=0.03), False),
        (0, False),
        (1, True),
    ]
