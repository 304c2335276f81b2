import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm import queries
from holdfast.llm.packing import assemble_sequences, pack_documents
from holdfast.llm.round_robin import RoundRobinScheduler
from holdfast.llm.tokens import Encoder, read_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_pandas, stored

pytestmark = pytest.mark.usefixtures("many_partitions", "many_batches")

FRAGMENTS = [
    *"aZé7.,!'’ \n\u00a0\u0301İΣς面😀\x1c",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
    "...",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_vocabulary())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_vocabulary(), np.dtype("<u2"))


def encode_token_ids(tokenizer, text) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_contiguous(pieces, window: int) -> None:
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, window)
        assert 0 < piece.length <= window - piece.offset
        position += piece.length


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join)
    | st.text()
    | st.text(st.characters(max_codepoint=0x500))
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, text):
    assert np.frombuffer(
        encoder.encode(text.encode()), "<u2"
    ).tolist() == encode_token_ids(tokenizer, text)


def test_encoder_matches_tokenizer_for_characters_at_any_word_position(
    tokenizer, encoder
):
    text = " ".join(
        f"{char} {char}x, Y{char}{char}." for char in map(chr, range(0x600))
    )
    assert np.frombuffer(
        encoder.encode(text.encode()), "<u2"
    ).tolist() == encode_token_ids(tokenizer, text)
    assert b"Yzz." in encoder


def test_whitespace_preserving_tokenizer_encodes_full_text():
    tokenizer_json = read_vocabulary(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    text = "Two  spaces,\na. "
    ids = np.frombuffer(
        Encoder(tokenizer_json, np.dtype("<u4")).encode(text.encode()), "<u4"
    )
    assert ids.tolist() == encode_token_ids(Tokenizer.from_str(tokenizer_json), text)


def queue_ids_per_token(scheduler: RoundRobinScheduler) -> list[int]:
    """Return the source queue ID of each token in the packed stream."""
    queues = np.flatnonzero(scheduler.sizes)
    pieces = scheduler.place(queues, np.zeros_like(queues), scheduler.sizes[queues])
    sort_order = np.argsort(pieces.positions)
    assert pieces.positions[sort_order].tolist() == [
        0,
        *np.cumsum(pieces.lengths[sort_order])[:-1],
    ]
    return np.repeat(
        queues[pieces.rows[sort_order]], pieces.lengths[sort_order]
    ).tolist()


def test_closed_form_schedule_matches_deficit_round_robin():
    quanta = [8.25, 6.5, 1.25]
    granularities = [1, 1, 4]
    deficits = [0.0] * 3
    expected = []
    for _ in range(64):
        for queue, (quantum, granularity) in enumerate(zip(quanta, granularities)):
            n_tokens = int((deficits[queue] + quantum) // granularity * granularity)
            deficits[queue] += quantum - n_tokens
            expected += [queue] * n_tokens
    assert (
        queue_ids_per_token(
            RoundRobinScheduler(
                np.bincount(expected), np.array(quanta), window=16, min_turn=4
            )
        )
        == expected
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 900), st.floats(0.01, 9)), max_size=5),
    st.integers(1, 70),
    st.integers(1, 9),
)
def test_every_token_is_scheduled_once_as_queues_are_exhausted(
    queues, window, min_turn
):
    sizes, weights = map(np.array, zip((1, 1.0), *queues))
    stream = queue_ids_per_token(RoundRobinScheduler(sizes, weights, window, min_turn))
    assert np.bincount(stream, minlength=len(sizes)).tolist() == list(sizes)


def test_edge_case_rows_round_trip_through_sequences(spark, tokenizer):
    rows = [
        (n, text, [None, "a", "b", "c"][n % 4])
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, generate_text(1, 900), generate_text(2, 50)]
        )
    ]
    pieces = pack_documents(
        with_conflicting_columns(
            documents(spark, [*rows, (None, "no id", "a")]), "ids", "queue"
        ),
        max_queues=2,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(pieces).collect()
    }
    reconstructed = defaultdict(list)
    piece_rows = pieces.orderBy("start").collect()
    for piece in piece_rows:
        assert piece.start == len(reconstructed[piece.doc_id])
        reconstructed[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    assert reconstructed == {
        doc_id: [*encode_token_ids(tokenizer, text), 1]
        for doc_id, text, _ in [*rows, (None, "no id", "a")]
    }
    assert {len(ids) for ids in sequences.values()} == {2048}
    assert_contiguous(piece_rows, 2048)


def test_every_window_matches_target_mix_until_a_source_is_exhausted(spark):
    docs = documents(spark, [(n, generate_text(n, 40), "ab"[n % 2]) for n in range(60)])
    pieces = to_pandas(pack_documents(docs, {"a": 0.7, "b": 0.3}, window=128))
    mix = pieces.pivot_table("length", "sequence_id", "source", "sum", fill_value=0)
    mixed_windows = mix[: mix.index[mix.a > 0].max() - 1]
    assert len(mixed_windows) > 40 and (mixed_windows.a - 0.7 * 128).abs().max() < 2
    assert abs(mixed_windows.a.sum() - 0.7 * 128 * len(mixed_windows)) < 2
    assert (mix.sum(axis=1)[:-1] == 128).all()
    repartitioned_pieces = to_pandas(
        pack_documents(docs.repartition(7), {"a": 0.7, "b": 0.3}, window=128),
        "doc_id",
        "start",
    )
    assert repartitioned_pieces.equals(
        pieces.set_index(["doc_id", "start"]).sort_index()
    )


def test_many_sources_stay_within_one_quantum_of_target_share(spark):
    docs = documents(spark, [(n, "one " * 79, f"source{n}") for n in range(128)])
    mix = to_pandas(pack_documents(docs)).pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    )
    assert mix.shape == (5, 128) and (
        mix.cumsum().sub(16 * (mix.index + 1), axis=0).abs() <= 16
    ).all(axis=None)


def test_packs_every_duplicate_row_without_padding_power_of_two_length(spark):
    pieces = pack_documents(documents(spark, [(5, "one")] * 4))
    assert [
        (row.n_tokens, len(row.ids), row.piece_offsets)
        for row in assemble_sequences(pieces).collect()
    ] == [(8, 32, [0, 2, 4, 6])]


def test_empty_input_returns_no_pieces_and_invalid_weights_raise(spark):
    assert pack_documents(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="positive"):
        pack_documents(documents(spark, []), {"a": 0})


def test_query_packs_every_input_token(spark, small_dir, tokenizer):
    docs = stored(small_dir, "documents")
    ids = {
        row.doc_id: np.array([*encode_token_ids(tokenizer, row.text), 1], "<u4")
        for row in docs.itertuples()
    }
    pieces = queries.packed_pieces(spark, small_dir).orderBy("start").collect()
    lengths = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            lengths[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length].tobytes()
        )
        lengths[piece.doc_id] += piece.length
    assert lengths == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert_contiguous(pieces, 2048)
