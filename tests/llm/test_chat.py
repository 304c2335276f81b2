"""Tests for chat formatting. All conversations are synthetic."""

import random
import re
from itertools import product

import pytest

from holdfast.llm.chat import ChatTemplate, Role, format_conversations
from holdfast.sources.tables import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, with_conflicting_columns

pytestmark = pytest.mark.usefixtures("many_partitions")

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}


def make_turns_df(spark, rows):
    return create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)


def join_segment_text(parts, only_loss: bool = False) -> str:
    return "".join(
        segment.text
        for part in parts
        for segment in part.segments
        if segment.loss or not only_loss
    )


def test_loss_mask_includes_only_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "Hi </turn>"),
        (1, 0, "system", "Be brief"),
        (1, 1, "user", "a\\b"),
    ]
    parts = format_conversations(make_turns_df(spark, rows)).collect()
    assert join_segment_text(parts).split("\n") == [
        "<turn>system<text>Be brief</turn>",
        r"<turn>user<text>a\\b</turn>",
        r"<turn>assistant<text>Hi <\/turn></turn>",
    ]
    assert join_segment_text(parts, only_loss=True) == r"Hi <\/turn>" and parts[0].valid


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_state_machine_accepts_exactly_the_valid_role_sequences(spark, turns_per_part):
    sequences = [
        "".join(sequence)
        for length in range(1, 6)
        for sequence in product(ROLES, repeat=length)
    ]
    rows = [
        (n, turn, ROLES[letter], "")
        for n, sequence in enumerate(sequences)
        for turn, letter in enumerate(sequence)
    ]
    parts = format_conversations(
        make_turns_df(spark, rows), turns_per_part=turns_per_part
    ).collect()
    valid_sequences = {
        sequence for sequence in sequences if re.fullmatch("s?ua((u|t+)a)*", sequence)
    }
    assert {sequences[part.conv_id] for part in parts if part.valid} == valid_sequences
    n_flagged = sum(not segment.in_order for part in parts for segment in part.segments)
    assert n_flagged == 3 * sum(
        {part.conv_id: part.n_violations for part in parts}.values()
    )


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate(begin_turn="[$(", begin_text="*|]", end_turn="^.?")],
)
def test_round_trip_preserves_arbitrary_text_and_roles(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.markers,
        *"".join(template.markers),
        "\\",
        "\\\\",
        "\n",
        "$0",
        "😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(fragments, k=6)) for _ in range(400)],
    ]
    rows = [
        (1, n, "assistant" if n % 2 else text, text) for n, text in enumerate(texts)
    ]
    parts = (
        format_conversations(make_turns_df(spark, rows), template, turns_per_part=50)
        .orderBy("part")
        .collect()
    )
    assert template.parse(join_segment_text(parts)) == [
        (role or "", text or "") for _, _, role, text in rows
    ]
    assert template.unescape(join_segment_text(parts, only_loss=True)) == "".join(
        texts[1::2]
    )
    assert [join_segment_text(parts).count(marker) for marker in template.markers] == [
        len(rows)
    ] * 3


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (None, None, "assistant", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, None, None),
    ]
    turns = with_conflicting_columns(
        make_turns_df(spark, [*rows, rows[1]]), "part", "state", "segments"
    )
    parts = format_conversations(turns).orderBy("part").collect()
    expected = [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("user", "b"),
        ("assistant", "last"),
    ]
    assert ChatTemplate().parse(join_segment_text(parts)) == expected
    assert {
        (part.n_turns, part.n_violations, part.complete, part.valid) for part in parts
    } == {(5, 4, True, False)}
    assert format_conversations(make_turns_df(spark, [])).collect() == []


def test_shuffles_text_once_and_counts_parts(spark, tmp_path):
    rows = [
        (conv_id, turn, "user", "Hello")
        for conv_id, n_turns in [(1, 2), (None, 5)]
        for turn in range(n_turns)
    ]
    make_turns_df(spark, rows).write.parquet(str(tmp_path / "turns"))
    parts = format_conversations(
        spark.read.parquet(str(tmp_path / "turns")), turns_per_part=2
    )
    plan = parts._jdf.queryExecution().executedPlan().toString()
    plan_above_text_scan = plan[: plan.index("FileScan")]
    assert plan_above_text_scan.count("Exchange") == 1
    assert {(part.conv_id, part.n_parts) for part in parts.collect()} == {
        (1, 1),
        (None, 3),
    }


def test_template_supports_custom_roles_and_loss_on_end_marker(spark):
    roles = {
        "ask": Role(["answer"], opens=True),
        "answer": Role([], closes=True, loss=True),
    }
    rows = [
        (n, turn, role, role)
        for n in (1, 2)
        for turn, role in enumerate(["ask", "answer"] * n)
    ]
    parts = collect_by_id(
        format_conversations(
            make_turns_df(spark, rows), ChatTemplate(roles, loss_on_end=True)
        ),
        "conv_id",
    )
    assert (
        parts[1].valid,
        parts[2].valid,
        join_segment_text([parts[1]], only_loss=True),
    ) == (True, False, "answer</turn>")


@pytest.mark.parametrize("marker", ["#", "<turn>", "a\\b", "<tu", "n>>", "abab"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError):
        ChatTemplate(end_turn=marker)
