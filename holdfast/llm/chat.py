"""Format conversations for fine-tuning using a finite-state machine over roles.

The state is the role of the previous turn. A declarative template defines the allowed role transitions,
which roles may end a conversation, the markup for a turn, and which roles contribute to the loss.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.tables import let, text_or_empty

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class Role:
    """A role's allowed successors, and whether it can start or end a conversation and contributes to the loss."""

    followed_by: Sequence[str]
    opens: bool = False
    closes: bool = False
    loss: bool = False


STANDARD_ROLES = {
    "system": Role(followed_by=["user"], opens=True),
    "user": Role(followed_by=["assistant"], opens=True),
    "assistant": Role(followed_by=["user", "tool"], closes=True, loss=True),
    "tool": Role(followed_by=["assistant", "tool"]),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Formats turns as ``begin_turn``, role, ``begin_text``, text and ``end_turn``, joined by ``separator``.

    To prevent markup injection, roles and texts are escaped by doubling backslashes and inserting one after
    each marker's first character. ``loss_on_end`` also includes the ``end_turn`` of trained roles in the loss.
    """

    roles: Mapping[str, Role] = field(default_factory=STANDARD_ROLES.copy)
    begin_turn: str = "<turn>"
    begin_text: str = "<text>"
    end_turn: str = "</turn>"
    separator: str = "\n"
    loss_on_end: bool = False

    def __post_init__(self) -> None:
        if len(set(self.markers)) < 3 or any(
            len(marker) < 2 or "\\" in marker for marker in self.markers
        ):
            raise ValueError(
                "The three markers must differ, have two characters or more, and hold no backslash"
            )
        for marker, other in product(self.markers, repeat=2):
            suffixes = [marker[i:] for i in range(marker == other, len(marker))]
            if any(
                other.startswith(suffix) or suffix.startswith(other)
                for suffix in suffixes
            ):
                raise ValueError(
                    f"{marker!r} can run into {other!r}, which would make the format ambiguous"
                )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.begin_turn, self.begin_text, self.end_turn

    def escape(self, text: Column) -> Column:
        """Escape all markers and backslashes in the text."""
        marker_start_pattern = "|".join(
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.markers
        )
        return F.regexp_replace(text, rf"\\|{marker_start_pattern}", r"$0\\")

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape` to recover the original text."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted turns into ``(role, text)`` pairs."""
        turns = re.findall(
            "(.*?)".join(map(re.escape, self.markers)), formatted, flags=re.DOTALL
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]

    def role_that(self, flag_name: str, role: Column) -> Column:
        """Return whether a role has the given flag (``opens``, ``closes`` or ``loss``); false for unknown roles."""
        return role.isin(
            [name for name, spec in self.roles.items() if getattr(spec, flag_name)]
        )

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether the transition from ``state`` to ``role`` is valid; the start state is null."""
        is_allowed = F.when(state.isNull(), self.role_that("opens", role))
        for name, spec in self.roles.items():
            is_allowed = is_allowed.when(
                state == name, role.isin(list(spec.followed_by))
            )
        return is_allowed.otherwise(False)


def _part_key() -> Column:
    """Build one null-safe key for grouping and joining parts, so that the join reuses the aggregation's shuffle."""
    return F.struct("conv_id", "part").alias("key")


def _run_state_machine(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute each part's start state and the conversation's validation results, using only the roles."""
    roles = F.col("roles")
    sorted_roles = F.sort_array(
        F.collect_list(F.struct("is_unnumbered", "turn", "role"))
    )["role"]
    parts = turns.groupBy("conv_id", "part").agg(sorted_roles.alias("roles"))
    violations = F.filter(
        roles, lambda role, i: (i > 0) & ~template.allows(F.get(roles, i - 1), role)
    )
    parts = parts.select(
        "conv_id",
        "part",
        F.size(roles).alias("n_turns"),
        F.size(violations).alias("n_refused"),
        roles[0].alias("first_role"),
        F.element_at(roles, -1).alias("last_role"),
    )
    conv_window = Window.partitionBy("conv_id")
    parts = parts.withColumn(
        "state", F.lag("last_role").over(conv_window.orderBy("part"))
    )
    is_boundary_violation = ~template.allows(F.col("state"), F.col("first_role"))
    return parts.select(
        _part_key(),
        "state",
        F.count("*").over(conv_window).alias("n_parts"),
        F.sum("n_turns").over(conv_window).alias("n_turns"),
        F.sum(F.col("n_refused") + is_boundary_violation.cast("int"))
        .over(conv_window)
        .alias("n_violations"),
        template.role_that(
            "closes", F.max_by("last_role", "part").over(conv_window)
        ).alias("complete"),
    )


def _build_turn_segments(state: Column, turn: Column, template: ChatTemplate) -> Column:
    """Build the header, text and end-marker segments for one turn."""
    role = turn["role"]
    separator = F.when(state.isNull(), "").otherwise(template.separator)
    header = F.concat(
        separator,
        F.lit(template.begin_turn),
        template.escape(role),
        F.lit(template.begin_text),
    )
    has_loss = template.role_that("loss", role)
    segments = [
        (header, F.lit(False)),
        (template.escape(turn["text"]), has_loss),
        (F.lit(template.end_turn), has_loss & template.loss_on_end),
    ]

    def build_segment_array(is_in_order: Column) -> Column:
        metadata = [turn["turn"].alias("turn"), is_in_order.alias("in_order")]
        return F.array(
            *[
                F.struct(text.alias("text"), flag.alias("loss"), *metadata)
                for text, flag in segments
            ]
        )

    return let(template.allows(state, role), build_segment_array)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Validate the order of (``conv_id``, ``turn``, ``role``, ``text``) rows and format them as flagged segments.

    Each conversation yields one row per ``part``, a range of ``turns_per_part`` turn numbers, so large conversations
    are distributed across tasks. The ``segments`` (``text``, ``loss``, ``turn``, ``in_order``) concatenate to the
    formatted text. ``n_parts``, ``n_turns``, ``n_violations`` (out-of-order turns), ``complete`` (ends with a closing
    role) and ``valid`` describe the whole conversation. No turn is dropped: after a violation, the state machine
    continues from that turn's role.

    A null text or role is treated as empty. An unknown role is a violation and is excluded from the loss. Null turn
    numbers sort last, ties are broken by role and then text, and duplicate rows are kept. Null ids form one
    conversation. Extra columns are ignored.
    """
    turn_number = F.col("turn").cast("long")
    turns = turns.select(
        "conv_id",
        F.coalesce(F.floor(turn_number / turns_per_part), F.lit(2**63 - 1)).alias(
            "part"
        ),
        turn_number.isNull().alias("is_unnumbered"),
        turn_number.alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("is_unnumbered", "turn", "role", "text"))
    )
    parts = turns.groupBy(_part_key()).agg(sorted_turns.alias("turns"))

    def format_turn(turn: Column, index: Column) -> Column:
        return _build_turn_segments(
            F.coalesce(F.get("turns", index - 1)["role"], "state"), turn, template
        )

    return parts.join(
        _run_state_machine(turns, template).hint("shuffle_hash"), "key"
    ).select(
        "key.*",
        F.flatten(F.transform("turns", format_turn)).alias("segments"),
        "n_parts",
        "n_turns",
        "n_violations",
        "complete",
        (F.col("complete") & (F.col("n_violations") == 0)).alias("valid"),
    )
