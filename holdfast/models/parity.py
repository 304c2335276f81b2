"""Logistic regression with a demographic parity constraint: all groups get similar selection rates.

This implements the reduction of Agarwal et al., "A Reductions Approach to Fair Classification" (2018):
assign each group a Lagrange multiplier, use the multipliers to relabel and reweight the rows, refit, and
update the multipliers to reduce the remaining disparities. The result is a single standard model that
needs no per-group thresholds and no randomisation at scoring time.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.values import lookup_number
from holdfast.models.balance import balanced_weight, label_counts
from holdfast.models.encoding import Term, group_by_feature
from holdfast.models.linear import LinearModel
from holdfast.models.logistic import PRIMARY_C, log_odds_per_model, minimize_loss
from holdfast.sources.workspace import cached

MAX_GAP = 0.01
MAX_REFITS = 50
INITIAL_PENALTY_STEP = 1.5
STEP_GROWTH = 1.2


class ConstrainedFit(NamedTuple):
    """The fairest model, the unconstrained model, each fit's training gap, and whether the constraint was met."""

    model: LinearModel
    unconstrained: LinearModel
    gaps: list[float]
    constraint_met: bool


def _selection_rate_disparities(
    df: DataFrame, model: LinearModel
) -> tuple[dict[str, float], float]:
    """Return each group's selection rate minus the overall rate (0 if within one person), and the parity gap."""
    flags_df = df.dropna(subset="group").select(
        "group", (log_odds_per_model([model])[0] > 0).alias("is_flagged")
    )
    counts = (
        flags_df.groupBy("group").agg(F.count("*"), F.count_if("is_flagged")).collect()
    )
    overall_rate = sum(n_flagged for *_, n_flagged in counts) / max(
        sum(n for _, n, _ in counts), 1
    )
    disparities = {
        group: (
            n_flagged / n - overall_rate
            if abs(n_flagged - n * overall_rate) > 1
            else 0.0
        )
        for group, n, n_flagged in counts
    }
    return disparities, max([0.0, *disparities.values()]) - min(
        [0.0, *disparities.values()]
    )


def fit_with_parity(
    df: DataFrame,
    terms: Sequence[Term],
    group_col: str,
    c: float = PRIMARY_C,
    max_gap: float = MAX_GAP,
    max_refits: int = MAX_REFITS,
) -> ConstrainedFit:
    """Refit until selection rates across the string column ``group_col`` differ by at most ``max_gap``.

    Every non-null group is constrained, regardless of size. Counts are discrete, so a group within one person
    of the overall rate is treated as matching it. ``constraint_met`` is false if ``max_refits`` is not enough.
    """
    selection_gain = balanced_weight(label_counts(df)) * (2 * F.col("label") - 1)
    multipliers = defaultdict(float)
    step_sizes = defaultdict(lambda: INITIAL_PENALTY_STEP)
    previous_disparities = {}
    models, gaps = [], []
    df = df.select(
        *group_by_feature(terms),
        selection_gain.alias("gain"),
        F.col(group_col).alias("group"),
    )
    with cached(df):
        while not gaps or (gaps[-1] > max_gap and len(gaps) <= max_refits):
            net_gain = F.col("gain") - F.coalesce(
                lookup_number(F.col("group"), multipliers), F.lit(0.0)
            )
            reweighted_df = df.withColumns(
                {"label": (net_gain > 0).cast("int"), "weight": F.abs(net_gain)}
            )
            models.append(
                minimize_loss(
                    reweighted_df, terms, [c], models[-1] if models else None
                )[0].model
            )
            disparities, gap = _selection_rate_disparities(df, models[-1])
            gaps.append(gap)
            for group, disparity in disparities.items():
                if sign_agreement := disparity * previous_disparities.get(group, 0.0):
                    step_sizes[group] *= STEP_GROWTH if sign_agreement > 0 else 0.5
                multipliers[group] += step_sizes[group] * disparity
            previous_disparities = disparities
    return ConstrainedFit(
        models[gaps.index(min(gaps))], models[0], gaps, min(gaps) <= max_gap
    )
