"""Per-group threshold rules that satisfy a fairness constraint with minimal loss of accuracy.

This follows Hardt, Price and Srebro, "Equality of Opportunity in Supervised Learning" (2016). A
group's optimal rules lie on the convex hull of its ROC curve. Each edge of that hull is a band of
scores; a rule flags every score above one band, and scores within the band with some probability.

Hulls are built on range partitions of the scores first, so only their edges are merged per group.
"""

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from holdfast.functions.draws import DEFAULT_SEED, KeyedRandom
from holdfast.functions.risk import predicted
from holdfast.functions.values import first_match, flag
from holdfast.operators.lookup import join_lookup
from holdfast.sources.workspace import checkpoint

GRID_STEPS = 1000
# Sentinel thresholds: no probability exceeds ABOVE_ALL, and every probability exceeds BELOW_ALL.
ABOVE_ALL, BELOW_ALL = 1.0, -1.0

_FLOAT_TOLERANCE = 1e-12
_BAND_SCHEMA = "group_value string, top_score double, n long, pos long"


def _merge_bands(bands: pd.DataFrame) -> pd.DataFrame:
    """Merge each group's adjacent bands until the positive rate strictly decreases as the score decreases."""
    sorted_bands = bands.sort_values(
        ["group_value", "top_score"], ascending=[True, False]
    )
    hull = []
    for group, top_score, n, pos in sorted_bands.itertuples(index=False):
        while hull and hull[-1][0] == group and hull[-1][3] * n <= pos * hull[-1][2]:
            _, top_score, n_above, pos_above = hull.pop()
            n, pos = n + n_above, pos + pos_above
        hull.append((group, top_score, n, pos))
    return pd.DataFrame(hull, columns=bands.columns)


def _merge_within_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Build one hull per group from a partition's sorted bands, buffering only the current group's edges."""
    pending_edges = None
    for batch in batches:
        hulls = _merge_bands(pd.concat([pending_edges, batch]))
        is_current_group = hulls["group_value"] == batch["group_value"].iloc[-1]
        pending_edges = hulls[is_current_group]
        yield hulls[~is_current_group]
    if pending_edges is not None:
        yield pending_edges


def _hull_edges(scores: DataFrame, attribute: str) -> DataFrame:
    """Return each group's score bands with their thresholds, counts in and above the band, and group totals."""
    bands = (
        scores.where(F.col(attribute).isNotNull())
        .groupBy(
            F.col(attribute).alias("group_value"),
            F.col("risk_score").alias("top_score"),
        )
        .agg(F.count("*").alias("n"), F.count_if(F.col("actual") == 1).alias("pos"))
        .repartitionByRange("group_value", "top_score")
        .sortWithinPartitions("group_value", "top_score")
        .mapInPandas(_merge_within_partition, _BAND_SCHEMA)
        .groupBy("group_value")
        .applyInPandas(_merge_bands, _BAND_SCHEMA)
        .withColumn("neg", F.col("n") - F.col("pos"))
    )
    group_window = Window.partitionBy("group_value")
    score_desc_window = group_window.orderBy(F.desc("top_score"))
    count_cols = ("n", "pos", "neg")
    is_top_band = F.row_number().over(score_desc_window) == 1
    return bands.withColumns(
        {
            "threshold_high": F.when(is_top_band, ABOVE_ALL).otherwise(
                F.col("top_score")
            ),
            "threshold_low": F.lead("top_score", 1, BELOW_ALL).over(score_desc_window),
            **{
                f"{c}_above": F.sum(c).over(score_desc_window) - F.col(c)
                for c in count_cols
            },
            **{f"{c}_total": F.sum(c).over(group_window) for c in count_cols},
        }
    )


def _rules_on_grid(edges: DataFrame, count_col: str) -> DataFrame:
    """Build a rule for each group and grid ``rate`` that flags that fraction of the ``count_col`` total."""
    band_size = F.col(count_col)
    n_above = F.col(f"{count_col}_above")
    n_total = F.col(f"{count_col}_total")

    def ceil_to_grid_step(count: Column) -> Column:
        return F.call_function("div", count * GRID_STEPS + n_total - 1, n_total)

    first_step = ceil_to_grid_step(n_above)
    last_step = F.when(n_above + band_size == n_total, GRID_STEPS).otherwise(
        ceil_to_grid_step(n_above + band_size) - 1
    )
    rules = edges.where((band_size > 0) & (first_step <= last_step)).withColumn(
        "step", F.explode(F.sequence(first_step, last_step))
    )
    p_between = (F.col("step") * n_total - n_above * GRID_STEPS) / (
        band_size * GRID_STEPS
    )
    expected_counts = {
        f"{c}_flagged": F.col(f"{c}_above") + p_between * F.col(c)
        for c in ("pos", "neg")
    }
    return checkpoint(
        rules.withColumns(
            {
                "rate": F.col("step") / GRID_STEPS,
                "p_between": p_between,
                **expected_counts,
            }
        )
    )


def _select_most_accurate_rate(rules: DataFrame, **metrics: Column) -> Row:
    """Return the grid point with the highest ``accuracy`` metric, breaking ties by lowest rate."""
    grid = sorted(
        rules.groupBy("rate")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .collect()
    )
    if not grid:
        return Row(rate=0.0, **dict.fromkeys(metrics, 0.0))
    max_accuracy = max(point.accuracy for point in grid)
    return next(
        point for point in grid if point.accuracy >= max_accuracy - _FLOAT_TOLERANCE
    )


def fit_parity_rules(scores: DataFrame, attribute: str) -> DataFrame:
    """Fit the most accurate rules that give every ``attribute`` group the same selection rate (demographic parity)."""
    rules = _rules_on_grid(_hull_edges(scores, attribute), "n")
    n_correct = F.col("pos_flagged") + F.col("neg_total") - F.col("neg_flagged")
    best = _select_most_accurate_rate(
        rules, accuracy=F.sum(n_correct) / F.sum("n_total")
    )
    return rules.where(F.col("rate") == best.rate).select(
        F.col("group_value").alias(attribute),
        F.col("n_total").alias("n_rows"),
        F.col("rate").alias("selection_rate"),
        (n_correct / F.col("n_total")).alias("expected_accuracy"),
        "threshold_low",
        "threshold_high",
        "p_between",
    )


def fit_equalized_odds_rules(scores: DataFrame, attribute: str) -> DataFrame:
    """Fit the most accurate rules that give every group the same true and false positive rates.

    A group that could outperform the shared rates is matched to them by ignoring the score
    with probability ``p_ignore``. Groups missing either class get no rule.
    """
    edges = _hull_edges(scores, attribute).where(
        (F.col("pos_total") > 0) & (F.col("neg_total") > 0)
    )
    rules = _rules_on_grid(edges, "neg")
    achievable_tpr = F.col("pos_flagged") / F.col("pos_total")
    n_pos = F.sum("pos_total")
    n_neg = F.sum("neg_total")
    accuracy = (n_pos * F.min(achievable_tpr) + n_neg * (1 - F.col("rate"))) / (
        n_pos + n_neg
    )
    best = _select_most_accurate_rate(
        rules, accuracy=accuracy, tpr=F.min(achievable_tpr)
    )
    excess_tpr = achievable_tpr - best.tpr
    p_ignore = F.when(
        excess_tpr > _FLOAT_TOLERANCE,
        F.least(excess_tpr / (achievable_tpr - best.rate), F.lit(1.0)),
    )
    return rules.where(F.col("rate") == best.rate).select(
        F.col("group_value").alias(attribute),
        F.col("n_total").alias("n_rows"),
        F.col("rate").alias("false_positive_rate"),
        F.lit(best.tpr).alias("true_positive_rate"),
        F.lit(best.accuracy).alias("expected_accuracy"),
        "threshold_low",
        "threshold_high",
        "p_between",
        p_ignore.otherwise(0.0).alias("p_ignore"),
    )


def apply_rules(
    scores: DataFrame,
    rules: DataFrame,
    attribute: str,
    key_col: str,
    seed: int = DEFAULT_SEED,
    rule_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply parity or equalized odds rules, adding ``predicted_before``, ``flag_chance`` and ``predicted_after``.

    Rows whose group has no rule fall back to the default threshold. ``rule_cols`` lists columns of
    ``rules`` to include in the output.
    """
    score = F.col("risk_score")
    baseline_prediction = predicted(F.col("risk_score"))
    p_flag = first_match(
        [
            (score > F.col("threshold_high"), 1.0),
            (score > F.col("threshold_low"), F.col("p_between")),
        ],
        0.0,
    )
    if "p_ignore" in rules.columns:
        p_flag = (
            F.col("p_ignore") * F.col("false_positive_rate")
            + (1 - F.col("p_ignore")) * p_flag
        )
    p_flag = F.when(F.col("p_between").isNull(), baseline_prediction).otherwise(p_flag)
    return join_lookup(scores, rules, [attribute]).select(
        *scores.columns,
        *rule_cols,
        baseline_prediction.alias("predicted_before"),
        p_flag.alias("flag_chance"),
        flag(KeyedRandom(key_col, seed=seed).uniform("group rule") < p_flag).alias(
            "predicted_after"
        ),
    )
