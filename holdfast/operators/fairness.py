"""Fairness metrics that compare a model's selection and error rates across groups."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.risk import predicted
from holdfast.functions.values import holds, ratio_or_zero
from holdfast.operators.lookup import join_lookup
from holdfast.operators.reshape import summarize
from holdfast.sources.workspace import checkpoint

SENSITIVE_ATTRIBUTES = ("gender", "marital_status", "age_group")
MITIGATED_ATTRIBUTE = "marital_status"
# Rates of groups with fewer rows than this are too noisy to act on.
MIN_GROUP_SIZE = 20
Z_95 = NormalDist().inv_cdf(0.975)


def rate_gap(rate: Column) -> Column:
    """Return an aggregate expression for the maximum rate minus the minimum rate."""
    return F.max(rate) - F.min(rate)


def _group_rates(
    scores_df: DataFrame, attributes: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute rates for every value of each attribute, including null, in a single pass."""
    is_flagged = predicted(F.col("risk_score")) == 1
    is_positive = F.col("actual") == 1
    long_df = scores_df.unpivot(
        [*group_cols, "risk_score", "actual"],
        list(attributes),
        "sensitive_attribute",
        "group_value",
    )
    n_rows = F.count("*")
    return long_df.groupBy(*group_cols, "sensitive_attribute", "group_value").agg(
        n_rows.alias("n_in_group"),
        (n_rows < MIN_GROUP_SIZE).alias("low_confidence"),
        (F.count_if(is_flagged == is_positive) / n_rows).alias("accuracy"),
        (F.count_if(is_flagged) / n_rows).alias("selection_rate"),
        F.count_if(is_flagged).alias("n_flagged"),
        ratio_or_zero(
            F.count_if(is_flagged & is_positive), F.count_if(is_positive)
        ).alias("tpr"),
        ratio_or_zero(
            F.count_if(is_flagged & ~is_positive), F.count_if(~is_positive)
        ).alias("fpr"),
    )


def audit(
    scores_df: DataFrame, attributes: Sequence[str] = SENSITIVE_ATTRIBUTES
) -> DataFrame:
    """Return each group's size, accuracy and selection rate, with its attribute's parity and equalized odds gaps."""
    rates_df = checkpoint(
        _group_rates(scores_df, attributes).filter(F.col("group_value").isNotNull())
    )
    gaps_df = rates_df.groupBy("sensitive_attribute").agg(
        rate_gap(F.col("selection_rate")).alias("demographic_parity_difference"),
        F.greatest(rate_gap(F.col("tpr")), rate_gap(F.col("fpr"))).alias(
            "equalized_odds_difference"
        ),
    )
    return rates_df.drop("n_flagged", "tpr", "fpr").join(
        F.broadcast(gaps_df), "sensitive_attribute"
    )


def _wilson_interval(rate: Column, n: Column, z: float) -> tuple[Column, Column]:
    center = rate + z * z / (2 * n)
    scale = 1 + z * z / n
    margin = z * F.sqrt((rate * (1 - rate) + z * z / (4 * n)) / n)
    return F.greatest((center - margin) / scale, F.lit(0.0)), F.least(
        (center + margin) / scale, F.lit(1.0)
    )


def rate_uncertainty(
    scores_df: DataFrame,
    attributes: Sequence[str] = SENSITIVE_ATTRIBUTES,
    z: float = Z_95,
) -> DataFrame:
    """Return each group's selection rate, its Wilson interval and whether it differs significantly from the rest.

    ``z_score`` comes from a pooled two-proportion z-test against the attribute's other groups.
    """
    rate = F.col("selection_rate")
    n = F.col("n_in_group")
    n_all = F.col("n_all")
    rates_df = checkpoint(
        _group_rates(scores_df, attributes).filter(F.col("group_value").isNotNull())
    )
    totals_df = rates_df.groupBy("sensitive_attribute").agg(
        F.sum(n).alias("n_all"), F.sum("n_flagged").alias("n_all_flagged")
    )
    pooled = F.col("n_all_flagged") / n_all
    others_rate = F.try_divide(F.col("n_all_flagged") - F.col("n_flagged"), n_all - n)
    z_score = F.try_divide(
        rate - others_rate,
        F.sqrt(pooled * (1 - pooled) * F.try_divide(n_all / n, n_all - n)),
    )
    lower_bound, upper_bound = _wilson_interval(rate, n, z)
    return rates_df.join(F.broadcast(totals_df), "sensitive_attribute").select(
        "sensitive_attribute",
        "group_value",
        n,
        rate,
        lower_bound.alias("rate_low"),
        upper_bound.alias("rate_high"),
        others_rate.alias("others_rate"),
        z_score.alias("z_score"),
        holds(F.abs(z_score) > z).alias("is_significant"),
    )


def compute_fairness_gaps(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    attributes: Sequence[str] = SENSITIVE_ATTRIBUTES,
) -> DataFrame:
    """Compute fairness gaps by ``group_cols`` and attribute, excluding groups smaller than ``MIN_GROUP_SIZE``."""
    has_group = F.col("group_value").isNotNull()
    is_small = F.col("low_confidence")
    parity, tpr, fpr = (
        rate_gap(F.when(has_group & ~is_small, F.col(r)))
        for r in ("selection_rate", "tpr", "fpr")
    )
    return (
        _group_rates(scores_df, attributes, group_cols)
        .groupBy(*group_cols, "sensitive_attribute")
        .agg(
            F.count_if(has_group & ~is_small).alias("n_groups"),
            F.count_if(has_group & is_small).alias("n_small_groups"),
            parity.alias("demographic_parity_difference"),
            tpr.alias("tpr_gap"),
            fpr.alias("fpr_gap"),
            F.greatest(tpr, fpr).alias("equalized_odds_difference"),
        )
    )


def compare_mitigation(predictions_df: DataFrame, attribute: str) -> DataFrame:
    """Compare the demographic parity gap and accuracy of ``predicted_before`` and ``predicted_after``."""
    stages = ("before", "after")
    n_rows = F.col("n_rows")
    counts_df = predictions_df.groupBy(attribute).agg(
        F.count("*").alias("n_rows"),
        *[F.sum(f"predicted_{stage}").alias(f"flagged_{stage}") for stage in stages],
        *[
            F.count_if(F.col(f"predicted_{stage}") == F.col("actual")).alias(
                f"right_{stage}"
            )
            for stage in stages
        ],
    )
    has_group = F.col(attribute).isNotNull()
    parity = {
        f"{stage}_mitigation": rate_gap(
            F.when(has_group, F.col(f"flagged_{stage}") / n_rows)
        )
        for stage in stages
    }
    accuracy = {
        f"{stage}_mitigation": F.sum(f"right_{stage}") / F.sum(n_rows)
        for stage in stages
    }
    return summarize(
        counts_df,
        {"demographic_parity_difference": parity, "accuracy": accuracy},
        name="metric",
    )


def with_group_weights(df: DataFrame, attribute: str) -> DataFrame:
    """Add a ``sample_weight`` with mean 1 that gives each group equal total weight. Rows with a null group get 1."""
    counts_df = checkpoint(
        df.filter(F.col(attribute).isNotNull()).groupBy(attribute).count()
    )
    mean_size = counts_df.agg(F.avg("count")).scalar()
    weights_df = counts_df.select(
        attribute, (mean_size / F.col("count")).alias("sample_weight")
    )
    return join_lookup(df, weights_df, [attribute]).fillna(1.0, "sample_weight")
