"""Rule-based employee retention advice for HR. None of the advice depends on a model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.risk import risk_band, risk_label
from holdfast.functions.values import holds, matching_names, number, recode
from holdfast.models.storage import Model
from holdfast.operators.fairness import MIN_GROUP_SIZE
from holdfast.operators.lookup import join_lookup
from holdfast.operators.quantiles import quantiles_from_counts
from holdfast.sources.workspace import checkpoint
from holdfast.workforce.features import (
    is_new_hire,
    scoring_records,
    with_engineered_features,
)

OVERTIME = "Overtime Fatigue"
ONBOARDING = "Onboarding Fragility"
SATISFACTION = "Satisfaction Friction"
CAREER = "Career Progression"
NO_CONCERNS = "Positive Retention Signals"
NEXT_STEPS = {
    OVERTIME: "Find out what causes the extra hours and move some of that work.",
    ONBOARDING: "Ask at fixed points in the first year what would make them stay.",
    SATISFACTION: "Have their manager ask what is wrong with the job or the workplace.",
    CAREER: "Talk about a next role and the training that leads to it.",
    NO_CONCERNS: "Keep up the usual feedback.",
}
# Thresholds for the advice rules.
LOW_SATISFACTION = 2
STALLED_YEARS, SETTLED_YEARS = 3, 4
PEER_GROUP = ("job_role", "job_level", "tenure_bucket")


def advice() -> Column:
    """Return an array of the retention topics that apply to an employee, in a fixed order."""
    is_promotion_overdue = number("years_since_last_promotion") >= STALLED_YEARS
    concerns = matching_names(
        {
            OVERTIME: F.col("over_time") == "Yes",
            ONBOARDING: is_new_hire(),
            SATISFACTION: F.least("job_satisfaction", "environment_satisfaction")
            <= LOW_SATISFACTION,
            CAREER: is_promotion_overdue
            & (number("years_at_company") >= SETTLED_YEARS),
        }
    )
    return F.when(F.size(concerns) > 0, concerns).otherwise(F.array(F.lit(NO_CONCERNS)))


def with_guidance(
    employees_df: DataFrame, model: Model, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Derive features from raw employee rows and add attrition risk, advice and a next step per topic."""
    risk = F.col("probability")
    scored_df = scoring_records(employees_df, passthrough_cols).withColumns(
        {"probability": model.probability(), "advice": advice()}
    )
    next_steps = F.transform("advice", lambda topic: recode(topic, NEXT_STEPS))
    return scored_df.withColumns(
        {
            "label": risk_label(risk),
            "risk_band": risk_band(risk),
            "next_steps": next_steps,
        }
    )


def find_underpaid_employees(
    master_df: DataFrame, peer_cols: Sequence[str] = PEER_GROUP
) -> DataFrame:
    """Return current employees whose income per year of experience is in the bottom quartile of their peer group.

    ``shortfall`` is the fraction by which it falls below the peer median. All groups are evaluated, and those
    too small for a reliable benchmark are flagged ``low_confidence``. A null role, level or tenure is its own
    grouping value, so such employees are compared with each other. Employees with null pay are excluded.
    """
    pay = F.col("income_per_experience_year")
    active_df = with_engineered_features(
        master_df.filter(~holds(F.col("attrition") == "Yes"))
    )
    pay_df = active_df.select("employee_number", *peer_cols, pay).filter(
        pay.isNotNull()
    )
    counts_df = checkpoint(
        pay_df.groupBy(*peer_cols, pay.alias("value")).agg(F.count("*").alias("n"))
    )
    benchmarks_df = quantiles_from_counts(
        counts_df, peer_cols, {"peer_q1": 0.25, "peer_median": 0.5}, size="n_peers"
    )
    underpaid_df = join_lookup(pay_df, benchmarks_df, peer_cols).filter(
        pay < F.col("peer_q1")
    )
    shortfall = 1 - F.try_divide(pay, "peer_median")
    return underpaid_df.withColumns(
        {"shortfall": shortfall, "low_confidence": F.col("n_peers") < MIN_GROUP_SIZE}
    )
