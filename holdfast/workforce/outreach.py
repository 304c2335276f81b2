"""Employee outreach lists ranked by attrition risk."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.values import first_match, logistic
from holdfast.models.explanations import top_contributions
from holdfast.models.linear import LinearModel
from holdfast.operators.dedup import last_per_key
from holdfast.operators.metrics import TOP_K
from holdfast.operators.ordering import top_overall, top_per_group
from holdfast.schemas import CLEANED_FEATURES
from holdfast.sources.workspace import checkpoint
from holdfast.workforce.features import scoring_records, select_features
from holdfast.workforce.uploads import ARRIVAL_ORDER

TEAM_LIST_LENGTH = 5
# Sort keys that order logged predictions from earliest to latest.
PREDICTION_ORDER = ("scored_at", "prediction_id")


def filter_valid_predictions(prediction_log: DataFrame) -> DataFrame:
    """Drop logged predictions with a missing employee number or risk score."""
    return prediction_log.dropna(subset=["employee_number", "risk_score"])


def build_outreach_list(
    prediction_log: DataFrame, exit_records: DataFrame, tiers: Sequence[int] = TOP_K
) -> DataFrame:
    """Return the top active employees by latest risk score, each in the smallest tier that includes their rank."""
    latest = last_per_key(
        filter_valid_predictions(prediction_log), ["employee_number"], PREDICTION_ORDER
    )
    active = latest.join(
        exit_records.select("employee_number").distinct(),
        "employee_number",
        "left_anti",
    )
    top = top_overall(
        active, [F.desc("risk_score"), "employee_number"], max(tiers), "risk_rank"
    )
    tier = first_match((F.col("risk_rank") <= size, size) for size in sorted(tiers))
    return top.select(
        "risk_rank", "employee_number", "risk_score", "scored_at", tier.alias("tier")
    )


def build_team_risk_lists(
    uploads: DataFrame, model: LinearModel, length: int = TEAM_LIST_LENGTH
) -> DataFrame:
    """Return the highest-risk employees per month and manager, using each employee's latest row that month."""
    team_keys = ["batch_month", "manager_id"]
    passthrough_columns = [*team_keys, "employee_number", *ARRIVAL_ORDER]
    # Score before deduplicating so that one value per row is shuffled instead of 37 features.
    scored = scoring_records(
        uploads.dropna(subset="employee_number"), passthrough_columns
    )
    scored = scored.select(*passthrough_columns, model.log_odds().alias("log_odds"))
    latest = last_per_key(scored, ["batch_month", "employee_number"], ARRIVAL_ORDER)
    members = checkpoint(latest.dropna(subset="manager_id").drop(*ARRIVAL_ORDER))
    team_sizes = members.groupBy(*team_keys).agg(F.count("*").alias("team_size"))
    top = top_per_group(
        members, team_keys, [F.desc("log_odds"), "employee_number"], length, "team_rank"
    )
    probability = logistic(F.col("log_odds")).alias("probability")
    return top.join(team_sizes, team_keys).select(
        *team_keys, "team_rank", "employee_number", probability, "team_size"
    )


def build_explained_risk_list(
    employees: DataFrame, model: LinearModel, length: int = max(TOP_K)
) -> DataFrame:
    """Return the highest-risk employees with the names of their top contributing features."""
    records = select_features(employees, ["employee_number"], CLEANED_FEATURES)
    scored = records.withColumn("risk_score", model.probability())
    top = top_overall(
        scored,
        [F.desc("risk_score"), F.asc_nulls_last("employee_number")],
        length,
        "risk_rank",
    )
    top_drivers = top_contributions(model)["feature"].alias("top_drivers")
    return top.select("risk_rank", "employee_number", "risk_score", top_drivers)
