"""DuckDB SQL fragments shared across query definitions."""

from pyspark.sql.types import StructType

from holdfast import schemas

WHITESPACE_PATTERN = r"[\pZ\t\n\v\f\r\x{85}]"
TEST_SCORES = "(SELECT * FROM candidate_scores WHERE data_split = 'test')"
PRIMARY_TEST_SCORES = (
    f"(SELECT * FROM {TEST_SCORES} WHERE stage = 'tuned' AND model_name = 'logistic')"
)
SATISFACTION = """
    (list_avg([environment_satisfaction, job_satisfaction, relationship_satisfaction, work_life_balance]) - 1) / 3
"""
AGE_GROUP = """
    CASE WHEN age <= 0 THEN NULL WHEN age <= 25 THEN '<=25' WHEN age <= 35 THEN '26-35'
         WHEN age <= 45 THEN '36-45' WHEN age <= 55 THEN '46-55' WHEN age <= 100 THEN '56+' END
"""
ENGINEERED_COLUMNS_SQL = f"""
    CASE WHEN years_at_company <= -1 THEN NULL WHEN years_at_company <= 2 THEN '0-2 yrs'
         WHEN years_at_company <= 5 THEN '3-5 yrs' WHEN years_at_company <= 10 THEN '6-10 yrs'
         WHEN years_at_company <= 100 THEN '10+ yrs' END AS tenure_bucket,
    CASE WHEN years_at_company <= 1 THEN 1 ELSE 0 END AS is_new_hire,
    {AGE_GROUP} AS age_group,
    monthly_income / nullif(total_working_years::DOUBLE + 1, 0) AS income_per_experience_year,
    {SATISFACTION} AS satisfaction_composite
"""
DRIFT_STATUS = """
    CASE WHEN relative_drift < 0.1 THEN 'Stable' WHEN relative_drift < 0.2 THEN 'Moderate Drift'
         ELSE 'High Drift Alert' END
"""


def nan_to_null_sql(table: str) -> str:
    """Build a subquery that replaces NaN with null in the named table's double columns."""
    double_columns = [
        field.name
        for field in schemas.TABLES[table]
        if field.dataType == schemas.DOUBLE
    ]
    replacements = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in double_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def cast_columns_sql(schema: StructType) -> str:
    """Build a select list that casts each column to its type in the schema."""
    return ", ".join(
        f"{field.name}::{field.dataType.simpleString()} AS {field.name}"
        for field in schema
    )


def cells(
    table: str, columns: list[str], value_type: str, passthrough_columns: str = ""
) -> str:
    """Build a subquery that unpivots columns into ``column_name`` and ``value`` rows, including nulls."""
    values = ", ".join(f"{name}::{value_type}" for name in columns)
    return f"(SELECT unnest({columns}) AS column_name, unnest([{values}]) AS value, {passthrough_columns} FROM {table})"


def is_involuntary(notes_column: str) -> str:
    """Build a predicate that checks an exit note for layoff keywords."""
    return f"coalesce(regexp_matches(lower({notes_column}), 'eliminated|downsizing|redundant'), false)"


def risk_band(score_column: str) -> str:
    """Build an expression that maps a risk score to High, Moderate or Low."""
    return f"CASE WHEN {score_column} >= 0.5 THEN 'High' WHEN {score_column} >= 0.3 THEN 'Moderate' ELSE 'Low' END"


def percent(numerator: str, denominator: str) -> str:
    """Build a percentage expression with half-even rounding to two decimal places."""
    return (
        f"round_even(10000::DOUBLE * {numerator} / nullif({denominator}, 0), 0) / 100"
    )


def score_metrics_sql(scores_table: str, group_by: str) -> str:
    """Build a subquery of all evaluation metrics per group. ROC-AUC uses the Mann-Whitney statistic with mid-ranks."""
    top_k_metrics = ", ".join(
        f"""count(*) FILTER (actual = 1 AND place <= {k}) AS hits_{k}, hits_{k} / {k} AS precision_at_{k},
            hits_{k} / nullif(n_positive, 0) AS recall_at_{k}"""
        for k in (20, 30, 50)
    )
    return f"""(
        SELECT {group_by}, count(*) FILTER (actual = 1) AS n_positive, count(*) - n_positive AS n_negative,
               count(*) FILTER (risk_score > 0.5 AND actual = 1) AS tp,
               count(*) FILTER (risk_score > 0.5 AND actual = 0) AS fp,
               n_positive - tp AS fn, n_negative - fp AS tn, (tp + tn) / count(*) AS accuracy,
               coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
               coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
               (sum(mid_rank) FILTER (actual = 1) - n_positive * (n_positive + 1) / 2)
                   / nullif(n_positive * n_negative, 0) AS roc_auc,
               {top_k_metrics}
        FROM (SELECT *, row_number() OVER (PARTITION BY {group_by} ORDER BY risk_score DESC, employee_number) AS place,
                     rank() OVER (PARTITION BY {group_by} ORDER BY risk_score)
                         + (count(*) OVER (PARTITION BY {group_by}, risk_score) - 1) / 2 AS mid_rank
              FROM {scores_table})
        GROUP BY {group_by}
    )"""


RAW = nan_to_null_sql("employee_raw")
MASTER = nan_to_null_sql("employee_master")
RECORDS = nan_to_null_sql("scoring_records")
UPLOADS = f"(SELECT DISTINCT * FROM {nan_to_null_sql('employee_batches')})"
PREDICTIONS = "(SELECT DISTINCT * FROM prediction_log WHERE employee_number IS NOT NULL AND NOT isnan(risk_score))"
