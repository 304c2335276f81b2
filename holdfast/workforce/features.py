"""Feature engineering on employee attributes, shared by training and scoring."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.functions.values import assign_band, flag, number, recode, rescaled_mean
from holdfast.operators.dedup import deduplicate_by_id
from holdfast.operators.reshape import nan_as_null
from holdfast.schemas import FEATURES

# Bands are keyed by inclusive upper bound; the floor is the exclusive lower bound of the first band.
TENURE_FLOOR = -1
TENURE_BANDS = {2: "0-2 yrs", 5: "3-5 yrs", 10: "6-10 yrs", 100: "10+ yrs"}
AGE_FLOOR = 0
AGE_BANDS = {25: "<=25", 35: "26-35", 45: "36-45", 55: "46-55", 100: "56+"}
NEW_HIRE_YEARS = 1
# Survey scores on a scale of 1 to 4.
SATISFACTION_SCORES = (
    "environment_satisfaction",
    "job_satisfaction",
    "relationship_satisfaction",
    "work_life_balance",
)
# Scoring-time defaults and replacements for fields that are often missing or nonstandard in uploads.
SCORING_DEFAULTS = {
    "daily_rate": 800,
    "hourly_rate": 65,
    "monthly_rate": 14000,
    "hired_on_weekend": 0,
}
EDUCATION_FIELD_REPLACEMENTS = {"HR": "Life Sciences"}


def age_group() -> Column:
    """Return the age band, or null if the age is missing or out of range."""
    return assign_band(number("age"), AGE_FLOOR, AGE_BANDS)


def is_new_hire() -> Column:
    """Return whether the employee joined at most a year ago, or null if tenure is missing."""
    return number("years_at_company") <= NEW_HIRE_YEARS


def mean_satisfaction() -> Column:
    """Return the mean of the non-null satisfaction scores, rescaled to 0..1."""
    return rescaled_mean(SATISFACTION_SCORES, 1, 4)


def with_engineered_features(df: DataFrame) -> DataFrame:
    """Add tenure and age bands, a new-hire flag, income per year of experience and a composite satisfaction score."""
    return df.withColumns(
        {
            "tenure_bucket": assign_band(
                number("years_at_company"), TENURE_FLOOR, TENURE_BANDS
            ),
            "is_new_hire": flag(is_new_hire()),
            "age_group": age_group(),
            "income_per_experience_year": F.try_divide(
                number("monthly_income"), number("total_working_years") + 1
            ),
            "satisfaction_composite": mean_satisfaction(),
        }
    )


def select_features(
    df: DataFrame,
    passthrough_cols: Sequence[str | Column],
    schema: StructType = FEATURES,
) -> DataFrame:
    """Select only ``passthrough_cols`` and the 37 model features, casting the features to their declared types."""
    return df.select(
        *passthrough_cols, *[F.col(field.name).cast(field.dataType) for field in schema]
    )


def select_upload_attributes(uploads_df: DataFrame) -> DataFrame:
    """Deduplicate upload rows, keeping only their IDs and the attributes that features are derived from."""
    attribute_cols = [name for name in uploads_df.columns if name in FEATURES.names]
    return deduplicate_by_id(
        uploads_df, "batch_row_id", ["employee_number", *attribute_cols]
    )


def scoring_records(
    employees_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Convert raw attributes to model input records. Invalid values are not repaired."""
    education = F.col("education_field")
    filled_df = nan_as_null(employees_df).fillna(SCORING_DEFAULTS)
    filled_df = filled_df.withColumn(
        "education_field", recode(education, EDUCATION_FIELD_REPLACEMENTS, education)
    )
    return select_features(with_engineered_features(filled_df), passthrough_cols)
