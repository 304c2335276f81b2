"""Map the exports of two HR systems to a unified schema."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import CENTURY_PIVOT, parse_short_date, years_until
from holdfast.functions.text import keyword_bucket, contains_any_keyword, strip
from holdfast.functions.values import number, recode, rescaled_mean
from holdfast.operators.reshape import conform_to_schema
from holdfast.schemas import UNIFIED_EMPLOYEES
from holdfast.workforce.checks import MAX_AGE, MIN_AGE
from holdfast.workforce.features import mean_satisfaction

logger = logging.getLogger(__name__)

MASTER, ROSTER = "master", "roster"
ROSTER_AS_OF = date(2019, 1, 1)

# Keywords for each department category; the first matching category takes precedence.
DEPARTMENT_KEYWORDS = {
    "Technical": ("research", "engineering", "it/is", "software", "production"),
    "Sales_Admin": ("sales", "admin", "hr", "human resources"),
}
OTHER_DEPARTMENTS = "Support"
# Value mappings for each source system, and keywords that identify a layoff in a roster termination reason.
YES_NO = {"Yes": 1, "No": 0}
MASTER_RATINGS = {1: "Low", 2: "Good", 3: "Excellent", 4: "Outstanding"}
ROSTER_RATINGS = {
    "PIP": "Low",
    "Needs Improvement": "Low",
    "Fully Meets": "Good",
    "Exceeds": "Excellent",
}
ROSTER_GENDERS = {"M": "Male", "F": "Female"}
ROSTER_LAYOFF_KEYWORDS = ("layoff", "downsizing")


def _to_unified_schema(
    df: DataFrame, source: str, key_col: str, **column_exprs: Column
) -> DataFrame:
    common_exprs = {
        "employee_id": F.concat(F.lit(f"{source}_"), F.col(key_col).cast("string")),
        "source_dataset": F.lit(source),
        "department_category": keyword_bucket(
            F.col("department"), DEPARTMENT_KEYWORDS, OTHER_DEPARTMENTS
        ),
    }
    return conform_to_schema(df, UNIFIED_EMPLOYEES, common_exprs | column_exprs)


def align_master(master_df: DataFrame) -> DataFrame:
    """Map the master export to the unified schema. Roster-only columns are null."""
    return _to_unified_schema(
        master_df,
        MASTER,
        "employee_number",
        gender=F.col("gender"),
        marital_status=F.col("marital_status"),
        age=F.col("age"),
        monthly_income=number("monthly_income"),
        tenure_years=F.col("years_at_company"),
        attrition_label=recode(F.col("attrition"), YES_NO),
        overtime_flag=recode(F.col("over_time"), YES_NO),
        performance_rating=recode(F.col("performance_rating"), MASTER_RATINGS),
        satisfaction_score=mean_satisfaction(),
        num_companies_worked=F.col("num_companies_worked"),
        training_times_last_year=F.col("training_times_last_year"),
        distance_from_home=F.col("distance_from_home"),
    )


def align_roster(
    roster_df: DataFrame,
    as_of: date = ROSTER_AS_OF,
    salary_months: int = 1,
    pivot: int = CENTURY_PIVOT,
) -> DataFrame:
    """Map the roster export to the unified schema, computing age and tenure at the ``as_of`` date.

    Pass ``salary_months=12`` for a roster that records annual pay. Layoffs get a null attrition label.
    """
    return _to_unified_schema(
        roster_df,
        ROSTER,
        "emp_id",
        gender=recode(strip(F.col("sex")), ROSTER_GENDERS),
        marital_status=F.col("marital_desc"),
        age=years_until(parse_short_date(F.col("dob"), pivot), as_of),
        monthly_income=number("salary") / salary_months,
        tenure_years=years_until(parse_short_date(F.col("date_of_hire"), pivot), as_of),
        attrition_label=F.when(
            ~contains_any_keyword(F.col("term_reason"), ROSTER_LAYOFF_KEYWORDS),
            F.col("termd"),
        ),
        performance_rating=recode(F.col("performance_score"), ROSTER_RATINGS),
        satisfaction_score=rescaled_mean(
            ["engagement_survey", "emp_satisfaction"], 1, 5
        ),
        race_ethnicity=F.col("race_desc"),
        manager_id=F.col("manager_id"),
        recruitment_source=F.col("recruitment_source"),
        special_projects_count=F.col("special_projects_count"),
    )


def warn_of_implausible_ages(aligned_roster_df: DataFrame) -> None:
    """Log a warning for out-of-range ages, since two-digit birth years below the pivot can parse as future dates."""
    n_invalid = aligned_roster_df.agg(
        F.count_if(~F.col("age").between(MIN_AGE, MAX_AGE))
    ).first()[0]
    if n_invalid:
        logger.warning(
            "%d roster ages lie outside %d to %d; check the birth years",
            n_invalid,
            MIN_AGE,
            MAX_AGE,
        )
