"""Cleaning steps for the manually maintained employee file.

Each step takes and returns the full table and adds audit columns that record what it changed, so the
steps can be used independently and their changes can be counted afterwards.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import CENTURY_PIVOT, parse_mixed_date, weekend_flag
from holdfast.functions.text import strip, title_case
from holdfast.functions.values import flag, holds, number, missing_to_null, recode
from holdfast.operators.dedup import first_per_mostly_unique_key
from holdfast.operators.lookup import join_lookup
from holdfast.operators.parallel import run_concurrently
from holdfast.operators.profiling import missing_values
from holdfast.operators.quantiles import median, medians, mode
from holdfast.operators.reshape import nan_as_null, summarize
from holdfast.schemas import EMPLOYEE_CLEANED
from holdfast.sources.workspace import materialize
from holdfast.workforce.checks import MAX_AGE, MIN_AGE
from holdfast.workforce.exits import with_exit_labels
from holdfast.workforce.features import with_engineered_features

# Canonical values, and mappings for the variants that remain after trimming and title-casing.
DEPARTMENTS = ("Research & Development", "Sales", "Human Resources")
DEPARTMENT_SYNONYMS = {
    "R&D": "Research & Development",
    "Research And Development": "Research & Development",
    "Hr": "Human Resources",
}
GENDERS = ("Female", "Male")
OVER_TIME_CODES = {"Y": "Yes", "N": "No"}


@dataclass(frozen=True)
class IncomeRepairRule:
    """Thresholds for detecting and repairing monthly income outliers, as multiples of the job-level median."""

    suspect_above: float = 6
    plausible_from: float = 0.3
    plausible_to: float = 3
    cap: float = 3


def deduplicate_employees(
    raw_df: DataFrame, for_many_passes: bool = False
) -> DataFrame:
    """Keep the first row per employee in file order, removing both exact and near duplicates."""
    materialize_fn = materialize if for_many_passes else lambda df: df
    return nan_as_null(
        first_per_mostly_unique_key(
            raw_df, "employee_number", ["row_no"], materialize_fn
        )
    )


def _normalize_category(col_name: str, canonical_values: tuple[str, ...]) -> Column:
    value = F.col(col_name)
    return F.when(value.isin(*canonical_values), value).otherwise(
        title_case(strip(value))
    )


def standardize_categories(df: DataFrame) -> DataFrame:
    """Map department, gender and overtime to their canonical values."""
    canonical = {
        "department": recode(
            F.col("_department"), DEPARTMENT_SYNONYMS, F.col("_department")
        ),
        "gender": F.col("_gender"),
        "over_time": recode(F.col("over_time"), OVER_TIME_CODES, F.col("over_time")),
    }
    change_flags = {
        f"{name}_changed": ~expr.eqNullSafe(F.col(name))
        for name, expr in canonical.items()
    }
    normalized = {
        "_department": _normalize_category("department", DEPARTMENTS),
        "_gender": _normalize_category("gender", GENDERS),
    }
    return (
        df.withColumns(normalized)
        .withColumns(canonical | change_flags)
        .drop(*normalized)
    )


def parse_hire_dates(df: DataFrame, pivot: int = CENTURY_PIVOT) -> DataFrame:
    """Parse ``hire_date`` and add the day of week and a weekend flag. Invalid dates become null."""
    hire_date = F.col("hire_date")
    date_features = {
        "hire_day_of_week": F.date_format(hire_date, "EEEE"),
        "hired_on_weekend": weekend_flag(hire_date),
    }
    return df.withColumn("hire_date", parse_mixed_date(hire_date, pivot)).withColumns(
        date_features
    )


def repair_age_and_tenure(df: DataFrame) -> DataFrame:
    """Replace missing or out-of-range ages with the median, then cap tenure at the years since ``MIN_AGE``."""
    age = number("age")
    tenure = number("years_at_company")
    valid_age = F.when(age.between(MIN_AGE, MAX_AGE), age)
    imputed_age = F.coalesce(valid_age, F.lit(median(df, valid_age)))
    exceeds_max_tenure = holds(tenure > imputed_age - MIN_AGE)
    return df.withColumns(
        {
            "age": imputed_age,
            "years_at_company": F.when(
                exceeds_max_tenure, imputed_age - MIN_AGE
            ).otherwise(tenure),
            "age_repaired": valid_age.isNull(),
            "tenure_repaired": exceeds_max_tenure,
        }
    )


def _with_level_median(df: DataFrame) -> DataFrame:
    """Add the median income of the row's job level, or the global median if the level is null."""
    level = F.col("job_level")
    global_key = F.lit(None)
    group_keys = F.when(level.isNull(), F.array(level)).otherwise(
        F.array(level, global_key)
    )
    incomes_df = df.select(F.explode(group_keys).alias("job_level"), "monthly_income")
    medians_df = medians(
        incomes_df, ["job_level"], number("monthly_income"), "level_median"
    )
    return join_lookup(df.drop("level_median"), medians_df, ["job_level"])


def repair_income_units(
    df: DataFrame, rule: IncomeRepairRule = IncomeRepairRule()
) -> DataFrame:
    """Convert annual amounts entered in ``monthly_income`` to monthly, and cap the remaining high outliers."""
    income = number("monthly_income")
    level_median = F.col("level_median")
    repair_type = F.col("income_repair")
    is_annual = (income / 12).between(
        level_median * rule.plausible_from, level_median * rule.plausible_to
    )
    outlier_type = F.when(
        income > level_median * rule.suspect_above,
        F.when(is_annual, "annual").otherwise("capped"),
    )
    repaired_income = recode(
        repair_type, {"annual": income / 12, "capped": level_median * rule.cap}, income
    )
    classified_df = _with_level_median(df).withColumn(
        "income_repair", outlier_type.otherwise("none")
    )
    return classified_df.withColumn("monthly_income", repaired_income)


def impute_by_mechanism(df: DataFrame) -> DataFrame:
    """Impute missing values according to each column's missingness mechanism.

    Distance is missing completely at random and is imputed with the global median. Income is missing for
    new hires and is imputed with the job-level median. Rating is missing for leavers, so it is imputed
    with the mode and also flagged, because its missingness is informative about the outcome.
    """
    distance = number("distance_from_home")
    income = number("monthly_income")
    rating = F.col("performance_rating")
    with_median_df, median_distance, mode_rating = run_concurrently(
        df.sparkSession,
        [
            lambda: _with_level_median(df),
            lambda: median(df, distance),
            lambda: mode(df, "performance_rating"),
        ],
    )
    imputations = {
        "distance_from_home": (distance, F.lit(median_distance)),
        "monthly_income": (income, F.col("level_median")),
        "performance_rating": (rating, F.lit(mode_rating)),
    }
    columns = {"performance_rating_was_missing": flag(rating.isNull())}
    for name, (value, fill_value) in imputations.items():
        columns |= {
            name: F.coalesce(value, fill_value),
            f"{name}_filled": value.isNull() & fill_value.isNotNull(),
        }
    return with_median_df.withColumns(columns)


def clean(raw_df: DataFrame) -> DataFrame:
    """Run all cleaning steps in order and return the ``EMPLOYEE_CLEANED`` columns plus the audit columns.

    Full rows are shuffled at most once, for deduplication. Each subsequent statistic scans only one or
    two Parquet columns.
    """
    was_missing = F.struct(
        *[missing_to_null(field).isNull().alias(field.name) for field in raw_df.schema]
    )
    return (
        deduplicate_employees(raw_df, for_many_passes=True)
        .withColumn("was_missing", was_missing)
        .transform(standardize_categories)
        .transform(parse_hire_dates)
        .transform(repair_age_and_tenure)
        .transform(repair_income_units)
        .transform(impute_by_mechanism)
        .transform(with_engineered_features)
        .transform(with_exit_labels)
    )


def count_cleaning_changes(raw_df: DataFrame, cleaned_df: DataFrame) -> DataFrame:
    """Count the rows that each step of :func:`clean` removed, repaired or imputed."""
    rows_in = F.lit(raw_df.count()).cast("long")
    rows_out = F.count("*")
    counts = {
        "rows_in": rows_in,
        "duplicates_removed": rows_in - rows_out,
        "rows_out": rows_out,
        "department_changed": F.count_if("department_changed"),
        "gender_changed": F.count_if("gender_changed"),
        "over_time_changed": F.count_if("over_time_changed"),
        "dates_unparsed": F.count_if(F.col("hire_date").isNull()),
        "ages_repaired": F.count_if("age_repaired"),
        "tenures_repaired": F.count_if("tenure_repaired"),
        "incomes_annual": F.count_if(F.col("income_repair") == "annual"),
        "incomes_capped": F.count_if(F.col("income_repair") == "capped"),
        "distances_filled": F.count_if("distance_from_home_filled"),
        "incomes_filled": F.count_if("monthly_income_filled"),
        "ratings_filled": F.count_if("performance_rating_filled"),
    }
    return summarize(
        cleaned_df,
        {step: {"n_rows": count} for step, count in counts.items()},
        name="step_name",
    )


def count_missing_values(raw_df: DataFrame, cleaned_df: DataFrame) -> DataFrame:
    """Count the missing values that :func:`clean` imputed, introduced and left, for each column that has any.

    ``missing_kept`` counts missing values in the deduplicated input. Derived columns have only ``missing_after``.
    """
    counts = {}
    for field in (field for field in EMPLOYEE_CLEANED if field.name != "row_no"):
        was_null = F.col("was_missing")[field.name]
        is_null = missing_to_null(field).isNull()
        conditions = {
            "missing_kept": was_null,
            "n_filled": was_null & ~is_null,
            "n_emptied": is_null & ~was_null,
        }
        counts[field.name] = {
            name: (
                F.count_if(condition)
                if field.name in raw_df.columns
                else F.lit(None).cast("long")
            )
            for name, condition in conditions.items()
        } | {"missing_after": F.count_if(is_null)}
    raw_counts_df = missing_values(raw_df).select(
        "column_name", F.col("missing_count").alias("missing_raw")
    )
    joined_df = raw_counts_df.join(
        summarize(cleaned_df, counts), "column_name", "right"
    )
    return joined_df.filter(F.greatest("missing_raw", "missing_after") > 0)
