"""Queries that run the full cleaning pipeline, or individual steps, on the raw employee file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import schemas
from holdfast.plans.cleaning import (
    clean_raw_file,
    prepare_modeling_rows,
    report_data_quality,
    validate,
)
from holdfast.sources.tables import load, table_path
from holdfast.sources.workspace import unique_checkpoint_path
from holdfast.workforce import cleaning, exits
from holdfast.workforce.features import with_engineered_features


def _load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "employee_raw")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate employees, keeping the first row in file order."""
    return cleaning.deduplicate_employees(_load_raw(spark, data_dir))


def standardize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize department, gender and overtime to their canonical values."""
    standardized = cleaning.standardize_categories(_load_raw(spark, data_dir))
    return standardized.select("row_no", "department", "gender", "over_time")


def parse_hire_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse mixed-format hire dates, and add the day of week and a weekend flag."""
    parsed = cleaning.parse_hire_dates(_load_raw(spark, data_dir))
    return parsed.select("row_no", "hire_date", "hire_day_of_week", "hired_on_weekend")


def repair_age_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and flag invalid age and tenure values."""
    repaired = cleaning.repair_age_and_tenure(_load_raw(spark, data_dir))
    return repaired.select(
        "row_no", "age", "years_at_company", "age_repaired", "tenure_repaired"
    )


def repair_income_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert incomes entered as annual amounts to monthly, and cap the remaining outliers."""
    repaired = cleaning.repair_income_units(_load_raw(spark, data_dir))
    return repaired.select(
        "row_no",
        "level_median",
        "monthly_income",
        F.col("income_repair").alias("repair"),
    )


def impute_by_mechanism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing distance, income and rating values, and flag the imputed ratings."""
    return cleaning.impute_by_mechanism(_load_raw(spark, data_dir)).select(
        "row_no",
        "distance_from_home",
        "monthly_income",
        "performance_rating",
        "performance_rating_was_missing",
    )


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five engineered features from the uncleaned values."""
    return with_engineered_features(_load_raw(spark, data_dir)).select(
        "row_no", *schemas.ENGINEERED_FIELDS.names
    )


def label_voluntary_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each row's termination type and a training label that excludes involuntary exits."""
    return exits.with_exit_labels(_load_raw(spark, data_dir)).select(
        "row_no", "termination_type", exits.LABEL
    )


def validate_employee_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight validation checks on the raw employee file, and write the JSON report."""
    return validate(
        exits.with_exit_labels(_load_raw(spark, data_dir)),
        unique_checkpoint_path(spark, "validation"),
    )


def clean_employee_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full cleaning job. If validation fails, the rows are still returned but are not saved."""
    return clean_raw_file(
        spark,
        table_path(data_dir, "employee_raw"),
        unique_checkpoint_path(spark, "cleaning"),
        strict=False,
    )


def cleaning_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed, repaired or imputed by each cleaning step."""
    raw_df = _load_raw(spark, data_dir)
    return cleaning.count_cleaning_changes(raw_df, cleaning.clean(raw_df))


def publish_data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count imputed, nulled and still missing values per column, and write the raw data profile and its tables."""
    return report_data_quality(
        spark,
        table_path(data_dir, "employee_raw"),
        unique_checkpoint_path(spark, "quality"),
    )


def prepare_modeling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and 37 features of the cleaned rows; involuntary exits are written to a separate table."""
    return prepare_modeling_rows(
        spark,
        table_path(data_dir, "employee_raw"),
        unique_checkpoint_path(spark, "modeling"),
    )
