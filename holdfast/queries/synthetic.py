"""Queries that use seeded sampling to enrich, expand or inject faults into the master export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import schemas
from holdfast.plans import synthetic
from holdfast.sources.tables import load, table_path, write_table
from holdfast.sources.workspace import unique_checkpoint_path
from holdfast.workforce import enrichment, faults
from holdfast.workforce.enrichment import KEY


def _load_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "employee_master")


def _source_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "employee_master"), table_path(data_dir, "staff_roster")


def _inject_and_log(df: DataFrame, fault_specs: Sequence[faults.Fault]) -> DataFrame:
    """Inject the given faults, write the fault log and add an ``issue_types`` column."""
    injection = faults.inject_faults(df, fault_specs)
    write_table(
        injection.log(),
        f"{unique_checkpoint_path(df.sparkSession, 'faults')}/{synthetic.FAULT_LOG}",
    )
    return injection.rows.withColumn("issue_types", F.col("faults.issue_type"))


def donate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample an ethnicity and a recruitment source for each employee from the roster's distributions."""
    enriched_df = enrichment.donate_categories(
        _load_master(spark, data_dir), load(spark, data_dir, "staff_roster")
    )
    return enriched_df.select(KEY, *enrichment.SAMPLED_ROSTER_COLUMNS)


def assign_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each employee a manager, with about one manager per eight employees in a department."""
    return enrichment.assign_managers(_load_master(spark, data_dir)).select(
        KEY, "department", "n_managers", "manager_id"
    )


def add_exit_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an exit note for each former employee, with about one in five describing a layoff."""
    return enrichment.add_exit_notes(_load_master(spark, data_dir)).select(
        KEY, "is_leaver", "termination_notes"
    )


def inject_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject exact counts of missing values among random rows, new hires and former employees."""
    faulty_df = _inject_and_log(_load_master(spark, data_dir), faults.MISSING_VALUES)
    return faulty_df.select(
        KEY, "distance_from_home", "monthly_income", "performance_rating", "issue_types"
    )


def inject_category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject inconsistent casing, padding, synonyms and abbreviations into categorical columns."""
    faulty_df = _inject_and_log(_load_master(spark, data_dir), faults.CATEGORY_VARIANTS)
    return faulty_df.select(KEY, "department", "over_time", "gender", "issue_types")


def inject_mixed_hire_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive hire dates from tenure in four formats and make 1% of them invalid."""
    faulty_df = _inject_and_log(
        enrichment.add_hire_dates(_load_master(spark, data_dir)), faults.INVALID_DATES
    )
    return faulty_df.select(
        KEY,
        "anchor_date",
        "true_date",
        "hire_date",
        (F.size("faults") > 0).alias("is_invalid"),
    )


def inject_value_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject exact counts of income outliers, impossible ages and tenures, and annual pay entered as monthly."""
    faulty_df = _inject_and_log(_load_master(spark, data_dir), faults.VALUE_ERRORS)
    return faulty_df.select(
        KEY, "monthly_income", "age", "years_at_company", "issue_types"
    )


def inject_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master rows followed by exact duplicates and then near duplicates of sampled rows."""
    faulty_df = _inject_and_log(_load_master(spark, data_dir), faults.DUPLICATES)
    return faulty_df.select(
        "row_no",
        *schemas.EMPLOYEE_MASTER.names,
        F.get("issue_types", 0).alias("issue_type"),
    )


def build_faulty_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full fault injection job and return the selected and logged row counts per issue type."""
    return synthetic.build_faulty_file(
        spark, *_source_paths(data_dir), unique_checkpoint_path(spark, "faulty")
    )


def fault_recovery_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of injected faults that the cleaning job corrects, per issue type."""
    return synthetic.score_cleaning(spark, *_source_paths(data_dir))


def expand_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one record per course each employee took last year and write the result as CSV."""
    master_path = table_path(data_dir, "employee_master")
    catalog_path = table_path(data_dir, "course_catalog")
    return synthetic.build_training_history(
        spark,
        master_path,
        catalog_path,
        f"{unique_checkpoint_path(spark, 'training')}/history.csv",
    )
