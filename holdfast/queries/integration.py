"""Queries that align the two HR exports to a common schema and union them."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.profiling import category_shares
from holdfast.plans.integration import combine_sources
from holdfast.sources.tables import load, table_path
from holdfast.sources.workspace import unique_checkpoint_path
from holdfast.workforce import alignment

ROSTER_CATEGORIES = (
    "race_desc",
    "recruitment_source",
    "department",
    "marital_desc",
    "performance_score",
)


def align_master_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the employee master to the unified 19-column schema."""
    return alignment.align_master(load(spark, data_dir, "employee_master"))


def align_roster_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the staff roster to the unified schema, and warn about implausible ages."""
    aligned = alignment.align_roster(load(spark, data_dir, "staff_roster"))
    alignment.warn_of_implausible_ages(aligned)
    return aligned


def combine_hr_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both exports into one table, and save it as CSV."""
    master_path = table_path(data_dir, "employee_master")
    roster_path = table_path(data_dir, "staff_roster")
    return combine_sources(
        spark,
        master_path,
        roster_path,
        f"{unique_checkpoint_path(spark, 'unified')}/employees.csv",
    )


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and relative frequency of each category in the roster."""
    return category_shares(load(spark, data_dir, "staff_roster"), ROSTER_CATEGORIES)
