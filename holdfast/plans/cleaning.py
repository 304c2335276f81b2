"""Jobs that clean and validate the raw employee file and prepare it for training."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import schemas
from holdfast.operators.parallel import run_concurrently
from holdfast.operators.validation import (
    ValidationFailed,
    describe_failed_checks,
    run_checks,
)
from holdfast.plans.profiling import write_distributions, write_profile
from holdfast.session import compiled_projections
from holdfast.sources import reports
from holdfast.sources.tables import (
    read_available_columns,
    read_table,
    write_csv,
    write_table,
)
from holdfast.sources.workspace import checkpoint, materialize
from holdfast.workforce import cleaning, exits
from holdfast.workforce.checks import EMPLOYEE_CHECKS

logger = logging.getLogger(__name__)

CLEANED_TABLE = "employee_cleaned.parquet"
PROFILE_REPORT = "raw_profile.txt"
CHANGE_REPORT = "cleaning_changes.csv"
MISSING_REPORT = "missing_after_cleaning.csv"
INVOLUNTARY_EXITS = "involuntary_exits.csv"


def validate(employees: DataFrame, output_dir: str) -> DataFrame:
    """Run the employee checks, write the JSON report and return the results."""
    return reports.publish_report(
        run_checks(employees, EMPLOYEE_CHECKS), reports.VALIDATION, output_dir
    )


def _report_changes(raw: DataFrame, audited: DataFrame, output_dir: str) -> None:
    changes = checkpoint(cleaning.count_cleaning_changes(raw, audited))
    write_csv(changes, f"{output_dir}/{CHANGE_REPORT}")
    logger.info("Rows changed by cleaning: %s", dict(changes.collect()))


def clean_raw_file(
    spark: SparkSession, raw_path: str, output_dir: str, strict: bool = True
) -> DataFrame:
    """Profile, clean and validate the raw employee table, and save it only if it is valid.

    The profile, change counts and validation report are always written. A failed check
    leaves any existing table in place and raises :class:`ValidationFailed`; with ``strict=False`` it is
    logged as an error instead, and the unsaved rows are returned for inspection.
    """
    raw = read_table(spark, raw_path, schemas.EMPLOYEE_RAW)
    audited, _ = run_concurrently(
        spark,
        [
            lambda: cleaning.clean(raw),
            lambda: write_profile(raw, f"{output_dir}/{PROFILE_REPORT}"),
        ],
    )
    cleaned = audited.select(*schemas.EMPLOYEE_CLEANED.names)
    failures, _ = run_concurrently(
        spark,
        [
            lambda: describe_failed_checks(validate(cleaned, output_dir)),
            lambda: _report_changes(raw, audited, output_dir),
        ],
    )
    if not failures:
        return write_table(cleaned, f"{output_dir}/{CLEANED_TABLE}")
    message = (
        f"The cleaned table was not saved, because it failed {'; '.join(failures)}"
    )
    if strict:
        raise ValidationFailed(message)
    logger.error(message)
    return cleaned


def report_data_quality(
    spark: SparkSession, raw_path: str, output_dir: str
) -> DataFrame:
    """Publish the raw table's profile, histograms and correlations, and the missing-value counts after cleaning.

    The reports do not depend on validation, so they are available even for invalid data. For each column with
    missing values before or after cleaning, returns how many were filled, introduced and left missing.
    """
    raw = read_table(spark, raw_path, schemas.EMPLOYEE_RAW)

    def report_missing_values() -> DataFrame:
        missing_counts = checkpoint(
            cleaning.count_missing_values(raw, cleaning.clean(raw))
        )
        still_missing = missing_counts.filter(F.col("missing_after") > 0).orderBy(
            F.desc("missing_after"), "column_name"
        )
        write_csv(still_missing, f"{output_dir}/{MISSING_REPORT}")
        return missing_counts

    profile_path = f"{output_dir}/{PROFILE_REPORT}"
    steps = [
        report_missing_values,
        lambda: write_profile(raw, profile_path),
        lambda: write_distributions(raw, output_dir),
    ]
    return run_concurrently(spark, steps)[0]


def read_cleaned(spark: SparkSession, input_path: str) -> DataFrame:
    """Read a cleaned table, or clean a raw table and materialize the result for reuse."""
    if (
        exits.LABEL
        in read_available_columns(spark, input_path, schemas.EMPLOYEE_CLEANED).columns
    ):
        return read_table(spark, input_path, schemas.EMPLOYEE_CLEANED)
    audited = cleaning.clean(read_table(spark, input_path, schemas.EMPLOYEE_RAW))
    with compiled_projections(spark):
        return materialize(audited.select(*schemas.EMPLOYEE_CLEANED.names))


def write_involuntary_exits(cleaned: DataFrame, output_dir: str) -> None:
    """Write involuntary exits to a separate table, and log their count and the row count per label."""
    write_csv(
        exits.filter_by_termination_type(cleaned, exits.INVOLUNTARY),
        f"{output_dir}/{INVOLUNTARY_EXITS}",
    )
    conditions = [
        F.col("termination_type") == exits.INVOLUNTARY,
        F.col(exits.LABEL) == 0,
        F.col(exits.LABEL) == 1,
    ]
    counts = cleaned.agg(*map(F.count_if, conditions)).first()
    logger.info(
        "Set %d involuntary exits aside; %d rows have label 0 and %d have label 1",
        *counts,
    )


def prepare_modeling_rows(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Write involuntary exits separately and return the label and features of the remaining employees."""
    cleaned = read_cleaned(spark, input_path)
    write_involuntary_exits(cleaned, output_dir)
    return exits.select_modeling_rows(cleaned)
