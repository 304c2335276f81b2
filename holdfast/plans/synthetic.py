"""Jobs that derive synthetic tables from the master export."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import schemas
from holdfast.functions.draws import DEFAULT_SEED
from holdfast.operators.profiling import missing_values
from holdfast.sources.tables import read_table, create_small_df, write_csv, write_table
from holdfast.workforce import cleaning, faults
from holdfast.workforce.enrichment import MASTER_AS_OF
from holdfast.workforce.training_history import training_history

logger = logging.getLogger(__name__)

FAULTY_TABLE = "employee_faulty.csv"
FAULT_LOG = "fault_log.parquet"
MISSING_REPORT = "missing_values.csv"


def _inject_faults(
    spark: SparkSession, master_path: str, roster_path: str, seed: int
) -> faults.Injection:
    master = read_table(spark, master_path, schemas.EMPLOYEE_MASTER)
    return faults.generate_faulty_dataset(
        master, read_table(spark, roster_path, schemas.STAFF_ROSTER), seed
    ).stored()


def build_faulty_file(
    spark: SparkSession,
    master_path: str,
    roster_path: str,
    output_dir: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a copy of the master export with reproducibly injected faults, and a separate fault log.

    Returns one row per issue type with the number of rows selected and the number of log entries written.
    """
    injection = _inject_faults(spark, master_path, roster_path, seed)
    faulty = injection.rows.select(*schemas.EMPLOYEE_RAW.names)
    write_csv(faulty, f"{output_dir}/{FAULTY_TABLE}")
    write_csv(missing_values(faulty), f"{output_dir}/{MISSING_REPORT}")
    fault_log = write_table(injection.log(), f"{output_dir}/{FAULT_LOG}")
    selected_counts = create_small_df(
        spark,
        [
            (fault.issue_type, fault.column, n)
            for fault, n in injection.n_chosen.items()
        ],
        "issue_type string, column_name string, n_chosen long",
    )
    logged_counts = fault_log.groupBy("issue_type").agg(F.count("*").alias("n_logged"))
    return selected_counts.join(logged_counts, "issue_type", "left").fillna(
        0, "n_logged"
    )


def score_cleaning(
    spark: SparkSession, master_path: str, roster_path: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject faults into the master export, clean it without the fault log, and count repairs per issue type."""
    injection = _inject_faults(spark, master_path, roster_path, seed)
    cleaned = cleaning.clean(injection.rows.select(*schemas.EMPLOYEE_RAW.names))
    return faults.recovery_score(
        injection.log(),
        cleaned,
        read_table(spark, master_path, schemas.EMPLOYEE_MASTER),
    )


def build_training_history(
    spark: SparkSession,
    master_path: str,
    catalog_path: str,
    output_path: str,
    as_of: date = MASTER_AS_OF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Expand each employee's training count into course records and write them as CSV."""
    employees = read_table(spark, master_path, schemas.EMPLOYEE_MASTER)
    history = training_history(
        employees, read_table(spark, catalog_path, schemas.COURSE_CATALOG), as_of, seed
    )
    write_csv(history, output_path)
    logger.info("Wrote %d training records to %s", history.count(), output_path)
    return history
