"""Jobs that ingest and combine HR exports."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast import schemas
from holdfast.operators.ordering import with_row_number
from holdfast.operators.reshape import nan_as_null, stack
from holdfast.sources.tables import (
    read_csv_header,
    read_csv,
    read_table,
    spelling_key,
    write_csv,
    write_table,
)
from holdfast.workforce import alignment

logger = logging.getLogger(__name__)


def _read_with_row_numbers(spark: SparkSession, csv_path: str) -> DataFrame:
    csv_schema = StructType(
        [field for field in schemas.EMPLOYEE_RAW if field.name != "row_no"]
    )
    # Each CSV file is read sequentially by a single task, so these ids follow the row order within the file.
    order_cols = {
        "_file": F.input_file_name(),
        "_position": F.monotonically_increasing_id(),
    }
    raw = read_csv(spark, csv_path, csv_schema).withColumns(order_cols)
    return with_row_number(raw, list(order_cols), "row_no").select(
        *schemas.EMPLOYEE_RAW.names
    )


def ingest_raw_file(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Ingest the manually maintained CSV file into a typed table, preserving its free text.

    An export without a ``row_no`` column is numbered by file name, then position in the file.
    """
    if spelling_key("row_no") in map(spelling_key, read_csv_header(spark, csv_path)):
        raw = read_csv(spark, csv_path, schemas.EMPLOYEE_RAW)
    else:
        raw = _read_with_row_numbers(spark, csv_path)
    return write_table(nan_as_null(raw), table_path)


def combine_sources(
    spark: SparkSession,
    master_path: str,
    roster_path: str,
    output_path: str,
    as_of: date = alignment.ROSTER_AS_OF,
) -> DataFrame:
    """Map both HR exports to the unified schema, union them and write the result as CSV."""
    master = alignment.align_master(
        read_table(spark, master_path, schemas.EMPLOYEE_MASTER)
    )
    roster = alignment.align_roster(
        read_table(spark, roster_path, schemas.STAFF_ROSTER), as_of
    )
    unified = stack([master, roster])
    alignment.warn_of_implausible_ages(roster)
    write_csv(unified, output_path)
    logger.info(
        "Unified rows per source: %s",
        {alignment.MASTER: master.count(), alignment.ROSTER: roster.count()},
    )
    return unified
