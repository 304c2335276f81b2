"""Employee history across monthly uploads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.dedup import last_per_key
from holdfast.workforce.exits import get_latest_exits
from holdfast.workforce.features import scoring_records

# Sort keys that order upload rows for the same employee and month from earliest to latest.
ARRIVAL_ORDER = ("received_at", "batch_row_id")


def pair_consecutive_uploads(uploads: DataFrame) -> DataFrame:
    """Pair each employee's latest row per month (``record_a``) with their previous month's (``record_b``).

    Missing months are skipped. Deduplicating to one row per employee and month keeps window partitions small.
    """
    records = uploads.dropna(subset="employee_number").select(
        "employee_number", "batch_month", *ARRIVAL_ORDER
    )
    previous_row_id = F.lag("batch_row_id").over(
        Window.partitionBy("employee_number").orderBy("batch_month")
    )
    pairs = last_per_key(
        records, ["employee_number", "batch_month"], ARRIVAL_ORDER
    ).select(F.col("batch_row_id").alias("record_a"), previous_row_id.alias("record_b"))
    return pairs.dropna()


def label_with_exit_outcomes(uploads: DataFrame, exit_records: DataFrame) -> DataFrame:
    """Return each employee's first-month features, with ``label`` 1 if they resigned in or after that month.

    Employees who left involuntarily or before that month are excluded.
    """
    reverse_month_key = (-F.unix_date("batch_month")).alias("earliness")
    valid_uploads = uploads.dropna(subset="employee_number")
    records = scoring_records(
        valid_uploads, ["employee_number", "batch_month", *ARRIVAL_ORDER]
    )
    first_month_records = last_per_key(
        records.select("*", reverse_month_key),
        ["employee_number"],
        ["earliness", *ARRIVAL_ORDER],
    )
    has_exited = F.col("exit_date").isNotNull()
    resigned_later = ~F.col("is_involuntary") & (
        F.col("exit_date") >= F.col("batch_month")
    )
    return (
        first_month_records.join(
            get_latest_exits(exit_records), "employee_number", "left"
        )
        .filter(~has_exited | resigned_later)
        .withColumn("label", has_exited.cast("int"))
        .drop("earliness", "batch_month", "received_at", "exit_date", "is_involuntary")
    )
