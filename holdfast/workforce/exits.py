"""Classify exits as voluntary or involuntary. Only voluntary exits count as attrition for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.text import contains_any_keyword
from holdfast.functions.values import first_match
from holdfast.operators.dedup import last_per_key
from holdfast.schemas import CLEANED_FEATURES
from holdfast.workforce.features import select_features

# Keywords in an exit note that indicate an involuntary termination.
INVOLUNTARY_KEYWORDS = ("eliminated", "downsizing", "redundant")
ACTIVE, VOLUNTARY, INVOLUNTARY = TERMINATION_TYPES = (
    "Active",
    "Voluntary",
    "Involuntary",
)
LABEL = "attrition_label_voluntary_only"


def with_exit_labels(df: DataFrame) -> DataFrame:
    """Add ``termination_type`` and a label that is 1 for voluntary exits, 0 for retained employees, else null."""
    exit_type = F.when(
        contains_any_keyword(F.col("termination_notes"), INVOLUNTARY_KEYWORDS),
        INVOLUNTARY,
    )
    termination_type = F.when(
        F.col("attrition") == "Yes", exit_type.otherwise(VOLUNTARY)
    ).otherwise(ACTIVE)
    label = first_match(
        [
            (F.col("termination_type") == VOLUNTARY, 1.0),
            (F.col("attrition") == "No", 0.0),
        ]
    )
    return df.withColumn("termination_type", termination_type).withColumn(LABEL, label)


def filter_by_termination_type(
    cleaned_df: DataFrame, termination_type: str
) -> DataFrame:
    """Return the cleaned rows with the given termination type, one of :data:`TERMINATION_TYPES`."""
    return cleaned_df.filter(F.col("termination_type") == termination_type)


def select_modeling_rows(cleaned_df: DataFrame) -> DataFrame:
    """Select ``row_no``, ``label`` and the features for employees who stayed or left voluntarily."""
    labelled_df = cleaned_df.filter(F.col(LABEL).isNotNull())
    return select_features(
        labelled_df,
        ["row_no", F.col(LABEL).cast("int").alias("label")],
        CLEANED_FEATURES,
    )


def labelled_employees(master_df: DataFrame) -> DataFrame:
    """Return the master rows with a valid attrition value, encoded as a 0/1 ``label``."""
    valid_df = master_df.filter(F.col("attrition").isin("Yes", "No"))
    return valid_df.withColumn("label", (F.col("attrition") == "Yes").cast("int"))


def get_latest_exits(exits_df: DataFrame) -> DataFrame:
    """Return ``exit_date`` and ``is_involuntary`` from the latest complete exit record for each employee."""
    complete_df = exits_df.dropna(subset=["employee_number", "exit_date"]).select(
        "employee_number",
        "exit_date",
        "recorded_at",
        "exit_id",
        contains_any_keyword(F.col("exit_notes"), INVOLUNTARY_KEYWORDS).alias(
            "is_involuntary"
        ),
    )
    return last_per_key(
        complete_df, ["employee_number"], ["recorded_at", "exit_id"]
    ).drop("recorded_at", "exit_id")
