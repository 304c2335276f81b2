"""Class weights that balance the minority class (employees who leave) against the majority class."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.values import recode
from holdfast.operators.sampling import LABELS


class MissingLabelError(ValueError):
    """Raised when the training data does not contain both classes."""


def label_counts(df: DataFrame) -> dict[int, int]:
    """Count the rows for each 0/1 ``label``."""
    return dict(
        zip(
            LABELS,
            df.agg(*[F.count_if(F.col("label") == label) for label in LABELS]).first(),
        )
    )


def balanced_weight(counts: Mapping[int, int]) -> Column:
    """Return a sample weight that averages 1 and gives both classes the same total weight."""
    if not all(counts.values()):
        raise MissingLabelError(
            f"Training needs rows of both labels, but their counts are {dict(counts)}"
        )
    return recode(
        F.col("label"),
        {label: sum(counts.values()) / (2 * n) for label, n in counts.items()},
    )
