"""Declarative data quality checks, run on a whole table or per batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.values import holds, number
from holdfast.operators.reshape import stack

_METRIC_TYPES = {
    "n_failed": "long",
    "min_value": "double",
    "max_value": "double",
    "found_values": "array<string>",
}
RESULT_COLUMNS = ["check_name", "column_name", "passed", *_METRIC_TYPES]


class ValidationFailed(Exception):
    """Raised when a table fails the checks required to publish it."""


@dataclass(frozen=True)
class NotNull:
    """Checks that a column contains no nulls."""

    column: str
    name = "not_null"

    def figures(self) -> dict[str, Column]:
        return {"n_failed": F.count_if(F.col(self.column).isNull())}


@dataclass(frozen=True)
class Unique:
    """Checks that a column contains no duplicates, treating null as a value."""

    column: str
    name = "unique"

    def figures(self) -> dict[str, Column]:
        value = F.col(self.column)
        n_distinct = F.count_distinct(value) + (F.count("*") > F.count(value)).cast(
            "long"
        )
        return {"n_failed": F.count("*") - n_distinct}


@dataclass(frozen=True)
class InRange:
    """Checks that every row has a number between ``low`` and ``high``, inclusive."""

    column: str
    low: float
    high: float

    @property
    def name(self) -> str:
        return f"value_range_{self.low}_to_{self.high}"

    def figures(self) -> dict[str, Column]:
        value = number(self.column)
        n_failed = F.count_if(~holds(value.between(self.low, self.high)))
        return {
            "n_failed": n_failed,
            "min_value": F.min(value),
            "max_value": F.max(value),
        }


@dataclass(frozen=True)
class InSet:
    """Checks that every row has one of the ``allowed`` strings."""

    column: str
    allowed: tuple[str, ...]
    name: str = "values_in_set"

    def figures(self) -> dict[str, Column]:
        value = F.col(self.column)
        n_failed = F.count_if(~holds(value.isin(*self.allowed)))
        return {
            "n_failed": n_failed,
            "found_values": F.sort_array(F.collect_set(value)),
        }


Check = NotNull | Unique | InRange | InSet


def _build_result_struct(check: Check, metric_names: Sequence[str]) -> Column:
    metrics = check.figures()
    return F.struct(
        F.lit(check.name).alias("check_name"),
        F.lit(check.column).alias("column_name"),
        *[
            F.lit(metrics.get(name)).cast(_METRIC_TYPES[name]).alias(name)
            for name in metric_names
        ],
    )


def run_checks(
    df: DataFrame,
    checks: Sequence[Check],
    group_cols: Sequence[str] = (),
    details: bool = True,
) -> DataFrame:
    """Run the checks and return one result row per group and check. Failures are reported, not raised.

    ``details`` adds the min and max for range checks and the distinct values for set checks.
    """
    metric_names = list(_METRIC_TYPES) if details else ["n_failed"]
    # A uniqueness check shuffles its column, so run each in its own pass to keep other data out of the shuffle.
    passes = [[check] for check in checks if isinstance(check, Unique)]
    passes.append([check for check in checks if not isinstance(check, Unique)])
    results = stack(
        df.groupBy(*group_cols)
        .agg(
            F.array(
                *[_build_result_struct(check, metric_names) for check in checks_in_pass]
            ).alias("results")
        )
        .select(*group_cols, F.inline("results"))
        for checks_in_pass in passes
        if checks_in_pass
    )
    return results.select(
        *group_cols,
        "check_name",
        "column_name",
        (F.col("n_failed") == 0).alias("passed"),
        *metric_names,
    )


def build_validation_reports(
    results: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate check results into one report per group, with a ``success`` flag and a ``results`` array."""
    result_struct = F.struct(
        *[name for name in RESULT_COLUMNS if name in results.columns]
    )
    return results.groupBy(*group_cols).agg(
        F.bool_and("passed").alias("success"),
        F.sort_array(F.collect_list(result_struct)).alias("results"),
    )


def describe_failed_checks(results: DataFrame) -> list[str]:
    """Return a short description of each failed check, or an empty list if all checks passed."""
    failures = (
        results.filter(~F.col("passed"))
        .select("check_name", "column_name", "n_failed")
        .collect()
    )
    return [
        f"{name}({column}): {n_failed} rows"
        for name, column, n_failed in sorted(failures)
    ]
