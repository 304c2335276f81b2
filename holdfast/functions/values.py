"""Missing values, flags, recoding and banding. NaN counts as null throughout the library."""

import json
import operator
import zlib
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

_ENTRIES_PER_BUCKET = 16


def number(name: str) -> Column:
    """Cast a numeric column to double and replace NaN with null."""
    return F.nanvl(F.col(name).cast("double"), F.lit(None))


def nan_to_null(field: StructField) -> Column:
    """Replace NaN with null, preserving the column's data type."""
    column = F.col(field.name)
    is_float = isinstance(field.dataType, (DoubleType, FloatType))
    return F.nanvl(column, F.lit(None)) if is_float else column


def missing_to_null(field: StructField) -> Column:
    """Replace NaN and empty strings with null, preserving the column's data type."""
    if isinstance(field.dataType, StringType):
        return F.nullif(F.col(field.name), F.lit(""))
    return nan_to_null(field)


def holds(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, else 0."""
    return holds(condition).cast("int")


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether at least one condition is true; never null."""
    return holds(reduce(operator.or_, conditions, F.lit(False)))


def total(columns: Iterable[Column]) -> Column:
    """Sum the expressions from left to right; return 0 if there are none."""
    return reduce(operator.add, columns, F.lit(0.0))


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first matching ``(condition, value)`` case, else ``default``."""
    cases = list(cases)
    if not cases:
        return F.lit(default)
    return reduce(
        lambda acc, case: acc.when(*case), cases[1:], F.when(*cases[0])
    ).otherwise(default)


def recode(column: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Map values by exact match. Unmapped values become ``default``; pass the column itself to keep them."""
    return first_match(((column == old, new) for old, new in mapping.items()), default)


def lookup_number(key_col: Column, mapping: Mapping[str, float]) -> Column:
    """Look up the number for a string key in a mapping of any size; return null if the key is missing.

    Spark map lookups are linear scans, so a large mapping is split into hash buckets by CRC32.
    """
    if len(mapping) <= _ENTRIES_PER_BUCKET:
        return recode(key_col, mapping).cast("double")
    buckets = [{} for _ in range(len(mapping) // _ENTRIES_PER_BUCKET)]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    lookup_table = F.from_json(F.lit(json.dumps(buckets)), "array<map<string, double>>")
    return F.try_element_at(
        F.get(lookup_table, (F.crc32(key_col) % len(buckets)).cast("int")), key_col
    )


def assign_band(
    value: Column, lower_bound: float, labels: Mapping[float, str]
) -> Column:
    """Bin a value using labels keyed by ascending, inclusive upper bounds; return null if it is out of range."""
    return F.when(
        value > lower_bound,
        first_match((value <= upper, label) for upper, label in labels.items()),
    )


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )


def rescaled_mean(col_names: Sequence[str], low: float, high: float) -> Column:
    """Return the mean of a row's non-null scores, rescaled from ``low..high`` to 0..1; null if all are null."""
    scores = [number(name) for name in col_names]
    mean = F.try_divide(
        total(F.coalesce(score, F.lit(0.0)) for score in scores),
        total(score.isNotNull().cast("int") for score in scores),
    )
    return (mean - low) / (high - low)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return a percentage with two decimals, rounded half to even; null if the denominator is 0."""
    return F.bround(F.try_divide(numerator * 100.0, denominator), 2)


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-log_odds))
