"""DataFrame reshaping: schema alignment, unions and unpivoting."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.functions.values import nan_to_null


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.select([nan_to_null(field).alias(field.name) for field in df.schema])


def conform_to_schema(
    df: DataFrame, schema: StructType, expressions: Mapping[str, Column]
) -> DataFrame:
    """Project onto a schema, filling columns missing from ``expressions`` with typed nulls."""
    return df.select(
        [F.lit(expressions.get(f.name)).cast(f.dataType).alias(f.name) for f in schema]
    )


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, raising ValueError if column names or types differ."""
    first, *others = dfs
    for df in others:
        schema_diff = set(first.dtypes) ^ set(df.dtypes)
        if schema_diff:
            raise ValueError(
                f"Cannot stack tables whose schemas differ in {sorted(schema_diff)}"
            )
    return reduce(lambda acc, df: acc.unionByName(df), others, first)


def summarize(
    df: DataFrame,
    aggregates: Mapping[str, Mapping[str, Column]],
    group_cols: Sequence[str] = (),
    name: str = "column_name",
) -> DataFrame:
    """Compute the same named metrics for each entry of ``aggregates`` in one pass, with one row per group and entry."""
    entries = [
        F.struct(
            F.lit(entry_name).alias(name),
            *[expr.alias(metric_name) for metric_name, expr in metrics.items()],
        )
        for entry_name, metrics in aggregates.items()
    ]
    return (
        df.groupBy(*group_cols)
        .agg(F.array(*entries).alias("entries"))
        .select(*group_cols, F.inline("entries"))
    )


def value_counts(
    df: DataFrame, expressions: Mapping[str, Column], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the values of multiple expressions in one pass, returning ``column_name``, ``value`` and ``n``.

    Null is counted as a value. Counts are partially aggregated before the shuffle, so shuffle size
    scales with cardinality, and a heavily skewed value adds only one row per task.
    """
    exploded = df.select(
        *group_cols,
        F.posexplode(F.array(*expressions.values())).alias("position", "value"),
    )
    counts = exploded.groupBy(*group_cols, "position", "value").agg(
        F.count("*").alias("n")
    )
    column_name = F.get(F.lit(list(expressions)), F.col("position")).cast("string")
    return counts.select(*group_cols, column_name.alias("column_name"), "value", "n")
