"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.schemas import TABLES
from holdfast.sources.tables import create_small_df, table_path


def df_from_dicts(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return create_small_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def column(df: DataFrame, name: str, order_by: str | None = None) -> list:
    return [row[name] for row in (df.orderBy(order_by) if order_by else df).collect()]


def to_pandas(df: DataFrame, *index: str) -> pd.DataFrame:
    result = df.toArrow().to_pandas()
    return result.set_index(list(index)).sort_index() if index else result


def stored(data_dir: str, name: str, *index: str) -> pd.DataFrame:
    result = pd.read_parquet(table_path(data_dir, name))
    return result.set_index(list(index)).sort_index() if index else result


def read_text_parts(directory: Path | str) -> str:
    return "".join(
        part.read_text(encoding="utf-8")
        for part in sorted(Path(directory).glob("part-*"))
    )


def read_csv_parts(directory: Path | str, **options) -> pd.DataFrame:
    return pd.concat(
        [
            pd.read_csv(part, **options)
            for part in sorted(Path(directory).glob("part-*"))
        ],
        ignore_index=True,
    )


def pairwise_auc(scores: Iterable[float], labels: Iterable[int]) -> float:
    """Compute ROC-AUC by comparing every positive with every negative."""
    pdf = pd.DataFrame({"score": list(scores), "actual": list(labels)})
    score_diffs = (
        pdf.score[pdf.actual == 1].to_numpy()[:, None]
        - pdf.score[pdf.actual == 0].to_numpy()
    )
    return float((score_diffs > 0).mean() + (score_diffs == 0).mean() / 2)


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, (float, list))]
    return exact, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert _values_match(list(left), list(right)), f"{left} != {right}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(df.collect(), expected.fetchall())
