"""Job that profiles the raw employee file before cleaning."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast import schemas
from holdfast.functions.values import percent
from holdfast.operators.correlation import correlation_matrix, top_correlated_pairs
from holdfast.operators.parallel import run_concurrently
from holdfast.operators.profiling import (
    duplicate_counts,
    histograms,
    numeric_profile,
    text_profile,
)
from holdfast.sources.tables import read_table, create_small_df, write_csv, write_text
from holdfast.sources.workspace import checkpoint

NUMERIC_SUMMARY = [
    "n_values",
    "mean_value",
    "std_value",
    "min_value",
    "q1",
    "median_value",
    "q3",
    "max_value",
]
TEXT_SUMMARY = ["n_values", "n_distinct", "top_value", "top_count"]
OUTLIER_SUMMARY = ["lower_bound", "upper_bound", "n_outliers"]
OVERVIEW = [
    "kind",
    "n_rows",
    "missing_count",
    "missing_pct",
    "n_distinct",
    "n_outliers",
]
HISTOGRAM_COLUMNS = ["age", "monthly_income", "years_at_company", "distance_from_home"]
HISTOGRAMS = "raw_histograms.csv"
CORRELATIONS = "raw_correlations.csv"


def _format_table(rows: Sequence[Row], columns: Sequence[str]) -> str:
    table = pd.DataFrame(
        [[row[name] for name in columns] for row in rows], columns=columns
    )
    return (
        table.to_string(index=False, float_format="{:.4f}".format) if rows else "none"
    )


def _build_report_sections(
    dtypes: dict[str, str],
    profiles: Sequence[Row],
    top_correlations: Sequence[Row],
    duplicates: Row,
) -> dict[str, str]:
    profiles = sorted(profiles, key=lambda row: list(dtypes).index(row.column_name))
    numeric_stats, text_stats = (
        [row for row in profiles if row.kind == kind] for kind in ("numeric", "text")
    )
    missing_stats = sorted(
        (row for row in profiles if row.missing_count),
        key=lambda row: -row.missing_count,
    )
    distinct_value_lines = [
        f"{row.column_name}: {row.distinct_values}"
        for row in text_stats
        if row.distinct_values
    ]
    return {
        "Shape": f"{duplicates.n_rows} rows, {len(dtypes)} columns",
        "Column types": "\n".join(
            f"{name}: {data_type}" for name, data_type in dtypes.items()
        ),
        "Missing values": _format_table(
            missing_stats, ["column_name", "missing_count", "missing_pct"]
        ),
        "Numeric columns": _format_table(
            numeric_stats, ["column_name", *NUMERIC_SUMMARY]
        ),
        "Text columns": _format_table(text_stats, ["column_name", *TEXT_SUMMARY]),
        "Small vocabularies": "\n".join(distinct_value_lines) or "none",
        "Outliers": _format_table(
            [row for row in numeric_stats if row.n_outliers],
            ["column_name", *OUTLIER_SUMMARY],
        ),
        "Strongest correlations": _format_table(
            sorted(top_correlations), ["column_a", "column_b", "abs_correlation"]
        ),
        "Duplicates": f"{duplicates.n_exact_duplicates} exact duplicate rows\n"
        f"{duplicates.n_repeated_ids} repeated employee numbers",
    }


def write_profile(raw: DataFrame, report_path: str) -> DataFrame:
    """Write a text profile of the raw data and return one overview row per column."""
    spark, df = raw.sparkSession, raw.drop("row_no")
    numeric_stats, text_stats, top_correlations, duplicates = run_concurrently(
        spark,
        [
            lambda: checkpoint(
                numeric_profile(df).withColumn("kind", F.lit("numeric"))
            ),
            lambda: checkpoint(text_profile(df).withColumn("kind", F.lit("text"))),
            lambda: top_correlated_pairs(correlation_matrix(df)).collect(),
            lambda: duplicate_counts(df, "employee_number").first(),
        ],
    )
    n_rows = F.lit(duplicates.n_rows).cast("long")
    n_missing = n_rows - F.col("n_values")
    profiles = numeric_stats.unionByName(
        text_stats, allowMissingColumns=True
    ).withColumns(
        {
            "n_rows": n_rows,
            "missing_count": n_missing,
            "missing_pct": percent(n_missing, n_rows),
        }
    )
    sections = _build_report_sections(
        dict(df.dtypes), profiles.collect(), top_correlations, duplicates
    )
    blocks = [
        (position, f"== {title} ==\n{text}\n")
        for position, (title, text) in enumerate(sections.items())
    ]
    write_text(
        create_small_df(spark, blocks, "position int, block string"),
        "position",
        F.col("block"),
        report_path,
    )
    return profiles.select("column_name", *OVERVIEW)


def write_distributions(raw: DataFrame, output_dir: str) -> None:
    """Write the profile's chart data: histograms of selected columns and the full correlation matrix."""
    write_csv(
        histograms(raw, HISTOGRAM_COLUMNS).orderBy("column_name", "bin_no"),
        f"{output_dir}/{HISTOGRAMS}",
    )
    matrix = checkpoint(correlation_matrix(raw.drop("row_no")))
    write_csv(matrix.orderBy("column_a", "column_b"), f"{output_dir}/{CORRELATIONS}")


def profile_raw_file(spark: SparkSession, raw_path: str, report_path: str) -> DataFrame:
    """Profile the raw employee table and write one text report."""
    return write_profile(read_table(spark, raw_path, schemas.EMPLOYEE_RAW), report_path)
