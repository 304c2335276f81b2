"""Data profiling queries for the raw input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import schemas
from holdfast.operators import correlation, profiling
from holdfast.plans.profiling import (
    HISTOGRAM_COLUMNS,
    NUMERIC_SUMMARY,
    OUTLIER_SUMMARY,
    profile_raw_file,
)
from holdfast.sources.tables import load, table_path
from holdfast.sources.workspace import unique_checkpoint_path


def _load_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "employee_raw").drop("row_no")


def profile_raw_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing, distinct and outlier counts per raw column and write the full profile as text."""
    return profile_raw_file(
        spark,
        table_path(data_dir, "employee_raw"),
        unique_checkpoint_path(spark, "profile"),
    )


def profile_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing count and percentage for each raw column that has missing values."""
    return profiling.missing_values(_load_raw_columns(spark, data_dir)).filter(
        F.col("missing_count") > 0
    )


def profile_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each raw numeric column."""
    return profiling.numeric_profile(_load_raw_columns(spark, data_dir)).select(
        "column_name", *NUMERIC_SUMMARY
    )


def profile_text_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and the mode of each raw string column, plus the distinct values of low-cardinality columns."""
    return profiling.text_profile(_load_raw_columns(spark, data_dir))


def profile_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw numeric columns that contain outliers, with their IQR bounds."""
    profile_df = profiling.numeric_profile(_load_raw_columns(spark, data_dir))
    return profile_df.filter(F.col("n_outliers") > 0).select(
        "column_name", *OUTLIER_SUMMARY
    )


def profile_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of raw numeric columns."""
    return correlation.correlation_matrix(_load_raw_columns(spark, data_dir))


def profile_top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most strongly correlated pairs of raw numeric columns."""
    return correlation.top_correlated_pairs(profile_correlation_matrix(spark, data_dir))


def profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of age, income, tenure and commuting distance with 30 equal-width bins each."""
    return profiling.histograms(_load_raw_columns(spark, data_dir), HISTOGRAM_COLUMNS)


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows and duplicate employee numbers in the raw file."""
    return profiling.duplicate_counts(
        _load_raw_columns(spark, data_dir), "employee_number"
    )


def profile_approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for each numeric base field in the uploads."""
    return profiling.approximate_quartiles(
        load(spark, data_dir, "employee_batches").select(schemas.BASE_FIELDS.names)
    )


def profile_approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of each raw column."""
    return profiling.approximate_distinct(_load_raw_columns(spark, data_dir))
