"""Readers and writers for Parquet and CSV tables with explicit schemas."""

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast import schemas
from holdfast.functions.values import nan_to_null
from holdfast.sources.files import replacing

# RFC 4180 quoting without trimming preserves whitespace, quotes, backslashes and line breaks.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a named table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a named table from ``data_dir`` using its schema in :mod:`holdfast.schemas`."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLES[name])


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file, directory or glob as CSV if it ends in ``.csv`` or ``.csv.gz``, and as Parquet otherwise."""
    return (
        read_csv(spark, path, schema)
        if _is_csv(path)
        else read_parquet(spark, path, schema)
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet files, raising on missing columns, which Spark would silently fill with nulls."""
    require_columns(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def require_columns(spark: SparkSession, path: str, schema: StructType) -> None:
    """Raise if a Parquet table is missing any column in ``schema``. An empty directory is allowed."""
    try:
        source_columns = {name.lower() for name in spark.read.parquet(path).columns}
    except AnalysisException as exc:
        if exc.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    if missing := [name for name in schema.names if name.lower() not in source_columns]:
        raise ValueError(f"{path} lacks the columns {missing}")


def read_available_columns(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Like :func:`read_table`, but skip schema columns that are missing from the table."""
    source_columns = (
        read_csv_header(spark, path)
        if _is_csv(path)
        else spark.read.parquet(path).columns
    )
    available = {spelling_key(name) for name in source_columns}
    return read_table(
        spark,
        path,
        StructType([f for f in schema if spelling_key(f.name) in available]),
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files by header name, failing on missing columns or values of the wrong type.

    Name matching ignores case and separators, so ``EmployeeNumber`` maps to ``employee_number``.
    Multiline values are supported, so each file is read by a single task: split large exports into many files.
    """
    header = read_csv_header(spark, path)
    column_index = {spelling_key(name): index for index, name in enumerate(header)}
    missing = [name for name in schema.names if spelling_key(name) not in column_index]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    types = {
        spelling_key(f.name): (
            schemas.DOUBLE if f.dataType == schemas.INT else f.dataType
        )
        for f in schema
    }
    read_schema = schemas.struct(
        **{name: types.get(spelling_key(name), schemas.STRING) for name in header}
    )
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    df = reader.csv(path, schema=read_schema).toDF(
        *[f"cell_{index}" for index in range(len(header))]
    )
    return df.select(
        [
            _cast_to_field_type(df[column_index[spelling_key(field.name)]], field)
            for field in schema
        ]
    )


def _cast_to_field_type(column: Column, field: StructField) -> Column:
    """Cast INT fields back from double. They are parsed as doubles because nullable ints often export as ``3.0``."""
    if field.dataType == schemas.INT:
        int_value = column.try_cast("int")
        cast_error = F.raise_error(
            F.format_string(f"{field.name} must be a whole number, not %s", column)
        )
        column = F.when(
            int_value.eqNullSafe(column) | F.isnan(column), int_value
        ).otherwise(cast_error)
    return column.alias(field.name)


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the CSV header."""
    return spark.read.options(**CSV_DIALECT, multiLine=True).csv(path).columns


def spelling_key(name: str) -> str:
    """Normalise a column name by removing separators and lowercasing it."""
    return re.sub(r"[\W_]", "", name).lower()


def _is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith((".csv", ".csv.gz"))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet and return the stored table. Existing output is replaced only after the write succeeds."""
    with replacing(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header, replacing existing output. Null and NaN become empty fields; arrays become JSON."""

    def to_csv_column(field: StructField) -> Column:
        return (
            F.to_json(field.name)
            if isinstance(field.dataType, ArrayType)
            else nan_to_null(field)
        )

    csv_df = df.select([to_csv_column(field).alias(field.name) for field in df.schema])
    with replacing(df.sparkSession, path) as staging_path:
        csv_df.write.options(**CSV_DIALECT).csv(staging_path)


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: str, file_format: str = "parquet"
) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_by).format(file_format).save(path)


def write_text(df: DataFrame, order_by: str, text: Column, path: str) -> None:
    """Write a short document, one text block per row, to a single text file under ``path``."""
    with replacing(df.sparkSession, path) as staging_path:
        df.repartition(1).sortWithinPartitions(order_by).select(text).write.text(
            staging_path
        )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid a Python worker on each scan."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a small table, such as a model, to the driver. Raise rather than truncate above ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"{description} has more than {max_rows:,} rows")
    return table
