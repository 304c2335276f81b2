"""Save and load models. Each model is stored as one Parquet table that includes its preprocessing."""

from pyspark.sql import DataFrame, SparkSession

from holdfast import schemas
from holdfast.models.linear import LinearModel
from holdfast.models.trees import NODES_PER_TURN, BoostedTrees, Forest, ForestTable
from holdfast.sources.files import exists
from holdfast.sources.tables import read_table, write_table

Model = LinearModel | Forest | BoostedTrees


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model, overwriting any existing model at the same path."""
    model_df = model.to_table(spark)
    write_table(
        model_df if isinstance(model, ForestTable) else model_df.coalesce(1), path
    )


def _require_saved_model(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(
            f"There is no saved model at {path}; train and promote one first."
        )


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model, inferring its family from the table's columns."""
    _require_saved_model(spark, path)
    model_df = spark.read.parquet(path)
    for model_class in (Forest, BoostedTrees):
        if model_class.value_column in model_df.columns:
            return model_class.from_table(model_df)
    return LinearModel.from_table(model_df)


def with_saved_probability(df: DataFrame, path: str, name: str) -> DataFrame:
    """Add a saved model's predicted probability as column ``name``. Supports forests too large to load at once."""
    spark = df.sparkSession
    _require_saved_model(spark, path)
    model_df = spark.read.parquet(path)
    if Forest.value_column in model_df.columns and model_df.count() > NODES_PER_TURN:
        return ForestTable.from_table(model_df).with_probability(df, name)
    return df.withColumn(name, load_model(spark, path).probability())


def load_linear_model(spark: SparkSession, path: str) -> LinearModel:
    """Load a linear model, for jobs that need its weights and training ranges."""
    _require_saved_model(spark, path)
    return LinearModel.from_table(read_table(spark, path, schemas.LINEAR_MODEL))
