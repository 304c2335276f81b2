"""Queries that score records with the saved models and build employee outreach lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.risk import predicted
from holdfast.models.encoding import encode
from holdfast.models.linear import LinearModel, find_input_problems
from holdfast.models.trees import Forest
from holdfast.operators.parallel import spread
from holdfast.plans import scoring
from holdfast.sources.tables import load, table_path
from holdfast.sources.workspace import unique_checkpoint_path
from holdfast.workforce import guidance, outreach
from holdfast.workforce.features import scoring_records, select_upload_attributes


def load_records_and_linear_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, LinearModel]:
    """Load the scoring records and the saved primary model."""
    return load(spark, data_dir, "scoring_records"), LinearModel.from_table(
        load(spark, data_dir, "linear_model")
    )


def load_records_and_forest(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Forest]:
    """Load the scoring records and the saved challenger model."""
    return spread(load(spark, data_dir, "scoring_records")), Forest.from_table(
        load(spark, data_dir, "forest_nodes")
    )


def _job_paths(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str, str]:
    return (
        table_path(data_dir, table),
        table_path(data_dir, "linear_model"),
        unique_checkpoint_path(spark, "scores"),
    )


def derive_scoring_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the 37 model input features for each uploaded row."""
    return scoring_records(
        select_upload_attributes(load(spark, data_dir, "employee_batches")),
        ["batch_row_id"],
    )


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each record with the saved preprocessing, producing one value per model term."""
    records_df, model = load_records_and_linear_model(spark, data_dir)
    return records_df.select("record_id", encode(model.terms).alias("encoded"))


def score_records_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each record's probability, prediction, label and risk band from the primary model."""
    return scoring.score_records(spark, *_job_paths(spark, data_dir, "scoring_records"))


def score_records_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's unrounded probability and prediction from the challenger forest."""
    records_df, forest = load_records_and_forest(spark, data_dir)
    scores_df = records_df.select(
        "record_id", forest.probability().alias("probability")
    )
    return scores_df.withColumn("prediction", predicted(F.col("probability")))


def scoring_input_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find input values that the primary model would silently impute, ignore or extrapolate."""
    return find_input_problems(
        *load_records_and_linear_model(spark, data_dir), "record_id"
    )


def score_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per JSON request, with either a score or the fields that failed validation."""
    return scoring.score_requests(spark, *_job_paths(spark, data_dir, "api_requests"))


def score_with_guidance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk score, risk band and retention advice for each uploaded row."""
    scored_df = scoring.score_employees(
        spark, *_job_paths(spark, data_dir, "employee_batches")
    )
    return scored_df.select(
        "batch_row_id", "employee_number", "probability", "label", "risk_band", "advice"
    )


def score_with_parity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit parity rules on the scoring records and return each uploaded row's original and adjusted prediction."""
    records_path, model_path, rules_path = _job_paths(
        spark, data_dir, "scoring_records"
    )
    scoring.fit_rules_for_model(spark, records_path, model_path, rules_path)
    uploads_path, _, output_path = _job_paths(spark, data_dir, "employee_batches")
    return scoring.score_with_rules(
        spark, uploads_path, model_path, rules_path, output_path
    )


def top_risk_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 current employees by latest logged risk score, with their outreach tiers."""
    return outreach.build_outreach_list(
        load(spark, data_dir, "prediction_log"), load(spark, data_dir, "exit_records")
    )


def team_risk_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-risk employees per manager in each monthly upload."""
    model = LinearModel.from_table(load(spark, data_dir, "linear_model"))
    return outreach.build_team_risk_lists(
        load(spark, data_dir, "employee_batches"), model
    )


def pay_review_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current employees whose income per year of experience is below their peer group's first quartile."""
    return guidance.find_underpaid_employees(load(spark, data_dir, "employee_master"))
