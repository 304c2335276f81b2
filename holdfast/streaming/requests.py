"""Streaming job that scores incoming requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import schemas
from holdfast.models.storage import load_linear_model
from holdfast.streaming.files import arriving, append_available_now
from holdfast.streaming.subtotals import deduplicate_stream
from holdfast.workforce.requests import SCORED, route_requests

ROUTED_REQUESTS_TABLE = "routed_requests.parquet"
SCORED_REQUESTS_TABLE = "scored_requests.parquet"
HELD_REQUESTS_TABLE = "held_requests.parquet"


def score_arriving_requests(
    spark: SparkSession, requests_path: str, model_path: str, output_dir: str
) -> DataFrame:
    """Append newly scored requests to one table, and rejected or quarantined ones to another.

    Requests are parsed, scored and deduplicated once, then written to a log that feeds both tables. Returns
    all requests processed so far with their routes.
    """
    model = load_linear_model(spark, model_path)
    responses = route_requests(
        arriving(spark, requests_path, schemas.API_REQUESTS), model
    )
    # Deduplicate after scoring: redeliveries get identical responses, which are far cheaper to shuffle than bodies.
    log = append_available_now(
        deduplicate_stream(responses, "request_id"), output_dir, ROUTED_REQUESTS_TABLE
    )

    routed = spark.readStream.schema(log.schema).parquet(
        f"{output_dir}/{ROUTED_REQUESTS_TABLE}"
    )
    is_scored = F.col("route") == SCORED
    scored = append_available_now(
        routed.filter(is_scored).drop("body"), output_dir, SCORED_REQUESTS_TABLE
    )
    unscored = append_available_now(
        routed.filter(~is_scored).drop("prediction", "label", "probability"),
        output_dir,
        HELD_REQUESTS_TABLE,
    )
    all_requests = scored.unionByName(unscored, allowMissingColumns=True)
    return all_requests.select(
        "request_id", "sent_at", "route", "bad_fields", "probability", "prediction"
    )
