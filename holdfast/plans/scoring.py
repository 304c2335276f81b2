"""Jobs that score and compare employees with a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast import schemas
from holdfast.functions.draws import DEFAULT_SEED
from holdfast.functions.risk import predicted, risk_band, risk_label
from holdfast.models.explanations import pair_differences
from holdfast.models.storage import load_linear_model, load_model
from holdfast.operators.fairness import MITIGATED_ATTRIBUTE
from holdfast.operators.parallel import spread
from holdfast.operators.thresholds import apply_rules, fit_parity_rules
from holdfast.sources.files import exists
from holdfast.sources.tables import read_available_columns, read_table, write_table
from holdfast.sources.workspace import materialize
from holdfast.workforce.features import scoring_records, select_upload_attributes
from holdfast.workforce.guidance import with_guidance
from holdfast.workforce.requests import PROBABILITY_DECIMALS, REJECTED, answer_requests
from holdfast.workforce.uploads import pair_consecutive_uploads

RESPONSES = "responses.parquet"
REJECTED_REQUESTS = "rejected_requests.parquet"
RULE_COLUMNS = ("threshold_low", "threshold_high", "p_between")
# Scoring does not need the label, so input files may omit it.
UNLABELLED_RECORDS = StructType(
    [field for field in schemas.SCORING_RECORDS if field.name != "actual"]
)
PAIRS = schemas.struct(record_a=schemas.BIGINT, record_b=schemas.BIGINT)


def score_records(
    spark: SparkSession, records_path: str, model_path: str, output_path: str
) -> DataFrame:
    """Score records that already contain all 37 features and write the scores."""
    model = load_model(spark, model_path)
    risk = F.col("risk")
    records = read_table(spark, records_path, UNLABELLED_RECORDS)
    scores = records.withColumn("risk", model.probability()).select(
        "record_id",
        F.round(risk, PROBABILITY_DECIMALS).alias("probability"),
        predicted(risk).alias("prediction"),
        risk_label(risk).alias("label"),
        risk_band(risk).alias("risk_band"),
    )
    return write_table(scores, output_path)


def score_requests(
    spark: SparkSession, requests_path: str, model_path: str, output_dir: str
) -> DataFrame:
    """Write one response per JSON request, and a separate table of rejected requests with bodies and reasons."""
    model = load_model(spark, model_path)
    requests = spread(read_table(spark, requests_path, schemas.API_REQUESTS))
    # Deduplicate after scoring: redeliveries get identical responses, which are far cheaper to shuffle than bodies.
    responses = materialize(answer_requests(requests, model).distinct())
    rejected = responses.filter(F.col("status") == REJECTED).select(
        "request_id", "sent_at", "bad_fields", "body"
    )
    write_table(rejected, f"{output_dir}/{REJECTED_REQUESTS}")
    return write_table(responses.drop("sent_at", "body"), f"{output_dir}/{RESPONSES}")


def score_employees(
    spark: SparkSession, employees_path: str, model_path: str, output_path: str
) -> DataFrame:
    """Score uploaded employee rows, and write them with their features, risk band and guidance."""
    model = load_model(spark, model_path)
    employees = select_upload_attributes(
        read_table(spark, employees_path, schemas.EMPLOYEE_BATCHES)
    )
    return write_table(
        with_guidance(employees, model, ["batch_row_id", "employee_number"]),
        output_path,
    )


def fit_rules_for_model(
    spark: SparkSession,
    records_path: str,
    model_path: str,
    rules_path: str,
    attribute: str = MITIGATED_ATTRIBUTE,
) -> DataFrame:
    """Use labeled records to fit and save parity rules that equalize a saved model's selection rate across groups."""
    risk = load_model(spark, model_path).probability().alias("risk_score")
    labeled = read_table(spark, records_path, schemas.SCORING_RECORDS).filter(
        F.col("actual").isin(0, 1)
    )
    return write_table(
        fit_parity_rules(labeled.select(attribute, "actual", risk), attribute),
        rules_path,
    )


def score_with_rules(
    spark: SparkSession,
    employees_path: str,
    model_path: str,
    rules_path: str,
    output_path: str,
    attribute: str = MITIGATED_ATTRIBUTE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score uploaded employees, and write their predictions under the default threshold and the saved parity rules.

    The rules come from :func:`fit_rules_for_model` or from the audit; nothing is refitted and no labels are needed.
    Groups without a rule use the default threshold. A row's random draw depends only on its id and ``seed``.
    """
    risk = load_model(spark, model_path).probability().alias("risk_score")
    if not exists(spark, rules_path):
        raise FileNotFoundError(
            f"There are no saved parity rules at {rules_path}; fit them or run the audit first."
        )
    numeric_fields = dict.fromkeys(["selection_rate", *RULE_COLUMNS], schemas.DOUBLE)
    rules = read_table(
        spark,
        rules_path,
        schemas.struct(**{attribute: schemas.STRING}, **numeric_fields),
    )
    selection_rate = F.lit(rules.agg(F.max("selection_rate")).first()[0]).cast("double")

    id_cols = ["batch_row_id", "employee_number"]
    records = scoring_records(
        spread(read_table(spark, employees_path, schemas.EMPLOYEE_BATCHES)), id_cols
    )
    flagged = apply_rules(
        records.select(*id_cols, attribute, risk).distinct(),
        rules,
        attribute,
        id_cols[0],
        seed,
        RULE_COLUMNS,
    )
    score_cols = [
        *id_cols,
        attribute,
        F.col("risk_score").alias("probability"),
        "predicted_before",
    ]
    mitigation_cols = [
        selection_rate.alias("selection_rate"),
        *RULE_COLUMNS,
        "flag_chance",
        "predicted_after",
    ]
    return write_table(flagged.select(*score_cols, *mitigation_cols), output_path)


def _read_record_pairs(records: DataFrame, key_col: str, pairs_path: str) -> DataFrame:
    pairs = read_table(records.sparkSession, pairs_path, PAIRS).distinct()
    referenced_ids = pairs.select(
        F.explode(F.array(*PAIRS.names)).alias(key_col)
    ).distinct()
    if missing_ids := [
        row[key_col]
        for row in referenced_ids.join(records, key_col, "left_anti")
        .orderBy(key_col)
        .head(10)
    ]:
        raise LookupError(
            f"{pairs_path} names records that do not exist, such as {missing_ids}"
        )
    return pairs


def explain_pairs(
    spark: SparkSession,
    records_path: str,
    model_path: str,
    output_path: str,
    pairs_path: str | None = None,
) -> DataFrame:
    """Write the five features that contribute most to the risk difference within each pair of records.

    ``records_path`` holds upload rows or prepared scoring records. ``pairs_path`` is a table of the ids
    ``record_a`` and ``record_b``, which may refer to any employees in either risk order. If omitted, each upload
    is paired with the same employee's previous upload to explain the change in their risk.
    """
    model = load_linear_model(spark, model_path)
    if (
        "record_id"
        in read_available_columns(spark, records_path, UNLABELLED_RECORDS).columns
    ):
        if pairs_path is None:
            raise ValueError(
                "Scoring records have no months to pair them by; give a table of pairs."
            )
        key_col = "record_id"
        passthrough_cols = []
        records = read_table(spark, records_path, UNLABELLED_RECORDS)
        pairs = _read_record_pairs(records, key_col, pairs_path)
    else:
        key_col = "batch_row_id"
        passthrough_cols = ["employee_number", "batch_month"]
        uploads = read_table(spark, records_path, schemas.EMPLOYEE_BATCHES)
        records = scoring_records(spread(uploads), [key_col, *passthrough_cols])
        pairs = (
            _read_record_pairs(uploads, key_col, pairs_path)
            if pairs_path
            else pair_consecutive_uploads(uploads)
        )
    return write_table(
        pair_differences(records, pairs, model, key_col, passthrough_cols), output_path
    )
