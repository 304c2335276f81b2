"""Restartable job that builds a ranked attrition risk list for outreach from the raw employee file."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import __version__, schemas
from holdfast.functions.draws import DEFAULT_SEED
from holdfast.models.encoding import fit_terms
from holdfast.models.linear import LinearModel
from holdfast.models.logistic import fit_logistic
from holdfast.models.selection import PROMOTION_AUC_THRESHOLD, filter_by_split
from holdfast.models.storage import save_model
from holdfast.operators.metrics import roc_auc
from holdfast.operators.sampling import with_split
from holdfast.operators.validation import describe_failed_checks, run_checks
from holdfast.plans.cleaning import CLEANED_TABLE, write_involuntary_exits
from holdfast.sources import reports
from holdfast.sources.files import fingerprint
from holdfast.sources.stages import StageCheckpoints
from holdfast.sources.tables import read_table, write_csv, write_table
from holdfast.workforce import cleaning, exits
from holdfast.workforce.checks import EMPLOYEE_CHECKS
from holdfast.workforce.outreach import build_explained_risk_list

logger = logging.getLogger(__name__)

MODEL = "risk_model.parquet"
RISK_LIST = "risk_list.csv"


def _fit_model(dataset: DataFrame) -> DataFrame:
    train = filter_by_split(dataset, "train")
    return fit_logistic(train, fit_terms(train, schemas.FEATURES.names)).model.to_table(
        dataset.sparkSession
    )


def _compute_test_auc(dataset: DataFrame, model: LinearModel) -> DataFrame:
    scores = filter_by_split(dataset, "test").withColumns(
        {"actual": F.col("label"), "risk_score": model.probability()}
    )
    return roc_auc(scores, ["data_split"])


def build_risk_list(
    spark: SparkSession, raw_path: str, output_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Clean the raw table, train and evaluate the primary model, and list the highest-risk active employees.

    The model and the list are published only if the table is valid and the test ROC-AUC meets the promotion
    threshold; the list is returned either way. A restart reuses completed stage checkpoints only for the
    same input files, seed and package version.
    """
    stages = StageCheckpoints(
        spark,
        f"{output_dir}/stages/{fingerprint(spark, raw_path)}-{seed}-{__version__}",
    )
    raw = read_table(spark, raw_path, schemas.EMPLOYEE_RAW)
    cleaned = stages.result(
        "cleaned", lambda: cleaning.clean(raw).select(*schemas.EMPLOYEE_CLEANED.names)
    )
    checks = stages.result("checks", lambda: run_checks(cleaned, EMPLOYEE_CHECKS))
    failures = describe_failed_checks(
        reports.publish_report(checks, reports.VALIDATION, output_dir)
    )
    if not failures:
        write_table(cleaned, f"{output_dir}/{CLEANED_TABLE}")
    write_involuntary_exits(cleaned, output_dir)

    dataset = with_split(exits.select_modeling_rows(cleaned), "row_no", seed)
    model = LinearModel.from_table(
        stages.result("model", lambda: _fit_model(dataset).coalesce(1))
    )
    test_auc = (
        stages.result("quality", lambda: _compute_test_auc(dataset, model))
        .first()
        .roc_auc
    )
    promoted = test_auc is not None and test_auc >= PROMOTION_AUC_THRESHOLD
    highest_risk = stages.result(
        "riskiest",
        lambda: build_explained_risk_list(
            exits.filter_by_termination_type(cleaned, exits.ACTIVE), model
        ),
    )
    risk_list = highest_risk.withColumns(
        {"test_roc_auc": F.lit(test_auc).cast("double"), "promoted": F.lit(promoted)}
    )

    if promoted and not failures:
        save_model(spark, model, f"{output_dir}/{MODEL}")
        write_csv(risk_list.orderBy("risk_rank"), f"{output_dir}/{RISK_LIST}")
    else:
        logger.error(
            "The risk list was not published: test ROC-AUC %s, failed checks %s",
            test_auc,
            failures,
        )
    return risk_list
