"""File names, schemas and I/O for the published audit reports."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from holdfast.operators.reshape import stack
from holdfast.operators.validation import build_validation_reports
from holdfast.schemas import BIGINT, BOOLEAN, DOUBLE, INT, STRING, struct
from holdfast.sources.files import exists, replacing
from holdfast.sources.tables import read_csv, create_small_df, write_csv
from holdfast.sources.workspace import checkpoint


class Report(NamedTuple):
    """A report's file name, schema and sort columns."""

    file_name: str
    schema: StructType
    order: tuple[str, ...] = ()


_CHECK_RESULT = struct(
    check_name=STRING,
    column_name=STRING,
    passed=BOOLEAN,
    n_failed=BIGINT,
    min_value=DOUBLE,
    max_value=DOUBLE,
    found_values=ArrayType(STRING),
)
VALIDATION = Report(
    "validation_report.json", struct(success=BOOLEAN, results=ArrayType(_CHECK_RESULT))
)
FAIRNESS = Report(
    "fairness_audit.csv",
    struct(
        sensitive_attribute=STRING,
        group_value=STRING,
        n_in_group=BIGINT,
        low_confidence=BOOLEAN,
        accuracy=DOUBLE,
        selection_rate=DOUBLE,
        demographic_parity_difference=DOUBLE,
        equalized_odds_difference=DOUBLE,
    ),
    ("sensitive_attribute", "group_value"),
)
MITIGATION = Report(
    "mitigation.csv",
    struct(metric=STRING, before_mitigation=DOUBLE, after_mitigation=DOUBLE),
    ("metric",),
)
COMPARISON = Report(
    "baseline_vs_tuned.csv",
    struct(
        model_name=STRING,
        baseline_accuracy=DOUBLE,
        tuned_accuracy=DOUBLE,
        baseline_roc_auc=DOUBLE,
        tuned_roc_auc=DOUBLE,
        baseline_precision_at_20=DOUBLE,
        tuned_precision_at_20=DOUBLE,
        roc_auc_improvement=DOUBLE,
    ),
    ("model_name",),
)
MODEL_QUALITY = Report(
    "model_quality.csv",
    struct(model_name=STRING, n_rows=BIGINT, accuracy=DOUBLE, roc_auc=DOUBLE),
    ("model_name",),
)
EXPLANATIONS = Report(
    "case_studies.csv",
    struct(
        case_no=INT,
        record_id=BIGINT,
        tag=STRING,
        risk_score=DOUBLE,
        actual=INT,
        predicted=INT,
        feature_rank=INT,
        feature=STRING,
        contribution=DOUBLE,
        direction=STRING,
    ),
    ("case_no", "feature_rank"),
)
REPORTS = {
    "fairness": FAIRNESS,
    "mitigation": MITIGATION,
    "comparison": COMPARISON,
    "explanations": EXPLANATIONS,
    "validation": VALIDATION,
}


def publish_report(df: DataFrame, report: Report, folder: str) -> DataFrame:
    """Write a report, replacing any previous version, and return its rows checkpointed to avoid recomputation.

    The validation report nests its check results in a single JSON object; all other reports are CSV.
    """
    df = checkpoint(df)
    path = f"{folder}/{report.file_name}"
    if report is VALIDATION:
        with replacing(df.sparkSession, path) as staging_path:
            build_validation_reports(df).write.json(
                staging_path, ignoreNullFields=False
            )
    else:
        write_csv(df.select(*report.schema.names).orderBy(*report.order), path)
    return df


def read_report(spark: SparkSession, report: Report, folder: str) -> DataFrame | None:
    """Read a published report, or return None if it does not exist."""
    path = f"{folder}/{report.file_name}"
    if not exists(spark, path):
        return None
    if report is VALIDATION:
        return spark.read.json(
            path, schema=report.schema, multiLine=True, mode="FAILFAST"
        )
    return read_csv(spark, path, report.schema)


def inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise which reports exist in ``folder``, their row counts and whether validation succeeded."""
    schema = struct(report=STRING, is_present=BOOLEAN, n_rows=BIGINT, success=BOOLEAN)
    summaries, missing = [], []
    for name, report in REPORTS.items():
        df = read_report(spark, report, folder)
        if df is None:
            missing.append((name, False, None, None))
        elif report is VALIDATION:
            summaries.append(
                df.agg(
                    F.lit(name),
                    F.lit(True),
                    F.sum(F.size("results")),
                    F.bool_and("success"),
                )
            )
        else:
            summaries.append(
                df.agg(
                    F.lit(name), F.lit(True), F.count("*"), F.lit(None).cast(BOOLEAN)
                )
            )
    return stack(
        [
            create_small_df(spark, missing, schema),
            *[summary.toDF(*schema.names) for summary in summaries],
        ]
    )
