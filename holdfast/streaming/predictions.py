"""Streaming jobs that monitor the production model's prediction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import schemas
from holdfast.functions.dates import month_start
from holdfast.functions.risk import predicted, risk_band
from holdfast.operators.dedup import last_per_key
from holdfast.operators.fairness import MIN_GROUP_SIZE, SENSITIVE_ATTRIBUTES, rate_gap
from holdfast.sources.files import exists
from holdfast.sources.tables import read_table, overwrite_partitions, write_table
from holdfast.sources.workspace import checkpoint
from holdfast.streaming.files import arriving
from holdfast.streaming.revisions import next_revision
from holdfast.streaming.subtotals import deduplicate_stream, partial_latest
from holdfast.workforce.features import age_group
from holdfast.workforce.outreach import PREDICTION_ORDER, filter_valid_predictions

CURRENT_RISK_TABLE = "current_risk.parquet"
SELECTION_RATES_TABLE = "selection_rates.parquet"
N_BUCKETS = 32

_MONTH_ATTRIBUTE_KEYS = ["month_start", "sensitive_attribute"]
_GROUP_KEYS = [*_MONTH_ATTRIBUTE_KEYS, "group_value"]
_COUNT_COLUMNS = ["n_scores", "n_flagged"]


def _read_or_empty(df: DataFrame, path: str) -> DataFrame:
    """Read ``path`` with the schema of ``df``, or return an empty DataFrame if it does not exist."""
    spark = df.sparkSession
    return (
        spark.read.schema(df.schema).parquet(path)
        if exists(spark, path)
        else df.limit(0)
    )


def update_current_risk(
    spark: SparkSession, log_path: str, output_dir: str
) -> DataFrame:
    """Ingest new predictions and upsert them into the table of each employee's latest score.

    The table is hash-partitioned by employee, and only buckets with new rows are rewritten. The merge
    keeps the latest row per key, so it is idempotent. A bucket that is missing after a failure
    is rebuilt from the full change log.
    """
    key = ["employee_number"]
    path = f"{output_dir}/{CURRENT_RISK_TABLE}"
    bucket = F.col("bucket")
    predictions = filter_valid_predictions(
        arriving(spark, log_path, schemas.PREDICTION_LOG)
    )
    candidates = partial_latest(predictions, key, PREDICTION_ORDER).withColumns(
        {
            "risk_band": risk_band(F.col("risk_score")),
            "bucket": F.pmod(F.hash(*key), F.lit(N_BUCKETS)),
        }
    )
    with next_revision(candidates, output_dir, "risk_changes.parquet") as revision:
        missing_buckets = [
            i for i in range(N_BUCKETS) if not exists(spark, f"{path}/bucket={i}")
        ]
        changes = revision.log.filter(
            (F.col("revision") == revision.number) | bucket.isin(missing_buckets)
        ).drop("revision")
        if changed_buckets := changes.agg(F.collect_set(bucket)).first()[0]:
            combined_df = (
                _read_or_empty(changes, path)
                .filter(bucket.isin(changed_buckets))
                .unionByName(changes)
            )
            overwrite_partitions(
                checkpoint(last_per_key(combined_df, key, PREDICTION_ORDER)),
                path,
                "bucket",
            )
    return _read_or_empty(changes, path).select(
        *key, "prediction_id", "scored_at", "risk_score", "risk_band"
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_GROUP_KEYS).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )


def _count_flags_by_group(flags: DataFrame, master: DataFrame) -> DataFrame:
    demographics = master.withColumn("age_group", age_group()).select(
        "employee_number", *SENSITIVE_ATTRIBUTES
    )
    # Pre-aggregate per employee so that frequently scored employees do not skew the join.
    return _sum_counts(
        flags.groupBy("month_start", "employee_number")
        .agg(F.count("*").alias("n_scores"), F.sum("flag").alias("n_flagged"))
        .join(demographics, "employee_number")
        .unpivot(
            ["month_start", *_COUNT_COLUMNS],
            list(SENSITIVE_ATTRIBUTES),
            "sensitive_attribute",
            "group_value",
        )
        .dropna(subset="group_value")
    )


def update_selection_rates(
    spark: SparkSession, log_path: str, master_path: str, output_dir: str
) -> DataFrame:
    """Ingest new predictions and refresh the monthly selection rate for each demographic group.

    The employee master is joined once per refresh, to new rows only. If there are none, nothing is rewritten.
    """
    path = f"{output_dir}/{SELECTION_RATES_TABLE}"
    subtotals_path = f"{output_dir}/selection_subtotals.parquet"
    master = read_table(spark, master_path, schemas.EMPLOYEE_MASTER)
    predictions = filter_valid_predictions(
        arriving(spark, log_path, schemas.PREDICTION_LOG)
    )
    flags = deduplicate_stream(predictions, "prediction_id").select(
        month_start("scored_at").alias("month_start"),
        "employee_number",
        predicted(F.col("risk_score")).alias("flag"),
    )
    with next_revision(flags, output_dir, "selection_flags.parquet") as revision:
        new_counts = _count_flags_by_group(
            revision.log.filter(F.col("revision") == revision.number), master
        )
        new_counts = new_counts.withColumn("revision", F.lit(revision.number))
        if revision.has_rows:
            overwrite_partitions(new_counts, subtotals_path, "revision")
        rate = F.col("n_flagged") / F.col("n_scores")
        is_small_group = F.col("n_scores") < MIN_GROUP_SIZE
        totals = _sum_counts(_read_or_empty(new_counts, subtotals_path))
        rates = totals.withColumns(
            {"selection_rate": rate, "low_confidence": is_small_group}
        )
        parity_gap = rate_gap(F.col("selection_rate")).alias(
            "demographic_parity_difference"
        )
        result = rates.join(
            rates.groupBy(*_MONTH_ATTRIBUTE_KEYS).agg(parity_gap), _MONTH_ATTRIBUTE_KEYS
        )
        return (
            write_table(result, path)
            if revision.has_rows or not exists(spark, path)
            else _read_or_empty(result, path)
        )
