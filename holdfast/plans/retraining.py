"""Job that retrains the primary model on uploads labeled with observed exit outcomes."""

import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import schemas
from holdfast.functions.draws import DEFAULT_SEED
from holdfast.models.encoding import fit_terms
from holdfast.models.logistic import PRIMARY_C, fit_logistic
from holdfast.models.search import LOGISTIC
from holdfast.models.selection import (
    PROMOTION_AUC_THRESHOLD,
    filter_by_split,
    is_better,
    evaluate_score_columns,
)
from holdfast.models.storage import load_model, save_model
from holdfast.operators.metrics import METRICS
from holdfast.operators.sampling import with_split
from holdfast.plans.training import BEST_MODEL, REGISTRY_TABLE, RUN_TABLE
from holdfast.sources import tracking
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import checkpoint, materialize
from holdfast.workforce.uploads import label_with_exit_outcomes

logger = logging.getLogger(__name__)

SAVED, RETRAINED = "saved", "retrained"
KEY = "employee_number"


def retrain_on_outcomes(
    spark: SparkSession,
    batches_path: str,
    exits_path: str,
    model_path: str,
    output_dir: str,
    seed: int = DEFAULT_SEED,
    run_id: str | None = None,
) -> DataFrame:
    """Fit the primary model on each employee's first upload and exit outcome, and promote it if it beats the saved one.

    Both models are evaluated on the same 20% holdout and logged as one run. A promoted model is saved in
    ``output_dir`` and registered as a new version; otherwise no model is written and the registry is
    unchanged. Returns every employee with both scores in either case.
    """
    saved_model = load_model(spark, model_path)
    run_id = run_id or uuid.uuid4().hex
    uploads = read_table(spark, batches_path, schemas.EMPLOYEE_BATCHES)
    exits = read_table(spark, exits_path, schemas.EXIT_RECORDS)
    dataset = with_split(
        materialize(label_with_exit_outcomes(uploads, exits)), KEY, seed
    )
    train = filter_by_split(dataset, "train")
    new_model = fit_logistic(train, fit_terms(train, schemas.FEATURES.names)).model

    score_cols = {
        "saved_score": saved_model.probability(),
        "new_score": new_model.probability(),
    }
    scored = checkpoint(
        dataset.withColumns(score_cols).select(
            KEY, "batch_row_id", "label", "data_split", *score_cols
        )
    )
    metrics = evaluate_score_columns(
        scored, KEY, "stage", dict(zip((SAVED, RETRAINED), score_cols))
    )
    aucs = dict(metrics.select("stage", "roc_auc").collect())
    promoted = (
        is_better(aucs[RETRAINED], aucs[SAVED])
        and aucs[RETRAINED] >= PROMOTION_AUC_THRESHOLD
    )

    is_new = F.col("stage") == RETRAINED
    new_path = (
        f"{output_dir}/models/{run_id}/{RETRAINED}_{LOGISTIC}.parquet"
        if promoted
        else None
    )
    run = metrics.withColumns(
        {
            "model_name": F.when(is_new, LOGISTIC),
            "settings": F.when(
                is_new, json.dumps({"c_value": PRIMARY_C, "seed": seed})
            ),
            "model_path": F.when(is_new, new_path).otherwise(model_path),
        }
    )
    tracking.log_run(run, METRICS, f"{output_dir}/{RUN_TABLE}", run_id)
    if promoted:
        for path in (new_path, f"{output_dir}/{BEST_MODEL}"):
            save_model(spark, new_model, path)
        promoted_run = run.filter(is_new).withColumn(
            "run_name", F.lit(f"{RETRAINED}_{LOGISTIC}")
        )
        version = tracking.register_model(
            promoted_run, f"{output_dir}/{REGISTRY_TABLE}", run_id
        )
        logger.info(
            "Promoted the retrained model as version %d; test ROC-AUC %s", version, aucs
        )
    else:
        logger.info("Kept the saved model; test ROC-AUC %s", aucs)
    auc_by_column = {"saved_roc_auc": aucs[SAVED], "new_roc_auc": aucs[RETRAINED]}
    scored = scored.withColumns(
        {name: F.lit(auc).cast("double") for name, auc in auc_by_column.items()}
    )
    return scored.withColumn("promoted", F.lit(promoted))
