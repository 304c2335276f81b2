"""Jobs that train, tune, compare and promote models."""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import schemas
from holdfast.functions.draws import DEFAULT_SEED
from holdfast.functions.risk import predicted
from holdfast.models import search, selection
from holdfast.models.balance import MissingLabelError
from holdfast.models.encoding import fit_terms
from holdfast.models.logistic import PRIMARY_C, fit_logistic
from holdfast.models.parity import MAX_GAP, MAX_REFITS, fit_with_parity
from holdfast.models.selection import BASELINE, CANDIDATE_KEY, TUNED, filter_by_split
from holdfast.models.storage import Model, save_model, with_saved_probability
from holdfast.models.tree_training import STANDARD_SETTINGS, TreeFamily, fit_trees
from holdfast.operators.fairness import MITIGATED_ATTRIBUTE
from holdfast.operators.metrics import METRICS
from holdfast.operators.parallel import background, spread
from holdfast.operators.reshape import stack
from holdfast.operators.sampling import with_split
from holdfast.plans.cleaning import prepare_modeling_rows
from holdfast.sources import reports, tracking
from holdfast.sources.tables import read_table, create_small_df, write_table
from holdfast.sources.workspace import checkpoint
from holdfast.workforce.exits import labelled_employees

logger = logging.getLogger(__name__)

RUN_TABLE = "runs.parquet"
REGISTRY_TABLE = "registry.parquet"
BEST_MODEL = "best_model.parquet"
TEST_SCORES = "test_scores.parquet"

BASE_FEATURES = schemas.BASE_FIELDS.names
HEADLINE_METRICS = (
    "accuracy",
    "precision",
    "recall",
    "f1",
    "roc_auc",
    "precision_at_20",
)


def _read_labelled_master(spark: SparkSession, master_path: str) -> DataFrame:
    return labelled_employees(read_table(spark, master_path, schemas.EMPLOYEE_MASTER))


def _score_rows(df: DataFrame, model: Model, *extra_cols: str) -> DataFrame:
    scores = df.select(
        "employee_number",
        "label",
        "data_split",
        *extra_cols,
        model.probability().alias("risk_score"),
    )
    return scores.withColumn("predicted", predicted(F.col("risk_score")))


def train_logistic(
    spark: SparkSession, master_path: str, model_path: str, c: float = PRIMARY_C
) -> DataFrame:
    """Fit and save the primary model on all labelled master rows, and return its weights.

    If either class is missing, no model is saved and an empty DataFrame is returned.
    """
    labelled_df = _read_labelled_master(spark, master_path)
    try:
        model, objective = fit_logistic(
            labelled_df, fit_terms(labelled_df, BASE_FEATURES), c
        )
    except MissingLabelError as exc:
        logger.warning("No model was fitted. %s", exc)
        return create_small_df(
            spark, [], "term string, weight double, objective double"
        )
    save_model(spark, model, model_path)
    return model.to_table(spark).select(
        "term", "weight", F.lit(objective).alias("objective")
    )


def train_trees(
    spark: SparkSession,
    master_path: str,
    model_path: str,
    family: TreeFamily,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit and save a tree, forest or boosted model on an 80% training split, and score all labelled master rows."""
    settings = STANDARD_SETTINGS[family]
    labelled_df = with_split(
        _read_labelled_master(spark, master_path), "employee_number", seed
    )
    train_df = filter_by_split(labelled_df, "train")
    model = fit_trees(
        train_df, fit_terms(train_df, BASE_FEATURES), settings, "employee_number", seed
    )
    save_model(spark, model, model_path)
    return _score_rows(spread(labelled_df), model)


def train_with_parity(
    spark: SparkSession,
    master_path: str,
    model_path: str,
    attribute: str = MITIGATED_ATTRIBUTE,
    max_gap: float = MAX_GAP,
    max_refits: int = MAX_REFITS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit and save a logistic model under a demographic parity constraint on ``attribute``.

    Returns every labelled row with its scores from the constrained and unconstrained models.
    If the parity gap still exceeds ``max_gap``, ``constraint_met`` is false and no model is saved.
    """
    labelled_df = with_split(
        _read_labelled_master(spark, master_path), "employee_number", seed
    )
    train_df = filter_by_split(labelled_df, "train")
    fit = fit_with_parity(
        train_df,
        fit_terms(train_df, BASE_FEATURES),
        attribute,
        max_gap=max_gap,
        max_refits=max_refits,
    )
    logger.info(
        "Parity gap on the training rows after each fit: %s",
        [round(gap, 4) for gap in fit.gaps],
    )
    if fit.constraint_met:
        save_model(spark, fit.model, model_path)
    else:
        logger.error(
            "No model was saved: the parity gap is still %.4f after %d refits",
            min(fit.gaps),
            max_refits,
        )
    labelled_df = labelled_df.withColumn(
        "unconstrained_risk_score", fit.unconstrained.probability()
    )
    scored_df = _score_rows(
        labelled_df, fit.model, attribute, "unconstrained_risk_score"
    )
    return scored_df.withColumn("constraint_met", F.lit(fit.constraint_met))


def tune_logistic(
    spark: SparkSession,
    master_path: str,
    output_dir: str,
    seed: int = DEFAULT_SEED,
    run_id: str | None = None,
) -> DataFrame:
    """Tune the regularization strength by cross-validation, then refit, save and log the best logistic model."""
    cv = search.CrossValidation(
        _read_labelled_master(spark, master_path),
        BASE_FEATURES,
        "employee_number",
        seed,
    )
    trials = cv.trials(search.sample_settings(search.LOGISTIC, seed))
    best_trial = search.select_best_trial(trials)
    model_path = f"{output_dir}/{BEST_MODEL}"
    save_model(spark, cv.refit(best_trial.settings), model_path)
    run_df = create_small_df(
        spark,
        [
            (
                TUNED,
                search.LOGISTIC,
                json.dumps(search.describe(best_trial.settings)),
                model_path,
                best_trial.mean_auc,
            )
        ],
        "stage string, model_name string, settings string, model_path string, cv_roc_auc double",
    )
    tracking.log_run(
        run_df, ["cv_roc_auc"], f"{output_dir}/{RUN_TABLE}", run_id or uuid.uuid4().hex
    )
    return create_small_df(
        spark,
        [
            (t.draw_no, t.settings.c_value, t.fold_aucs, t.mean_auc, t is best_trial)
            for t in trials
        ],
        "draw_no int, c_value double, fold_aucs array<double>, mean_auc double, is_best boolean",
    )


def _promote_best_candidate(
    metrics: DataFrame, registry_path: str, run_id: str
) -> DataFrame:
    """Return the best candidate, and register it if it meets the ROC-AUC promotion threshold."""
    best_df = checkpoint(selection.select_best_candidate(metrics))
    best_row = best_df.first()
    if best_row and best_row.promoted:
        version = tracking.register_model(best_df, registry_path, run_id)
        logger.info(
            "Promoted %s with ROC-AUC %.4f as version %d",
            best_row.run_name,
            best_row.roc_auc,
            version,
        )
    else:
        logger.warning(
            "Promoted nothing: no candidate reaches ROC-AUC %.2f",
            selection.PROMOTION_AUC_THRESHOLD,
        )
    return best_df


def _fit_candidates(
    train_df: DataFrame,
    settings_by_family: Mapping[str, Sequence[search.Settings]],
    models_dir: str,
    seed: int,
    max_search_rows: int,
) -> DataFrame:
    """Fit and save a baseline and a tuned model for each family, and return one row per saved model."""
    spark = train_df.sparkSession
    cv = search.CrossValidation(
        train_df,
        schemas.FEATURES.names,
        "row_no",
        seed,
        max_search_rows=max_search_rows,
    )

    def fit_and_save(
        stage: str, settings: search.Settings
    ) -> tuple[str, str, str, str]:
        path = f"{models_dir}/{stage}_{settings.family}.parquet"
        save_model(spark, cv.refit(settings), path)
        logger.info(
            "Fitted the %s %s model with %s",
            stage,
            settings.family,
            search.describe(settings),
        )
        return stage, settings.family, json.dumps(search.describe(settings)), path

    with background(spark) as submit:
        futures = [
            submit(partial(fit_and_save, BASELINE, search.BASELINES[family]))
            for family in settings_by_family
        ]
        # Tune ensembles first: their refits are long sequences of small jobs that can run alongside later searches.
        for family in sorted(
            settings_by_family, key=search.FAMILIES.index, reverse=True
        ):
            futures.append(
                submit(
                    partial(
                        fit_and_save,
                        TUNED,
                        search.select_best_trial(
                            cv.trials(settings_by_family[family])
                        ).settings,
                    )
                )
            )
        results = [future.result() for future in futures]
    return create_small_df(
        spark,
        results,
        "stage string, model_name string, settings string, model_path string",
    )


def _score_candidates(test_df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Score the test set with each saved model, so that metrics reflect the artifact that would be served."""
    test_df = checkpoint(spread(test_df))
    return stack(
        checkpoint(
            with_saved_probability(test_df, candidate.model_path, "risk_score").select(
                "row_no",
                "data_split",
                F.col("label").alias("actual"),
                *[F.lit(candidate[name]).alias(name) for name in CANDIDATE_KEY],
                "risk_score",
            )
        )
        for candidate in candidates.collect()
    )


def select_model(
    modeling_df: DataFrame,
    settings_by_family: Mapping[str, Sequence[search.Settings]],
    output_dir: str,
    seed: int,
    run_id: str,
    max_search_rows: int = search.MAX_SEARCH_ROWS,
) -> DataFrame:
    """Run model selection for :func:`train_and_promote`, given prepared rows and hyperparameters to try per family."""
    spark = modeling_df.sparkSession
    modeling_df = with_split(modeling_df, "row_no", seed)
    train_df = filter_by_split(modeling_df, "train")
    candidates = _fit_candidates(
        train_df,
        settings_by_family,
        f"{output_dir}/models/{run_id}",
        seed,
        max_search_rows,
    )
    scores = write_table(
        _score_candidates(filter_by_split(modeling_df, "test"), candidates),
        f"{output_dir}/{TEST_SCORES}",
    )
    metrics = selection.compute_candidate_metrics(scores, "row_no").join(
        candidates, list(CANDIDATE_KEY)
    )
    tracking.log_run(metrics, METRICS, f"{output_dir}/{RUN_TABLE}", run_id)
    reports.publish_report(
        selection.compare_baseline_and_tuned(metrics), reports.COMPARISON, output_dir
    )

    best_row = _promote_best_candidate(
        metrics, f"{output_dir}/{REGISTRY_TABLE}", run_id
    ).first()
    promoted = bool(best_row and best_row.promoted)
    if promoted:
        write_table(
            spark.read.parquet(best_row.model_path), f"{output_dir}/{BEST_MODEL}"
        )
    is_best = F.col("model_path").eqNullSafe(best_row.model_path if best_row else None)
    return metrics.select(
        *CANDIDATE_KEY,
        "settings",
        F.lit(train_df.count()).cast("long").alias("n_train"),
        F.col("n_rows").alias("n_test"),
        *HEADLINE_METRICS,
        is_best.alias("is_best"),
        (is_best & F.lit(promoted)).alias("promoted"),
    )


def train_and_promote(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    seed: int = DEFAULT_SEED,
    n_draws: int = search.N_DRAWS,
    max_search_rows: int = search.MAX_SEARCH_ROWS,
    run_id: str | None = None,
) -> DataFrame:
    """Train and log baseline and tuned models for four families, and promote the best if it meets the AUC threshold.

    ``input_path`` is the raw or the cleaned employee table. Earlier runs and versions in
    ``output_dir`` are kept; reusing a ``run_id`` overwrites that run instead of appending a new one.
    Tree hyperparameter search uses at most ``max_search_rows`` rows; all eight final fits use the full training set.
    """
    settings_by_family = {
        family: search.sample_settings(family, seed, n_draws)
        for family in search.FAMILIES
    }
    modeling_df = prepare_modeling_rows(spark, input_path, output_dir)
    return select_model(
        modeling_df,
        settings_by_family,
        output_dir,
        seed,
        run_id or uuid.uuid4().hex,
        max_search_rows,
    )


def _evaluate_stored_scores(spark: SparkSession, scores_path: str) -> DataFrame:
    return selection.compute_candidate_metrics(
        read_table(spark, scores_path, schemas.CANDIDATE_SCORES)
    )


def log_candidates(
    spark: SparkSession, scores_path: str, run_table_path: str, run_id: str
) -> DataFrame:
    """Log the test metrics of already scored candidates to the run table, and return that run's rows."""
    tracking.log_run(
        _evaluate_stored_scores(spark, scores_path), METRICS, run_table_path, run_id
    )
    return tracking.read_runs(spark, run_table_path).filter(F.col("run_id") == run_id)


def promote_candidate(
    spark: SparkSession, scores_path: str, registry_path: str, run_id: str
) -> DataFrame:
    """Select the best candidate from stored scores, and register it if it meets the promotion threshold."""
    return _promote_best_candidate(
        _evaluate_stored_scores(spark, scores_path), registry_path, run_id
    )
