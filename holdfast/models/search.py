"""Random hyperparameter search, evaluated by cross-validated ROC-AUC.

Candidates are sampled independently and scored on every fold. All logistic candidates share their
passes over the data, and all fits of a tree family run in parallel in one job.
"""

import math
import random
import statistics
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.draws import DEFAULT_SEED
from holdfast.models.encoding import NO_FOLD, fit_terms_by_fold
from holdfast.models.logistic import fit_logistic, fit_logistic_path, log_odds_per_model
from holdfast.models.storage import Model
from holdfast.models.tree_training import (
    BOOSTED,
    FOREST,
    MAX_DEPTH,
    TREE,
    TREE_FAMILIES,
    TreeSettings,
    fit_trees,
)
from holdfast.models.tree_trials import bin_features_by_fold, compute_held_out_scores
from holdfast.operators.metrics import roc_auc
from holdfast.operators.parallel import run_concurrently
from holdfast.operators.reshape import stack
from holdfast.operators.sampling import N_FOLDS, stratified_sample, with_folds
from holdfast.sources.workspace import checkpoint

LOGISTIC = "logistic"
FAMILIES = (LOGISTIC, *TREE_FAMILIES)
N_DRAWS = 20
MAX_SEARCH_ROWS = 3_000

# Inclusive search ranges. C, the inverse regularisation strength, is sampled log-uniformly.
C_RANGE = (0.001, 100.0)
TREE_RANGES = {
    TREE: {"max_depth": (2, 19), "min_leaf": (1, 19), "min_split": (2, 19)},
    FOREST: {"n_trees": (100, 399), "max_depth": (3, 19), "min_leaf": (1, 9)},
    BOOSTED: {
        "n_trees": (100, 399),
        "max_depth": (3, 9),
        "learning_rate": (0.01, 0.30),
    },
}


@dataclass(frozen=True)
class LogisticSettings:
    """Hyperparameters for a logistic regression model."""

    c_value: float
    family: str = LOGISTIC


Settings = LogisticSettings | TreeSettings

BASELINES = {
    LOGISTIC: LogisticSettings(1.0),
    TREE: TreeSettings(TREE, max_depth=MAX_DEPTH),
    FOREST: TreeSettings(FOREST, max_depth=MAX_DEPTH, n_trees=100),
    BOOSTED: TreeSettings(BOOSTED, max_depth=6, n_trees=100, learning_rate=0.3),
}


class Trial(NamedTuple):
    """A candidate and its held-out ROC-AUC per fold; None for a fold that is missing a class."""

    draw_no: int
    settings: Settings
    fold_aucs: list[float | None]

    @property
    def mean_auc(self) -> float | None:
        valid_aucs = [auc for auc in self.fold_aucs if auc is not None]
        return statistics.fmean(valid_aucs) if valid_aucs else None


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest mean ROC-AUC, preferring the earliest on ties."""
    return max(trials, key=lambda trial: trial.mean_auc or 0.0)


def describe(settings: Settings) -> dict[str, float]:
    """Return the values of the hyperparameters that are tuned for this model family."""
    return {
        name: asdict(settings)[name]
        for name in TREE_RANGES.get(settings.family, ["c_value"])
    }


def sample_settings(
    family: str, seed: int = DEFAULT_SEED, n_draws: int = N_DRAWS
) -> list[Settings]:
    """Sample a family's hyperparameters independently and uniformly from their ranges (log-uniformly for C)."""
    rng = random.Random(f"{seed}/{family}")
    if family == LOGISTIC:
        return [
            LogisticSettings(math.exp(rng.uniform(*map(math.log, C_RANGE))))
            for _ in range(n_draws)
        ]

    def sample_value(low: float, high: float) -> float:
        return (
            rng.randint(low, high)
            if isinstance(low, int)
            else round(rng.uniform(low, high), 4)
        )

    ranges = TREE_RANGES[family]
    return [
        TreeSettings(
            family, **{name: sample_value(*bounds) for name, bounds in ranges.items()}
        )
        for _ in range(n_draws)
    ]


class CrossValidation:
    """Stratified k-fold cross-validation, with each fold's preprocessing fitted on the other folds.

    Tree candidates are compared on a stratified sample of at most ``max_search_rows`` rows. Logistic
    candidates are compared on all rows, and :meth:`refit` always uses all rows.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        key: str,
        seed: int = DEFAULT_SEED,
        n_folds: int = N_FOLDS,
        max_search_rows: int = MAX_SEARCH_ROWS,
    ) -> None:
        self._rows = with_folds(df, key, seed, n_folds=n_folds)
        self._terms = fit_terms_by_fold(self._rows, features, n_folds)
        self._features = features
        self._key = key
        self._seed = seed
        self._folds = range(1, n_folds + 1)
        self._max_search_rows = max_search_rows

    def trials(self, candidates: Sequence[Settings]) -> list[Trial]:
        """Evaluate candidates from a single model family on every fold."""
        if candidates[0].family == LOGISTIC:
            fold_jobs = [
                partial(self._logistic_scores, fold, candidates) for fold in self._folds
            ]
            scores_df = stack(run_concurrently(self._rows.sparkSession, fold_jobs))
        else:
            scores_df = compute_held_out_scores(
                self._binned, candidates, len(self._folds), self._seed
            )
        aucs = {
            (row.position + 1, row.fold): row.roc_auc
            for row in roc_auc(scores_df, ["position", "fold"]).collect()
        }
        return [
            Trial(i, s, [aucs.get((i, fold)) for fold in self._folds])
            for i, s in enumerate(candidates, 1)
        ]

    def refit(self, settings: Settings) -> Model:
        """Fit a model on all rows with the given hyperparameters."""
        if settings.family == LOGISTIC:
            return fit_logistic(
                self._rows, self._terms[NO_FOLD], settings.c_value
            ).model
        return fit_trees(
            self._rows, self._terms[NO_FOLD], settings, self._key, self._seed
        )

    @cached_property
    def _binned(self) -> DataFrame:
        sample_df = stratified_sample(
            self._rows, self._key, self._max_search_rows, self._seed
        )
        return checkpoint(
            bin_features_by_fold(
                checkpoint(sample_df), self._features, self._key, len(self._folds)
            )
        )

    def _logistic_scores(
        self, fold: int, candidates: Sequence[LogisticSettings]
    ) -> DataFrame:
        is_held_out = F.col("fold") == fold
        fits = fit_logistic_path(
            self._rows.filter(~is_held_out),
            self._terms[fold],
            [s.c_value for s in candidates],
        )
        scores = F.posexplode_outer(
            log_odds_per_model([fit.model for fit in fits])
        ).alias("position", "risk_score")
        return self._rows.filter(is_held_out).select(
            "fold", F.col("label").alias("actual"), scores
        )
