import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from holdfast import schemas
from holdfast.models import search
from holdfast.models.balance import balanced_weight, label_counts
from holdfast.models.encoding import encode, fit_terms, fit_terms_by_fold
from holdfast.models.logistic import fit_logistic, fit_logistic_path
from holdfast.models.parity import fit_with_parity
from holdfast.models.storage import load_model, save_model
from holdfast.models.tree_training import (
    BOOSTED,
    FOREST,
    TREE,
    TreeSettings,
    fit_trees,
    tree_trainer,
)
from holdfast.operators.sampling import stratified_sample, with_folds
from holdfast.plans import training
from holdfast.sources import tracking
from holdfast.sources.tables import load, table_path
from holdfast.workforce.exits import labelled_employees
from tests.support import assert_same_rows, column, to_pandas, pairwise_auc

KEY = "employee_number"
FEATURE_SUBSET = [
    "age",
    "monthly_income",
    "job_satisfaction",
    "over_time",
    "marital_status",
]


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return labelled_employees(load(spark, small_dir, "employee_master"))


@pytest.fixture(scope="module")
def terms(rows):
    return fit_terms(rows, FEATURE_SUBSET)


def compute_scores(rows, model) -> list[float]:
    return column(rows.withColumn("score", model.probability()), "score", KEY)


def test_logistic_regression_matches_spark_ml(rows, terms):
    c_values = [0.001, 5.0]
    design_df = rows.withColumns(
        {
            "features": array_to_vector(encode(terms)),
            "w": balanced_weight(label_counts(rows)),
        }
    )
    for c, fit in zip(
        c_values, fit_logistic_path(rows.repartition(3), terms, c_values)
    ):
        estimator = LogisticRegression(
            weightCol="w",
            regParam=1 / (c * rows.count()),
            standardization=False,
            tol=1e-10,
        )
        expected_df = (
            estimator.fit(design_df)
            .transform(design_df)
            .withColumn("score", vector_to_array("probability")[1])
        )
        np.testing.assert_allclose(
            compute_scores(rows, fit.model),
            column(expected_df, "score", KEY),
            atol=1e-4,
        )


def test_saved_logistic_model_minimizes_objective_on_edge_case_data(
    spark, awkward_dir, tmp_path
):
    weights_df = to_pandas(
        training.train_logistic(
            spark, table_path(awkward_dir, "employee_master"), str(tmp_path)
        ),
        "term",
    )
    model = load_model(spark, str(tmp_path))
    labelled_df = labelled_employees(load(spark, awkward_dir, "employee_master"))
    scored_df = to_pandas(
        labelled_df.select(
            "label", encode(model.terms).alias("x"), model.log_odds().alias("log_odds")
        )
    )
    x = np.stack(scored_df.x)
    y = scored_df.label.to_numpy()
    w = weights_df.weight[[t.name for t in model.terms]].to_numpy()
    log_odds = x @ w + weights_df.weight["intercept"]
    sample_weight = 0.0746 * len(y) / (2 * np.bincount(y)[y])
    residual = sample_weight * (1 / (1 + np.exp(-log_odds)) - y)
    np.testing.assert_allclose(scored_df.log_odds, log_odds, atol=1e-12)
    np.testing.assert_allclose([*(w + residual @ x), residual.sum()], 0, atol=1e-4)
    np.testing.assert_allclose(
        weights_df.objective,
        w @ w / 2 + sample_weight @ (np.logaddexp(0, log_odds) - y * log_odds),
    )


def test_single_class_input_produces_no_weights(spark, rows, tmp_path):
    rows.where("label = 0").write.parquet(str(tmp_path / "stayers"))
    assert (
        training.train_logistic(
            spark, str(tmp_path / "stayers"), str(tmp_path / "model")
        ).count()
        == 0
    )
    assert not (tmp_path / "model").exists()


def with_feature_vector(rows, terms):
    return rows.withColumn(
        "features", array_to_vector(F.array(*[term.raw() for term in terms]))
    )


def test_pruned_tree_matches_shallower_tree_and_spark_ml_predictions(rows, terms):
    with tree_trainer(rows, terms, KEY) as trainer:
        shallow_tree, deep_tree = (
            trainer.fit(TreeSettings(TREE, max_depth=depth, min_leaf=9))
            for depth in (3, 8)
        )
        classifier = DecisionTreeClassifier(
            weightCol="weight", maxDepth=3, minInstancesPerNode=9
        ).fit(trainer.design)
    scores = compute_scores(rows, shallow_tree)
    np.testing.assert_allclose(
        compute_scores(rows, deep_tree.pruned(1, 3)), scores, atol=1e-12
    )
    predictions = column(
        classifier.transform(with_feature_vector(rows, terms)), "prediction", KEY
    )
    assert [score > 0.5 for score in scores] == predictions


def test_truncated_gbt_matches_spark_ml_model_with_fewer_iterations(rows, terms):
    with tree_trainer(rows, terms, KEY) as trainer:
        full_model = trainer.fit(
            TreeSettings(BOOSTED, max_depth=2, n_trees=6, learning_rate=0.2)
        )
        reference_model = GBTClassifier(
            weightCol="weight", maxDepth=2, maxIter=4, stepSize=0.2
        ).fit(trainer.design)
    expected_df = reference_model.transform(
        with_feature_vector(rows, terms)
    ).withColumn("score", vector_to_array("probability")[1])
    np.testing.assert_allclose(
        compute_scores(rows, full_model.pruned(4, 2)), column(expected_df, "score", KEY)
    )


def test_forest_respects_hyperparameters_and_is_independent_of_partitioning(
    rows, terms
):
    settings = TreeSettings(FOREST, max_depth=4, n_trees=60, min_leaf=4, min_split=30)
    nodes = fit_trees(rows, terms, settings, KEY).nodes
    assert nodes.equals(fit_trees(rows.repartition(5), terms, settings, KEY).nodes)
    splits = nodes[nodes.kind != "leaf"]
    cover = nodes.set_index("node_id").cover
    assert nodes.groupby("tree_id").node_risk.sum().nunique() == 60
    assert nodes.node_depth.max() == 4 and cover.min() >= 4 and splits.cover.min() >= 30
    assert (
        splits.cover
        == cover[splits.left_id].to_numpy() + cover[splits.right_id].to_numpy()
    ).all()


def test_saved_tree_meets_holdout_auc_threshold_and_reloads_unchanged(
    spark, medium_dir, tmp_path
):
    scored_df = to_pandas(
        training.train_trees(
            spark, table_path(medium_dir, "employee_master"), str(tmp_path), TREE
        ),
        KEY,
    )
    test_df = scored_df[scored_df.data_split == "test"]
    assert pairwise_auc(test_df.risk_score, test_df.label) > 0.6
    labelled_df = labelled_employees(load(spark, medium_dir, "employee_master"))
    assert compute_scores(labelled_df, load_model(spark, str(tmp_path))) == list(
        scored_df.risk_score
    )


@pytest.mark.parametrize("family", search.FAMILIES)
def test_sampled_hyperparameters_are_reproducible_and_in_range(family):
    candidates = search.sample_settings(family)
    assert len(candidates) == 20 and candidates == search.sample_settings(
        family
    ) != search.sample_settings(family, seed=1)
    for name, (low, high) in search.TREE_RANGES.get(
        family, {"c_value": search.C_RANGE}
    ).items():
        assert all(
            low <= search.describe(settings)[name] <= high for settings in candidates
        )


@pytest.mark.parametrize("family", search.TREE_RANGES)
def test_sampled_hyperparameters_are_uncorrelated(family):
    assert (
        pd.DataFrame(map(search.describe, search.sample_settings(family)))
        .nunique()
        .min()
        >= 6
    )
    samples_df = pd.DataFrame(
        map(search.describe, search.sample_settings(family, n_draws=3000))
    )
    correlations = pd.concat([samples_df, samples_df.shift()], axis=1).corr().to_numpy()
    assert np.abs(correlations - np.eye(len(correlations))).max() < 0.07


@pytest.mark.parametrize(
    ("settings", "tolerance"),
    [
        (TreeSettings(TREE, max_depth=15, min_leaf=12, min_split=40), 0.003),
        (TreeSettings(BOOSTED, max_depth=3, n_trees=6, learning_rate=0.2), 0.003),
        (TreeSettings(FOREST, max_depth=5, n_trees=100, min_leaf=3), 0.015),
    ],
    ids=lambda value: getattr(value, "family", ""),
)
def test_cross_validation_auc_matches_refitted_model(
    spark, medium_dir, settings, tolerance
):
    features = [
        "job_satisfaction",
        "work_life_balance",
        "stock_option_level",
        "over_time",
        "marital_status",
    ]
    labelled_df = labelled_employees(load(spark, medium_dir, "employee_master"))
    sample_df = stratified_sample(
        with_folds(labelled_df, KEY), KEY, search.MAX_SEARCH_ROWS
    )
    train_df, validation_df = (sample_df.where(f"fold {op} 2") for op in ("!=", "="))
    scores = compute_scores(
        validation_df, fit_trees(train_df, fit_terms(train_df, features), settings, KEY)
    )
    (trial,) = search.CrossValidation(labelled_df, features, KEY).trials([settings])
    assert trial.fold_aucs[1] == pytest.approx(
        pairwise_auc(scores, column(validation_df, "label", KEY)), abs=tolerance
    )


def test_forest_is_independent_of_cluster_size(spark, large_dir, monkeypatch):
    labelled_df = labelled_employees(load(spark, large_dir, "employee_master"))
    models = []
    terms = fit_terms(labelled_df, FEATURE_SUBSET)
    for n_cores in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        models.append(
            fit_trees(
                labelled_df.repartition(n_cores),
                terms,
                TreeSettings(FOREST, max_depth=4, n_trees=5),
                KEY,
            )
        )
    assert labelled_df.count() > 30_000 and models[0].nodes.equals(models[1].nodes)


@pytest.mark.parametrize("family", [FOREST, BOOSTED])
def test_default_ensembles_meet_holdout_auc_threshold(
    spark, large_dir, tmp_path, family
):
    scored_df = training.train_trees(
        spark, table_path(large_dir, "employee_master"), str(tmp_path), family
    )
    test_df = to_pandas(scored_df.where("data_split = 'test'"))
    assert pairwise_auc(test_df.risk_score, test_df.label) >= 0.68


@pytest.mark.parametrize("c", [0.0746, 100.0])
def test_high_cardinality_logistic_model_converges_and_scores_after_reload(
    spark, large_dir, tmp_path, c
):
    rare_role = F.when(
        F.col(KEY) % 4 == 0, F.format_string('rôle "%d"', F.xxhash64(KEY) % 6000)
    )
    labelled_df = labelled_employees(load(spark, large_dir, "employee_master"))
    labelled_df = labelled_df.withColumn(
        "job_role", rare_role.otherwise(F.col("job_role"))
    )
    terms = fit_terms(labelled_df, [*FEATURE_SUBSET, "job_role"])
    save_model(spark, fit_logistic(labelled_df, terms, c).model, str(tmp_path))
    model = load_model(spark, str(tmp_path))

    scored_df = to_pandas(
        labelled_df.select("job_role", "label", model.probability().alias("risk"))
    )
    residual = (
        c
        * len(scored_df)
        / (2 * np.bincount(scored_df.label)[scored_df.label])
        * (scored_df.risk - scored_df.label)
    )
    weights = pd.Series(
        {
            term.category: weight
            for term, weight in model.weights.items()
            if term.feature == "job_role"
        }
    )
    assert len(weights) > 5000
    np.testing.assert_allclose(
        weights + residual.groupby(scored_df.job_role).sum(), 0, atol=0.1 * c
    )
    assert (
        np.median(np.abs(weights + residual.groupby(scored_df.job_role).sum()))
        < 1e-3 * weights.abs().median()
    )


def test_validation_fold_is_excluded_from_training(rows):
    folds_df = with_folds(rows, KEY)
    train_df = folds_df.where("fold != 2")
    validation_df = folds_df.where("fold = 2")
    terms = fit_terms(train_df, FEATURE_SUBSET)
    assert_same_rows(fit_terms_by_fold(folds_df, FEATURE_SUBSET, 5)[2], terms)
    trials = search.CrossValidation(rows, FEATURE_SUBSET, KEY).trials(
        [search.LogisticSettings(c) for c in (0.001, 3.0)]
    )
    expected_auc = pairwise_auc(
        compute_scores(validation_df, fit_logistic(train_df, terms, 3.0).model),
        column(validation_df, "label", KEY),
    )
    assert trials[1].fold_aucs[1] == pytest.approx(expected_auc)


def test_tuning_saves_and_logs_best_trial(spark, large_dir, tmp_path):
    trials_df = to_pandas(
        training.tune_logistic(
            spark, table_path(large_dir, "employee_master"), str(tmp_path)
        ),
        "draw_no",
    )
    np.testing.assert_allclose(
        np.stack(trials_df.fold_aucs).mean(axis=1), trials_df.mean_auc
    )
    assert list(trials_df.index) == list(range(1, 21)) and list(
        trials_df.index[trials_df.is_best]
    ) == [trials_df.mean_auc.idxmax()]
    logged_run = tracking.read_runs(spark, str(tmp_path / training.RUN_TABLE)).first()
    assert logged_run.metric_value == trials_df.mean_auc.max() >= 0.70
    assert load_model(spark, logged_run.model_path).features == sorted(
        schemas.BASE_FIELDS.names
    )


def test_parity_constraint_reduces_selection_rate_gap_with_small_auc_loss(
    spark, large_dir, tmp_path
):
    scored_df = to_pandas(
        training.train_with_parity(
            spark, table_path(large_dir, "employee_master"), str(tmp_path)
        )
    )
    train_df, test_df = (
        scored_df[scored_df.data_split == split] for split in ("train", "test")
    )

    def compute_parity_gap(df: pd.DataFrame, score_col: str) -> float:
        return np.ptp((df[score_col] > 0.5).groupby(df.marital_status).mean())

    assert (
        compute_parity_gap(train_df, "risk_score") <= 0.01
        and scored_df.constraint_met.all()
    )
    assert (
        compute_parity_gap(test_df, "risk_score")
        < 0.05
        < compute_parity_gap(test_df, "unconstrained_risk_score") / 2
    )
    assert (
        pairwise_auc(test_df.risk_score, test_df.label)
        > pairwise_auc(test_df.unconstrained_risk_score, test_df.label) - 0.05
    )


def test_unmet_parity_constraint_is_reported_and_model_is_not_saved(
    spark, medium_dir, tmp_path
):
    master_path = table_path(medium_dir, "employee_master")
    scored_df = training.train_with_parity(
        spark, master_path, str(tmp_path / "model"), max_refits=0
    )
    assert scored_df.first().constraint_met is False
    assert not (tmp_path / "model").exists()


def test_parity_constraint_applies_to_small_groups(rows):
    leaver_ids = column(rows.where("label = 1"), KEY, KEY)[:8]
    rows = rows.withColumn(
        "team", F.when(F.col(KEY).isin(leaver_ids), "a").otherwise("b")
    )
    fit = fit_with_parity(rows, fit_terms(rows, [*FEATURE_SUBSET, "team"]), "team")
    team_df = rows.where("team = 'a'")
    rate_before, rate_after = (
        np.mean(np.array(compute_scores(team_df, model)) > 0.5)
        for model in (fit.unconstrained, fit.model)
    )
    assert fit.constraint_met and rate_after < rate_before
    assert rate_after == pytest.approx(
        np.mean(np.array(compute_scores(rows, fit.model)) > 0.5), abs=1 / 8
    )
