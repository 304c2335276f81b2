import numpy as np
import pandas as pd
import pytest

from holdfast import schemas
from holdfast.models import search
from holdfast.models.encoding import NUMBER, Term
from holdfast.models.linear import LinearModel
from holdfast.models.storage import load_model, save_model
from holdfast.models.tree_training import (
    BOOSTED,
    FOREST,
    STANDARD_SETTINGS,
    TREE,
    TreeSettings,
)
from holdfast.plans import audit, scoring, training
from holdfast.plans.cleaning import read_cleaned
from holdfast.plans.retraining import retrain_on_outcomes
from holdfast.sources import reports, tracking
from holdfast.sources.tables import table_path, write_table
from holdfast.workforce.exits import select_modeling_rows
from tests.support import column, read_csv_parts, to_pandas, pairwise_auc, df_from_dicts

# Use small ensembles because these tests cover job behavior, not model quality.
SMALL_FOREST = TreeSettings(FOREST, max_depth=4, n_trees=12, min_leaf=4)
SMALL_BOOSTED = TreeSettings(BOOSTED, max_depth=2, n_trees=4, learning_rate=0.3)


@pytest.fixture(scope="module")
def cleaned_path(spark, medium_dir, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("cleaned"))
    write_table(read_cleaned(spark, table_path(medium_dir, "employee_raw")), path)
    return path


def write_candidates(spark, path, positive_scores: dict[tuple[str, str], float]) -> str:
    """Write each candidate's test scores: one positive with the given score and negatives at 0.05, 0.15, ... 0.95."""
    rows = [
        dict(
            stage=stage,
            model_name=name,
            data_split="test",
            employee_number=i,
            actual=int(i == 0),
            risk_score=score,
        )
        for (stage, name), positive_score in positive_scores.items()
        for i, score in enumerate(
            [positive_score, *(0.05 + step / 10 for step in range(10))]
        )
    ]
    write_table(df_from_dicts(spark, schemas.CANDIDATE_SCORES, rows), str(path))
    return str(path)


def test_registry_adds_one_version_per_promoted_run(spark, tmp_path):
    registry_path = str(tmp_path / "registry")
    weak_path = write_candidates(spark, tmp_path / "weak", {("tuned", "tree"): 0.6})
    tied = dict.fromkeys(
        [
            ("tuned", "logistic"),
            ("baseline", "boosted"),
            ("baseline", "tree"),
            ("baseline", "a"),
        ],
        0.7,
    )
    strong_path = write_candidates(spark, tmp_path / "strong", tied)

    assert (
        training.promote_candidate(spark, weak_path, registry_path, "first")
        .first()
        .promoted
        is False
    )
    assert not (tmp_path / "registry").exists()
    for run_id in ("second", "second", "third"):
        assert (
            training.promote_candidate(spark, strong_path, registry_path, run_id)
            .first()
            .promoted
            is True
        )
    registry_df = tracking.read_registry(spark, registry_path).select(
        "version", "run_id", "run_name", "roc_auc"
    )
    assert sorted(registry_df.collect()) == [
        (1, "second", "baseline_tree", 0.7),
        (2, "third", "baseline_tree", 0.7),
    ]


def test_run_logging_is_idempotent_and_preserves_earlier_runs(spark, tmp_path):
    scores_path = write_candidates(spark, tmp_path / "scores", {("tuned", "tree"): 0.6})
    runs_path = str(tmp_path / "runs")
    for run_id in ("007", "later/run", "007"):
        training.log_candidates(spark, scores_path, runs_path, run_id)
    assert to_pandas(
        tracking.read_runs(spark, runs_path)
    ).run_id.value_counts().to_dict() == {"007": 11, "later/run": 11}


def test_selection_logs_all_candidates_and_promotes_the_best(
    spark, cleaned_path, tmp_path, monkeypatch
):
    monkeypatch.setitem(search.BASELINES, FOREST, SMALL_FOREST)
    monkeypatch.setitem(search.BASELINES, BOOSTED, SMALL_BOOSTED)
    param_samples = {
        search.LOGISTIC: search.sample_settings(search.LOGISTIC, n_draws=2),
        TREE: search.sample_settings(TREE, n_draws=2),
        FOREST: [
            TreeSettings(FOREST, max_depth=1, n_trees=1, min_leaf=4),
            SMALL_FOREST,
        ],
        BOOSTED: [SMALL_BOOSTED],
    }
    df = select_modeling_rows(read_cleaned(spark, cleaned_path))
    results = to_pandas(
        training.select_model(df, param_samples, str(tmp_path), 42, "run"),
        "stage",
        "model_name",
    )
    best = results.roc_auc.idxmax()
    assert len(results) == 8 and list(results.index[results.promoted]) == list(
        results.index[results.is_best]
    ) == [best]
    assert (results.n_test == -(-df.count() // 5)).all() and (
        results.n_train + results.n_test == df.count()
    ).all()
    assert '"n_trees": 12' in results.settings["tuned", FOREST]
    assert (
        tracking.read_runs(spark, str(tmp_path / training.RUN_TABLE)).dropna().count()
        == 8 * 11
    )
    registry_df = tracking.read_registry(spark, str(tmp_path / training.REGISTRY_TABLE))
    assert column(registry_df, "run_name") == ["_".join(best)]
    assert len(read_csv_parts(tmp_path / reports.COMPARISON.file_name)) == 4

    promoted_model = load_model(spark, str(tmp_path / training.BEST_MODEL))
    scores = to_pandas(
        df.select("row_no", "label", promoted_model.probability().alias("score")),
        "row_no",
    )
    test = scores.loc[pd.read_parquet(tmp_path / training.TEST_SCORES).row_no.unique()]
    assert pairwise_auc(test.score, test.label) == pytest.approx(results.roc_auc[best])


def test_audit_publishes_all_reports(spark, cleaned_path, tmp_path, monkeypatch):
    monkeypatch.setitem(STANDARD_SETTINGS, FOREST, SMALL_FOREST)
    group_metrics = to_pandas(
        audit.explain_and_audit(spark, cleaned_path, str(tmp_path))
    )
    assert set(group_metrics.sensitive_attribute) == {
        "gender",
        "marital_status",
        "age_group",
    }
    for _, attribute_metrics in group_metrics.groupby("sensitive_attribute"):
        weights = attribute_metrics.n_in_group / attribute_metrics.n_in_group.sum()
        assert (
            weights @ attribute_metrics.accuracy > 0.68
            and 0.15 < weights @ attribute_metrics.selection_rate < 0.45
        )

    counts = to_pandas(reports.inventory(spark, str(tmp_path)), "report").n_rows
    assert (counts["fairness"], counts["mitigation"]) == (
        len(group_metrics),
        2,
    ) and 40 <= counts["explanations"] <= 64
    rankings = {
        name: read_csv_parts(tmp_path / f"{name}_importance.csv")
        for name in ("logistic", "forest")
    }
    assert all(
        len(top) >= 15 and set(top.feature) <= set(schemas.FEATURES.names)
        for top in rankings.values()
    )
    assert set(read_csv_parts(tmp_path / audit.DEPENDENCE).feature) == {
        rankings["logistic"].feature[0]
    }


def test_comparison_matches_audit_and_parity_rules_generalize_to_new_data(
    spark, medium_dir, cleaned_path, tmp_path
):
    audit_dir = tmp_path / "audit"
    comparison_dir = tmp_path / "comparison"
    group_metrics = to_pandas(
        audit.explain_and_audit(spark, cleaned_path, str(audit_dir)), "group_value"
    )
    comparison = to_pandas(
        audit.compare_models(spark, cleaned_path, str(comparison_dir)), "row_no"
    )
    test = comparison[comparison.data_split == "test"]
    metrics = comparison.iloc[0]
    for role in ("primary", "challenger"):
        assert metrics[f"{role}_roc_auc"] == pytest.approx(
            pairwise_auc(test[f"{role}_score"], test.label)
        )
        assert metrics[f"{role}_accuracy"] == pytest.approx(
            ((test[f"{role}_score"] > 0.5) == test.label).mean()
        )
        assert metrics[f"{role}_roc_auc"] >= 0.7 and metrics[f"{role}_accuracy"] >= 0.68
    assert metrics.challenger_wins == (
        metrics.challenger_roc_auc > metrics.primary_roc_auc
    )
    audit_report, comparison_report = (
        read_csv_parts(path / reports.MODEL_QUALITY.file_name)
        for path in (audit_dir, comparison_dir)
    )
    assert audit_report.equals(comparison_report) and list(
        comparison_report.model_name
    ) == ["forest", "logistic"]
    rates = (
        (test.primary_score > 0.5)
        .groupby(pd.read_parquet(cleaned_path).set_index("row_no").gender)
        .mean()
    )
    assert rates.to_dict() == pytest.approx(
        group_metrics.selection_rate[rates.index].to_dict()
    )

    paths = [
        audit_dir / "logistic_model.parquet",
        audit_dir / audit.PARITY_RULES,
        tmp_path / "flags",
    ]
    predictions = to_pandas(
        scoring.score_with_rules(
            spark, table_path(medium_dir, "employee_batches"), *map(str, paths)
        )
    )
    rates_by_status = (
        predictions.dropna(subset="p_between")
        .groupby("marital_status")[["predicted_before", "predicted_after"]]
        .mean()
    )
    assert (
        np.ptp(rates_by_status.predicted_after)
        < np.ptp(rates_by_status.predicted_before) / 2
    )


def test_retraining_promotes_only_a_better_model_and_logs_every_run(
    spark, medium_dir, tmp_path
):
    def retrain(model_path: str, run_id: str) -> pd.DataFrame:
        inputs = [
            table_path(medium_dir, name)
            for name in ("employee_batches", "exit_records")
        ]
        return to_pandas(
            retrain_on_outcomes(
                spark, *inputs, model_path, str(tmp_path), run_id=run_id
            ),
            "employee_number",
        )

    save_model(
        spark,
        LinearModel([Term(NUMBER, "daily_rate")], [0.001], 0.0),
        str(tmp_path / "weak"),
    )
    first_run = retrain(str(tmp_path / "weak"), "first")
    test = first_run[first_run.data_split == "test"]
    assert first_run.promoted.all() and len(test) == -(-len(first_run) // 5)
    assert first_run.new_roc_auc.iloc[0] == pytest.approx(
        pairwise_auc(test.new_score, test.label)
    )

    second_run = retrain(str(tmp_path / training.BEST_MODEL), "second")
    np.testing.assert_allclose(
        [second_run.saved_score, second_run.new_score],
        [first_run.new_score] * 2,
        atol=1e-9,
    )
    assert (
        not second_run.promoted.any() and not (tmp_path / "models" / "second").exists()
    )
    assert column(
        tracking.read_registry(spark, str(tmp_path / training.REGISTRY_TABLE)), "run_id"
    ) == ["first"]
    runs_df = tracking.read_runs(spark, str(tmp_path / training.RUN_TABLE)).where(
        "metric = 'roc_auc'"
    )
    assert column(runs_df, "run_id", "run_id") == ["first", "first", "second", "second"]
