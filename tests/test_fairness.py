import numpy as np
import pandas as pd
import pytest

from holdfast.operators import metrics, thresholds
from holdfast.operators.fairness import rate_uncertainty
from holdfast.queries import fairness
from tests.support import to_pandas, pairwise_auc, stored

pytestmark = pytest.mark.usefixtures("many_partitions", "many_batches")

GRID = np.arange(1001) / 1000


@pytest.fixture(params=[0, 1])
def scores(request) -> pd.DataFrame:
    """Generate scores with ties, boundary values, a majority group, null groups and a group with no positives."""
    rng = np.random.default_rng(request.param)
    pdf = pd.DataFrame(
        {"id": range(400), "group": rng.choice(["a", "a", "a", "b", "c ", None], 400)}
    )
    pdf["risk_score"] = rng.uniform(-0.1, 1.1, 400).clip(0, 1).round(1 + request.param)
    pdf["actual"] = (
        rng.random(400) < pdf.risk_score * np.where(pdf.group == "b", 0.5, 0.95)
    ).astype(int)
    pdf.loc[:2, ["group", "actual"]] = ["tiny", 0]
    return pdf


def best_true_positives(group: pd.DataFrame, mask: pd.Series) -> np.ndarray:
    """Brute-force the maximum true positives over all two-threshold mixtures, per grid selection rate of the ``mask`` rows."""
    flagged = [
        group.risk_score > threshold for threshold in [-1, *group.risk_score.unique()]
    ]
    points = [
        ((flags & mask).sum() / mask.sum(), group.actual[flags].sum())
        for flags in flagged
    ]
    mixtures = [
        np.interp(GRID, (x0, x1), (y0, y1), 0, 0)
        for x0, y0 in points
        for x1, y1 in points
        if x0 < x1
    ]
    return np.max(mixtures, axis=0)


def first_argmax(values: np.ndarray) -> int:
    return int(np.argmax(values >= values.max() - 1e-9))


def test_parity_rules_are_optimal_and_match_reported_metrics(spark, scores):
    df = spark.createDataFrame(scores)
    fitted = thresholds.fit_parity_rules(df, "group")
    rules = to_pandas(fitted, "group")
    flags = to_pandas(thresholds.apply_rules(df, fitted, "group", "id"))
    n_correct = {
        name: 2 * best_true_positives(group, group.actual >= 0)
        + (group.actual == 0).sum()
        - GRID * len(group)
        for name, group in scores.groupby("group")
    }
    best_idx = first_argmax(sum(n_correct.values()))
    assert list(rules.selection_rate) == [GRID[best_idx]] * 4
    for name, group in flags.groupby("group"):
        assert rules.expected_accuracy[name] == pytest.approx(
            n_correct[name][best_idx] / len(group)
        )
        assert rules.expected_accuracy[name] == pytest.approx(
            1 - (group.flag_chance - group.actual).abs().mean()
        )
        assert group.flag_chance.mean() == pytest.approx(GRID[best_idx])
        assert group.sort_values("risk_score").flag_chance.is_monotonic_increasing
    ungrouped = flags[flags.group.isna()]
    assert (ungrouped.predicted_after == (ungrouped.risk_score > 0.5)).all()


def test_equalized_odds_rules_are_optimal_and_equalize_tpr_and_fpr(spark, scores):
    df = spark.createDataFrame(scores)
    fitted = thresholds.fit_equalized_odds_rules(df, "group")
    rules = to_pandas(fitted, "group")
    flags = to_pandas(thresholds.apply_rules(df, fitted, "group", "id"))
    assert list(rules.index) == ["a", "b", "c "]
    matched = flags[flags.group.isin(rules.index)]
    tpr = np.min(
        [
            best_true_positives(g, g.actual == 0) / g.actual.sum()
            for _, g in matched.groupby("group")
        ],
        axis=0,
    )
    accuracy = matched.actual.mean() * tpr + (1 - matched.actual.mean()) * (1 - GRID)
    best_idx = first_argmax(accuracy)
    rule_metrics = rules[
        ["false_positive_rate", "true_positive_rate", "expected_accuracy"]
    ]
    np.testing.assert_allclose(
        rule_metrics, [[GRID[best_idx], tpr[best_idx], accuracy[best_idx]]] * 3
    )
    np.testing.assert_allclose(
        matched.groupby(["group", "actual"]).flag_chance.mean(),
        [GRID[best_idx], tpr[best_idx]] * 3,
    )


def test_mitigation_report_matches_predictions(spark, medium_dir):
    actual = (
        stored(medium_dir, "candidate_scores").groupby("employee_number").actual.first()
    )
    flags = to_pandas(
        fairness.apply_parity_thresholds(spark, medium_dir), "employee_number"
    ).query("data_split == 'test'")
    report = to_pandas(fairness.mitigation_comparison(spark, medium_dir), "metric")
    for phase in ("before", "after"):
        flagged = flags[f"predicted_{phase}"]
        expected = [
            (flagged == actual[flags.index]).mean(),
            np.ptp(flagged.groupby(flags.marital_status).mean()),
        ]
        np.testing.assert_allclose(report[f"{phase}_mitigation"], expected)
    before, after = report.loc["demographic_parity_difference"]
    assert after < before / 2


def test_mitigation_achieves_near_parity_without_accuracy_loss_on_large_dataset(
    spark, large_dir
):
    report = to_pandas(fairness.mitigation_comparison(spark, large_dir), "metric")
    assert report.after_mitigation["demographic_parity_difference"] < 0.05
    assert report.after_mitigation["accuracy"] >= report.before_mitigation["accuracy"]


def test_equalized_odds_thresholds_equalize_error_rates_across_groups(
    spark, medium_dir
):
    actual = (
        stored(medium_dir, "candidate_scores").groupby("employee_number").actual.first()
    )
    flags = to_pandas(
        fairness.apply_equalized_odds_thresholds(spark, medium_dir), "employee_number"
    ).join(actual)
    train = flags.query("data_split == 'train'")
    rates = train.pivot_table(
        ["flag_chance", "predicted_before"], "marital_status", "actual"
    )
    assert (
        np.ptp(rates.flag_chance, axis=0).max() < 1e-9
        and np.ptp(rates.predicted_before, axis=0).min() > 0.05
    )
    assert (
        abs(flags.predicted_after.sum() - flags.flag_chance.sum())
        < 2.5 * len(flags) ** 0.5
    )


def test_rate_confidence_intervals_and_significance_match_known_values(spark):
    flags = {"large": [1.0] * 50 + [0.0] * 50, "small": [0.0] * 10}
    pdf = pd.DataFrame(
        [(name, "all", score, 0) for name in flags for score in flags[name]]
    )
    df = spark.createDataFrame(
        pdf, "group string, single string, risk_score double, actual long"
    )
    rates = to_pandas(rate_uncertainty(df, ["group", "single"]), "group_value")
    expected = [[0.4038, 0.5962, 0.0, 3.0277], [0.0, 0.2775, 0.5, -3.0277]]
    stats = rates.loc[
        ["large", "small"], ["rate_low", "rate_high", "others_rate", "z_score"]
    ]
    np.testing.assert_allclose(stats, expected, atol=1e-4)
    assert rates.is_significant.to_dict() == {
        "all": False,
        "large": True,
        "small": True,
    }


def test_auc_is_exact_and_within_bounds(spark, scores):
    df = spark.createDataFrame(scores.dropna())
    exact = to_pandas(metrics.roc_auc(df, ["group"]), "group").roc_auc
    bounds = to_pandas(metrics.roc_auc_bounds(df, ["group"], n_bins=8), "group")
    assert pd.isna(exact["tiny"]) and bounds.loc["tiny"].drop("n_rows").isna().all()
    for name, group in scores.query("group != 'tiny'").groupby("group"):
        assert exact[name] == pytest.approx(
            pairwise_auc(group.risk_score, group.actual)
        )
        assert (
            bounds.auc_low[name]
            <= exact[name]
            <= bounds.auc_high[name]
            < bounds.auc_low[name] + 0.2
        )
