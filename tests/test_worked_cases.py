"""Boundary tests for business rules, with hand-calculated expected results. All employee data is synthetic."""

from datetime import date, datetime

import pytest

from holdfast import schemas
from holdfast.models.encoding import NUMBER, Term
from holdfast.models.linear import LinearModel
from holdfast.models.storage import save_model
from holdfast.plans import scoring
from holdfast.sources.tables import create_small_df, write_table
from holdfast.workforce.cleaning import repair_income_units
from holdfast.workforce.guidance import find_underpaid_employees
from holdfast.workforce.monitoring import model_quality_by_month, turnover_by_month
from holdfast.workforce.outreach import build_team_risk_lists
from holdfast.workforce.uploads import label_with_exit_outcomes
from tests.support import column, df_from_dicts

# The log-odds are 0.1 * (age - 40).
AGE_MODEL = LinearModel(
    [Term(NUMBER, "age", center=40.0), Term(NUMBER, "job_level")], [0.1, 0.0], 0.0
)


def make_uploads_df(spark, rows, **common_fields):
    """Build an uploads DataFrame from (row ID, employee number, month, December arrival day[, extra fields]) tuples."""
    records = [
        dict(
            batch_row_id=row_id,
            employee_number=employee,
            batch_month=date(2020, month, 1),
            **common_fields,
        )
        | dict(*extra_fields, received_at=datetime(2020, 12, day))
        for row_id, employee, month, day, *extra_fields in rows
    ]
    return df_from_dicts(spark, schemas.EMPLOYEE_BATCHES, records)


def make_exits_df(spark, rows):
    """Build an exits DataFrame from (employee number, exit month, exit day, note) tuples; later rows count as newer."""
    records = [
        (record_id, employee, date(2020, month, day), datetime(2020, 12, 1), note)
        for record_id, (employee, month, day, note) in enumerate(rows)
    ]
    return create_small_df(spark, records, schemas.EXIT_RECORDS)


def test_income_is_treated_as_annual_above_6x_median_and_capped_above_36x(spark):
    incomes = [1000.0] * 7 + [6000.0, 6012.0, 36000.0, 36001.0]
    rows = [
        dict(row_no=n, job_level=1, monthly_income=income)
        for n, income in enumerate(incomes)
    ]
    repaired_df = repair_income_units(
        df_from_dicts(spark, schemas.EMPLOYEE_RAW, rows)
    ).orderBy("row_no")
    expected = [(6000, "none"), (501, "annual"), (3000, "annual"), (3000, "capped")]
    assert (
        repaired_df.select("monthly_income", "income_repair").collect()[7:] == expected
    )


def test_small_or_null_role_peer_groups_are_flagged_low_confidence(spark):
    group_sizes = {"Analyst": 5, None: 2, "Engineer": 20}
    rows = [
        dict(
            job_role=role,
            job_level=1,
            years_at_company=1,
            total_working_years=0,
            monthly_income=100.0 * n,
        )
        for role, size in group_sizes.items()
        for n in range(1, size + 1)
    ]
    underpaid_df = find_underpaid_employees(
        df_from_dicts(spark, schemas.EMPLOYEE_MASTER, rows)
    )
    groups = (
        underpaid_df.groupBy("job_role", "peer_q1", "low_confidence")
        .count()
        .orderBy("job_role")
        .collect()
    )
    assert groups == [
        (None, 125, True, 1),
        ("Analyst", 200, True, 1),
        ("Engineer", 575, False, 5),
    ]


def test_correction_reassigns_team_and_ties_break_by_employee_number(spark):
    rows = [(n, n, 1, 1, {"age": 50 if n in (6, 7) else 40}) for n in range(1, 8)]
    rows += [
        (8, 7, 1, 1, {"manager_id": "B"}),
        (9, 1, 1, 2, {"manager_id": None}),
        rows[1],
    ]
    risk_lists_df = build_team_risk_lists(
        make_uploads_df(spark, rows, manager_id="A"), AGE_MODEL, length=3
    ).orderBy("manager_id", "team_rank")
    expected = [("A", 6, 5), ("A", 2, 5), ("A", 3, 5), ("B", 7, 1)]
    assert (
        risk_lists_df.select("manager_id", "employee_number", "team_size").collect()
        == expected
    )


def test_turnover_deduplicates_exits_by_latest_record(spark):
    uploads_df = make_uploads_df(
        spark,
        [(100 * month + n, n % 60, month, 1) for month in (1, 2, 3) for n in range(70)],
    )
    exits_df = make_exits_df(
        spark,
        [
            (1, 1, 31, "quit"),
            (2, 1, 5, "quit"),
            (2, 2, 1, "Role ELIMINATED"),
            (None, 3, 1, ""),
        ],
    )
    turnover_df = turnover_by_month(uploads_df, exits_df, baseline=0.19).orderBy(
        "month_start"
    )
    expected = [
        (60, 1, 1, 0.2, "Stable"),
        (60, 1, 0, 0.2, "Stable"),
        (60, 0, 0, 0, "High Drift Alert"),
    ]
    assert (
        turnover_df.select(
            "headcount", "n_exits", "n_voluntary", "annual_rate", "status"
        ).collect()
        == expected
    )


def test_model_quality_includes_same_day_exits_and_excludes_prior_exits_and_layoffs(
    spark,
):
    scores = [(1, 0.1), (1, 0.8), (2, 0.9), (3, 0.9), (4, 0.8), (5, 0.2)]
    prediction_log = [
        (n, datetime(2020, 3, 10, 23), employee, score)
        for n, (employee, score) in enumerate(scores)
    ]
    exits_df = make_exits_df(
        spark, [(1, 3, 10, "quit"), (2, 3, 9, "quit"), (3, 4, 1, "downsizing")]
    )
    metrics = model_quality_by_month(
        create_small_df(spark, prediction_log, schemas.PREDICTION_LOG), exits_df
    ).first()
    assert (
        metrics.n_scored,
        metrics.n_positive,
        metrics.roc_auc,
        metrics.precision_at_20,
    ) == (3, 1, 0.75, 0.05)


def test_outcomes_use_latest_record_of_first_month(spark):
    rows = [(1, 1, 3, 9), (2, 1, 2, 5), (3, 1, 2, 5), (4, 1, 2, 4)]
    rows += [(5, 2, 2, 1), (6, 3, 2, 1), (7, 4, 2, 1), (8, None, 2, 1)]
    exits_df = make_exits_df(
        spark, [(1, 2, 1, "quit"), (2, 1, 31, "quit"), (3, 5, 1, "made redundant")]
    )
    outcomes_df = label_with_exit_outcomes(
        make_uploads_df(spark, rows), exits_df
    ).orderBy("employee_number")
    assert outcomes_df.select("employee_number", "batch_row_id", "label").collect() == [
        (1, 3, 1),
        (4, 7, 0),
    ]
    assert set(outcomes_df.columns) == {
        "employee_number",
        "batch_row_id",
        "label",
        *schemas.FEATURES.names,
    }


@pytest.fixture
def paths(spark, tmp_path) -> dict[str, str]:
    paths = {
        name: str(tmp_path / name)
        for name in ("uploads", "model", "pairs", "rules", "output")
    }
    save_model(spark, AGE_MODEL, paths["model"])
    return paths


def test_explain_pairs_compares_records_and_raises_on_missing_record(spark, paths):
    def explain(*pairs: tuple[int, int]):
        write_table(create_small_df(spark, pairs, scoring.PAIRS), paths["pairs"])
        return scoring.explain_pairs(
            spark, *[paths[name] for name in ("uploads", "model", "output", "pairs")]
        )

    write_table(
        make_uploads_df(
            spark, [(1, 1, 1, 1, {"age": 30}), *[(2, 2, 1, 1, {"age": 50})] * 2]
        ),
        paths["uploads"],
    )
    explanations_df = (
        explain((1, 2), (2, 1))
        .orderBy("record_a", "feature_rank")
        .select("feature", "difference")
    )
    assert explanations_df.collect() == [
        ("age", -2),
        ("job_level", 0),
        ("age", 2),
        ("job_level", 0),
    ]
    with pytest.raises(LookupError, match=r"\[3\]"):
        explain((1, 3))


def test_saved_rules_randomize_predictions_between_thresholds_independently_of_batching(
    spark, paths
):
    def score(rows):
        write_table(
            make_uploads_df(spark, rows, marital_status="Single"), paths["uploads"]
        )
        return scoring.score_with_rules(
            spark, *[paths[name] for name in ("uploads", "model", "rules", "output")]
        )

    rows = [
        (0, 0, 1, 1, {"age": 40}),
        (1, 1, 1, 1, {"age": 70}),
        (2, 2, 1, 1, {"age": 41, "marital_status": "single"}),
    ]
    rows += [(n, n, 1, 1, {"age": 41}) for n in range(3, 1003)]
    with pytest.raises(FileNotFoundError, match="no saved parity rules"):
        score(rows)
    rules_schema = "marital_status string, " + ", ".join(
        f"{name} double" for name in ("selection_rate", *scoring.RULE_COLUMNS)
    )
    write_table(
        create_small_df(spark, [("Single", 0.1, 0.5, 0.9, 0.3)], rules_schema),
        paths["rules"],
    )
    scored_df = score(rows)
    predictions = column(scored_df, "predicted_after", "batch_row_id")
    assert column(scored_df, "flag_chance", "batch_row_id")[:4] == [
        0,
        1,
        1,
        0.3,
    ] and predictions[:3] == [0, 1, 1]
    assert set(column(scored_df, "selection_rate")) == {0.1} and sum(
        predictions[3:]
    ) == pytest.approx(300, abs=45)
    assert (
        column(score(rows[:500:-1]), "predicted_after", "batch_row_id")
        == predictions[501:]
    )
