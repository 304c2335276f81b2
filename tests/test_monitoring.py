import json
from datetime import date, datetime

import pandas as pd

from holdfast import schemas
from holdfast.plans import monitoring
from holdfast.sources.tables import table_path, write_table
from tests.support import column, read_csv_parts, df_from_dicts


def test_drift_compares_baseline_with_itself_when_batch_is_omitted(
    spark, small_dir, tmp_path
):
    drift_df = monitoring.report_drift(
        spark, table_path(small_dir, "employee_master"), str(tmp_path)
    )
    assert column(drift_df, "relative_drift") == [0.0] * 6


def test_csv_batch_drift_uses_only_common_columns(spark, tmp_path):
    (tmp_path / "baseline.csv").write_text("age,monthly_income\n30,1000\n30,2000\n")
    (tmp_path / "batch.csv").write_text("Age,YearsAtCompany\n33,1\n34,2\n34,2\n")
    monitoring.report_drift(
        spark,
        *[str(tmp_path / name) for name in ("baseline.csv", "report", "batch.csv")]
    )
    report = read_csv_parts(tmp_path / "report", dtype=str).drop(columns="batch_month")
    assert report.values.tolist() == [
        ["age", "30.00", "33.67", "12.22%", "Moderate Drift"]
    ]


def test_saves_only_valid_months_and_rerun_overwrites_uploaded_months(spark, tmp_path):
    def validate_uploads(*rows: tuple[int, int, int]) -> None:
        valid_fields = dict(
            received_at=datetime(2020, 4, 1),
            monthly_income=900.0,
            years_at_company=1,
            over_time="No",
        )
        uploads = [
            dict(
                valid_fields,
                batch_row_id=row_id,
                employee_number=row_id,
                batch_month=date(2020, month, 1),
                age=age,
            )
            for row_id, month, age in rows
        ]
        write_table(
            df_from_dicts(spark, schemas.EMPLOYEE_BATCHES, uploads),
            str(tmp_path / "uploads"),
        )
        monitoring.gate_uploads(spark, str(tmp_path / "uploads"), str(tmp_path))

    def read_results() -> tuple[list[int], list[bool]]:
        report_files = sorted((tmp_path / monitoring.UPLOAD_REPORTS).glob("*/part-*"))
        accepted = pd.read_parquet(tmp_path / monitoring.ACCEPTED_UPLOADS)
        return sorted(accepted.batch_row_id), [
            json.loads(path.read_text())["success"] for path in report_files
        ]

    validate_uploads((1, 1, 16), (1, 1, 16), (2, 2, 30), (3, 2, 81), (4, 3, 80))
    assert read_results() == ([1, 4], [True, False, True])
    validate_uploads((5, 2, 30), (6, 3, 40))
    assert read_results() == ([1, 5, 6], [True, True, True])
    validate_uploads((7, 1, 130))
    assert read_results() == ([5, 6], [False, True, True])


def test_production_monitoring_publishes_all_tables(spark, small_dir, tmp_path):
    tables = ("employee_master", "employee_batches", "prediction_log", "exit_records")
    paths = [table_path(small_dir, name) for name in tables]
    n_months = monitoring.monitor_production(spark, *paths, str(tmp_path)).count()
    rows_per_month = {
        "feature_drift": 6,
        "five_numbers": 6,
        "upload_checks": 6,
        "missing_values": 30,
    }
    rows_per_month |= dict.fromkeys(
        ["turnover_drift", "performance_decay", "monthly_summary"], 1
    )
    assert {
        path.stem: len(pd.read_parquet(path)) / n_months for path in tmp_path.iterdir()
    } == rows_per_month
