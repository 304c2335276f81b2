import json
from pathlib import Path

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq

from holdfast.cli import main
from holdfast.plans import cleaning, profiling, risk_list
from holdfast.sources import reports
from holdfast.sources.tables import table_path
from tests.support import read_csv_parts, to_pandas, stored, read_text_parts


def validation_report(output_dir: Path) -> dict:
    return json.loads(read_text_parts(output_dir / reports.VALIDATION.file_name))


def write_raw_with_invalid_overtime(small_dir: str, path: Path) -> None:
    raw = pq.read_table(table_path(small_dir, "employee_raw"))
    invalid_overtime = pc.if_else(
        pc.equal(raw["row_no"], 1), "sometimes", raw["over_time"]
    )
    pq.write_table(
        raw.set_column(
            raw.column_names.index("over_time"), "over_time", invalid_overtime
        ),
        path,
    )


def test_clean_saves_valid_table_and_keeps_previous_output_on_validation_failure(
    spark, small_dir, tmp_path
):
    output = tmp_path / "output"
    assert (
        main(
            [
                "clean",
                "--raw-path",
                table_path(small_dir, "employee_raw"),
                "--output-dir",
                str(output),
            ]
        )
        == 0
    )
    saved = pd.read_parquet(output / cleaning.CLEANED_TABLE)
    assert len(saved) == stored(small_dir, "employee_raw").employee_number.nunique()
    assert read_csv_parts(output / cleaning.CHANGE_REPORT).set_index(
        "step_name"
    ).n_rows["rows_out"] == len(saved)
    assert validation_report(output)["success"] is True
    headings = [
        line.strip("= ")
        for line in read_text_parts(output / cleaning.PROFILE_REPORT).splitlines()
        if line[:2] == "=="
    ]
    assert headings[:3] == ["Shape", "Column types", "Missing values"]
    assert headings[-3:] == ["Outliers", "Strongest correlations", "Duplicates"]

    write_raw_with_invalid_overtime(small_dir, tmp_path / "raw.parquet")
    assert (
        main(
            [
                "clean",
                "--raw-path",
                str(tmp_path / "raw.parquet"),
                "--output-dir",
                str(output),
            ]
        )
        == 1
    )
    report = validation_report(output)
    assert report["success"] is False and len(report["results"]) == 8
    assert [
        result["column_name"] for result in report["results"] if not result["passed"]
    ] == ["over_time"]
    assert pd.read_parquet(output / cleaning.CLEANED_TABLE).equals(saved)


def test_risk_list_is_published_and_restart_reuses_completed_stages(
    spark, medium_dir, tmp_path, monkeypatch
):
    raw_path = table_path(medium_dir, "employee_raw")
    ranked = to_pandas(
        risk_list.build_risk_list(spark, raw_path, str(tmp_path)), "risk_rank"
    )
    cleaned = pd.read_parquet(tmp_path / cleaning.CLEANED_TABLE).set_index(
        "employee_number"
    )
    assert list(ranked.index) == list(range(1, 51)) and ranked.employee_number.is_unique
    assert ranked.risk_score.is_monotonic_decreasing and ranked.risk_score.min() > 0.5
    assert ranked.promoted.all() and (ranked.top_drivers.map(len) == 8).all()
    assert (cleaned.termination_type[ranked.employee_number] == "Active").all()
    assert (
        len(read_csv_parts(tmp_path / cleaning.INVOLUNTARY_EXITS))
        == (cleaned.termination_type == "Involuntary").sum()
    )
    assert list(read_csv_parts(tmp_path / risk_list.RISK_LIST).employee_number) == list(
        ranked.employee_number
    )

    next(tmp_path.glob("stages/*/riskiest/_SUCCESS")).unlink()
    monkeypatch.delattr(risk_list, "fit_logistic")
    monkeypatch.delattr(risk_list, "cleaning")
    restarted = to_pandas(
        risk_list.build_risk_list(spark, raw_path, str(tmp_path)), "risk_rank"
    )
    pd.testing.assert_frame_equal(restarted, ranked)


def test_risk_list_is_returned_but_not_published_when_validation_fails(
    spark, small_dir, tmp_path
):
    write_raw_with_invalid_overtime(small_dir, tmp_path / "raw.parquet")
    assert (
        risk_list.build_risk_list(
            spark, str(tmp_path / "raw.parquet"), str(tmp_path)
        ).count()
        == 50
    )
    assert validation_report(tmp_path)["success"] is False
    for name in (risk_list.MODEL, risk_list.RISK_LIST, cleaning.CLEANED_TABLE):
        assert not (tmp_path / name).exists()


def test_quality_reports_are_written_even_when_validation_fails(
    spark, small_dir, tmp_path
):
    write_raw_with_invalid_overtime(small_dir, tmp_path / "raw.parquet")
    missing_counts = to_pandas(
        cleaning.report_data_quality(
            spark, str(tmp_path / "raw.parquet"), str(tmp_path)
        ),
        "column_name",
    )
    assert set(read_csv_parts(tmp_path / cleaning.MISSING_REPORT).column_name) == set(
        missing_counts.index[missing_counts.missing_after > 0]
    )
    assert (
        missing_counts.missing_after["monthly_income"]
        == 0
        < missing_counts.n_filled["monthly_income"]
    )
    assert len(
        read_csv_parts(tmp_path / profiling.HISTOGRAMS)
    ) == 4 * 30 and read_text_parts(tmp_path / cleaning.PROFILE_REPORT)
    assert len(read_csv_parts(tmp_path / profiling.CORRELATIONS)) >= 26 * 25 / 2
