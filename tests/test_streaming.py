"""Verify that streaming output is unaffected by batch boundaries, arrival order, duplicates and restarts."""

import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from holdfast.queries import monitoring_sql as sql
from holdfast.sources.tables import table_path
from holdfast.streaming import predictions, requests, uploads
from tests.support import assert_matches_sql

pytestmark = pytest.mark.usefixtures("many_batches")

STREAMS = [
    (
        requests.score_arriving_requests,
        "api_requests",
        ["linear_model"],
        sql.STREAM_SCORE_REQUESTS,
    ),
    (
        uploads.update_monthly_drift,
        "employee_batches",
        ["employee_master"],
        sql.STREAM_MONTHLY_DRIFT,
    ),
    (uploads.update_missing_rates, "employee_batches", [], sql.STREAM_MISSING_RATES),
    (predictions.update_current_risk, "prediction_log", [], sql.STREAM_CURRENT_RISK),
    (
        predictions.update_selection_rates,
        "prediction_log",
        ["employee_master"],
        sql.STREAM_SELECTION_RATES,
    ),
]


def write_input_batch(
    data_dir: str, table: str, input_dir: Path, start: float, end: float
) -> Path:
    rows = pq.read_table(table_path(data_dir, table))
    path = input_dir / f"from-{start}.parquet"
    input_dir.mkdir(exist_ok=True)
    pq.write_table(rows[int(len(rows) * start) : int(len(rows) * end)], path)
    return path


def delete_checkpoint_commits(output_dir: Path) -> None:
    """Simulate a crash after the job writes its output but before it commits the batch."""
    for commit in [
        *output_dir.glob("progress/*/commits/*"),
        *output_dir.glob("revisions/*/*"),
    ]:
        commit.unlink()


@pytest.mark.parametrize(
    ("job", "table", "static_tables", "expected"),
    STREAMS,
    ids=[s[0].__name__ for s in STREAMS],
)
def test_restarts_do_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, job, table, static_tables, expected
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    paths = [
        str(input_dir),
        *[table_path(awkward_dir, name) for name in static_tables],
        str(output_dir),
    ]
    write_input_batch(awkward_dir, table, input_dir, 0.4, 1.0)
    job(spark, *paths)
    delete_checkpoint_commits(output_dir)
    late_file = write_input_batch(awkward_dir, table, input_dir, 0.0, 0.6)
    os.utime(late_file, (1e9, 1e9))
    assert_matches_sql(job(spark, *paths), expected, awkward_dir)
    assert_matches_sql(job(spark, *paths), expected, awkward_dir)


def test_partially_written_risk_table_is_rebuilt(spark, awkward_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    for start, end in [(0.0, 0.3), (0.3, 0.7)]:
        write_input_batch(awkward_dir, "prediction_log", input_dir, start, end)
        predictions.update_current_risk(spark, str(input_dir), str(output_dir))
    for bucket_dir in sorted(
        (output_dir / predictions.CURRENT_RISK_TABLE).glob("bucket=*")
    )[::2]:
        shutil.rmtree(bucket_dir)
    write_input_batch(awkward_dir, "prediction_log", input_dir, 0.7, 1.0)
    rebuilt_df = predictions.update_current_risk(spark, str(input_dir), str(output_dir))
    assert_matches_sql(rebuilt_df, sql.STREAM_CURRENT_RISK, awkward_dir)


def test_refresh_rewrites_only_changed_partitions(spark, small_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"

    def refresh() -> list[set[Path]]:
        predictions.update_current_risk(spark, str(input_dir), str(output_dir))
        predictions.update_selection_rates(
            spark,
            str(input_dir),
            table_path(small_dir, "employee_master"),
            str(output_dir),
        )
        tables = (predictions.CURRENT_RISK_TABLE, predictions.SELECTION_RATES_TABLE)
        return [set((output_dir / table).rglob("part-*")) for table in tables]

    input_file = write_input_batch(small_dir, "prediction_log", input_dir, 0.0, 1.0)
    initial_files = refresh()
    assert refresh() == initial_files
    pq.write_table(pq.read_table(input_file).drop_null()[:1], input_dir / "one.parquet")
    assert (
        len({file.parent for file in initial_files[0] ^ refresh()[0]})
        == 1
        < len({file.parent for file in initial_files[0]})
    )
