import logging
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from holdfast import schemas
from holdfast.operators.parallel import run_concurrently
from holdfast.plans.integration import combine_sources, ingest_raw_file
from holdfast.sources import files, reports, workspace
from holdfast.sources.tables import (
    collect_bounded,
    read_csv,
    read_table,
    create_small_df,
    table_path,
    write_csv,
    write_table,
)
from holdfast.streaming.files import arriving
from tests.support import column, read_csv_parts, stored

# Synthetic strings covering CSV quoting, escaping and encoding edge cases.
NOTES = [
    " padded\t",
    'say "hi", ok',
    "back\\slash\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    '"',
    '""',
    "#x",
    "面談😀",
]


@pytest.mark.parametrize("n_files", [1, 5])
def test_csv_round_trip_preserves_free_text(spark, tmp_path, n_files):
    notes = [
        *NOTES,
        "a\0b",
        "\0",
        "\ufeffa",
        "a\x85\u2028b",
        "note",
        "null",
        " ",
        "long " * 20_000,
        None,
    ]
    df = create_small_df(
        spark, [(note, i) for i, note in enumerate(notes)], "note string, id int"
    )
    write_csv(df.repartition(n_files), str(tmp_path / "rows.csv"))
    assert (
        column(read_csv(spark, str(tmp_path / "rows.csv"), df.schema), "note", "id")
        == notes
    )


def test_csv_columns_are_matched_by_name_and_validated(spark, tmp_path):
    path = tmp_path / "rows.csv"
    path.write_text("Extra,OverTime,EmployeeNumber,Job.Level,Share\nx,Yes,7,2.0,0.5\n")
    schema = schemas.struct(
        employee_number=schemas.BIGINT, over_time=schemas.STRING, job_level=schemas.INT
    )
    assert read_csv(spark, str(path), schema).collect() == [(7, "Yes", 2)]
    with pytest.raises(ValueError, match="lacks the columns"):
        read_csv(spark, str(path), schemas.struct(age=schemas.INT))
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_csv(spark, str(path), schemas.struct(extra=schemas.INT)).collect()
    with pytest.raises(Exception, match="share must be a whole number"):
        read_csv(spark, str(path), schemas.struct(share=schemas.INT)).collect()


def test_ingest_assigns_missing_row_numbers_in_file_order(spark, small_dir, tmp_path):
    raw = (
        stored(small_dir, "employee_raw")
        .drop(columns="row_no")
        .astype({"employee_number": "Int64"})
    )
    raw[:100].to_csv(tmp_path / "a.csv", index=False)
    raw[100:].to_csv(tmp_path / "b.csv", index=False)
    ingested_df = ingest_raw_file(
        spark, str(tmp_path / "*.csv"), str(tmp_path / "table")
    )
    assert ingested_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.EMPLOYEE_RAW
    ]
    assert column(ingested_df, "employee_number", "row_no") == [
        None if pd.isna(n) else n for n in raw.employee_number
    ]


def test_combine_sources_overwrites_output_and_logs_counts(
    spark, small_dir, tmp_path, caplog
):
    source_paths = table_path(small_dir, "employee_master"), table_path(
        small_dir, "staff_roster"
    )
    caplog.set_level(logging.INFO, "holdfast")
    for _ in range(2):
        combine_sources(spark, *source_paths, str(tmp_path / "unified.csv"))
    combined = read_csv_parts(tmp_path / "unified.csv")
    counts = {
        "master": len(stored(small_dir, "employee_master")),
        "roster": len(stored(small_dir, "staff_roster")),
    }
    ages = combined.age[combined.source_dataset == "roster"]
    assert combined.source_dataset.value_counts().to_dict() == counts
    assert str(counts) in caplog.text
    assert f"{((ages < 16) | (ages > 80)).sum()} roster ages" in caplog.text


def test_inventory_lists_missing_reports_without_failing(spark, tmp_path):
    df = create_small_df(spark, [("accuracy", 0.7, 0.8)], reports.MITIGATION.schema)
    reports.publish_report(df, reports.MITIGATION, str(tmp_path))
    (tmp_path / reports.VALIDATION.file_name).write_text(
        '{\n "success": true,\n "results": [{}, {}]\n}'
    )
    actual = {
        name: tuple(rest)
        for name, *rest in reports.inventory(spark, str(tmp_path)).collect()
    }
    missing = dict.fromkeys(
        ["fairness", "comparison", "explanations"], (False, None, None)
    )
    assert actual == {
        "mitigation": (True, 1, None),
        "validation": (True, 2, True),
        **missing,
    }


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_write_preserves_previous_output_on_failure_and_archives_it_on_success(
    spark, tmp_path
):
    path = str(tmp_path / "table")
    write_table(spark.range(3), path)
    with pytest.raises(Exception, match="broken"):
        write_table(
            spark.range(3).select(
                F.raise_error(F.lit("broken")).cast("long").alias("id")
            ),
            path,
        )
    assert [entry.name for entry in tmp_path.iterdir()] == ["table"]
    assert column(
        write_table(spark.read.parquet(path).where("id > 0"), path), "id", "id"
    ) == [1, 2]
    assert [
        len(pd.read_parquet(archive))
        for archive in tmp_path.glob(f"{files.ARCHIVE_DIR}/*/table")
    ] == [3]


def test_missing_parquet_column_raises_error_with_column_name(spark, tmp_path):
    write_table(spark.range(3).toDF("record_id"), str(tmp_path))
    for reader in (read_table, arriving):
        with pytest.raises(ValueError, match=r"lacks the columns \['age'\]"):
            reader(
                spark,
                str(tmp_path),
                schemas.struct(record_id=schemas.BIGINT, age=schemas.INT),
            )


def test_scratch_space_deletes_its_tables_from_all_threads_on_exit(spark):
    outer_df = workspace.materialize(spark.range(3))
    with workspace.scratch_space(spark):
        (scratch_df,) = run_concurrently(
            spark, [lambda: workspace.materialize(spark.range(3))]
        )
        assert files.exists(spark, scratch_df.inputFiles()[0])
    assert not files.exists(spark, scratch_df.inputFiles()[0]) and outer_df.count() == 3


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_bounded(spark.range(4), 3, "The table")


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
