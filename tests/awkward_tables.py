"""Schema-valid copies of the test tables with injected edge cases, nulls, skew and duplicates."""

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

from holdfast.schemas import TABLES
from holdfast.sources.tables import table_path

# Synthetic, deliberately corrupted test strings.
EDGE_CASE_TEXTS = [
    "",
    " ",
    " sales\t",
    "r&d",
    "HR",
    "yes",
    "équipe 3rd",
    'a,"b"\\\nc',
    "面談",
    "😀",
    "JOB ELIMINATED",
]
EDGE_CASE_DATES = [
    "2/29/15",
    "2/29/16",
    "13/13/2001",
    "31/1/69",
    "1/1/68",
    " 2014-3-7\n",
    "7-mAr-2014",
    "1/1/200",
]
EDGE_CASE_NUMBERS = [-1, 0, 1, 2, 16, 80, 100, 101, 100_000]

# Per table: columns excluded from edge-case injection, and the column to skew (one value in a third of the rows).
MUTATION_SPECS = {
    "employee_master": (["employee_number"], "monthly_income"),
    "staff_roster": (["emp_id"], "emp_id"),
    "employee_raw": (["row_no"], "employee_number"),
    "employee_batches": (["batch_row_id", "batch_month", "received_at"], "manager_id"),
    "scoring_records": (["record_id"], "age"),
    "api_requests": (["request_id", "sent_at"], "sent_at"),
    "candidate_scores": (
        [
            "employee_number",
            "stage",
            "model_name",
            "data_split",
            "actual",
            "risk_score",
        ],
        "risk_score",
    ),
    "prediction_log": (["prediction_id", "scored_at"], "employee_number"),
    "exit_records": (["exit_id", "recorded_at"], "employee_number"),
}
TABLES_WITH_DUPLICATES = (
    "staff_roster",
    "employee_batches",
    "api_requests",
    "prediction_log",
    "exit_records",
)
ALL_NULL_COLUMNS = {
    "employee_raw": ["over18", "education"],
    "employee_master": ["hourly_rate", "years_in_current_role"],
}


def _random_edge_case_value(field: pa.Field, rng: random.Random):
    if pa.types.is_string(field.type):
        return rng.choice(
            [
                None,
                *(
                    EDGE_CASE_DATES
                    if field.name in ("hire_date", "dob")
                    else EDGE_CASE_TEXTS
                ),
            ]
        )
    if pa.types.is_floating(field.type):
        return rng.choice([None, math.nan, 0.0, 0.5, 1.0])
    return (
        rng.choice([None, None, *EDGE_CASE_NUMBERS])
        if pa.types.is_integer(field.type)
        else None
    )


def write_edge_case_tables(source_dir: str, target_dir: str) -> None:
    rng = random.Random(7)
    for name in TABLES:
        table = pq.read_table(table_path(source_dir, name))
        # Redelivered rows must remain exact duplicates, so deduplicate before mutating and add duplicates afterwards.
        rows = list({repr(row): row for row in table.to_pylist()}.values())
        if name in MUTATION_SPECS:
            excluded_columns, skew_column = MUTATION_SPECS[name]
            hot_value = rows[0][skew_column]
            for row in rows:
                for field in table.schema:
                    if field.name not in excluded_columns and rng.random() < 0.08:
                        row[field.name] = _random_edge_case_value(field, rng)
                if rng.random() < 1 / 3:
                    row[skew_column] = hot_value
                row.update(dict.fromkeys(ALL_NULL_COLUMNS.get(name, [])))
        if name in TABLES_WITH_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), table_path(target_dir, name)
        )
