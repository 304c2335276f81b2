import json
from datetime import datetime

import pytest

from holdfast import schemas
from holdfast.plans import scoring
from holdfast.sources.tables import create_small_df, table_path
from holdfast.workforce.requests import parse_requests
from tests.support import to_pandas, stored

# Synthetic request payload.
RECORD = {
    field.name: "x" if field.dataType == schemas.STRING else 1
    for field in schemas.FEATURES
}
BODY = json.dumps(RECORD)


def body_with_field(field_json: str) -> str:
    """Return the request body with a field appended, overriding any earlier field of the same name."""
    return f"{BODY[:-1]}, {field_json}}}"


def parse(spark, bodies):
    rows = [(i, datetime(2020, 1, 1), body) for i, body in enumerate(bodies)]
    return (
        parse_requests(create_small_df(spark, rows, schemas.API_REQUESTS))
        .orderBy("request_id")
        .collect()
    )


def test_body_must_be_exactly_one_json_object(spark):
    bodies = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        f"[{BODY}]",
        BODY[:-1],
        BODY + "x",
        BODY + "]",
        f"{BODY},{BODY}",
    ]
    bodies += [
        BODY + BODY,
        BODY.replace('"', "'"),
        body_with_field('"extra": NaN'),
        body_with_field(""),
        body_with_field('"a": 01'),
    ]
    assert [row.bad_fields for row in parse(spark, bodies)] == [["body"]] * len(bodies)


def test_ignores_whitespace_field_order_and_extra_fields(spark):
    bodies = [
        f"\n {json.dumps(dict(reversed(RECORD.items())), indent=2)}\r\n",
        body_with_field('"AGE": "old"'),
    ]
    bodies += [
        body_with_field('"extra": {"a": 1, "a": [2]}'),
        body_with_field('"_seal": "x"'),
    ]
    assert [(row.bad_fields, row.age) for row in parse(spark, bodies)] == [
        ([], 1.0)
    ] * len(bodies)


@pytest.mark.parametrize(
    ("feature", "accepted", "refused"),
    [
        (
            "age",
            {
                "3.0": 3,
                '"41"': 41,
                '"-2.00"': -2,
                "1e2": 100,
                "3000000000": 3e9,
                "1e40": 1e40,
            },
            [
                "3.5",
                '"3.5"',
                '"1e2"',
                '" 3"',
                '"3\\n"',
                '""',
                "true",
                "null",
                "[3]",
                '{"a": 1, "a": 2}',
                "1e999",
            ],
        ),
        (
            "daily_rate",
            {"0.00000001": 1e-8, '"0.5"': 0.5, "-1.5E-30": -1.5e-30},
            ['"1,5"', '"NaN"', '"1d"', "false"],
        ),
        (
            "gender",
            {'""': "", '"7"': "7", '"\\u00e9"': "é"},
            ["7", "true", "null", '["x"]'],
        ),
        (
            "job_role",
            {'"~"': "~", '"a\\"{\\\\"': 'a"{\\'},
            ['{"a": 1, "a": 2}', '{"b": [{"a": "~", "a": 2}], "c": 3}'],
        ),
    ],
)
def test_validates_field_types(spark, feature, accepted, refused):
    rows = parse(
        spark,
        [body_with_field(f'"{feature}": {value}') for value in [*accepted, *refused]],
    )
    assert [row.bad_fields for row in rows] == [[]] * len(accepted) + [[feature]] * len(
        refused
    )
    assert [row[feature] for row in rows[: len(accepted)]] == list(accepted.values())


def test_missing_fields_are_reported_in_sorted_order(spark):
    assert parse(spark, ["{}"])[0].bad_fields == sorted(RECORD)


def test_scoring_supports_forest_model_and_writes_rejected_requests_separately(
    spark, awkward_dir, tmp_path
):
    requests_path = table_path(awkward_dir, "api_requests")
    forest_path = table_path(awkward_dir, "forest_nodes")
    responses = to_pandas(
        scoring.score_requests(spark, requests_path, forest_path, str(tmp_path)),
        "request_id",
    )
    rejected = to_pandas(
        spark.read.parquet(str(tmp_path / scoring.REJECTED_REQUESTS)), "request_id"
    )
    bodies = (
        stored(awkward_dir, "api_requests")
        .drop_duplicates()
        .set_index("request_id")
        .body
    )
    assert list(rejected.index) == list(responses.index[responses.probability.isna()])
    assert list(rejected.body) == list(bodies[rejected.index])


@pytest.mark.parametrize(
    "job", [scoring.score_records, scoring.score_requests, scoring.score_employees]
)
def test_scoring_raises_when_model_is_missing(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="no saved model"):
        job(
            spark,
            str(tmp_path / "input"),
            str(tmp_path / "model"),
            str(tmp_path / "output"),
        )
