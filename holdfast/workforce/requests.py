"""JSON request validation and scoring. All transformations are row-wise, so they also support streaming."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField

from holdfast import schemas
from holdfast.functions.risk import predicted, risk_label
from holdfast.functions.values import first_match, holds, matching_names
from holdfast.models.linear import LinearModel
from holdfast.models.storage import Model

SCORED = "scored"
REJECTED = "rejected"
QUARANTINED = "quarantined"
PROBABILITY_DECIMALS = 4

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'("(?:[^"\\]++|\\.)*+)"'
# Fields are parsed as strings because a typed schema would silently coerce them. This marker is appended to
# every JSON string, including keys, before parsing to distinguish strings from other JSON types.
_STRING_MARKER = "~"
_PLAIN_DECIMAL = rf"\A([+-]?\d+(?:\.\d+)?){_STRING_MARKER}\z"
_MARKED_NAMES = [name + _STRING_MARKER for name in schemas.FEATURES.names]
_MARKED_RECORD_SCHEMA = schemas.struct(
    **dict.fromkeys(_MARKED_NAMES, schemas.STRING), _seal=schemas.BIGINT
)


def _parse_value(value: Column, data_type: DataType) -> Column:
    """Parse a JSON string as text, or a JSON number or quoted decimal as a double; return null on a type mismatch."""
    if data_type == schemas.STRING:
        return F.when(
            value.endswith(_STRING_MARKER), F.left(value, F.length(value) - 1)
        )
    return (
        F.when(
            value.endswith(_STRING_MARKER), F.regexp_extract(value, _PLAIN_DECIMAL, 1)
        )
        .otherwise(value)
        .try_cast("double")
    )


def _is_valid_feature(field: StructField) -> Column:
    """Check that a parsed feature is non-null, finite if numeric, and a whole number if its type is INT."""
    value = F.col(field.name)
    if field.dataType == schemas.STRING:
        return value.isNotNull()
    return holds(
        value % 1 == 0 if field.dataType == schemas.INT else F.abs(value) < math.inf
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse ``body`` into the 37 feature columns and list missing or wrongly typed ones in ``bad_fields``.

    If the body is not exactly one JSON object, ``bad_fields`` contains only ``body``.
    """
    # Spark's parser stops after the first JSON value and ignores trailing content.
    # To reject such bodies, wrap the body in an array that must end with its checksum.
    checksum = F.xxhash64("body")
    marked_body = F.regexp_replace("body", _JSON_STRING, f'$1{_STRING_MARKER}"')
    wrapped_body = F.concat(
        F.lit("["),
        marked_body,
        F.lit(',{"_seal":'),
        checksum.cast("string"),
        F.lit("}]"),
    )
    record = F.get("_parsed", 0)
    is_object = holds(record.isNotNull() & (F.get("_parsed", 1)["_seal"] == checksum))
    features = {
        field.name: _parse_value(record[field.name + _STRING_MARKER], field.dataType)
        for field in schemas.FEATURES
    }
    invalid_fields = matching_names(
        {name: ~_is_valid_feature(schemas.FEATURES[name]) for name in sorted(features)}
    )
    return (
        requests.withColumn(
            "_parsed",
            F.from_json(wrapped_body, ArrayType(_MARKED_RECORD_SCHEMA), _STRICT_JSON),
        )
        .withColumns(features | {"_is_object": is_object})
        .withColumn(
            "bad_fields",
            F.when(F.col("_is_object"), invalid_fields).otherwise(
                F.array(F.lit("body"))
            ),
        )
        .drop("_parsed", "_is_object")
    )


def _with_scores(requests: DataFrame, model: Model, status_column: str) -> DataFrame:
    """Score requests whose ``status_column`` is ``SCORED``. Retain ``body`` only for unscored requests."""
    is_scored = F.col(status_column) == SCORED
    risk = F.col("_risk")
    return requests.withColumn("_risk", F.when(is_scored, model.probability())).select(
        "request_id",
        "sent_at",
        status_column,
        "bad_fields",
        predicted(risk).alias("prediction"),
        risk_label(risk).alias("label"),
        F.round(risk, PROBABILITY_DECIMALS).alias("probability"),
        F.when(~is_scored, F.col("body")).alias("body"),
    )


def answer_requests(requests: DataFrame, model: Model) -> DataFrame:
    """Score well-formed requests and reject the rest, recording the outcome in ``status``."""
    status = F.when(F.size("bad_fields") > 0, REJECTED).otherwise(SCORED)
    return _with_scores(
        parse_requests(requests).withColumn("status", status), model, "status"
    )


def route_requests(requests: DataFrame, model: LinearModel) -> DataFrame:
    """Like :func:`answer_requests`, but quarantine requests with out-of-distribution feature values."""
    is_malformed = F.size("bad_fields") > 0
    ood_fields = F.col("_unfamiliar")
    routed = (
        parse_requests(requests)
        .withColumn(
            "_unfamiliar",
            matching_names(
                {name: model.is_unfamiliar(name) for name in model.features}
            ),
        )
        .withColumns(
            {
                "route": first_match(
                    [(is_malformed, REJECTED), (F.size(ood_fields) > 0, QUARANTINED)],
                    SCORED,
                ),
                "bad_fields": F.when(is_malformed, F.col("bad_fields")).otherwise(
                    ood_fields
                ),
            }
        )
    )
    return _with_scores(routed, model, "route")
