from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.functions import dates, risk, text, values
from holdfast.functions.draws import KeyedRandom
from holdfast.sources.tables import create_small_df
from tests.support import to_pandas

NAN = float("nan")
VALUE = "value"


def evaluate(spark, expression, inputs, input_type="string"):
    df = create_small_df(spark, [(value,) for value in inputs], f"{VALUE} {input_type}")
    return [row[0] for row in df.select(expression(F.col(VALUE))).collect()]


def assert_expression_results(spark, expression, expected, input_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, expression, expected, input_type)))
        == expected
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.text("abZéÉß &-'3\t  \n面😀", max_size=12), min_size=40, max_size=40)
)
def test_strip_and_title_case_match_python(spark, texts):
    assert evaluate(spark, lambda c: text.title_case(text.strip(c)), texts) == [
        t.strip().title() for t in texts
    ]


def test_keyword_bucket_returns_first_bucket_with_literal_substring_match(spark):
    buckets = {"first": ["it/is", "c++"], "second": ["hr"]}
    expected = {
        "Chrome": "second",
        "HR in IT/IS": "first",
        "C++": "first",
        "ccc": "other",
        "": "other",
        None: None,
    }
    assert_expression_results(
        spark, lambda c: text.keyword_bucket(c, buckets, "other"), expected
    )


def test_parses_mixed_date_formats(spark):
    expected = {
        "2014-03-27": date(2014, 3, 27),
        " 2014-3-7\n": date(2014, 3, 7),
        "7-mAR-2014": date(2014, 3, 7),
        "03/04/15": date(2015, 3, 4),
        "13/04/2015": date(2015, 4, 13),
        "1/1/68": date(2068, 1, 1),
        "31/1/69": date(1969, 1, 31),
        "2/29/16": date(2016, 2, 29),
    }
    invalid = [
        "00/00/0000",
        "1/1/0000",
        "2/29/15",
        "13/13/13",
        "31-Apr-2014",
        "7-March-2014",
        "2014-03-27T00",
        "",
        None,
    ]
    assert_expression_results(
        spark, dates.parse_mixed_date, expected | dict.fromkeys(invalid)
    )


def test_short_date_parsing_is_strict_with_configurable_pivot_year(spark):
    expected = {
        "7/10/83": date(1983, 7, 10),
        "07/10/55": date(2055, 7, 10),
        "13/1/83": None,
        "7/10/1983": None,
    }
    assert_expression_results(
        spark, dates.parse_short_date, expected | {"7/10/83\n": None}
    )
    assert_expression_results(
        spark,
        lambda c: dates.parse_short_date(c, pivot=20),
        {"07/10/55": date(1955, 7, 10)},
    )


def test_subtract_years_rounds_half_days_to_even(spark):
    as_of = date(2020, 1, 1)
    assert_expression_results(
        spark,
        lambda c: F.datediff(F.lit(as_of), dates.subtract_years(as_of, c)),
        {2: 730, 6: 2192, None: None},
        "int",
    )


def test_bands_include_only_upper_bound(spark):
    expected = {
        -1.0: None,
        0.0: "low",
        2.0: "low",
        2.5: "high",
        5.0: "high",
        5.1: None,
        NAN: None,
        None: None,
    }
    assert_expression_results(
        spark,
        lambda _: values.assign_band(values.number(VALUE), -1, {2: "low", 5: "high"}),
        expected,
        "double",
    )


def test_percentages_round_half_to_even(spark):
    assert_expression_results(
        spark,
        lambda c: values.percent(c, F.lit(800)),
        {1: 0.12, 3: 0.38, 800: 100.0},
        "long",
    )


def test_score_at_threshold_is_high_risk_but_predicted_negative(spark):
    assert_expression_results(
        spark, risk.risk_band, {0.29: "Low", 0.3: "Moderate", 0.5: "High"}, "double"
    )
    assert_expression_results(
        spark, risk.predicted, {0.5: 0, 0.51: 1, None: None}, "double"
    )


def test_keyed_random_values_are_uniform_and_uncorrelated(spark):
    rng = KeyedRandom("id")
    samples = to_pandas(
        spark.range(30_000).select(
            rng.uniform("a").alias("a"),
            rng.uniform("b").alias("b"),
            KeyedRandom("id", seed=1).uniform("a").alias("other_seed"),
            rng.integer("c", 2, 4).alias("c"),
            "id",
        )
    )
    assert samples.corr()["a"].drop("a").abs().max() < 0.02
    assert samples.c.value_counts(normalize=True).to_dict() == pytest.approx(
        dict.fromkeys([2, 3, 4], 1 / 3), abs=0.01
    )
