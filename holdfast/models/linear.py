"""The primary model: logistic regression, stored as one table row per term.

A loaded model is a set of native column expressions. Scoring and explanations need no joins, shuffles
or Python UDFs, and also work on streaming DataFrames.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import schemas
from holdfast.functions.values import holds, logistic, number, lookup_number, total
from holdfast.models.encoding import CATEGORY, Term, group_by_feature
from holdfast.operators.reshape import nan_as_null
from holdfast.sources.tables import create_small_df

INTERCEPT = Term("intercept", "intercept", train_mean=1.0, train_min=1.0)


class LinearModel:
    """A logistic regression model with one weight per term. Each term defines its own preprocessing."""

    def __init__(
        self, terms: Sequence[Term], weights: Sequence[float], intercept: float
    ) -> None:
        self.weights = dict(
            sorted(
                zip(terms, map(float, weights), strict=True),
                key=lambda pair: pair[0].name,
            )
        )
        self.terms = list(self.weights)
        self.intercept = float(intercept)
        self._terms_of = group_by_feature(self.terms)
        self.features = sorted(self._terms_of)

    @classmethod
    def from_table(cls, model_df: DataFrame) -> "LinearModel":
        """Load a model from a DataFrame with the schema ``LINEAR_MODEL``."""
        rows = model_df.toArrow().to_pylist()
        intercepts = [row["weight"] for row in rows if row["kind"] == INTERCEPT.kind]
        if len(intercepts) != 1:
            raise ValueError(
                f"A linear model needs exactly one intercept, found {len(intercepts)}"
            )
        rows = [row for row in rows if row["kind"] != INTERCEPT.kind]
        terms = [Term(*[row[name] for name in Term._fields]) for row in rows]
        return cls(terms, [row["weight"] for row in rows], intercepts[0])

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with the schema ``LINEAR_MODEL``."""
        weights = {INTERCEPT: self.intercept, **self.weights}
        records = [
            {"term": term.name, "weight": weight, **term._asdict()}
            for term, weight in weights.items()
        ]
        schema = schemas.LINEAR_MODEL
        return create_small_df(
            spark,
            [[record[name] for name in schema.names] for record in records],
            schema,
        )

    @property
    def base_value(self) -> float:
        """The mean log-odds over the training data, used as the baseline for contributions."""
        return self.intercept + sum(
            self._mean_effect(feature) for feature in self.features
        )

    def is_text(self, feature: str) -> bool:
        """Return whether the feature is categorical rather than numeric."""
        return self._terms_of[feature][0].kind == CATEGORY

    def log_odds(self) -> Column:
        """Return each row's log-odds of attrition."""
        return total(self._effects.values()) + self.intercept

    def probability(self) -> Column:
        """Return each row's attrition probability, which is never null."""
        return logistic(self.log_odds())

    def contribution(self, feature: str) -> Column:
        """Return a feature's contribution to each row's log-odds, relative to :attr:`base_value`."""
        # Add the negated mean instead of subtracting, to normalize -0.0 to 0.0.
        return self._effects[feature] + (0.0 - self._mean_effect(feature))

    def contributions(self) -> Column:
        """Return an array of all contributions, in the order of :attr:`features`."""
        return F.array(*[self.contribution(feature) for feature in self.features])

    def is_unfamiliar(self, feature: str) -> Column:
        """Flag rows with a category unseen in training or a number outside the training range."""
        terms = self._terms_of[feature]
        if self.is_text(feature):
            return F.col(feature).isNotNull() & self._category_weight(feature).isNull()
        return holds(~number(feature).between(terms[0].train_min, terms[0].train_max))

    @cached_property
    def _effects(self) -> dict[str, Column]:
        return {feature: self._effect(feature) for feature in self.features}

    def _category_weight(self, feature: str) -> Column:
        return lookup_number(
            F.col(feature),
            {term.category: self.weights[term] for term in self._terms_of[feature]},
        )

    def _effect(self, feature: str) -> Column:
        if self.is_text(feature):
            return F.coalesce(self._category_weight(feature), F.lit(0.0))
        (term,) = self._terms_of[feature]
        return (term.raw() - term.center) * (self.weights[term] / term.spread)

    def _mean_effect(self, feature: str) -> float:
        return sum(
            self.weights[term] * term.train_mean for term in self._terms_of[feature]
        )


def find_input_problems(df: DataFrame, model: LinearModel, key: str) -> DataFrame:
    """Return one row per input value that the model would silently impute, ignore or extrapolate from."""
    df = nan_as_null(df)

    def check_features(is_text: bool, value_col: str, problem_type: str) -> DataFrame:
        schema = schemas.struct(
            feature=schemas.STRING,
            **{value_col: schemas.STRING if is_text else schemas.DOUBLE},
        )
        checks = [
            F.when(
                F.col(name).isNull() | model.is_unfamiliar(name),
                F.struct(F.lit(name), name).cast(schema),
            )
            for name in model.features
            if model.is_text(name) == is_text
        ]
        flagged_df = df.select(
            key, F.inline(F.array(F.lit(None).cast(schema), *checks))
        ).dropna(subset="feature")
        return flagged_df.withColumn(
            "problem",
            F.when(F.col(value_col).isNull(), "missing").otherwise(problem_type),
        )

    categorical_df = check_features(
        is_text=True, value_col="text_value", problem_type="unseen_category"
    )
    numeric_df = check_features(
        is_text=False, value_col="number_value", problem_type="out_of_range"
    )
    problems_df = categorical_df.unionByName(numeric_df, allowMissingColumns=True)
    return problems_df.select(key, "feature", "problem", "text_value", "number_value")
