"""Feature encoding for employee data: median imputation, standardisation and one-hot encoding."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.values import number
from holdfast.operators.quantiles import quantiles_from_counts
from holdfast.operators.reshape import value_counts
from holdfast.schemas import numeric_columns, text_columns
from holdfast.sources.workspace import checkpoint

NUMBER, CATEGORY = "number", "category"
# The ``held_out`` value for terms fitted on all rows.
NO_FOLD = 0


class Term(NamedTuple):
    """One model input: a standardised numeric feature, or the one-hot indicator for a category of a string feature."""

    kind: str
    feature: str
    category: str = ""
    fill_value: float = 0.0
    center: float = 0.0
    spread: float = 1.0
    train_mean: float = 0.0
    train_min: float = 0.0
    train_max: float = 1.0

    @property
    def name(self) -> str:
        return (
            f"{self.feature}={self.category}" if self.kind == CATEGORY else self.feature
        )

    def raw(self) -> Column:
        """Return the indicator or the imputed numeric value. Null and unseen categories encode as 0."""
        if self.kind == CATEGORY:
            return F.col(self.feature).eqNullSafe(self.category).cast("double")
        return F.coalesce(number(self.feature), F.lit(self.fill_value))

    def encoded(self) -> Column:
        """Return the indicator, or the imputed value standardised with the training mean and standard deviation."""
        return (
            self.raw()
            if self.kind == CATEGORY
            else (self.raw() - self.center) / self.spread
        )


def encode(terms: Sequence[Term]) -> Column:
    """Return an array column with the encoded value of each term."""
    return F.array(*[term.encoded() for term in terms]).cast("array<double>")


def group_by_feature(terms: Sequence[Term]) -> dict[str, list[Term]]:
    """Group terms by feature, preserving input order."""
    grouped = {}
    for term in terms:
        grouped.setdefault(term.feature, []).append(term)
    return grouped


def _training_counts(
    df: DataFrame, feature_columns: dict[str, Column], value_type: str, n_folds: int
) -> DataFrame:
    """Compute value counts over all rows and with each fold held out, in a single pass."""
    counts = value_counts(
        df, feature_columns, ["fold"] if n_folds else []
    ).withColumnRenamed("column_name", "feature")
    counts = counts.withColumn("value", F.col("value").cast(value_type))
    counts = counts.withColumn(
        "held_out", F.explode(F.sequence(F.lit(NO_FOLD), F.lit(n_folds)))
    )
    if n_folds:
        train_counts = counts.filter(F.col("held_out") != F.col("fold"))
        counts = train_counts.groupBy("held_out", "feature", "value").agg(
            F.sum("n").alias("n")
        )
    return checkpoint(counts)


def _fit_numeric_terms(counts: DataFrame) -> DataFrame:
    group_keys = ["held_out", "feature"]
    n = F.col("n")
    medians = F.broadcast(
        quantiles_from_counts(counts, group_keys, {"fill_value": 0.5}).dropna()
    )
    # Compute moments about the median, so imputed values have an offset of zero.
    offset = F.coalesce(F.col("value") - F.col("fill_value"), F.lit(0.0))
    mean_offset = F.sum(n * offset) / F.sum(n)
    variance = F.sum(n * offset * offset) / F.sum(n) - mean_offset * mean_offset
    return (
        counts.join(medians, group_keys)
        .groupBy(*group_keys, "fill_value")
        .agg(
            F.lit(NUMBER).alias("kind"),
            (F.col("fill_value") + mean_offset).alias("center"),
            F.when(variance > 0, F.sqrt(variance)).otherwise(1.0).alias("spread"),
            F.min("value").alias("train_min"),
            F.max("value").alias("train_max"),
        )
    )


def _fit_categorical_terms(counts: DataFrame) -> DataFrame:
    group_keys = ["held_out", "feature"]
    totals = F.broadcast(counts.groupBy(*group_keys).agg(F.sum("n").alias("n_rows")))
    return (
        counts.dropna(subset="value")
        .join(totals, group_keys)
        .select(
            *group_keys,
            F.lit(CATEGORY).alias("kind"),
            F.col("value").alias("category"),
            (F.col("n") / F.col("n_rows")).alias("share"),
        )
    )


def fit_term_table(
    df: DataFrame, features: Sequence[str], n_folds: int = 0
) -> DataFrame:
    """Fit the terms for ``features`` and return them as a DataFrame.

    Numeric features get their exact median, plus their mean and population standard deviation after imputation;
    categories get their relative frequency. If ``n_folds`` is set, ``df`` must have a ``fold`` column and the terms
    are also fitted with each fold excluded in turn, identified by ``held_out``.
    """
    schema = df.select(*features).schema
    numeric_counts = _training_counts(
        df, {name: number(name) for name in numeric_columns(schema)}, "double", n_folds
    )
    category_counts = _training_counts(
        df, {name: F.col(name) for name in text_columns(schema)}, "string", n_folds
    )
    terms = _fit_numeric_terms(numeric_counts).unionByName(
        _fit_categorical_terms(category_counts), allowMissingColumns=True
    )
    return terms.withColumn("term", F.concat_ws("=", "feature", "category"))


def fit_terms_by_fold(
    df: DataFrame, features: Sequence[str], n_folds: int
) -> dict[int, list[Term]]:
    """Return fitted terms keyed by held-out fold, with those fitted on all rows under :data:`NO_FOLD`."""
    table = (
        fit_term_table(df, features, n_folds)
        .withColumnRenamed("share", "train_mean")
        .toArrow()
    )
    terms = {fold: [] for fold in range(n_folds + 1)}
    for row in table.sort_by("term").to_pylist():
        terms[row["held_out"]].append(
            Term(**{name: row[name] for name in Term._fields if row[name] is not None})
        )
    return terms


def fit_terms(df: DataFrame, features: Sequence[str]) -> list[Term]:
    """Fit the terms for ``features`` and return them sorted by name in code-point order."""
    return fit_terms_by_fold(df, features, 0)[NO_FOLD]
