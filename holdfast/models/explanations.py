"""Local (per-record) and global (table-wide) explanations of model scores.

A contribution describes the model, not a cause: correlated features, such as tenure and the
new-hire flag, can have contributions of opposite sign for the same person.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.draws import DEFAULT_SEED, KeyedRandom
from holdfast.functions.risk import predicted
from holdfast.functions.values import logistic, number, recode
from holdfast.models.linear import LinearModel
from holdfast.models.tree_paths import NEGLIGIBLE
from holdfast.models.trees import Forest
from holdfast.operators.ordering import top_overall
from holdfast.sources.tables import create_small_df

N_REASONS = 8
N_TOP_FEATURES = 15
N_DIFFERENCES = 5
N_RISKIEST_CASES, N_WRONG_CASES = 5, 3
STATUSES = {1: "Left", 0: "Stayed"}


def _direction(contribution: Column) -> Column:
    return F.when(contribution > 0, "higher risk contribution").otherwise(
        "lower risk contribution"
    )


def _feature_at(model: LinearModel | Forest, position: str) -> Column:
    return F.lit(model.features)[F.col(position)].alias("feature")


def explode_contributions(
    df: DataFrame, model: LinearModel | Forest, key: str
) -> DataFrame:
    """Return one row per record and feature. A record's contributions plus the base value equal its score."""
    exploded_df = df.select(
        key, F.posexplode(model.contributions()).alias("position", "contribution")
    )
    base_value = F.lit(model.base_value).alias("base_value")
    return exploded_df.select(
        key, _feature_at(model, "position"), "contribution", base_value
    )


def compute_feature_importance(
    df: DataFrame, model: LinearModel | Forest, n: int = N_TOP_FEATURES
) -> DataFrame:
    """Return the features in the top ``n`` by mean absolute contribution or by magnitude of the signed mean."""
    exploded_df = df.select(
        F.posexplode(model.contributions()).alias("position", "contribution")
    )
    means_df = exploded_df.groupBy("position").agg(
        F.avg(F.abs("contribution")).alias("mean_abs"),
        F.avg("contribution").alias("mean_signed"),
    )
    abs_ranked_df = top_overall(
        means_df, [F.desc("mean_abs"), "position"], len(model.features), "abs_rank"
    )
    signed_rank = F.row_number().over(
        Window.orderBy(F.abs("mean_signed").desc(), "position")
    )
    direction = F.when(F.col("mean_signed") > 0, "increases risk").otherwise(
        "decreases risk"
    )
    ranked_df = abs_ranked_df.select(
        _feature_at(model, "position"),
        "mean_abs",
        "mean_signed",
        "abs_rank",
        signed_rank.alias("signed_rank"),
        direction.alias("direction"),
    )
    return ranked_df.filter(F.least("abs_rank", "signed_rank") <= n)


def dependence(
    df: DataFrame, model: LinearModel, feature: str | None = None
) -> DataFrame:
    """Return a feature's contribution at each distinct value. Defaults to the most important feature."""
    if feature is None:
        top_row = (
            compute_feature_importance(df, model).filter(F.col("abs_rank") == 1).first()
        )
        feature = top_row.feature if top_row else model.features[0]
    is_text = model.is_text(feature)
    value = F.col(feature) if is_text else number(feature)
    return (
        df.groupBy(value.alias(feature))
        .agg(F.count("*").alias("n_records"))
        .select(
            F.lit(feature).alias("feature"),
            F.lit(value if is_text else None).cast("string").alias("text_value"),
            F.lit(None if is_text else value).cast("double").alias("number_value"),
            "n_records",
            model.contribution(feature).alias("contribution"),
        )
    )


def top_contributions(model: LinearModel, n: int = N_REASONS) -> Column:
    """Return a row's top ``n`` contributions by magnitude, breaking ties by feature name.

    The sort happens within each row, so no shuffle is needed.
    """
    entries = []
    for feature in model.features:
        contribution = model.contribution(feature)
        sort_key = (-F.abs(contribution)).alias("order")
        entries.append(
            F.struct(
                sort_key,
                F.lit(feature).alias("feature"),
                contribution.alias("contribution"),
            )
        )
    return F.slice(F.sort_array(F.array(*entries)), 1, n)


def with_reasons(df: DataFrame, model: LinearModel) -> DataFrame:
    """Add the ``risk_score``, ``predicted`` and ``reasons`` (top contributions) columns."""
    scored_df = df.withColumns(
        {"risk_score": model.probability(), "reasons": top_contributions(model)}
    )
    return scored_df.withColumn("predicted", predicted(F.col("risk_score")))


def explode_reasons(explained_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode the output of :func:`with_reasons` into one row per reason, ranked from 1."""
    # posexplode_outer stops Spark from adding a non-empty filter, which would compute the reasons twice.
    reasons_df = explained_df.select(
        *keep_cols, F.posexplode_outer("reasons").alias("position", "reason")
    )
    return reasons_df.select(
        *keep_cols,
        (F.col("position") + 1).alias("feature_rank"),
        "reason.feature",
        "reason.contribution",
        _direction(F.col("reason.contribution")).alias("direction"),
    )


def _format_reason(reason: Column, position: Column) -> Column:
    value = reason["contribution"]
    return F.format_string(
        "%d. %s: %+.3f (%s)", position + 1, reason["feature"], value, _direction(value)
    )


def mean_risk(df: DataFrame, model: LinearModel) -> float | None:
    """Return the mean predicted probability, or None if ``df`` is empty."""
    return df.agg(F.avg(model.probability())).first()[0]


def with_narratives(
    explained_df: DataFrame, mean_score: float | None, key: str
) -> DataFrame:
    """Add a human-readable ``narrative`` and its component columns.

    Expects the output of :func:`with_reasons` with an ``actual`` column.
    """
    risk = F.col("risk_score")
    mean_score = F.lit(mean_score).cast("double")
    narrative_cols = {
        "mean_risk": mean_score,
        "versus_mean": F.when(risk >= mean_score, "above").otherwise("below"),
        "actual_status": recode(F.col("actual"), STATUSES),
        "predicted_status": recode(F.col("predicted"), STATUSES),
        "driver_lines": F.transform("reasons", _format_reason),
    }
    narrative = F.format_string(
        "Record %s has a risk of %.3f, which is %.3f %s the mean risk of %.3f.\n"
        "Outcome: %s. Prediction: %s.\n"
        "Its strongest contributions, in log-odds rather than percentage points:\n  %s",
        key,
        risk,
        F.abs(risk - mean_score),
        "versus_mean",
        mean_score,
        F.coalesce("actual_status", F.lit("unknown")),
        "predicted_status",
        F.array_join("driver_lines", "\n  "),
    )
    return explained_df.withColumns(narrative_cols).withColumn("narrative", narrative)


def get_highest_risk_keys(df: DataFrame, model: LinearModel, key: str, n: int) -> list:
    """Return the keys of the ``n`` highest-scoring records, breaking ties by ascending key."""
    top_df = (
        df.select(key, model.log_odds().alias("log_odds"))
        .orderBy(F.desc("log_odds"), key)
        .limit(n)
    )
    return [row[key] for row in top_df.collect()]


def ranking_difference(
    df: DataFrame,
    model: LinearModel,
    key: str,
    key_pair: Sequence,
    n: int = N_DIFFERENCES,
) -> DataFrame:
    """Return the features whose contributions differ most between the two records in ``key_pair``.

    The result is empty if either record is missing.
    """
    exploded_df = df.filter(F.col(key).isin(list(key_pair))).select(
        key,
        model.probability().alias("risk"),
        F.posexplode(model.contributions()).alias("position", "contribution"),
    )
    side = recode(F.col(key), dict(zip(key_pair, "ab")))
    value_cols = {"record": key, "risk": "risk", "contribution": "contribution"}
    pivoted_df = exploded_df.groupBy("position").agg(
        *[
            F.max(F.when(side == s, F.col(c))).alias(f"{name}_{s}")
            for name, c in value_cols.items()
            for s in "ab"
        ]
    )
    diff_df = pivoted_df.withColumn(
        "difference", F.col("contribution_a") - F.col("contribution_b")
    ).dropna()
    return top_overall(
        diff_df, [F.abs("difference").desc(), "position"], n, "feature_rank"
    ).select(
        "feature_rank",
        "record_a",
        "record_b",
        "risk_a",
        "risk_b",
        _feature_at(model, "position"),
        "difference",
        _direction(F.col("difference")).alias("direction"),
    )


def pair_differences(
    df: DataFrame,
    pairs_df: DataFrame,
    model: LinearModel,
    key: str,
    keep_cols: Sequence[str],
    n: int = N_DIFFERENCES,
) -> DataFrame:
    """Return the features whose contributions differ most for each (``record_a``, ``record_b``) key pair.

    Ties are broken by feature name. ``keep_cols`` lists the columns to pass through from the first record.
    Rows that share a key must be exact duplicates.
    """
    scored_df = df.select(
        key,
        *keep_cols,
        model.probability().alias("risk"),
        model.contributions().alias("parts"),
    )
    scored_df = scored_df.dropDuplicates([key])
    # Force sort-merge joins: contributions compress so well that Spark underestimates their size.
    # Every join input grows with the data, so none is safe to broadcast.
    a_df = scored_df.toDF("record_a", *keep_cols, "risk_a", "parts_a").hint("merge")
    b_df = (
        scored_df.drop(*keep_cols).toDF("record_b", "risk_b", "parts_b").hint("merge")
    )

    def to_entry(diff: Column, position: Column) -> Column:
        diff = F.when(F.abs(diff) < NEGLIGIBLE, 0.0).otherwise(diff)
        return F.struct(
            (-F.abs(diff)).alias("order"),
            position.alias("position"),
            diff.alias("difference"),
        )

    top_diffs = F.slice(
        F.sort_array(
            F.transform(F.zip_with("parts_a", "parts_b", lambda a, b: a - b), to_entry)
        ),
        1,
        n,
    )
    pair_cols = [*keep_cols, "record_a", "record_b", "risk_a", "risk_b"]
    joined_df = pairs_df.join(a_df, "record_a").join(b_df, "record_b")
    return joined_df.select(
        *pair_cols, F.posexplode_outer(top_diffs).alias("rank", "entry")
    ).select(
        *pair_cols,
        (F.col("rank") + 1).alias("feature_rank"),
        _feature_at(model, "entry.position"),
        "entry.difference",
        _direction(F.col("entry.difference")).alias("direction"),
    )


def case_studies(
    df: DataFrame, model: LinearModel, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return numbered, explained cases: the highest-risk labeled records, then a sample of misclassified ones."""
    labeled_df = df.filter(F.col("actual").isin(0, 1))
    misclassified_df = labeled_df.filter(
        predicted(logistic(model.log_odds())) != F.col("actual")
    ).select(key)
    sample = (
        misclassified_df.orderBy(KeyedRandom(key, seed=seed).ticket("case study"))
        .limit(N_WRONG_CASES)
        .collect()
    )
    tags = dict.fromkeys(
        get_highest_risk_keys(labeled_df, model, key, N_RISKIEST_CASES), "top_risk"
    )
    tags |= {row[key]: "wrong_pred" for row in sample}
    cases_df = create_small_df(
        df.sparkSession,
        [(case_no, *case) for case_no, case in enumerate(tags.items(), start=1)],
        f"case_no int, {key} {dict(df.dtypes)[key]}, tag string",
    )
    selected_df = labeled_df.filter(F.col(key).isin(list(tags))).join(
        F.broadcast(cases_df), key
    )
    return with_narratives(
        with_reasons(selected_df, model), mean_risk(labeled_df, model), key
    )
