"""Synthetic columns that extend the master export to the schema of the manually maintained file.

The values are sampled independently of real outcomes, so they carry no information about real people:
ethnicity and manager must never be used as features or audit groups.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import subtract_years
from holdfast.functions.draws import DEFAULT_SEED, KeyedRandom
from holdfast.functions.values import holds, recode
from holdfast.operators.lookup import join_lookup
from holdfast.operators.ordering import running_totals
from holdfast.operators.reshape import value_counts
from holdfast.sources.workspace import checkpoint

KEY = "employee_number"
# Maps each new column to the roster column whose distribution it is sampled from.
SAMPLED_ROSTER_COLUMNS = {
    "race_ethnicity": "race_desc",
    "recruitment_source": "recruitment_source",
}
STAFF_PER_MANAGER, MIN_MANAGERS = 8, 2
MASTER_AS_OF = date(2020, 1, 1)
HIRE_DATE_FORMATS = ("MM/dd/yyyy", "dd-MMM-yyyy", "yyyy-MM-dd", "dd/MM/yy")
INVOLUNTARY_SHARE = 0.2
INVOLUNTARY_NOTES = (
    "post eliminated when two teams merged",
    "let go in the downsizing of the site",
    "duties became redundant after a system change",
)
VOLUNTARY_NOTES = (
    "took an offer from another employer",
    "moved to a different city",
    "went back to full-time study",
    "wanted more time for family",
    "started a business of their own",
)

_MIN_BUCKETS = 1024


def _with_weighted_sample(
    df: DataFrame, intervals_df: DataFrame, col_name: str, rng: KeyedRandom
) -> DataFrame:
    """Assign each row the ``value`` whose cumulative probability interval contains the row's uniform draw.

    The range 0..1 is split into buckets, at least one per value, which turns the range join into an
    equi-join on uniformly distributed keys with about two candidates per row.
    """
    n_buckets = max(intervals_df.count(), _MIN_BUCKETS)
    buckets = F.explode(
        F.sequence(
            F.floor(F.col("_from") * n_buckets), F.floor(F.col("_to") * n_buckets)
        )
    )
    lookup_df = intervals_df.select(
        F.col("value").alias(col_name), "_from", "_to", buckets.alias("_slot")
    )
    draw = rng.uniform(col_name)
    candidates_df = join_lookup(
        df.drop(col_name).withColumn("_slot", F.floor(draw * n_buckets)),
        lookup_df,
        ["_slot"],
    )
    in_interval = (F.col("_from") <= draw) & (draw < F.col("_to"))
    return candidates_df.filter(in_interval | F.col(col_name).isNull()).drop(
        "_slot", "_from", "_to"
    )


def donate_categories(
    df: DataFrame,
    donor: DataFrame,
    seed: int = DEFAULT_SEED,
    columns: Mapping[str, str] = SAMPLED_ROSTER_COLUMNS,
) -> DataFrame:
    """Add categorical columns sampled from the value distributions of the corresponding ``donor`` columns."""
    counts_df = value_counts(
        donor, {name: F.col(source) for name, source in columns.items()}
    )
    intervals_df = running_totals(
        counts_df.dropna(subset="value"), ["column_name"], ["value"], ["n"]
    ).select(
        "column_name",
        "value",
        (F.col("n_before") / F.col("n_total")).alias("_from"),
        ((F.col("n_before") + F.col("n")) / F.col("n_total")).alias("_to"),
    )
    intervals_df = checkpoint(intervals_df)
    for name in columns:
        df = _with_weighted_sample(
            df,
            intervals_df.filter(F.col("column_name") == name),
            name,
            KeyedRandom(KEY, seed=seed),
        )
    return df


def assign_managers(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add the department's ``n_managers`` and a random ``manager_id`` within that department."""
    n_managers = F.greatest(
        F.floor(F.count("*") / STAFF_PER_MANAGER), F.lit(MIN_MANAGERS)
    )
    departments_df = (
        df.dropna(subset="department")
        .groupBy("department")
        .agg(n_managers.alias("n_managers"))
    )
    manager_no = KeyedRandom(KEY, seed=seed).integer("manager", 1, F.col("n_managers"))
    prefix = F.upper(F.substring("department", 1, 3))
    separator = F.when(manager_no < 10, "_0").otherwise("_")
    manager_id = F.concat(F.lit("MGR_"), prefix, separator, manager_no.cast("string"))
    return join_lookup(df, departments_df, ["department"]).withColumn(
        "manager_id", manager_id
    )


def add_hire_dates(
    df: DataFrame, seed: int = DEFAULT_SEED, as_of: date = MASTER_AS_OF
) -> DataFrame:
    """Add a ``true_date`` within the year implied by tenure, and the same date as a randomly formatted ``hire_date``."""
    rng = KeyedRandom(KEY, seed=seed)
    formatted_dates = {
        index: F.date_format("true_date", pattern)
        for index, pattern in enumerate(HIRE_DATE_FORMATS)
    }
    return (
        df.withColumn("anchor_date", subtract_years(as_of, F.col("years_at_company")))
        .withColumn(
            "true_date",
            F.date_add("anchor_date", rng.integer("hire day", 0, 364).cast("int")),
        )
        .withColumn(
            "hire_date",
            recode(
                rng.integer("date format", 0, len(formatted_dates) - 1), formatted_dates
            ),
        )
    )


def add_exit_notes(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``is_leaver`` and, for leavers, random ``termination_notes``, some of which describe layoffs."""
    rng = KeyedRandom(KEY, seed=seed)
    is_leaver = holds(F.col("attrition") == "Yes")
    layoff_note = F.when(
        rng.uniform("exit kind") < INVOLUNTARY_SHARE,
        rng.choice("note", INVOLUNTARY_NOTES),
    )
    note = layoff_note.otherwise(rng.choice("note", VOLUNTARY_NOTES))
    return df.withColumns(
        {"is_leaver": is_leaver, "termination_notes": F.when(is_leaver, note)}
    )
