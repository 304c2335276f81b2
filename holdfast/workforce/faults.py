"""Inject known faults into a clean table so that a cleaning job can be scored against ground truth."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.draws import DEFAULT_SEED, KeyedRandom
from holdfast.functions.values import first_match, holds, number, recode
from holdfast.operators.ordering import with_row_number
from holdfast.operators.sampling import ExactSampler
from holdfast.schemas import numeric_columns
from holdfast.sources.workspace import materialize
from holdfast.workforce import enrichment
from holdfast.workforce.enrichment import KEY
from holdfast.workforce.features import is_new_hire

WHOLE_ROW = "ALL"
# Inconsistent and invalid values to inject.
DEPARTMENT_VARIANTS = {
    "Sales": ("sales", "SALES", " Sales"),
    "Research & Development": (
        "R&D",
        "research & development",
        "Research and Development ",
    ),
    "Human Resources": ("human resources", "HR", "Human Resources "),
}
OVER_TIME_ABBREVIATIONS = {"Yes": "Y", "No": "N"}
IMPOSSIBLE_AGES = (5, 12, 130, 145)
INVALID_DATE = "00/00/0000"


@dataclass(frozen=True)
class Fault:
    """A corruption applied to one column in an exact percentage of rows.

    ``damage`` builds the corrupted value. If ``among`` is set, the percentage applies to the rows that match
    it before any injection, rounded down; otherwise it applies to all rows, rounded half to even. If
    ``duplicates`` is set, the sampled rows are left unchanged and corrupted copies are appended.
    """

    issue_type: str
    column: str
    percent: float
    damage: Callable[[KeyedRandom], Column] | None
    among: Callable[[], Column] | None = None
    logs_unchanged: bool = True
    duplicates: bool = False

    def ticket(self, draws: KeyedRandom) -> Column:
        """Return a random sampling key for eligible rows and null for all others."""
        sampling_key = draws.ticket(self.issue_type)
        return F.when(self.among(), sampling_key) if self.among else sampling_key

    def quota(self, n_eligible: int) -> int:
        """Return the number of rows to sample for this fault."""
        exact_size = Fraction(str(self.percent)) / 100 * n_eligible
        return math.floor(exact_size) if self.among else round(exact_size)


def _null_value(_: KeyedRandom) -> Column:
    return F.lit(None)


def _department_variant(draws: KeyedRandom) -> Column:
    spellings = {
        name: draws.choice("variant", (name, *variants))
        for name, variants in DEPARTMENT_VARIANTS.items()
    }
    return recode(F.col("department"), spellings, F.col("department"))


def _abbreviated_over_time(_: KeyedRandom) -> Column:
    return recode(F.col("over_time"), OVER_TIME_ABBREVIATIONS, F.col("over_time"))


def _perturb_income(draws: KeyedRandom) -> Column:
    return F.bround(
        number("monthly_income") * (0.98 + 0.04 * draws.uniform("re-entry"))
    )


MISSING_VALUES = (
    Fault("MCAR", "distance_from_home", 4, _null_value),
    Fault(
        "MAR (conditional on new-hire status)",
        "monthly_income",
        35,
        _null_value,
        among=is_new_hire,
    ),
    Fault(
        "MNAR (conditional on Attrition=Yes)",
        "performance_rating",
        25,
        _null_value,
        among=lambda: F.col("attrition") == "Yes",
    ),
)
CATEGORY_VARIANTS = (
    Fault(
        "categorical inconsistency",
        "department",
        15,
        _department_variant,
        logs_unchanged=False,
    ),
    Fault(
        "categorical inconsistency (abbreviation)",
        "over_time",
        10,
        _abbreviated_over_time,
    ),
    Fault(
        "categorical inconsistency (whitespace)",
        "gender",
        8,
        lambda _: F.concat("gender", F.lit(" ")),
    ),
)
INVALID_DATES = (
    Fault("invalid date string", "hire_date", 1, lambda _: F.lit(INVALID_DATE)),
)
VALUE_ERRORS = (
    Fault(
        "statistical outlier",
        "monthly_income",
        0.5,
        lambda _: number("monthly_income") * 15,
    ),
    Fault(
        "logically impossible value",
        "age",
        0.3,
        lambda draws: draws.choice("age", IMPOSSIBLE_AGES),
    ),
    Fault(
        "referential integrity violation (tenure > plausible working age)",
        "years_at_company",
        0.3,
        lambda _: F.try_add("age", F.lit(5)),
    ),
    Fault(
        "unit mismatch (stored as annual, not monthly)",
        "monthly_income",
        3,
        lambda _: number("monthly_income") * 12,
    ),
)
DUPLICATES = (
    Fault("exact duplicate row inserted", WHOLE_ROW, 1, None, duplicates=True),
    Fault(
        "near-duplicate row (income re-entry drift)",
        "monthly_income",
        1,
        _perturb_income,
        duplicates=True,
    ),
)
ALL_FAULTS = (
    MISSING_VALUES + CATEGORY_VARIANTS + INVALID_DATES + VALUE_ERRORS + DUPLICATES
)


@dataclass(frozen=True)
class Injection:
    """Fault injection result: the rows, with their log entries in a ``faults`` array, and the sample size per fault."""

    rows: DataFrame
    n_chosen: dict[Fault, int]

    def log(self) -> DataFrame:
        """Return one row per injected fault with the employee, column, issue type and previous value."""
        return self.rows.select(KEY, F.inline_outer("faults")).dropna(
            subset="issue_type"
        )

    def stored(self) -> "Injection":
        """Return a materialized copy, so that reading both the rows and the log does not recompute them."""
        return Injection(materialize(self.rows), self.n_chosen)


def _add_duplicate_rows(df: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    """Duplicate rows once per matching condition. ``_copy`` is 0 for originals and ``i`` for the i-th condition."""
    copy_ids = [
        F.when(condition, index) for index, condition in enumerate(conditions, start=1)
    ]
    return df.withColumn("_copy", F.explode(F.array(F.lit(0), *copy_ids))).dropna(
        subset="_copy"
    )


def _apply_fault(
    df: DataFrame,
    fault: Fault,
    is_affected: Column,
    draws: KeyedRandom,
    log_column: str,
) -> DataFrame:
    original, updates = F.lit(None), {}
    if fault.damage:
        original = F.col(fault.column)
        corrupted = fault.damage(draws)
        updates[fault.column] = F.when(is_affected, corrupted).otherwise(original)
        if not fault.logs_unchanged:
            is_affected &= ~corrupted.eqNullSafe(original)
    log_entry = F.struct(
        F.lit(fault.column).alias("column_name"),
        F.lit(fault.issue_type).alias("issue_type"),
        original.cast("string").alias("original_value"),
    )
    return df.withColumns(updates | {log_column: F.when(is_affected, log_entry)})


def inject_faults(
    df: DataFrame,
    faults: Sequence[Fault],
    seed: int = DEFAULT_SEED,
    draw_from: DataFrame | None = None,
) -> Injection:
    """Apply faults sequentially, each to the output of the previous one, sampling rows independently.

    If any fault duplicates rows, ``row_no`` is added, numbering the originals in key order and then the copies.
    Sampling takes several passes; use ``draw_from`` to supply a table with the same rows that is cheaper to scan.
    """
    rng = KeyedRandom(KEY, seed=seed)
    sampler = ExactSampler(
        df if draw_from is None else draw_from,
        {fault: fault.ticket(rng) for fault in faults},
    )
    sample_sizes = {fault: fault.quota(sampler.sizes[fault]) for fault in faults}
    predicates = dict(zip(faults, sampler.winners(sample_sizes.items())))
    log_columns = {fault: f"_log_{index}" for index, fault in enumerate(faults)}
    log_entries = {fault: F.col(name) for fault, name in log_columns.items()}

    copy_ids = {
        fault: copy_id
        for copy_id, fault in enumerate((f for f in faults if f.duplicates), start=1)
    }
    if copy_ids:
        df = with_row_number(
            _add_duplicate_rows(df, [predicates[fault] for fault in copy_ids]),
            ["_copy", KEY],
            "row_no",
        )
        # A duplicate shares its original's key and so receives the same faults; log each fault only once.
        log_entries = {
            fault: F.when(F.col("_copy") == copy_ids.get(fault, 0), e)
            for fault, e in log_entries.items()
        }
        predicates |= {
            fault: F.col("_copy") == copy_id for fault, copy_id in copy_ids.items()
        }

    for fault in faults:
        df = _apply_fault(df, fault, predicates[fault], rng, log_columns[fault])
    logged_df = df.withColumn("faults", F.array_compact(F.array(*log_entries.values())))
    return Injection(logged_df.drop("_copy", *log_columns.values()), sample_sizes)


def generate_faulty_dataset(
    master_df: DataFrame, roster_df: DataFrame, seed: int = DEFAULT_SEED
) -> Injection:
    """Enrich the master export to match the schema of the manually maintained file, then inject all faults."""
    enriched_df = (
        master_df.transform(enrichment.assign_managers, seed)
        .transform(enrichment.donate_categories, roster_df, seed)
        .transform(enrichment.add_hire_dates, seed)
        .transform(enrichment.add_exit_notes, seed)
        .drop("n_managers", "anchor_date", "true_date", "is_leaver")
    )
    return inject_faults(enriched_df, ALL_FAULTS, seed, draw_from=master_df)


def recovery_score(
    log_df: DataFrame,
    cleaned_df: DataFrame,
    ground_truth_df: DataFrame,
    faults: Sequence[Fault] = ALL_FAULTS,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compute the number and rate of logged faults that cleaning recovered, per issue type.

    A duplicate counts as recovered if exactly one row remains, and a value if it matches the ground truth.
    For columns absent from the ground truth, any non-null value counts as recovered.
    """
    corrupted_cols = sorted({fault.column for fault in faults if not fault.duplicates})
    comparable_cols = [
        name for name in corrupted_cols if name in ground_truth_df.columns
    ]
    actual_df = cleaned_df.groupBy(KEY).agg(
        F.count("*").alias("n_left"), F.min(F.struct(*corrupted_cols)).alias("after")
    )
    expected_df = ground_truth_df.select(
        KEY, F.struct(*comparable_cols).alias("before")
    )

    def is_recovered(fault: Fault) -> Column:
        if fault.duplicates:
            return F.col("n_left") == 1
        actual, expected = F.col("after")[fault.column], F.col("before")[fault.column]
        if fault.column not in comparable_cols:
            return actual.isNotNull()
        if fault.column in numeric_columns(ground_truth_df.schema):
            actual, expected = (
                F.nanvl(value.cast("double"), F.lit(None))
                for value in (actual, expected)
            )
            return actual.eqNullSafe(expected) | (F.abs(actual - expected) <= tolerance)
        return actual.eqNullSafe(expected)

    recovered = holds(
        first_match(
            (F.col("issue_type") == f.issue_type, is_recovered(f)) for f in faults
        )
    )
    return (
        log_df.join(actual_df, KEY, "left")
        .join(expected_df, KEY, "left")
        .groupBy("issue_type")
        .agg(F.count("*").alias("n_logged"), F.count_if(recovered).alias("n_recovered"))
        .withColumn("recovery_rate", F.col("n_recovered") / F.col("n_logged"))
    )
