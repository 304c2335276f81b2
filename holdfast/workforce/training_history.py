"""Synthetic course records generated from each employee's annual training count."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.draws import DEFAULT_SEED, KeyedRandom
from holdfast.functions.values import first_match, recode
from holdfast.operators.ordering import with_row_number
from holdfast.sources.tables import collect_bounded, create_small_df
from holdfast.workforce.enrichment import KEY, MASTER_AS_OF

MAX_COURSES = 1_000
# Fallback for roles that have no role-specific courses.
DEFAULT_ROLE = "Manager"
# (difficulty, min hours, max hours): by job level, for unlisted levels, and for compliance courses.
LEVEL_WORKLOADS = {
    1: ("Beginner", 2, 4),
    2: ("Intermediate", 3, 5),
    3: ("Intermediate", 4, 6),
    4: ("Advanced", 5, 7),
    5: ("Executive", 6, 8),
}
DEFAULT_WORKLOAD = ("Intermediate", 3, 6)
COMPLIANCE_WORKLOAD = ("Universal", 1, 3)
# (min, max) assessment scores.
FAIL_SCORES = (30, 64)
JUNIOR_SCORES = (65, 95)
SENIOR_SCORES = (75, 100)
HIGHEST_JUNIOR_LEVEL = 2
FAIL_CHANCE = 0.05


def _build_course_pools(catalog: DataFrame) -> dict[str, list[dict]]:
    """Map each role to its role-specific courses plus all compliance courses."""
    courses = (
        collect_bounded(catalog, MAX_COURSES, "The course catalogue")
        .sort_by("course_id")
        .to_pylist()
    )
    roles = {
        course["job_role"] for course in courses if not course["is_compliance"]
    } - {None} | {DEFAULT_ROLE}
    return {
        role: [c for c in courses if c["is_compliance"] or c["job_role"] == role]
        for role in sorted(roles)
    }


def _generate_enrolments(
    employees: DataFrame, pool_sizes: dict[str, int], seed: int
) -> DataFrame:
    """Generate one row per enrolment, with the course's ``pool`` and its index (``slot``) in that pool."""
    role = F.col("job_role")
    n_courses = F.col("training_times_last_year")
    course_no = F.col("course_no")
    pool = F.when(role.isin(*pool_sizes), role).otherwise(DEFAULT_ROLE)
    pool_size = recode(role, pool_sizes, pool_sizes[DEFAULT_ROLE])

    def with_sort_key(slot: Column) -> Column:
        return F.struct(
            KeyedRandom(slot, KEY, seed=seed).ticket("course order"), slot.alias("slot")
        )

    shuffled_slots = F.sort_array(
        F.transform(F.sequence(F.lit(0), pool_size - 1), with_sort_key)
    )["slot"]
    slot_with_replacement = (
        KeyedRandom(course_no, KEY, seed=seed)
        .integer("course", 0, pool_size - 1)
        .cast("int")
    )
    slot = F.when(n_courses <= pool_size, F.get("shuffled", course_no - 1)).otherwise(
        slot_with_replacement
    )
    return (
        employees.filter(n_courses > 0)
        .withColumn("shuffled", shuffled_slots)
        .withColumn("course_no", F.explode(F.sequence(F.lit(1), n_courses)))
        .select(
            KEY,
            "course_no",
            "job_role",
            "job_level",
            pool.alias("pool"),
            slot.alias("slot"),
        )
    )


def _bounds_struct(low: int, high: int) -> Column:
    return F.struct(F.lit(low).alias("low"), F.lit(high).alias("high"))


def _workload_struct(difficulty: str, min_hours: int, max_hours: int) -> Column:
    return F.struct(
        F.lit(difficulty).alias("difficulty"),
        _bounds_struct(min_hours, max_hours).alias("hours"),
    )


def training_history(
    employees: DataFrame,
    catalog: DataFrame,
    as_of: date = MASTER_AS_OF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate one record per course taken by each employee in the year ending on ``as_of``.

    Courses are sampled without replacement unless an employee's training count exceeds their role's pool size.
    """
    pools = _build_course_pools(catalog)
    courses = create_small_df(
        catalog.sparkSession,
        [
            (
                role,
                slot,
                course["course_name"],
                course["course_category"],
                course["is_compliance"],
            )
            for role, pool in pools.items()
            for slot, course in enumerate(pool)
        ],
        "pool string, slot int, course_name string, course_category string, is_compliance boolean",
    )
    enrolments = _generate_enrolments(
        employees, {role: len(pool) for role, pool in pools.items()}, seed
    )
    numbered = with_row_number(enrolments, [KEY, "course_no"], "training_id")
    records = numbered.join(F.broadcast(courses), ["pool", "slot"], "left")

    rng = KeyedRandom("course_no", KEY, seed=seed)
    level = F.col("job_level")
    level_workload = recode(
        level,
        {k: _workload_struct(*w) for k, w in LEVEL_WORKLOADS.items()},
        _workload_struct(*DEFAULT_WORKLOAD),
    )
    workload = F.when(
        F.col("is_compliance"), _workload_struct(*COMPLIANCE_WORKLOAD)
    ).otherwise(level_workload)
    failed = rng.uniform("status") < FAIL_CHANCE
    score_bounds = first_match(
        [
            (failed, _bounds_struct(*FAIL_SCORES)),
            (level <= HIGHEST_JUNIOR_LEVEL, _bounds_struct(*JUNIOR_SCORES)),
        ],
        _bounds_struct(*SENIOR_SCORES),
    )
    end_date = F.lit(as_of)
    days_ago = rng.integer("day", 0, F.datediff(end_date, F.add_months(end_date, -12)))

    def random_int(purpose: str, bounds: Column) -> Column:
        return rng.integer(purpose, bounds["low"], bounds["high"]).cast("int")

    return records.select(
        "training_id",
        KEY,
        "course_no",
        "job_role",
        "job_level",
        "course_name",
        "course_category",
        workload["difficulty"].alias("difficulty"),
        random_int("hours", workload["hours"]).alias("training_hours"),
        F.date_sub(end_date, days_ago.cast("int")).alias("completion_date"),
        random_int("score", score_bounds).alias("assessment_score"),
        F.when(failed, "Fail").otherwise("Pass").alias("status"),
    )
