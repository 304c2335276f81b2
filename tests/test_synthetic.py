import math
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from holdfast import schemas
from holdfast.plans import synthetic as jobs
from holdfast.queries import synthetic
from holdfast.sources.tables import load, read_csv, table_path
from holdfast.workforce import enrichment, faults
from holdfast.workforce.training_history import training_history
from tests.support import read_csv_parts, to_pandas, stored, df_from_dicts

KEY = "employee_number"


@pytest.fixture
def master(awkward_dir) -> pd.DataFrame:
    return stored(awkward_dir, "employee_master", KEY)


def hits(faulty_df: pd.DataFrame, fault_specs) -> list[pd.Series]:
    return [
        faulty_df.issue_types.map(lambda types, fault=fault: fault.issue_type in types)
        for fault in fault_specs
    ]


def assert_values_equal(actual: pd.Series, expected: pd.Series) -> None:
    assert ((actual == expected) | (actual.isna() & expected.isna())).all()


def test_quotas_round_half_to_even():
    assert [faults.INVALID_DATES[0].quota(n) for n in (49, 50, 150, 250)] == [
        0,
        0,
        2,
        2,
    ]
    assert [faults.VALUE_ERRORS[1].quota(n) for n in (500, 1500)] == [2, 4]


def test_injects_missing_values_into_exact_number_of_eligible_rows(
    spark, awkward_dir, master
):
    faulty_df = to_pandas(synthetic.inject_missing_values(spark, awkward_dir), KEY)
    mcar_mask, new_hire_mask, leaver_mask = hits(faulty_df, faults.MISSING_VALUES)
    is_new = master.years_at_company <= 1
    has_left = master.attrition == "Yes"
    assert mcar_mask.sum() == round(len(master) * 0.04)
    assert (
        new_hire_mask.sum()
        == (new_hire_mask & is_new).sum()
        == is_new.sum() * 35 // 100
    )
    assert leaver_mask.sum() == (leaver_mask & has_left).sum() == has_left.sum() // 4
    assert_values_equal(
        faulty_df.distance_from_home, master.distance_from_home.mask(mcar_mask)
    )
    assert_values_equal(
        faulty_df.monthly_income, master.monthly_income.mask(new_hire_mask)
    )
    assert_values_equal(
        faulty_df.performance_rating, master.performance_rating.mask(leaver_mask)
    )


def test_injects_category_variants(spark, awkward_dir, master):
    faulty_df = to_pandas(synthetic.inject_category_variants(spark, awkward_dir), KEY)
    is_respelled, is_abbreviated, is_padded = hits(faulty_df, faults.CATEGORY_VARIANTS)
    assert_values_equal(
        is_respelled, faulty_df.department.fillna("") != master.department.fillna("")
    )
    assert 0 < is_respelled.sum() < round(len(master) * 0.15)
    assert (is_abbreviated.sum(), is_padded.sum()) == (
        round(len(master) * 0.1),
        round(len(master) * 0.08),
    )
    abbreviations = master.over_time.replace({"Yes": "Y", "No": "N"})
    assert_values_equal(
        faulty_df.over_time, master.over_time.mask(is_abbreviated, abbreviations)
    )
    assert_values_equal(
        faulty_df.gender, master.gender.mask(is_padded, master.gender + " ")
    )


def test_value_errors_are_applied_cumulatively(spark, medium_dir):
    master = stored(medium_dir, "employee_master", KEY)
    faulty_df = to_pandas(synthetic.inject_value_errors(spark, medium_dir), KEY)
    is_outlier, has_invalid_age, has_invalid_tenure, is_annual = masks = hits(
        faulty_df, faults.VALUE_ERRORS
    )
    assert [mask.sum() for mask in masks] == [
        round(len(master) * rate) for rate in (0.005, 0.003, 0.003, 0.03)
    ]
    assert_values_equal(
        faulty_df.monthly_income,
        master.monthly_income * (1 + 14 * is_outlier) * (1 + 11 * is_annual),
    )
    assert faulty_df.age[has_invalid_age].isin([5, 12, 130, 145]).all()
    assert_values_equal(faulty_df.age[~has_invalid_age], master.age[~has_invalid_age])
    assert_values_equal(
        faulty_df.years_at_company,
        master.years_at_company.mask(has_invalid_tenure, faulty_df.age + 5),
    )


def test_hire_dates_match_true_date_in_one_of_four_formats(spark, medium_dir):
    tenure = stored(medium_dir, "employee_master", KEY).years_at_company
    dates_df = to_pandas(synthetic.inject_mixed_hire_dates(spark, medium_dir), KEY)
    assert (
        dates_df.is_invalid.sum()
        == (dates_df.hire_date == "00/00/0000").sum()
        == round(len(dates_df) / 100)
    )
    assert_values_equal(dates_df.true_date.isna(), tenure.isna())
    seen_formats = set()
    for row in dates_df[~dates_df.is_invalid].dropna().itertuples():
        assert row.anchor_date == date(2020, 1, 1) - timedelta(
            round(tenure[row.Index] * 365.25)
        )
        assert 0 <= (row.true_date - row.anchor_date).days <= 364
        formatted_dates = [
            row.true_date.strftime(fmt)
            for fmt in ("%m/%d/%Y", "%d-%b-%Y", "%Y-%m-%d", "%d/%m/%y")
        ]
        seen_formats.add(formatted_dates.index(row.hire_date))
    assert len(seen_formats) == 4


def test_duplicates_are_appended_after_unchanged_originals(
    spark, awkward_dir, master, many_partitions
):
    faulty_df = to_pandas(synthetic.inject_duplicate_rows(spark, awkward_dir), "row_no")
    n, k = len(master), round(len(master) / 100)
    assert list(faulty_df.index) == list(range(1, n + 2 * k + 1))
    exact_type, near_type = (fault.issue_type for fault in faults.DUPLICATES)
    assert (
        list(faulty_df.pop("issue_type"))
        == [None] * n + [exact_type] * k + [near_type] * k
    )
    faulty_df = faulty_df.set_index(KEY)
    pd.testing.assert_frame_equal(faulty_df[:n], master)
    pd.testing.assert_frame_equal(faulty_df[n:-k], master.loc[faulty_df.index[n:-k]])
    original_income = master.monthly_income[faulty_df.index[-k:]]
    assert not (
        (faulty_df.monthly_income[-k:] - original_income).abs()
        > original_income * 0.02 + 0.5
    ).any()


def test_sampled_categories_match_high_cardinality_donor_distribution(
    spark, many_partitions
):
    category = F.when(F.col("id") % 3 == 0, "common").when(
        F.col("id") % 3 == 1, F.col("id").cast("string")
    )
    donor_df = spark.range(9000).select(
        category.alias("race_desc"),
        F.lit(None).cast("string").alias("recruitment_source"),
    )
    enriched_df = to_pandas(
        enrichment.donate_categories(spark.range(20_000).toDF(KEY), donor_df), KEY
    )
    assert list(enriched_df.index) == list(range(20_000))
    assert (
        enriched_df.race_ethnicity.notna().all()
        and enriched_df.recruitment_source.isna().all()
    )
    assert (enriched_df.race_ethnicity == "common").mean() == pytest.approx(
        0.5, abs=0.015
    )
    assert enriched_df.race_ethnicity.nunique() == pytest.approx(
        3000 * (1 - math.exp(-10_000 / 3000)), rel=0.02
    )


def test_manager_ids_are_zero_padded_without_truncation(spark):
    department = F.when(F.col("id") < 1000, "Sales").when(F.col("id") < 1003, "it")
    employees_df = spark.range(1005).select(
        F.col("id").alias(KEY), department.alias("department")
    )
    assigned_df = to_pandas(enrichment.assign_managers(employees_df), KEY)
    assert set(assigned_df.manager_id[:1000]) == {
        f"MGR_SAL_{i:02d}" for i in range(1, 126)
    }
    assert set(assigned_df.manager_id[1000:1003]) <= {"MGR_IT_01", "MGR_IT_02"}
    assert assigned_df[1003:].isna().all(axis=None)


def test_one_in_five_exit_notes_indicates_layoff(spark, medium_dir):
    notes_df = to_pandas(synthetic.add_exit_notes(spark, medium_dir), KEY)
    assert_values_equal(
        notes_df.termination_notes.notna(),
        stored(medium_dir, "employee_master", KEY).attrition == "Yes",
    )
    is_layoff = notes_df.termination_notes.dropna().str.contains(
        "eliminated|downsizing|redundant"
    )
    assert abs(is_layoff.sum() - len(is_layoff) / 5) < 2 * math.sqrt(len(is_layoff))
    assert notes_df.termination_notes.nunique() == 8


def test_faulty_file_matches_fault_log(spark, awkward_dir, master, tmp_path):
    source_paths = table_path(awkward_dir, "employee_master"), table_path(
        awkward_dir, "staff_roster"
    )
    counts_df = to_pandas(
        jobs.build_faulty_file(spark, *source_paths, str(tmp_path)), "issue_type"
    )
    faulty_df = to_pandas(
        read_csv(spark, str(tmp_path / jobs.FAULTY_TABLE), schemas.EMPLOYEE_RAW),
        "row_no",
    )
    log_df = pd.read_parquet(tmp_path / jobs.FAULT_LOG)
    n, k = len(master), round(len(master) / 100)
    assert (
        len(counts_df) == 13
        and len(faulty_df) == n + 2 * k
        and len(log_df) == counts_df.n_logged.sum()
    )
    assert list(counts_df.index[counts_df.n_logged != counts_df.n_chosen]) == [
        "categorical inconsistency"
    ]
    originals_df = faulty_df[:n].set_index(KEY)
    duplicates_df = faulty_df[n : n + k].set_index(KEY)
    pd.testing.assert_frame_equal(duplicates_df, originals_df.loc[duplicates_df.index])
    logged_distances = (
        log_df[log_df.issue_type == "MCAR"].set_index(KEY).original_value.astype(float)
    )
    assert_values_equal(
        originals_df.distance_from_home.fillna(logged_distances),
        master.distance_from_home,
    )
    missing_counts = (
        read_csv_parts(tmp_path / jobs.MISSING_REPORT)
        .set_index("column_name")
        .missing_count
    )
    assert missing_counts.drop("row_no").to_dict() == faulty_df.isna().sum().to_dict()

    repartitioned_df = load(spark, awkward_dir, "employee_master").repartition(3)
    assert_values_equal(
        to_pandas(
            faults.inject_faults(repartitioned_df, faults.VALUE_ERRORS).rows, KEY
        ).age,
        originals_df.age,
    )


def test_cleaning_fixes_duplicates_and_category_variants_but_not_invalid_dates(
    spark, small_dir
):
    rates = to_pandas(
        synthetic.fault_recovery_score(spark, small_dir), "issue_type"
    ).recovery_rate
    assert all(
        rates[fault.issue_type] == 1
        for fault in faults.DUPLICATES + faults.CATEGORY_VARIANTS
    )
    assert rates["invalid date string"] == rates["statistical outlier"] == 0
    assert rates["unit mismatch (stored as annual, not monthly)"] > 0.7


def test_training_history_respects_roles_levels_and_counts(
    spark, small_dir, many_partitions
):
    records = [
        {
            KEY: 7 * i,
            "job_role": role,
            "job_level": level,
            "training_times_last_year": count,
        }
        for i, (role, level, count) in enumerate(
            (role, level, count)
            for role in ("Sales Executive", "Astronaut", None)
            for level in (1, 2, 3, 4, 5, 6, None)
            for count in (None, -1, 0, 1, 5, 12, 13, 40)
        )
    ]
    employees_df = df_from_dicts(spark, schemas.EMPLOYEE_MASTER, records)
    catalog_df = load(spark, small_dir, "course_catalog")
    history_df = to_pandas(training_history(employees_df, catalog_df), "training_id")
    expected = [
        (record[KEY], i + 1)
        for record in records
        for i in range(record["training_times_last_year"] or 0)
    ]
    assert list(zip(history_df[KEY], history_df.course_no)) == expected
    assert list(history_df.index) == list(range(1, len(expected) + 1))
    assert history_df.equals(
        to_pandas(
            training_history(employees_df.repartition(3), catalog_df), "training_id"
        )
    )

    courses_df = stored(small_dir, "course_catalog", "course_name")
    workloads = {
        1: ("Beginner", 2, 4),
        2: ("Intermediate", 3, 5),
        3: ("Intermediate", 4, 6),
        4: ("Advanced", 5, 7),
    }
    workloads |= {5: ("Executive", 6, 8), "compliance": ("Universal", 1, 3)}
    for row in history_df.itertuples():
        course = courses_df.loc[row.course_name]
        role = row.job_role if row.job_role == "Sales Executive" else "Manager"
        assert course.is_compliance or course.job_role == role
        difficulty, low, high = workloads.get(
            "compliance" if course.is_compliance else row.job_level,
            ("Intermediate", 3, 6),
        )
        assert row.difficulty == difficulty and low <= row.training_hours <= high
        low, high = (
            (30, 64)
            if row.status == "Fail"
            else (65, 95) if row.job_level <= 2 else (75, 100)
        )
        assert low <= row.assessment_score <= high
        assert date(2019, 1, 1) <= row.completion_date <= date(2020, 1, 1)
    course_counts_df = (
        history_df.groupby(KEY).course_name.agg(["size", "nunique"]).query("size <= 12")
    )
    assert (course_counts_df["size"] == course_counts_df["nunique"]).all()
    assert (history_df.status == "Fail").mean() == pytest.approx(0.05, abs=0.02)
