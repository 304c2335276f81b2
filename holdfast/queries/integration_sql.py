"""DuckDB SQL for the schema alignment queries."""

from holdfast.queries.shared_sql import (
    MASTER,
    SATISFACTION,
    WHITESPACE_PATTERN,
    cells,
    nan_to_null_sql,
)

_DEPARTMENT_CATEGORY = """
    CASE WHEN regexp_matches(lower(department), 'research|engineering|it/is|software|production') THEN 'Technical'
         WHEN regexp_matches(lower(department), 'sales|admin|hr|human resources') THEN 'Sales_Admin'
         WHEN department IS NOT NULL THEN 'Support' END
"""


def _years_since(date_column: str) -> str:
    return rf"""
        CASE WHEN regexp_full_match({date_column}, '\d\d?/\d\d?/\d\d')
             THEN round((DATE '2019-01-01' - try_strptime({date_column}, '%m/%d/%y')::DATE) / 365.25)::INT END
    """


ALIGN_MASTER_SOURCE = f"""
    SELECT 'master_' || employee_number AS employee_id, 'master' AS source_dataset, gender, marital_status, age,
           monthly_income, years_at_company AS tenure_years,
           (CASE attrition WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END)::DOUBLE AS attrition_label,
           CASE over_time WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS overtime_flag,
           {_DEPARTMENT_CATEGORY} AS department_category,
           CASE performance_rating WHEN 1 THEN 'Low' WHEN 2 THEN 'Good' WHEN 3 THEN 'Excellent'
                WHEN 4 THEN 'Outstanding' END AS performance_rating,
           {SATISFACTION} AS satisfaction_score, NULL::VARCHAR AS race_ethnicity, NULL::VARCHAR AS manager_id,
           NULL::VARCHAR AS recruitment_source, NULL::INT AS special_projects_count, num_companies_worked,
           training_times_last_year, distance_from_home
    FROM {MASTER}
"""

ALIGN_ROSTER_SOURCE = f"""
    SELECT 'roster_' || emp_id AS employee_id, 'roster' AS source_dataset,
           CASE regexp_replace(sex, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g') WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female'
                END AS gender,
           marital_desc AS marital_status, {_years_since("dob")} AS age, salary AS monthly_income,
           {_years_since("date_of_hire")} AS tenure_years,
           CASE WHEN regexp_matches(lower(term_reason), 'layoff|downsizing') THEN NULL ELSE termd::DOUBLE
                END AS attrition_label,
           NULL::INT AS overtime_flag, {_DEPARTMENT_CATEGORY} AS department_category,
           CASE performance_score WHEN 'PIP' THEN 'Low' WHEN 'Needs Improvement' THEN 'Low'
                WHEN 'Fully Meets' THEN 'Good' WHEN 'Exceeds' THEN 'Excellent' END AS performance_rating,
           (list_avg([engagement_survey, emp_satisfaction]) - 1) / 4 AS satisfaction_score,
           race_desc AS race_ethnicity, manager_id::VARCHAR AS manager_id, recruitment_source,
           special_projects_count, NULL::INT AS num_companies_worked, NULL::INT AS training_times_last_year,
           NULL::INT AS distance_from_home
    FROM {nan_to_null_sql("staff_roster")}
"""

COMBINE_HR_SOURCES = f"{ALIGN_MASTER_SOURCE} UNION ALL {ALIGN_ROSTER_SOURCE}"

_CATEGORIES = [
    "race_desc",
    "recruitment_source",
    "department",
    "marital_desc",
    "performance_score",
]
CATEGORY_FREQUENCIES = f"""
    SELECT column_name, value AS category, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
    FROM {cells("staff_roster", _CATEGORIES, "VARCHAR")}
    WHERE value IS NOT NULL
    GROUP BY column_name, value
"""
