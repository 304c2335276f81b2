"""The cleaning queries in DuckDB SQL. Each step is a subquery over the previous step's output."""

from holdfast import schemas
from holdfast.queries.shared_sql import (
    ENGINEERED_COLUMNS_SQL,
    RAW,
    WHITESPACE_PATTERN,
    cells,
    is_involuntary,
    cast_columns_sql,
)


def _title_case(expr: str) -> str:
    stripped = f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"
    tokens = rf"regexp_extract_all({stripped}, '(?s)[\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|.')"
    return f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '')"


def _standardize_categories(table: str) -> str:
    return f"""(
        SELECT * REPLACE (
                   CASE {_title_case("department")} WHEN 'R&D' THEN 'Research & Development'
                        WHEN 'Research And Development' THEN 'Research & Development'
                        WHEN 'Hr' THEN 'Human Resources' ELSE {_title_case("department")} END AS department,
                   {_title_case("gender")} AS gender,
                   CASE over_time WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' ELSE over_time END AS over_time)
        FROM {table}
    )"""


def _parse_hire_dates(table: str) -> str:
    return rf"""(
        SELECT * EXCLUDE (hire_date, written, layout, hired), hired AS hire_date, dayname(hired) AS hire_day_of_week,
               (isodow(hired) >= 6)::INT AS hired_on_weekend
        FROM (SELECT *, regexp_replace(hire_date, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g') AS written,
                     regexp_replace(regexp_replace(written, '\d{{4}}', 'Y'), '\d\d?', 'n', 'g') AS layout,
                     CASE WHEN layout = 'Y-n-n' THEN try_strptime(written, '%Y-%m-%d')
                          WHEN regexp_full_match(layout, 'n-[A-Za-z]{{3}}-Y') THEN try_strptime(written, '%d-%b-%Y')
                          WHEN layout = 'n/n/Y' THEN try_strptime(written, ['%m/%d/%Y', '%d/%m/%Y'])
                          WHEN layout = 'n/n/n' THEN try_strptime(written, ['%m/%d/%y', '%d/%m/%y'])
                     END::DATE AS hired
              FROM {table})
    )"""


def _repair_age_tenure(table: str) -> str:
    return f"""(
        SELECT * REPLACE (new_age AS age,
                          CASE WHEN tenure_repaired THEN new_age - 16 ELSE years_at_company END AS years_at_company)
        FROM (SELECT *, coalesce(years_at_company > new_age - 16, false) AS tenure_repaired
              FROM (SELECT *, NOT coalesce(age BETWEEN 16 AND 80, false) AS age_repaired,
                           CASE WHEN age_repaired THEN median(age::DOUBLE) FILTER (age BETWEEN 16 AND 80) OVER ()
                                ELSE age END AS new_age
                    FROM {table}))
    )"""


_LEVEL_MEDIAN = """
    CASE WHEN job_level IS NULL THEN median(monthly_income) OVER ()
         ELSE median(monthly_income) OVER (PARTITION BY job_level) END
"""


def _repair_income(table: str) -> str:
    return f"""(
        SELECT * REPLACE (CASE repair WHEN 'annual' THEN monthly_income / 12 WHEN 'capped' THEN 3 * level_median
                               ELSE monthly_income END AS monthly_income)
        FROM (SELECT *, CASE WHEN NOT coalesce(monthly_income > 6 * level_median, false) THEN 'none'
                             WHEN monthly_income / 12 BETWEEN 0.3 * level_median AND 3 * level_median THEN 'annual'
                             ELSE 'capped' END AS repair
              FROM (SELECT *, {_LEVEL_MEDIAN} AS level_median FROM {table}))
    )"""


def _filled(table: str) -> str:
    return f"""(
        WITH gappy AS {table}
        SELECT * REPLACE (
                   coalesce(distance_from_home, median(distance_from_home::DOUBLE) OVER ()) AS distance_from_home,
                   coalesce(monthly_income, {_LEVEL_MEDIAN}) AS monthly_income,
                   coalesce(performance_rating, (SELECT performance_rating FROM gappy GROUP BY 1
                                                 ORDER BY count(performance_rating) DESC, 1 LIMIT 1)
                   ) AS performance_rating),
               (performance_rating IS NULL)::INT AS performance_rating_was_missing
        FROM gappy
    )"""


def _label_exits(table: str) -> str:
    return f"""(
        SELECT *, CASE WHEN attrition IS DISTINCT FROM 'Yes' THEN 'Active'
                       WHEN {is_involuntary("termination_notes")} THEN 'Involuntary'
                       ELSE 'Voluntary' END AS termination_type,
               (CASE WHEN termination_type = 'Voluntary' THEN 1 WHEN attrition = 'No' THEN 0 END)::DOUBLE
                   AS attrition_label_voluntary_only
        FROM {table}
    )"""


DEDUP_KEEP_FIRST = f"SELECT * FROM {RAW} QUALIFY row_no = min(row_no) OVER (PARTITION BY employee_number)"
STANDARDIZE_CATEGORIES = (
    f"SELECT row_no, department, gender, over_time FROM {_standardize_categories(RAW)}"
)
PARSE_HIRE_DATES = f"SELECT row_no, hire_date, hire_day_of_week, hired_on_weekend FROM {_parse_hire_dates(RAW)}"
REPAIR_AGE_TENURE = f"SELECT row_no, age, years_at_company, age_repaired, tenure_repaired FROM {_repair_age_tenure(RAW)}"
REPAIR_INCOME_UNITS = (
    f"SELECT row_no, level_median, monthly_income, repair FROM {_repair_income(RAW)}"
)
IMPUTE_BY_MECHANISM = f"""
    SELECT row_no, distance_from_home, monthly_income, performance_rating, performance_rating_was_missing
    FROM {_filled(RAW)}
"""
ENGINEER_FEATURES = f"SELECT row_no, {ENGINEERED_COLUMNS_SQL} FROM {RAW}"
LABEL_VOLUNTARY_EXITS = f"SELECT row_no, termination_type, attrition_label_voluntary_only FROM {_label_exits(RAW)}"

_REPAIRED = _filled(
    _repair_income(
        _repair_age_tenure(
            _parse_hire_dates(_standardize_categories(f"({DEDUP_KEEP_FIRST})"))
        )
    )
)
_CLEANED = _label_exits(f"(SELECT *, {ENGINEERED_COLUMNS_SQL} FROM {_REPAIRED})")

CLEAN_EMPLOYEE_TABLE = (
    f"SELECT {cast_columns_sql(schemas.EMPLOYEE_CLEANED)} FROM {_CLEANED}"
)

PREPARE_MODELING_TABLE = f"""
    SELECT row_no, attrition_label_voluntary_only::INT AS label, {cast_columns_sql(schemas.CLEANED_FEATURES)}
    FROM {_CLEANED}
    WHERE attrition_label_voluntary_only IS NOT NULL
"""

CLEANING_AUDIT_COUNTS = f"""
    UNPIVOT (
        SELECT (SELECT count(*) FROM employee_raw) AS rows_in,
               (SELECT count(*) FROM employee_raw) - count(*) AS duplicates_removed,
               count(*) AS rows_out,
               count(*) FILTER (was.department IS DISTINCT FROM now.department) AS department_changed,
               count(*) FILTER (was.gender IS DISTINCT FROM now.gender) AS gender_changed,
               count(*) FILTER (was.over_time IS DISTINCT FROM now.over_time) AS over_time_changed,
               count(*) - count(now.hire_date) AS dates_unparsed,
               count(*) FILTER (age_repaired) AS ages_repaired,
               count(*) FILTER (tenure_repaired) AS tenures_repaired,
               count(*) FILTER (repair = 'annual') AS incomes_annual,
               count(*) FILTER (repair = 'capped') AS incomes_capped,
               count(now.distance_from_home) - count(was.distance_from_home) AS distances_filled,
               count(now.monthly_income) - count(was.monthly_income) AS incomes_filled,
               count(now.performance_rating) - count(was.performance_rating) AS ratings_filled
        FROM {_REPAIRED} now JOIN {RAW} was USING (row_no)
    ) ON COLUMNS(*) INTO NAME step_name VALUE n_rows
"""


def _flag_missing_values(table: str, columns: list[str]) -> str:
    unpivoted = cells(
        table, [column for column in columns if column != "row_no"], "VARCHAR", "row_no"
    )
    return f"(SELECT row_no, column_name, coalesce(value, '') = '' AS is_gap FROM {unpivoted})"


PUBLISH_DATA_QUALITY_REPORT = f"""
    SELECT column_name, sum(was.is_gap::INT)::BIGINT AS missing_raw,
           sum(was.is_gap::INT * (now.is_gap IS NOT NULL)::INT)::BIGINT AS missing_kept,
           sum(was.is_gap::INT * (1 - now.is_gap::INT))::BIGINT AS n_filled,
           sum((1 - was.is_gap::INT) * now.is_gap::INT)::BIGINT AS n_emptied,
           sum(now.is_gap::INT)::BIGINT AS missing_after
    FROM {_flag_missing_values(RAW, schemas.EMPLOYEE_RAW.names)} was
    FULL JOIN {_flag_missing_values(_CLEANED, schemas.EMPLOYEE_CLEANED.names)} now USING (row_no, column_name)
    GROUP BY column_name
    HAVING greatest(missing_raw, missing_after) > 0
"""


def _range_check(column: str, low: int, high: int) -> str:
    return f"""
        SELECT 'value_range_{low}_to_{high}', '{column}',
               count(*) - count(*) FILTER ({column} BETWEEN {low} AND {high}), min({column}), max({column}), NULL
        FROM checked
    """


def _set_check(check_name: str, column: str, allowed_values: tuple[str, ...]) -> str:
    return f"""
        SELECT '{check_name}', '{column}', count(*) - count(*) FILTER ({column} IN {allowed_values}), NULL, NULL,
               coalesce(list_sort(list_distinct(list({column}))), []) FROM checked
    """


VALIDATE_EMPLOYEE_TABLE = f"""
    WITH checked AS {_label_exits(RAW)},
    results (check_name, column_name, n_failed, min_value, max_value, found_values) AS (
        SELECT 'not_null', 'employee_number', count(*) - count(employee_number), NULL::DOUBLE, NULL::DOUBLE,
               NULL::VARCHAR[] FROM checked
        UNION ALL
        SELECT 'unique', 'employee_number', count(*) - count(DISTINCT [employee_number]), NULL, NULL, NULL FROM checked
        UNION ALL {_range_check("age", 16, 80)}
        UNION ALL {_range_check("monthly_income", 0, 50000)}
        UNION ALL {_range_check("years_at_company", 0, 60)}
        UNION ALL {_set_check("values_in_set_yes_no", "attrition", ("Yes", "No"))}
        UNION ALL {_set_check("values_in_set_yes_no", "over_time", ("Yes", "No"))}
        UNION ALL {_set_check("values_in_set", "termination_type", ("Active", "Voluntary", "Involuntary"))}
    )
    SELECT check_name, column_name, n_failed = 0 AS passed, n_failed, min_value, max_value, found_values FROM results
"""
