"""DuckDB SQL for the exact profiling queries."""

from holdfast.queries.shared_sql import RAW, cells, percent
from holdfast.schemas import EMPLOYEE_RAW, numeric_columns, text_columns

_NUMERIC_CELLS = cells(RAW, numeric_columns(EMPLOYEE_RAW)[1:], "DOUBLE", "row_no")
_TEXT_CELLS = f"(SELECT column_name, nullif(value, '') AS value FROM {cells(RAW, text_columns(EMPLOYEE_RAW), 'VARCHAR')})"

PROFILE_NUMERIC_SUMMARY = f"""
    SELECT column_name, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value,
           min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median_value,
           quantile_cont(value, 0.75) AS q3, max(value) AS max_value
    FROM {_NUMERIC_CELLS}
    GROUP BY column_name
"""

PROFILE_TEXT_SUMMARY = f"""
    SELECT column_name, sum(n)::BIGINT AS n_values, count(value) AS n_distinct,
           first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count,
           CASE WHEN count(value) <= 15 THEN coalesce(list(value ORDER BY value) FILTER (n > 0), [])
                END AS distinct_values
    FROM (SELECT column_name, value, count(value) AS n FROM {_TEXT_CELLS} GROUP BY ALL)
    GROUP BY column_name
"""

PROFILE_IQR_OUTLIERS = f"""
    SELECT column_name, lower_bound, upper_bound, count(*) AS n_outliers
    FROM {_NUMERIC_CELLS}
    JOIN (SELECT column_name, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
          FROM ({PROFILE_NUMERIC_SUMMARY})) USING (column_name)
    WHERE value < lower_bound OR value > upper_bound
    GROUP BY ALL
"""

PROFILE_RAW_REPORT = f"""
    WITH counts AS (
        SELECT column_name, 'numeric' AS kind, count(*) AS n_rows, count(*) - count(value) AS missing_count,
               count(DISTINCT value) AS n_distinct
        FROM {_NUMERIC_CELLS} GROUP BY column_name
        UNION ALL
        SELECT column_name, 'text', count(*), count(*) - count(value), count(DISTINCT value)
        FROM {_TEXT_CELLS} GROUP BY column_name
    )
    SELECT column_name, kind, n_rows, missing_count, {percent("missing_count", "n_rows")} AS missing_pct, n_distinct,
           CASE WHEN kind = 'numeric' THEN coalesce(n_outliers, 0) END AS n_outliers
    FROM counts LEFT JOIN ({PROFILE_IQR_OUTLIERS}) USING (column_name)
"""

PROFILE_MISSING_VALUES = f"""
    SELECT column_name, n_rows, missing_count, missing_pct FROM ({PROFILE_RAW_REPORT}) WHERE missing_count > 0
"""

PROFILE_CORRELATION_MATRIX = f"""
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n_pairs,
           if(isnan(corr(a.value, b.value)), NULL, corr(a.value, b.value)) AS correlation
    FROM {_NUMERIC_CELLS} a JOIN {_NUMERIC_CELLS} b ON a.row_no = b.row_no AND a.column_name < b.column_name
    GROUP BY ALL
"""

PROFILE_TOP_CORRELATIONS = f"""
    SELECT (row_number() OVER (ORDER BY abs(correlation) DESC, column_a, column_b))::INT AS pair_rank,
           column_a, column_b, abs(correlation) AS abs_correlation
    FROM ({PROFILE_CORRELATION_MATRIX})
    WHERE abs(correlation) < 1 - 1e-12
    QUALIFY pair_rank <= 10
"""

PROFILE_HISTOGRAMS = f"""
    WITH known AS (
        SELECT * FROM {cells(RAW, ["age", "monthly_income", "years_at_company", "distance_from_home"], "DOUBLE")}
        WHERE value IS NOT NULL
    ), ranges AS (
        SELECT column_name, min(value) AS lo, max(value) AS hi FROM known GROUP BY ALL
    ), counts AS (
        SELECT column_name, CASE WHEN hi = lo THEN 0 ELSE least(floor(30 * (value - lo) / (hi - lo)), 29) END AS bin_no,
               count(*) AS n
        FROM known JOIN ranges USING (column_name) GROUP BY ALL
    ), bins AS (
        SELECT *, unnest(range(CASE WHEN hi = lo THEN 1 ELSE 30 END)) AS bin_no FROM ranges
    )
    SELECT column_name, bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / 30 AS lower_edge,
           lo + (bin_no + 1) * (hi - lo) / 30 AS upper_edge, coalesce(n, 0) AS n_values
    FROM bins LEFT JOIN counts USING (column_name, bin_no)
"""

PROFILE_DUPLICATES = f"""
    SELECT count(*) AS n_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM {RAW})) AS n_exact_duplicates,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT employee_number FROM employee_raw)) AS n_repeated_ids
    FROM employee_raw
"""
