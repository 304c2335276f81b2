"""DuckDB SQL for fitting the preprocessing parameters."""

from holdfast.queries.shared_sql import MASTER, cells
from holdfast.schemas import BASE_FIELDS, numeric_columns, text_columns

FIT_PREPROCESSING = f"""
    WITH labelled AS (SELECT * FROM {MASTER} WHERE attrition IN ('Yes', 'No'))
    SELECT column_name AS term, column_name AS feature, NULL::VARCHAR AS category, fill_value,
           avg(coalesce(value, fill_value)) AS center,
           coalesce(nullif(stddev_pop(coalesce(value, fill_value)), 0), 1) AS spread, NULL::DOUBLE AS share
    FROM (SELECT *, median(value) OVER (PARTITION BY column_name) AS fill_value
          FROM {cells("labelled", numeric_columns(BASE_FIELDS), "DOUBLE")})
    WHERE fill_value IS NOT NULL
    GROUP BY column_name, fill_value
    UNION ALL
    SELECT column_name || '=' || value, column_name, value, NULL, NULL, NULL, count(*) / (SELECT count(*) FROM labelled)
    FROM {cells("labelled", text_columns(BASE_FIELDS), "VARCHAR")}
    WHERE value IS NOT NULL
    GROUP BY column_name, value
"""
