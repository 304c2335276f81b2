"""DuckDB SQL for the scoring queries, which join model tables to unpivoted records by feature."""

from holdfast.queries.shared_sql import (
    ENGINEERED_COLUMNS_SQL,
    MASTER,
    PREDICTIONS,
    RECORDS,
    UPLOADS,
    cells,
    risk_band,
    cast_columns_sql,
)
from holdfast.schemas import FEATURES, INT, numeric_columns, text_columns


def unpivot_features_sql(table: str, id_column: str) -> str:
    """Unpivot to one row per record and feature: ``id``, ``feature``, and ``number_value`` or ``text_value``."""
    return f"""(
        SELECT {id_column} AS id, column_name AS feature, value AS number_value, NULL::VARCHAR AS text_value
        FROM {cells(table, numeric_columns(FEATURES), "DOUBLE", id_column)}
        UNION ALL
        SELECT {id_column}, column_name, NULL, value FROM {cells(table, text_columns(FEATURES), "VARCHAR", id_column)}
    )"""


def encoded_terms_sql(feature_rows: str) -> str:
    """Build a subquery with the encoded value ``x`` for each record and linear model term."""
    return f"""(
        SELECT *, CASE WHEN kind = 'number' THEN (coalesce(number_value, fill_value) - center) / spread
                       WHEN text_value = category THEN 1 ELSE 0 END AS x
        FROM {feature_rows} JOIN linear_model USING (feature)
    )"""


def linear_scores_sql(feature_rows: str) -> str:
    """Build a subquery that scores each record, returning ``id``, ``log_odds`` and ``risk``."""
    return f"""(
        SELECT *, 1 / (1 + exp(-log_odds)) AS risk
        FROM (SELECT id, sum(weight * x ORDER BY term) + (SELECT weight FROM linear_model WHERE kind = 'intercept')
                         AS log_odds
              FROM {encoded_terms_sql(feature_rows)} GROUP BY id)
    )"""


UNPIVOTED_RECORDS = unpivot_features_sql(RECORDS, "record_id")
_LABEL = "CASE WHEN risk > 0.5 THEN 'Likely to Leave' WHEN risk <= 0.5 THEN 'Likely to Stay' END"

DERIVE_SCORING_RECORDS = f"""
    SELECT batch_row_id, {cast_columns_sql(FEATURES)}
    FROM (SELECT * REPLACE (coalesce(daily_rate, 800) AS daily_rate, coalesce(hourly_rate, 65) AS hourly_rate,
                            coalesce(monthly_rate, 14000) AS monthly_rate,
                            coalesce(hired_on_weekend, 0) AS hired_on_weekend,
                            if(education_field = 'HR', 'Life Sciences', education_field) AS education_field),
                 {ENGINEERED_COLUMNS_SQL}
          FROM {UPLOADS})
"""
_SCORED_UPLOADS = f"""(
    WITH derived AS ({DERIVE_SCORING_RECORDS})
    SELECT * FROM {UPLOADS} JOIN {linear_scores_sql(unpivot_features_sql("derived", "batch_row_id"))} ON id = batch_row_id
)"""

ENCODE_FEATURES = f"""
    SELECT id AS record_id, list(x ORDER BY term) AS encoded FROM {encoded_terms_sql(UNPIVOTED_RECORDS)} GROUP BY id
"""

SCORE_RECORDS_LINEAR = f"""
    SELECT id AS record_id, round(risk, 4) AS probability, (risk > 0.5)::INT AS prediction, {_LABEL} AS label,
           {risk_band("risk")} AS risk_band
    FROM {linear_scores_sql(UNPIVOTED_RECORDS)}
"""

SCORE_RECORDS_FOREST = f"""
    WITH RECURSIVE walk (record_id, node_id) AS (
        SELECT record_id, unnest((SELECT list(node_id) FROM forest_nodes WHERE node_depth = 0)) FROM scoring_records
        UNION ALL
        SELECT record_id,
               CASE WHEN kind = 'number' THEN if(coalesce(number_value, fill_value) <= threshold, left_id, right_id)
                    ELSE if(text_value = category, right_id, left_id) END
        FROM walk JOIN forest_nodes n USING (node_id) JOIN {UNPIVOTED_RECORDS} c ON id = record_id AND c.feature = n.feature
        WHERE kind <> 'leaf'
    )
    SELECT record_id, avg(node_risk) AS probability, (probability > 0.5)::INT AS prediction
    FROM walk JOIN forest_nodes USING (node_id)
    WHERE kind = 'leaf'
    GROUP BY record_id
"""


def _input_problems_sql(feature_rows: str) -> str:
    return f"""(
        SELECT id, feature, text_value, number_value,
               CASE WHEN number_value IS NULL AND text_value IS NULL THEN 'missing'
                    WHEN NOT bool_or(text_value = category) THEN 'unseen_category'
                    WHEN number_value NOT BETWEEN min(train_min) AND max(train_max) THEN 'out_of_range' END AS problem
        FROM {encoded_terms_sql(feature_rows)}
        GROUP BY id, feature, text_value, number_value
        HAVING problem IS NOT NULL
    )"""


SCORING_INPUT_PROBLEMS = f"""
    SELECT id AS record_id, feature, problem, text_value, number_value FROM {_input_problems_sql(UNPIVOTED_RECORDS)}
"""

_VALIDATED_REQUESTS = rf"""
    WITH bodies AS (
        SELECT DISTINCT request_id AS id, sent_at,
               CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS body
        FROM api_requests
    ), fields AS (
        SELECT id, unnest({FEATURES.names}) AS feature, unnest(json_extract(body, {FEATURES.names})) AS field
        FROM bodies WHERE body IS NOT NULL
    ), amounts AS (
        SELECT *, CASE WHEN json_type(field) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                            OR regexp_full_match(field ->> '$', '[+-]?\d+(\.\d+)?')
                       THEN (field ->> '$')::DOUBLE END AS amount
        FROM fields
    ), typed AS (
        SELECT id, feature, feature IN {text_columns(FEATURES)} AS is_text,
               CASE WHEN is_text AND json_type(field) = 'VARCHAR' THEN field ->> '$' END AS text_value,
               CASE WHEN is_text OR NOT isfinite(amount) THEN NULL
                    WHEN amount = floor(amount) OR feature NOT IN {[f.name for f in FEATURES if f.dataType == INT]}
                    THEN amount END AS number_value
        FROM amounts
    ), checked AS (
        SELECT id, sent_at, if(body IS NULL, ['body'], ill_typed) AS malformed, unfamiliar, risk AS model_risk
        FROM bodies
        LEFT JOIN (SELECT id, list(feature ORDER BY feature) AS ill_typed FROM typed
                   WHERE text_value IS NULL AND number_value IS NULL GROUP BY id) USING (id)
        LEFT JOIN (SELECT id, list(feature ORDER BY feature) AS unfamiliar FROM {_input_problems_sql("typed")} GROUP BY id)
            USING (id)
        LEFT JOIN {linear_scores_sql("typed")} USING (id)
    )
"""

SCORE_API_REQUESTS = f"""
    {_VALIDATED_REQUESTS}
    SELECT id AS request_id, if(malformed IS NULL, 'scored', 'rejected') AS status,
           coalesce(malformed, []) AS bad_fields, (risk > 0.5)::INT AS prediction, {_LABEL} AS label,
           round(risk, 4) AS probability
    FROM (SELECT *, if(malformed IS NULL, model_risk, NULL) AS risk FROM checked)
"""

ROUTED_REQUESTS = f"""
    {_VALIDATED_REQUESTS}
    SELECT id AS request_id, sent_at,
           CASE WHEN malformed IS NOT NULL THEN 'rejected' WHEN unfamiliar IS NOT NULL THEN 'quarantined'
                ELSE 'scored' END AS route,
           coalesce(malformed, unfamiliar, []) AS bad_fields,
           if(route = 'scored', round(model_risk, 4), NULL) AS probability,
           if(route = 'scored', (model_risk > 0.5)::INT, NULL) AS prediction
    FROM checked
"""

SCORE_WITH_GUIDANCE = f"""
    SELECT batch_row_id, employee_number, risk AS probability, {_LABEL} AS label, {risk_band("risk")} AS risk_band,
           coalesce(nullif(list_concat(
               if(over_time = 'Yes', ['Overtime Fatigue'], []),
               if(years_at_company <= 1, ['Onboarding Fragility'], []),
               if(job_satisfaction <= 2 OR environment_satisfaction <= 2, ['Satisfaction Friction'], []),
               if(years_since_last_promotion >= 3 AND years_at_company >= 4, ['Career Progression'], [])
           ), []), ['Positive Retention Signals']) AS advice
    FROM {_SCORED_UPLOADS}
"""

LATEST_PREDICTIONS = f"""(
    SELECT * FROM {PREDICTIONS}
    QUALIFY row_number() OVER (PARTITION BY employee_number ORDER BY scored_at DESC, prediction_id DESC) = 1
)"""

TOP_RISK_LIST = f"""
    SELECT *, CASE WHEN risk_rank <= 20 THEN 20 WHEN risk_rank <= 30 THEN 30 ELSE 50 END AS tier
    FROM (SELECT (row_number() OVER (ORDER BY risk_score DESC, employee_number))::INT AS risk_rank, employee_number,
                 risk_score, scored_at
          FROM {LATEST_PREDICTIONS} ANTI JOIN exit_records USING (employee_number))
    WHERE risk_rank <= 50
"""

TEAM_RISK_LISTS = f"""
    SELECT batch_month, manager_id,
           (row_number() OVER (team ORDER BY log_odds DESC, employee_number))::INT AS team_rank,
           employee_number, risk AS probability, count(*) OVER team AS team_size
    FROM (SELECT * FROM {_SCORED_UPLOADS} WHERE employee_number IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY batch_month, employee_number
                                     ORDER BY received_at DESC, batch_row_id DESC) = 1)
    WHERE manager_id IS NOT NULL
    WINDOW team AS (PARTITION BY batch_month, manager_id)
    QUALIFY team_rank <= 5
"""

PAY_REVIEW_LIST = f"""
    SELECT employee_number, job_role, job_level, tenure_bucket, income_per_experience_year,
           quantile_cont(income_per_experience_year, 0.25) OVER peers AS peer_q1,
           median(income_per_experience_year) OVER peers AS peer_median, count(*) OVER peers AS n_peers,
           1 - income_per_experience_year / nullif(peer_median, 0) AS shortfall, n_peers < 20 AS low_confidence
    FROM (SELECT *, {ENGINEERED_COLUMNS_SQL} FROM {MASTER} WHERE attrition IS DISTINCT FROM 'Yes')
    WHERE income_per_experience_year IS NOT NULL
    WINDOW peers AS (PARTITION BY job_role, job_level, tenure_bucket)
    QUALIFY income_per_experience_year < peer_q1
"""
