"""DuckDB SQL for the monitoring queries. Each stream's final output is expressed as a batch query."""

from holdfast.queries.scoring_sql import LATEST_PREDICTIONS, ROUTED_REQUESTS
from holdfast.queries.shared_sql import (
    AGE_GROUP,
    DRIFT_STATUS,
    MASTER,
    PREDICTIONS,
    UPLOADS,
    cells,
    is_involuntary,
    percent,
    risk_band,
    score_metrics_sql,
)
from holdfast.schemas import BASE_FIELDS

_KEY_FEATURES = ["monthly_income", "total_working_years", "years_at_company"]
_FEATURES = [*_KEY_FEATURES, "age", "distance_from_home", "years_in_current_role"]


def _summary(table: str, prefix: str, group_by: str = "") -> str:
    return f"""(
        SELECT column_name AS feature, count(value) AS {prefix}_count, avg(value) AS {prefix}_mean,
               min(value) AS {prefix}_min, quantile_cont(value, 0.25) AS {prefix}_q1, median(value) AS {prefix}_median,
               quantile_cont(value, 0.75) AS {prefix}_q3, max(value) AS {prefix}_max, {group_by}
        FROM {cells(table, _FEATURES, "DOUBLE", group_by)}
        GROUP BY ALL
    )"""


_DRIFT_COMPARISON = f"""(
    SELECT *, CASE WHEN reference_mean <> 0 THEN abs(batch_mean - reference_mean) / abs(reference_mean)
                   ELSE abs(batch_mean * reference_mean) END AS relative_drift, {DRIFT_STATUS} AS status
    FROM {_summary(UPLOADS, "batch", "batch_month")} LEFT JOIN {_summary(MASTER, "reference")} USING (feature)
)"""

DRIFT_REPORT = f"SELECT batch_month, feature, reference_mean, batch_mean, relative_drift, status FROM {_DRIFT_COMPARISON}"

FIVE_NUMBER_COMPARISON = f"""
    SELECT batch_month, feature, reference_min, reference_q1, reference_median, reference_q3, reference_max,
           batch_min, batch_q1, batch_median, batch_q3, batch_max
    FROM {_DRIFT_COMPARISON}
"""

VALIDATE_INCOMING_BATCHES = f"""
    SELECT *, n_failed = 0 AS passed, max(n_failed) OVER (PARTITION BY batch_month) = 0 AS batch_passed
    FROM (SELECT batch_month,
                 unnest(['not_null', 'unique', 'value_range_16_to_80', 'value_range_0_to_50000', 'value_range_0_to_60',
                         'values_in_set_yes_no']) AS check_name,
                 unnest(['employee_number', 'employee_number', 'age', 'monthly_income', 'years_at_company',
                         'over_time']) AS column_name,
                 n_rows - unnest(n_sound) AS n_failed
          FROM (SELECT batch_month, count(*) AS n_rows,
                       [count(employee_number), count(DISTINCT [employee_number]),
                        count(*) FILTER (age BETWEEN 16 AND 80), count(*) FILTER (monthly_income BETWEEN 0 AND 50000),
                        count(*) FILTER (years_at_company BETWEEN 0 AND 60),
                        count(*) FILTER (over_time IN ('Yes', 'No'))] AS n_sound
                FROM {UPLOADS} GROUP BY batch_month))
"""

_EXITS = f"""(
    SELECT employee_number, exit_date, {is_involuntary("exit_notes")} AS is_involuntary
    FROM exit_records
    WHERE employee_number IS NOT NULL AND exit_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_number ORDER BY recorded_at DESC, exit_id DESC) = 1
)"""

TURNOVER_DRIFT = f"""
    SELECT month_start, headcount, count(exit_date) AS n_exits, count(*) FILTER (NOT is_involuntary) AS n_voluntary,
           12 * n_exits / nullif(headcount, 0) AS annual_rate, abs(annual_rate - 0.161) / 0.161 AS relative_drift,
           {DRIFT_STATUS} AS status
    FROM (SELECT date_trunc('month', batch_month)::DATE AS month_start, count(DISTINCT employee_number) AS headcount
          FROM employee_batches GROUP BY 1)
    LEFT JOIN {_EXITS} ON date_trunc('month', exit_date) = month_start
    GROUP BY month_start, headcount
"""

_OUTCOMES = f"""(
    SELECT month_start, employee_number, risk_score, (exit_date IS NOT NULL)::INT AS actual
    FROM (SELECT *, date_trunc('month', scored_at)::DATE AS month_start FROM {PREDICTIONS}
          QUALIFY row_number() OVER (PARTITION BY month_start, employee_number
                                     ORDER BY scored_at DESC, prediction_id DESC) = 1)
    LEFT JOIN {_EXITS} USING (employee_number)
    WHERE NOT coalesce(is_involuntary OR exit_date < scored_at::DATE, false)
)"""

PERFORMANCE_DECAY = f"""
    SELECT month_start, n_positive + n_negative AS n_scored, n_positive, roc_auc, precision_at_20, precision_at_50
    FROM {score_metrics_sql(_OUTCOMES, "month_start")}
"""

STREAM_SCORE_REQUESTS = ROUTED_REQUESTS

STREAM_MONTHLY_DRIFT = f"""
    SELECT batch_month, feature, batch_count AS n_values, reference_mean, batch_mean, relative_drift, status
    FROM {_DRIFT_COMPARISON}
    WHERE feature IN {_KEY_FEATURES}
"""

STREAM_MISSING_RATES = f"""
    SELECT batch_month, column_name, count(*) AS n_rows, count(*) - count(nullif(value, '')) AS missing_count,
           {percent("missing_count", "n_rows")} AS missing_pct
    FROM {cells(UPLOADS, BASE_FIELDS.names, "VARCHAR", "batch_month")}
    GROUP BY batch_month, column_name
    HAVING missing_count > 0
"""

STREAM_CURRENT_RISK = f"""
    SELECT employee_number, prediction_id, scored_at, risk_score, {risk_band("risk_score")} AS risk_band
    FROM {LATEST_PREDICTIONS}
"""

_SCORED_EMPLOYEES = f"(SELECT *, {AGE_GROUP} AS age_group FROM {PREDICTIONS} JOIN employee_master USING (employee_number))"

STREAM_SELECTION_RATES = f"""
    SELECT *, max(selection_rate) OVER peers - min(selection_rate) OVER peers AS demographic_parity_difference
    FROM (SELECT date_trunc('month', scored_at)::DATE AS month_start, column_name AS sensitive_attribute,
                 value AS group_value, count(*) AS n_scores, count(*) FILTER (risk_score > 0.5) AS n_flagged,
                 n_flagged / n_scores AS selection_rate, n_scores < 20 AS low_confidence
          FROM {cells(_SCORED_EMPLOYEES, ["gender", "marital_status", "age_group"], "VARCHAR", "scored_at, risk_score")}
          WHERE value IS NOT NULL
          GROUP BY 1, 2, 3)
    WINDOW peers AS (PARTITION BY month_start, sensitive_attribute)
"""

MONITOR_PRODUCTION_MODEL = f"""
    WITH checks AS ({VALIDATE_INCOMING_BATCHES}), drift AS {_DRIFT_COMPARISON}, turnover AS ({TURNOVER_DRIFT}),
         decay AS ({PERFORMANCE_DECAY})
    SELECT month_start, n_rows, n_missing, n_failed_checks, feature_status, drifted_features, annual_rate,
           status AS turnover_status, roc_auc, precision_at_20, precision_at_50,
           [alert FOR alert IN [if(feature_status = 'High Drift Alert', 'feature_drift', NULL),
                                if(status = 'High Drift Alert', 'target_drift', NULL),
                                if(roc_auc < 0.7, 'performance_decay', NULL),
                                if(n_failed_checks > 0, 'data_integrity', NULL)] IF alert IS NOT NULL] AS alerts
    FROM (SELECT batch_month AS month_start, count(DISTINCT batch_row_id) AS n_rows,
                 count(*) FILTER (coalesce(value, '') = '') AS n_missing
          FROM {cells(UPLOADS, BASE_FIELDS.names, "VARCHAR", "batch_month, batch_row_id")} GROUP BY 1)
    JOIN (SELECT batch_month AS month_start, (count(*) FILTER (NOT passed))::INT AS n_failed_checks
          FROM checks GROUP BY 1) USING (month_start)
    JOIN (SELECT batch_month AS month_start, min(status) AS feature_status,
                 coalesce(list(feature ORDER BY feature) FILTER (status <> 'Stable'), []) AS drifted_features
          FROM drift WHERE feature IN {tuple(_KEY_FEATURES)} GROUP BY 1) USING (month_start)
    JOIN turnover USING (month_start)
    LEFT JOIN decay USING (month_start)
"""
