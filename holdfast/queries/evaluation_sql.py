"""The model evaluation queries in DuckDB SQL."""

from holdfast.queries.cleaning_sql import DEDUP_KEEP_FIRST
from holdfast.queries.shared_sql import (
    PRIMARY_TEST_SCORES,
    TEST_SCORES,
    cells,
    is_involuntary,
    score_metrics_sql,
)

_METRICS = score_metrics_sql(TEST_SCORES, "stage, model_name")
_METRIC_NAMES = ["accuracy", "precision", "recall", "f1", "roc_auc"] + [
    f"{metric}_at_{k}" for metric in ("precision", "recall") for k in (20, 30, 50)
]

CONFUSION_METRICS = f"SELECT stage, model_name, tp, fp, fn, tn, accuracy, precision, recall, f1 FROM {_METRICS}"
ROC_AUC_EXACT = (
    f"SELECT stage, model_name, n_positive, n_negative, roc_auc FROM {_METRICS}"
)

PRECISION_RECALL_AT_K = f"""
    SELECT stage, model_name, k, hits, hits / k AS precision_at_k, hits / nullif(n_positive, 0) AS recall_at_k
    FROM (SELECT *, unnest([20, 30, 50]) AS k, unnest([hits_20, hits_30, hits_50]) AS hits FROM {_METRICS})
"""

BASELINE_VS_TUNED_COMPARISON = f"""
    WITH metrics AS {_METRICS}
    SELECT model_name, b.accuracy AS baseline_accuracy, t.accuracy AS tuned_accuracy,
           b.roc_auc AS baseline_roc_auc, t.roc_auc AS tuned_roc_auc,
           b.precision_at_20 AS baseline_precision_at_20, t.precision_at_20 AS tuned_precision_at_20,
           t.roc_auc - b.roc_auc AS roc_auc_improvement
    FROM metrics b JOIN metrics t USING (model_name)
    WHERE b.stage = 'baseline' AND t.stage = 'tuned'
"""

SELECT_AND_PROMOTE = f"""
    SELECT stage || '_' || model_name AS run_name, stage, model_name, roc_auc, roc_auc >= 0.7 AS promoted
    FROM {_METRICS}
    WHERE roc_auc IS NOT NULL
    ORDER BY roc_auc DESC, stage, list_position(['logistic', 'tree', 'forest', 'boosted'], model_name) NULLS LAST,
             model_name
    LIMIT 1
"""

LOG_RUN_METRICS = f"""
    SELECT stage, model_name, column_name AS metric, value AS metric_value
    FROM {cells(_METRICS, _METRIC_NAMES, "DOUBLE", "stage, model_name")}
"""

OVERVIEW_KPIS = f"""
    WITH quality AS {score_metrics_sql(PRIMARY_TEST_SCORES, "stage")}
    SELECT count(*) AS headcount,
           count(*) FILTER (attrition = 'Yes' AND NOT {is_involuntary("termination_notes")}) AS n_voluntary,
           count(*) FILTER (attrition = 'Yes') - n_voluntary AS n_involuntary,
           (n_voluntary + n_involuntary) / nullif(headcount, 0) AS turnover_rate,
           n_voluntary / nullif(headcount, 0) AS voluntary_turnover_rate,
           (SELECT roc_auc FROM quality) AS roc_auc,
           coalesce((SELECT precision_at_20 FROM quality), 0) AS precision_at_20
    FROM ({DEDUP_KEEP_FIRST})
"""
