"""The fairness audit queries in DuckDB SQL."""

from holdfast.queries.shared_sql import TEST_SCORES, cells

_GROUP_RATES = f"""(
    SELECT stage, model_name, column_name AS sensitive_attribute, value AS group_value, count(*) AS n_in_group,
           avg(((risk_score > 0.5) = (actual = 1))::INT) AS accuracy, avg((risk_score > 0.5)::INT) AS selection_rate,
           coalesce(avg((risk_score > 0.5)::INT) FILTER (actual = 1), 0) AS tpr,
           coalesce(avg((risk_score > 0.5)::INT) FILTER (actual = 0), 0) AS fpr
    FROM {cells(TEST_SCORES, ["gender", "marital_status", "age_group"], "VARCHAR", "*")}
    GROUP BY ALL
)"""

FAIRNESS_AUDIT = f"""
    SELECT sensitive_attribute, group_value, n_in_group, n_in_group < 20 AS low_confidence, accuracy, selection_rate,
           max(selection_rate) OVER peers - min(selection_rate) OVER peers AS demographic_parity_difference,
           greatest(max(tpr) OVER peers - min(tpr) OVER peers, max(fpr) OVER peers - min(fpr) OVER peers)
               AS equalized_odds_difference
    FROM {_GROUP_RATES}
    WHERE stage = 'tuned' AND model_name = 'logistic' AND group_value IS NOT NULL
    WINDOW peers AS (PARTITION BY sensitive_attribute)
"""

FAIRNESS_GAPS_BY_CANDIDATE = f"""
    SELECT stage, model_name, sensitive_attribute, count(*) FILTER (is_large) AS n_groups,
           count(group_value) - n_groups AS n_small_groups,
           max(selection_rate) FILTER (is_large) - min(selection_rate) FILTER (is_large)
               AS demographic_parity_difference,
           max(tpr) FILTER (is_large) - min(tpr) FILTER (is_large) AS tpr_gap,
           max(fpr) FILTER (is_large) - min(fpr) FILTER (is_large) AS fpr_gap,
           greatest(tpr_gap, fpr_gap) AS equalized_odds_difference
    FROM (SELECT *, group_value IS NOT NULL AND n_in_group >= 20 AS is_large FROM {_GROUP_RATES})
    GROUP BY stage, model_name, sensitive_attribute
"""

GROUP_REWEIGHING = """
    SELECT employee_number, marital_status,
           if(marital_status IS NULL, 1, count(marital_status) OVER () / count(DISTINCT marital_status) OVER ()
                                         / count(*) OVER (PARTITION BY marital_status)) AS sample_weight
    FROM employee_master
    WHERE attrition IN ('Yes', 'No')
"""
