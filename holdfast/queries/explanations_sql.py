"""The linear model explanation queries in DuckDB SQL."""

from holdfast.queries.scoring_sql import (
    DERIVE_SCORING_RECORDS,
    UNPIVOTED_RECORDS,
    encoded_terms_sql,
    unpivot_features_sql,
    linear_scores_sql,
)
from holdfast.queries.shared_sql import UPLOADS


def _contributions(feature_rows: str) -> str:
    return f"""(
        SELECT id, feature, text_value, number_value, sum(weight * (x - train_mean) ORDER BY term) AS contribution
        FROM {encoded_terms_sql(feature_rows)}
        GROUP BY ALL
    )"""


_CONTRIBUTIONS = _contributions(UNPIVOTED_RECORDS)
_SCORES = linear_scores_sql(UNPIVOTED_RECORDS)

LINEAR_CONTRIBUTIONS = f"""
    SELECT id AS record_id, feature, contribution,
           (SELECT sum(weight * if(kind = 'intercept', 1, train_mean)) FROM linear_model) AS base_value
    FROM {_CONTRIBUTIONS}
"""

GLOBAL_IMPORTANCE = f"""
    SELECT *, (row_number() OVER (ORDER BY mean_abs DESC, feature))::INT AS abs_rank,
           (row_number() OVER (ORDER BY abs(mean_signed) DESC, feature))::INT AS signed_rank,
           if(mean_signed > 0, 'increases risk', 'decreases risk') AS direction
    FROM (SELECT feature, avg(abs(contribution)) AS mean_abs, avg(contribution) AS mean_signed
          FROM {_CONTRIBUTIONS} GROUP BY feature)
    QUALIFY abs_rank <= 15 OR signed_rank <= 15
"""

CONTRIBUTION_DEPENDENCE = f"""
    SELECT feature, text_value, number_value, count(*) AS n_records, min(contribution) AS contribution
    FROM {_CONTRIBUTIONS}
    WHERE feature = (SELECT feature FROM ({GLOBAL_IMPORTANCE}) WHERE abs_rank = 1)
    GROUP BY ALL
"""

TOP_RISK_DRIVERS = f"""
    SELECT id AS record_id,
           (row_number() OVER (PARTITION BY id ORDER BY abs(contribution) DESC, feature))::INT AS feature_rank,
           feature, contribution, if(contribution > 0, 'higher', 'lower') || ' risk contribution' AS direction,
           risk AS risk_score, (risk > 0.5)::INT AS predicted
    FROM {_CONTRIBUTIONS} JOIN {_SCORES} USING (id)
    QUALIFY feature_rank <= 8
"""

RANKING_DIFFERENCE = f"""
    WITH leaders AS (
        SELECT * FROM (SELECT *, row_number() OVER (ORDER BY log_odds DESC, id) AS place FROM {_SCORES})
        JOIN {_CONTRIBUTIONS} USING (id)
        WHERE place <= 2
    )
    SELECT (row_number() OVER (ORDER BY abs(a.contribution - b.contribution) DESC, feature))::INT AS feature_rank,
           a.id AS record_a, b.id AS record_b, a.risk AS risk_a, b.risk AS risk_b, feature,
           a.contribution - b.contribution AS difference,
           if(difference > 0, 'higher', 'lower') || ' risk contribution' AS direction
    FROM leaders a JOIN leaders b USING (feature)
    WHERE a.place = 1 AND b.place = 2
    QUALIFY feature_rank <= 5
"""

EXPLAIN_RECORD_PAIRS = f"""
    WITH derived AS ({DERIVE_SCORING_RECORDS}),
    parts AS {_contributions(unpivot_features_sql("derived", "batch_row_id"))},
    risks AS {linear_scores_sql(unpivot_features_sql("derived", "batch_row_id"))},
    pairs AS (
        SELECT employee_number, batch_month, batch_row_id AS record_a,
               lag(batch_row_id) OVER (PARTITION BY employee_number ORDER BY batch_month) AS record_b
        FROM (SELECT * FROM {UPLOADS} WHERE employee_number IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY batch_month, employee_number
                                         ORDER BY received_at DESC, batch_row_id DESC) = 1)
    ),
    gaps AS (
        SELECT pairs.*, a.feature, if(abs(a.contribution - b.contribution) < 1e-12, 0, a.contribution - b.contribution)
                                   AS difference
        FROM pairs JOIN parts a ON a.id = record_a JOIN parts b ON b.id = record_b AND b.feature = a.feature
    )
    SELECT employee_number, batch_month, record_a, record_b, a.risk AS risk_a, b.risk AS risk_b,
           (row_number() OVER (PARTITION BY record_a ORDER BY abs(difference) DESC, feature))::INT AS feature_rank,
           feature, difference, if(difference > 0, 'higher', 'lower') || ' risk contribution' AS direction
    FROM gaps JOIN risks a ON a.id = record_a JOIN risks b ON b.id = record_b
    QUALIFY feature_rank <= 5
"""
