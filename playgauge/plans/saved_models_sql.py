"""DuckDB SQL equivalents of the queries in ``saved_models``."""

from playgauge.plans.common_sql import (
    DELIVERIES,
    FEATURE_ROWS,
    error_metrics_sql,
    model_predictions_sql,
)

_SCORED = f"{FEATURE_ROWS}, scored AS ({model_predictions_sql('features')})"
_CLASSIFIED = f"""{_SCORED},
    classified AS (SELECT *, hours > threshold AS high FROM scored WHERE target = 'high_hours' AND hours IS NOT NULL)"""

SCORE_SAVED_MODELS = f"""
WITH {_SCORED}
SELECT review_no, model_name, prediction, if(target = 'high_hours', (z > 0)::INT, NULL) AS predicted_label FROM scored
"""

SELECT_BEST_ESTIMATOR = f"""
WITH {DELIVERIES}, scored AS ({model_predictions_sql("deliveries")})
SELECT *, row_number() OVER (ORDER BY mse, model_name) = 1 AS is_lowest_mse
FROM (
    SELECT model_name, count(*) AS n_test, {error_metrics_sql("hours")}
    FROM scored WHERE target <> 'high_hours' AND hours IS NOT NULL GROUP BY model_name)
"""

SAVED_MODEL_ERRORS_BY_PRODUCT = f"""
WITH {_SCORED}
SELECT model_name, product_id, n_reviews, mse, mean_error, n_over, n_under
FROM (
    SELECT model_name, product_id, count(*) AS n_reviews, avg(prediction - hours) AS mean_error,
        {error_metrics_sql("hours")}
    FROM scored WHERE target <> 'high_hours' AND hours IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
"""

SAVED_CLASSIFIER_AUC = f"""
WITH {_CLASSIFIED},
members AS (SELECT model_name, unnest(['all', cohort]) AS cohort, z, high FROM classified),
ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS middle_rank
    FROM members WHERE cohort <> 'undated' WINDOW by_score AS (PARTITION BY model_name, cohort ORDER BY z))
SELECT model_name, cohort, count(*) FILTER (high) AS n_high, count(*) FILTER (NOT high) AS n_low,
    (sum(middle_rank) FILTER (high) - n_high * (n_high + 1) / 2) / nullif(n_high * n_low, 0) AS auc
FROM ranked GROUP BY model_name, cohort
"""

SAVED_CLASSIFIER_CUTOFFS = f"""
WITH {_CLASSIFIED},
cutoffs AS (
    SELECT model_name, unnest(range(1, 100))::INT AS cutoff_percent FROM saved_models WHERE target = 'high_hours'),
flags AS (SELECT *, prediction > cutoff_percent / 100 AS flagged FROM cutoffs LEFT JOIN classified USING (model_name))
SELECT model_name, cutoff_percent, count(*) FILTER (flagged) AS n_flagged,
    count(*) FILTER (flagged AND NOT high) AS n_over, count(*) FILTER (high AND NOT flagged) AS n_under,
    avg((flagged = high)::INT) AS accuracy
FROM flags GROUP BY ALL
"""
