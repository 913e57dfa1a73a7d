"""DuckDB SQL equivalents of the scoring queries in ``saved_factors``."""

from playgauge.plans.common_sql import (
    FEATURE_ROWS,
    IS_RATING,
    error_metrics_sql,
    factor_predictions_sql,
)

SCORE_REQUESTED_PAIRS = f"""
SELECT DISTINCT request_no, username, product_id, prediction AS log_prediction,
    pow(2, prediction) - 1 AS predicted_hours
FROM ({factor_predictions_sql("score_requests")}) WHERE prediction IS NOT NULL
"""

FACTOR_ERRORS_BY_ACTIVITY = f"""
WITH {FEATURE_ROWS},
banded AS (
    SELECT *, pow(10, floor(log10(count(*) OVER (PARTITION BY username))))::BIGINT AS user_band,
        pow(10, floor(log10(count(*) OVER (PARTITION BY product_id))))::BIGINT AS product_band
    FROM features WHERE {IS_RATING})
SELECT user_band, product_band, count(*) AS n_ratings, count(prediction) AS n_scored, {error_metrics_sql("log_hours")}
FROM ({factor_predictions_sql("banded")}) GROUP BY ALL
"""
