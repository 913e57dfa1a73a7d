"""DuckDB reference SQL for the outputs of ``rating_streams`` after all input is processed."""

from playgauge.plans.common_sql import (
    DELIVERIES,
    IS_RATING,
    error_metrics_sql,
    factor_predictions_sql,
)

_RATINGS = f"{DELIVERIES}, ratings AS (SELECT * FROM deliveries WHERE {IS_RATING})"

STREAM_LATEST_HOURS = f"""
WITH {_RATINGS}
SELECT username, product_id, count(*) OVER visits AS n_deliveries, first(hours) OVER visits AS first_hours,
    delivery_no, hours, log_hours
FROM ratings WINDOW visits AS (PARTITION BY username, product_id ORDER BY crawled_at, delivery_no)
QUALIFY lead(delivery_no) OVER visits IS NULL
"""

STREAM_DAILY_RATING_ERROR = f"""
WITH {_RATINGS}
SELECT crawl_day, count(*) AS n_ratings, count(prediction) AS n_scored, {error_metrics_sql("log_hours")}
FROM ({factor_predictions_sql("ratings")}) GROUP BY crawl_day
"""
