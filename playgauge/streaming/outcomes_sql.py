"""DuckDB reference SQL for the output of the ``outcomes`` stream after all input is processed."""

from playgauge.plans.common_sql import DELIVERIES, IS_RATING, factor_predictions_sql

STREAM_REQUEST_OUTCOMES = f"""
WITH {DELIVERIES}, ratings AS (SELECT * FROM deliveries WHERE {IS_RATING}),
requests AS (SELECT DISTINCT * FROM score_requests)
SELECT request_no, delivery_no, log_hours, prediction AS log_prediction
FROM requests JOIN ({factor_predictions_sql("ratings")}) USING (username, product_id)
WHERE epoch_us(crawled_at) - epoch_us(requested_at) BETWEEN 0 AND 168 * 3600000000
"""
