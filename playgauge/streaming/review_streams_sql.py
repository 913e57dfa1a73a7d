"""DuckDB reference SQL for the outputs of ``review_streams`` after all input is processed."""

from playgauge.plans.common_sql import (
    DELIVERIES,
    FEATURE_LIST,
    FEATURE_NAMES,
    model_predictions_sql,
)

STREAM_SCORE_REVIEWS = f"""
WITH {DELIVERIES}
SELECT delivery_no, model_name, username, product_id, prediction FROM ({model_predictions_sql("deliveries")})
"""

STREAM_FEATURE_DRIFT = f"""
WITH {DELIVERIES},
observed AS (
    SELECT crawl_day, model_name, unnest({FEATURE_NAMES}) AS feature, unnest([{FEATURE_LIST}]) AS x,
        unnest(fills) AS fill, unnest(spreads) AS spread
    FROM deliveries, saved_models)
SELECT crawl_day, model_name, feature, count(x) AS n_present, count(*) - count(x) AS n_missing, avg(x) AS mean_value,
    min(x) AS min_value, max(x) AS max_value, stddev_pop(x) AS std_value, (avg(x) - fill) / spread AS shift
FROM observed GROUP BY crawl_day, model_name, feature, fill, spread
"""
