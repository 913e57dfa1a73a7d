"""DuckDB SQL equivalents of the queries in ``ratings``."""

from playgauge.plans.common_sql import DELIVERIES, FEATURE_ROWS, HASH_SPLIT, IS_RATING

_RATED = f"""{FEATURE_ROWS},
    rated AS (
        SELECT review_no, username, product_id, log_hours, {HASH_SPLIT} FROM features WHERE log_hours IS NOT NULL),
    ratings AS (SELECT * FROM rated WHERE {IS_RATING}),
    train AS (SELECT * FROM ratings WHERE side = 'train')"""

_USER_INDEX = """
    SELECT username, count(*) AS n_ratings, row_number() OVER (ORDER BY count(*) DESC, username) - 1 AS user_index
    FROM rated WHERE side = 'train' AND username IS NOT NULL GROUP BY username"""

_PRODUCT_INDEX = """
    SELECT product_id, count(*) AS n_ratings,
        row_number() OVER (ORDER BY count(*) DESC, product_id) - 1 AS product_index
    FROM train GROUP BY product_id"""

USER_INDEX = f"WITH {_RATED} {_USER_INDEX}"

PRODUCT_INDEX = f"WITH {_RATED} {_PRODUCT_INDEX}"

INDEXED_RATINGS = f"""
WITH {_RATED}, users AS ({_USER_INDEX}), products AS ({_PRODUCT_INDEX})
SELECT review_no, side, user_index, product_index, log_hours
FROM ratings JOIN users USING (username) JOIN products USING (product_id)
"""

EXTEND_ID_INDEXES = f"""
WITH {FEATURE_ROWS}, {DELIVERIES},
seen AS (
    SELECT unnest(['user', 'product']) AS axis, unnest([username, product_id]) AS id, in_feed
    FROM (
        SELECT username, product_id, hours, false AS in_feed FROM features
        UNION ALL SELECT username, product_id, hours, true FROM deliveries)
    WHERE hours IS NOT NULL),
counts AS (
    SELECT axis, id, bool_and(in_feed) AS is_new, if(is_new, count(*), count(*) FILTER (NOT in_feed)) AS n
    FROM seen WHERE id IS NOT NULL GROUP BY axis, id)
SELECT axis, id, row_number() OVER (PARTITION BY axis ORDER BY is_new, n DESC, id) - 1 AS id_index, is_new FROM counts
"""

COLD_START_COVERAGE = f"""
WITH {_RATED},
dev AS (
    SELECT log_hours, username IN (SELECT username FROM train) AS known_user,
        product_id IN (SELECT product_id FROM train) AS known_product,
        username IS NULL OR product_id IS NULL AS lacks_id
    FROM rated WHERE side = 'dev'),
statuses(status) AS (VALUES ('missing_id'), ('scored'), ('new_user'), ('new_product'), ('new_both'))
SELECT status, count(log_hours) AS n_reviews, n_reviews / nullif((SELECT count(*) FROM dev), 0) AS share,
    avg(log_hours) AS mean_log_hours
FROM statuses LEFT JOIN dev ON status = CASE
    WHEN lacks_id THEN 'missing_id' WHEN known_user AND known_product THEN 'scored'
    WHEN known_product THEN 'new_user' WHEN known_user THEN 'new_product' ELSE 'new_both' END
GROUP BY status
"""

RATING_MATRIX_PROFILE = f"""
WITH {_RATED},
sides AS (SELECT *, unnest(['user', 'product']) AS axis, unnest([username, product_id]) AS id FROM ratings),
banded AS (SELECT *, pow(2, floor(log2(count(*) OVER (PARTITION BY axis, id))))::BIGINT AS band FROM sides)
SELECT axis, band, count(DISTINCT id) AS n_ids, count(*) AS n_ratings,
    count(DISTINCT (username, product_id)) AS n_pairs, avg(log_hours) AS mean_rating
FROM banded GROUP BY ALL
"""

_SWEEPS = "".join(
    f""",
    products{i} AS MATERIALIZED (
        SELECT product_id, sum(residual - coalesce(user_offset, 0)) / (count(*) + 5) AS product_offset
        FROM centred LEFT JOIN users{i - 1} USING (username) WHERE side = 'train' GROUP BY product_id),
    users{i} AS MATERIALIZED (
        SELECT username, sum(residual - product_offset) / (count(*) + 5) AS user_offset
        FROM centred JOIN products{i} USING (product_id) WHERE side = 'train' GROUP BY username)"""
    for i in range(1, 11)
)

RATING_BIAS_BASELINE = f"""
WITH {_RATED},
centred AS MATERIALIZED (SELECT *, log_hours - (SELECT avg(log_hours) FROM train) AS residual FROM ratings),
users0 AS (SELECT '' AS username, 0::DOUBLE AS user_offset),
products0 AS (SELECT '' AS product_id, 0::DOUBLE AS product_offset){_SWEEPS}
""" + " UNION ALL ".join(
    f"""
    SELECT {i} AS round_no, avg(error * error) FILTER (side = 'train') AS train_mse,
        avg(error * error) FILTER (side = 'dev') AS dev_mse,
        count(*) FILTER (side = 'dev' AND error > 0) AS n_over, count(*) FILTER (side = 'dev' AND error < 0) AS n_under
    FROM (
        SELECT side, coalesce(user_offset, 0) + coalesce(product_offset, 0) - residual AS error
        FROM centred LEFT JOIN users{i} USING (username) LEFT JOIN products{i} USING (product_id))"""
    for i in range(11)
)

CO_REVIEWED_PRODUCTS = """
WITH pairs AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n_users
    FROM (SELECT DISTINCT username, product_id FROM reviews WHERE username IS NOT NULL AND product_id IS NOT NULL))
SELECT a.product_id, row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT AS rank,
    b.product_id AS other_product_id, count(*) AS n_shared_users,
    count(*) / (a.n_users + b.n_users - count(*)) AS overlap
FROM pairs a JOIN pairs b ON a.username = b.username AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.n_users, b.n_users
QUALIFY rank <= 10
"""
