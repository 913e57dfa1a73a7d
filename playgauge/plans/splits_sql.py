"""DuckDB SQL equivalents of the queries in ``splits``."""

from playgauge.plans.common_sql import (
    HASH_SPLIT,
    LABELLED,
    POSITIONAL_SIDE,
    SPLIT_THEN_DROP,
    bucket,
)

POSITIONAL_SPLIT = f"""
SELECT review_no, row_number() OVER (ORDER BY review_no) - 1 AS row_position, {POSITIONAL_SIDE} FROM reviews
"""

SPLIT_ORDER_COMPARISON = f"""
WITH {SPLIT_THEN_DROP},
both_sides AS (SELECT *, {POSITIONAL_SIDE} FROM (SELECT review_no, hours, side AS cut_first FROM sides)),
sets(method, side) AS (VALUES
    ('split_then_drop', 'train'), ('split_then_drop', 'dev'), ('drop_then_split', 'train'), ('drop_then_split', 'dev'))
SELECT method, sets.side, count(review_no) AS n_rows, min(review_no) AS first_review_no,
    max(review_no) AS last_review_no, avg(hours) AS mean_hours, count(*) FILTER (cut_first <> b.side) AS n_moved
FROM sets LEFT JOIN both_sides b ON sets.side = if(method = 'split_then_drop', cut_first, b.side) GROUP BY ALL
"""

CONTIGUOUS_FOLDS = f"""
WITH {SPLIT_THEN_DROP},
folds AS (SELECT review_no, (ntile(5) OVER (ORDER BY review_no) - 1)::INT AS fold FROM sides WHERE side = 'train')
SELECT *, count(*) OVER (PARTITION BY fold) AS fold_size FROM folds
"""

HASH_SAMPLE_SPLIT = f"""
SELECT review_no, {bucket("s")} AS sample_bucket, {bucket("t")} AS split_bucket, {HASH_SPLIT}
FROM reviews WHERE isfinite(hours) AND sample_bucket < 20
"""

MEDIAN_LABELS = (
    f"WITH {LABELLED} SELECT review_no, side, threshold, label FROM labelled"
)

OUTLIER_TRIM = f"""
WITH {SPLIT_THEN_DROP}
SELECT * FROM (
    SELECT review_no, side, hours, (SELECT quantile_cont(hours, 0.9) FROM sides WHERE side = 'train') AS threshold
    FROM sides)
WHERE side = 'dev' OR hours <= threshold
"""

YEAR_COHORT_PROFILE = f"""
WITH {LABELLED}
SELECT cohort, count(*) AS n_reviews, count(*) FILTER (side = 'train') AS n_from_train,
    count(DISTINCT username) AS n_users, count(DISTINCT product_id) AS n_products,
    median(hours) AS median_hours, avg(label) AS share_high
FROM labelled GROUP BY cohort
"""
