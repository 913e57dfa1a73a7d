"""DuckDB SQL equivalents of the queries in ``quality``."""

from playgauge.plans.common_sql import FEATURE_ROWS

YEAR_PREFIX_COUNTS = f"""
WITH {FEATURE_ROWS}
SELECT try_cast(regexp_extract(date, '^[0-9]{{4}}') AS INT) AS prefix_year,
    count(*) AS n_reviews, count(*) - count(year) AS n_invalid_dates
FROM features GROUP BY ALL
"""

REVIEW_VALIDATION = f"""
WITH {FEATURE_ROWS},
checked AS (
    SELECT review_no,
        [f.hours IS NULL, f.hours <= -1, r.username IS NULL, r.product_id IS NULL, r.text IS NULL,
         r.early_access IS NULL, r.date IS NULL, r.date IS NOT NULL AND year IS NULL] AS fails
    FROM reviews r JOIN features f USING (review_no)),
rules(place, rule) AS (VALUES
    (1, 'hours_missing'), (2, 'hours_no_log'), (3, 'username_null'), (4, 'product_id_null'), (5, 'text_null'),
    (6, 'early_access_null'), (7, 'date_null'), (8, 'date_invalid'), (9, 'any'))
SELECT rule, count(review_no) AS n_failed, n_failed / nullif((SELECT count(*) FROM reviews), 0) AS share_failed,
    min(review_no) AS first_review_no
FROM rules LEFT JOIN checked ON if(rule = 'any', list_bool_or(fails), fails[place]) GROUP BY rule
"""
