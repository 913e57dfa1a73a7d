"""DuckDB reference query for the majority-class baseline."""

from playgauge.plans.common_sql import LABELLED

MAJORITY_BASELINE = f"""
WITH {LABELLED},
experiments(experiment, fitted, tested) AS (VALUES
    ('main', 'train', 'dev'), ('old_to_new', 'old', 'new'), ('new_to_old', 'new', 'old')),
guesses AS (
    SELECT experiment, tested, count(review_no) AS n_fit, coalesce(avg(label) > 0.5, false)::INT AS predicted_label
    FROM experiments LEFT JOIN labelled ON fitted IN (side, cohort) GROUP BY ALL)
SELECT experiment, n_fit, count(review_no) AS n_test, predicted_label,
    count(*) FILTER (predicted_label > label) AS n_over, count(*) FILTER (predicted_label < label) AS n_under,
    1 - (n_over + n_under) / nullif(n_test, 0) AS accuracy
FROM guesses LEFT JOIN labelled ON tested IN (side, cohort) GROUP BY experiment, n_fit, predicted_label
"""
