"""DuckDB reference queries for the ``features`` module."""

from itertools import combinations

from playgauge.plans.common_sql import (
    DROP_THEN_SPLIT,
    FEATURE_LIST,
    FEATURE_ROWS,
    SPLIT_THEN_DROP,
)

_FEATURES = FEATURE_LIST.split(", ")

REVIEW_FEATURES = f"WITH {FEATURE_ROWS} SELECT review_no, {FEATURE_LIST}, year, hours, log_hours FROM features"

FEATURE_STATISTICS = f"WITH {SPLIT_THEN_DROP}" + " UNION ALL ".join(
    f"""
    SELECT '{x}' AS feature, count({x}) AS n_present, count(*) - count({x}) AS n_missing, avg({x}) AS mean_value,
        min({x}) AS min_value, max({x}) AS max_value, stddev_pop(coalesce({x}, fill)) AS std_filled
    FROM (SELECT {x}, avg({x}) OVER () AS fill FROM sides WHERE side = 'train')"""
    for x in _FEATURES
)

FEATURE_CORRELATIONS = f"WITH {FEATURE_ROWS}" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS n_rows,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM features WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations([*_FEATURES, "hours", "log_hours"], 2)
)

_ON_TRAIN = "FILTER (side = 'train') OVER ()"
_FILLED = ", ".join(f"coalesce({x}, avg({x}) {_ON_TRAIN}) AS {x}" for x in _FEATURES)
_MIN_MAX = ", ".join(
    f"({x} - min({x}) {_ON_TRAIN}) / if(min({x}) {_ON_TRAIN} = max({x}) {_ON_TRAIN}, 1,"
    f" max({x}) {_ON_TRAIN} - min({x}) {_ON_TRAIN}) AS {x}"
    for x in _FEATURES
)
_STANDARD = ", ".join(
    f"({x} - avg({x}) {_ON_TRAIN}) / if(min({x}) {_ON_TRAIN} = max({x}) {_ON_TRAIN}, 1,"
    f" stddev_pop({x}) {_ON_TRAIN}) AS {x}"
    for x in _FEATURES
)

MINMAX_SCALED_FEATURES = f"""
WITH {DROP_THEN_SPLIT} SELECT review_no, side, {_MIN_MAX} FROM (SELECT review_no, side, {_FILLED} FROM sides)
"""

STANDARDIZED_FEATURES = f"""
WITH {SPLIT_THEN_DROP} SELECT review_no, side, {_STANDARD} FROM (SELECT review_no, side, {_FILLED} FROM sides)
"""

COHORT_FEATURE_DRIFT = f"WITH {FEATURE_ROWS}" + " UNION ALL ".join(f"""
    SELECT '{x}' AS variable, count(old) AS n_old, count(new) AS n_new, avg(old) AS mean_old, avg(new) AS mean_new,
        max(gap) AS max_gap
    FROM (
        SELECT old, new, abs(count(old) OVER (ORDER BY x) / nullif(count(old) OVER (), 0)
            - count(new) OVER (ORDER BY x) / nullif(count(new) OVER (), 0)) AS gap
        FROM (
            SELECT {x} AS x, if(cohort = 'old', x, NULL) AS old, if(cohort = 'new', x, NULL) AS new
            FROM features WHERE hours IS NOT NULL))""" for x in [*_FEATURES, "hours"])
