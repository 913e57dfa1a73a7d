"""Tests that every query expressible in SQL returns the same result as its reference SQL."""

import pytest

from playgauge.plans import (
    classifier,
    classifier_sql,
    features,
    features_sql,
    feed_merge,
    feed_merge_sql,
    quality,
    quality_sql,
    ratings,
    ratings_sql,
    saved_factors,
    saved_factors_sql,
    saved_models,
    saved_models_sql,
    splits,
    splits_sql,
)
from playgauge.streaming import (
    outcomes,
    outcomes_sql,
    rating_streams,
    rating_streams_sql,
    review_streams,
    review_streams_sql,
)
from tests.support import assert_matches_sql

MODULES = [
    (classifier, classifier_sql),
    (features, features_sql),
    (feed_merge, feed_merge_sql),
    (quality, quality_sql),
    (ratings, ratings_sql),
    (saved_factors, saved_factors_sql),
    (saved_models, saved_models_sql),
    (splits, splits_sql),
    (outcomes, outcomes_sql),
    (rating_streams, rating_streams_sql),
    (review_streams, review_streams_sql),
]

# Each SQL constant is named after its query function, in uppercase.
STATEMENTS = {
    query: getattr(sql_module, name.upper())
    for query_module, sql_module in MODULES
    for name, query in vars(query_module).items()
    if callable(query)
    and query.__module__ == query_module.__name__
    and hasattr(sql_module, name.upper())
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, STATEMENTS[query])
