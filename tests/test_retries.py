"""Results do not change when tasks fail partway and are retried, or when cached data is evicted."""

from pyspark import TaskContext

from playgauge.models import offsets
from playgauge.operators.features import read_ratings
from playgauge.operators.indexing import PRODUCT, USER, build_index, with_indexes
from playgauge.operators.splits import sample_at_random
from playgauge.sources.outputs import publish
from tests.support import assert_same_rows, collect_rows


def inject_task_failures(df):
    """Wrap ``df`` so that each non-empty task fails after its first batch, then reverses its batches on retry."""

    def fail_first_attempt(batches):
        batches = list(batches)
        if batches and TaskContext.get().attemptNumber() == 0:
            yield batches[0]
            raise OSError("made-up loss of an executor")
        yield from reversed(batches)

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_sampling_indexing_salting_and_writing_tolerate_task_retries(
    spark, odd_dir, as_if_large, tmp_path
):
    def publish_indexed_sample(ratings):
        train = sample_at_random(ratings, "review_no", sample_percent=60).train
        return publish(
            with_indexes(train, build_index(train, USER), build_index(train, PRODUCT)),
            str(tmp_path),
        )

    ratings = read_ratings(spark, odd_dir)
    expected = collect_rows(publish_indexed_sample(ratings))
    assert len(expected) > 200
    assert_same_rows(publish_indexed_sample(inject_task_failures(ratings)), expected)
    assert_same_rows(publish(inject_task_failures(ratings), str(tmp_path)), ratings)


def test_fit_offsets_recomputes_ratings_after_cache_eviction(
    spark, odd_dir, monkeypatch
):
    ratings = read_ratings(spark, odd_dir)
    materialize = offsets.materialize
    expected = offsets.fit_offsets(ratings, n_sweeps=2)

    def materialize_and_clear_cache(df):
        materialized_df = materialize(df)
        spark.catalog.clearCache()
        return materialized_df

    monkeypatch.setattr(offsets, "materialize", materialize_and_clear_cache)
    assert_same_rows(offsets.fit_offsets(ratings, n_sweeps=2).users, expected.users)
