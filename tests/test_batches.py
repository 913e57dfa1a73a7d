"""Tests for rebatching, which lets tasks emit results incrementally without buffering the whole partition."""

import pyarrow as pa
import pytest

from playgauge.functions.batches import rebatch_by_key


@pytest.mark.parametrize("size", [1, 2, 3, 20])
def test_rows_with_same_key_stay_in_one_batch(size):
    keys = [None, None, "", "a", "a", "a", "a", "b", "c", "c"]
    batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(pa.table({"key": keys}).to_batches(size), "key")
    ]
    assert sum(batches, []) == keys and sum(
        len(set(batch_keys)) for batch_keys in batches
    ) == len(set(keys))
