"""Process a sorted partition in Arrow batches without loading all of it into memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield similarly sized batches in which no key spans two batches. The input must be sorted by ``key``."""
    buffer = []
    for batch in filter(len, batches):
        key_codes = (
            batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
        )
        last_key_start = int(np.argmax(key_codes == key_codes[-1]))
        if last_key_start or (buffer and buffer[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*buffer, batch.slice(0, last_key_start)])
            buffer = []
        buffer.append(batch.slice(last_key_start))
    if buffer:
        yield pa.concat_batches(buffer)
