"""Bucketing expressions for sampling rows and binning counts.

Sampling hashes the row number instead of calling ``rand()``, so each row's value is stable across
task retries, changes in table layout and appends.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    length,
    lit,
    md5,
    rpad,
    shiftrightunsigned,
    substring,
    xxhash64,
)

SAMPLE_PERCENT = 20
TRAIN_PERCENT = 80
SEED = 42


def _percent_bucket(salt: str, key: str) -> Column:
    digest = md5(concat(lit(salt), col(key).cast("string")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("long") % 100).cast("int")


def sample_bucket(key: str) -> Column:
    """Return the hash bucket (0 to 99) that determines whether a row is sampled."""
    return _percent_bucket("s", key)


def split_bucket(key: str) -> Column:
    """Return the hash bucket (0 to 99) for the train/dev split, independent of the sample bucket."""
    return _percent_bucket("t", key)


def uniform_draw(key: str, seed: int = SEED) -> Column:
    """Return a seeded pseudo-random number in [0, 1) for each value of ``key``."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)


def power_of_two_band(count_col: str) -> Column:
    """Round a positive count down to a power of two, without floating-point error."""
    return conv(rpad(lit("1"), length(F.bin(count_col)), "0"), 2, 10).cast("long")


def power_of_ten_band(count_col: str) -> Column:
    """Round a positive count down to a power of ten, without floating-point error."""
    return rpad(lit("1"), length(col(count_col).cast("string")), "0").cast("long")
