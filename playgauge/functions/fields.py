"""Column expressions derived from review fields. Invalid input yields null instead of raising an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    col,
    date_from_unix_date,
    floor,
    lit,
    log2,
    regexp_extract_all,
    regexp_substr,
    split,
    unix_seconds,
    when,
)

# Model features. Saved imputation values, scales and weights all follow this order.
FEATURES = ("review_word_count", "products", "page_order", "early_access", "page")

# Reviews up to this year form the old cohort, later ones the new cohort.
LAST_OLD_YEAR = 2014

SECONDS_PER_DAY = 86_400

# Words are delimited by Unicode whitespace and U+001C to U+001F. This matches a run of text with no
# delimiter other than the ASCII space. The first alternative is a fast path for printable ASCII.
_TEXT_RUN_PATTERN = r"(?:[ -~]++|[^\s\x1c-\x1f\x85\p{Z}])++"


def word_count(text_col: str) -> Column:
    """Count the words in a column, with the same semantics as Python's ``str.split``.

    Matching a few long runs and splitting them on spaces is faster than matching every word.
    """
    normalized_text = array_join(
        regexp_extract_all(text_col, lit(_TEXT_RUN_PATTERN), 0), " "
    )
    return array_size(array_remove(split(normalized_text, " "), ""))


def valid_year(date_col: str = "date") -> Column:
    """Extract the year if the string is a valid calendar date in exact YYYY-MM-DD format."""
    date_str = col(date_col)
    return when(
        date_str.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        F.year(date_str.try_cast("date")),
    )


def prefix_year(date_col: str = "date") -> Column:
    """Parse the first four characters as a year if they are all digits, ignoring the rest."""
    return regexp_substr(col(date_col), lit(r"\A[0-9]{4}")).cast("int")


def cohort(year: Column, last_old_year: int = LAST_OLD_YEAR) -> Column:
    """Map a year to its cohort: 'old', 'new' or 'undated'."""
    return (
        when(year <= last_old_year, "old")
        .when(year > last_old_year, "new")
        .otherwise("undated")
    )


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def has_hours(above: float = -math.inf) -> Column:
    """Check that ``hours`` is finite and exceeds ``above``.

    Spark orders NaN after infinity, so two comparisons suffice, and both are pushed down to the Parquet scan.
    """
    return (col("hours") > above) & (col("hours") < math.inf)


def has_log_hours() -> Column:
    """Check that log2(hours + 1) is finite."""
    return has_hours(above=-1.0)


def has_both_ids() -> Column:
    """Check that ``username`` and ``product_id`` are non-null. Empty strings count as valid IDs."""
    return col("username").isNotNull() & col("product_id").isNotNull()


def log_hours() -> Column:
    """Return log2(hours + 1), or null if it is not finite."""
    return when(has_log_hours(), log2(col("hours") + 1))


def hours_from_log(log_value: Column) -> Column:
    """Invert ``log_hours`` without clipping the result."""
    return F.pow(2.0, log_value) - 1


def high_hours_label(threshold: Column | float | None) -> Column:
    """Return 1 if ``hours`` is strictly above the threshold, else 0."""
    return (col("hours") > threshold).cast("int")
