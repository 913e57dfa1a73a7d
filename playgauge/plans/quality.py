"""Data quality checks for review values that would fail a job or be silently filtered out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from playgauge.functions.fields import has_hours, has_log_hours, prefix_year, valid_year
from playgauge.sources.outputs import publish
from playgauge.sources.scratch import resolve_output_folder
from playgauge.sources.tables import read_table


def validation_rules() -> dict[str, Column]:
    """Return a mapping from rule name to failure condition."""
    null_check_cols = ("username", "product_id", "text", "early_access", "date")
    return {
        "hours_missing": col("hours").isNull() | ~has_hours(),
        "hours_no_log": has_hours() & ~has_log_hours(),
        **{f"{column}_null": col(column).isNull() for column in null_check_cols},
        "date_invalid": col("date").isNotNull() & valid_year().isNull(),
    }


def review_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count validation failures per rule and write the failing reviews to ``failed_reviews``.

    These reviews would fail a training job or be filtered out of it. A review that fails several rules is counted
    once in the 'any' row and written once, with the list of rules it failed.
    """
    reviews = read_table(spark, data_dir, "reviews")
    rules = validation_rules()
    failed_rules = array_compact(
        array(*[when(condition, rule) for rule, condition in rules.items()])
    )
    failed_reviews = reviews.where(greatest(*rules.values())).withColumn(
        "failed_rules", failed_rules
    )
    failed_reviews = publish(
        failed_reviews, f"{resolve_output_folder(spark, out_dir)}/failed_reviews"
    )
    n_reviews = reviews.count()

    def summarize_rule(rule: str) -> Column:
        condition = lit(True) if rule == "any" else array_contains("failed_rules", rule)
        failed_review_no = when(condition, col("review_no"))
        return struct(
            lit(rule).alias("rule"),
            count(failed_review_no).alias("n_failed"),
            try_divide(count(failed_review_no), lit(n_reviews)).alias("share_failed"),
            F.min(failed_review_no).alias("first_review_no"),
        )

    return failed_reviews.agg(
        array(*map(summarize_rule, [*rules, "any"])).alias("rules")
    ).select(inline("rules"))


def year_prefix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews and invalid dates per year, parsing the year from the first four characters of the date.

    This shows how many invalid dates would go undetected if only the prefix were parsed.
    """
    by_year = read_table(spark, data_dir, "reviews").groupBy(
        prefix_year().alias("prefix_year")
    )
    return by_year.agg(
        count("*").alias("n_reviews"),
        count_if(valid_year().isNull()).alias("n_invalid_dates"),
    )
