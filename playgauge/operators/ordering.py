"""Row numbers and running totals over a global ordering.

An unpartitioned window would move every row to one task. These operators range-partition the data, compute
within each partition, and add an offset for the preceding partitions. The partitions are materialized first,
so that both steps see the same partitioning even if an executor is lost in between.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from playgauge.session import shuffle_partitions
from playgauge.sources.local import nested_literal
from playgauge.sources.scratch import materialize

# monotonically_increasing_id() stores the row's index within its partition in the low 33 bits.
_PARTITION_OFFSET_MASK = 2**33 - 1


def with_row_number(
    frame: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    start: int = 0,
    without: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers from ``start``, sorted by ``order``, which must have no ties.

    The columns in ``without`` are used only for sorting, and are neither materialized nor returned.
    """
    local_index = monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK)
    indexed = frame.orderBy(*order).withColumns(
        {"_range": spark_partition_id(), "_place": local_index}
    )
    partitioned = materialize(indexed.drop(*without))
    row_number = _partition_prefix_sum(partitioned, lit(1)) + col("_place") + start
    return partitioned.withColumn(output_col, row_number).drop("_range", "_place")


def with_offset(
    frame: DataFrame, order: Sequence[str], size_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``size_col`` over all preceding rows in ``order``, which must have no ties."""
    partitioned = _partition_by_range(frame, order)
    local_offset = F.sum(size_col).over(
        Window.partitionBy("_range").orderBy(*order)
    ) - col(size_col)
    return partitioned.withColumn(
        output_col, _partition_prefix_sum(partitioned, col(size_col)) + local_offset
    ).drop("_range")


def with_running_totals(
    frame: DataFrame, groups: Sequence[str], order: str, counts: Sequence[str]
) -> DataFrame:
    """Add each group's running total ``<count>_so_far`` (current row included) and overall ``<count>_total``.

    A group may be of any size, as it can span many partitions. Group keys must not be null.
    """
    partitioned = _partition_by_range(frame, [*groups, order])
    group_window = Window.partitionBy(*groups)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local_window = Window.partitionBy(*groups, "_range").orderBy(order)

    partition_sums = partitioned.groupBy(*groups, "_range").agg(
        *[F.sum(count).alias(count) for count in counts]
    )
    offsets = partition_sums.select(
        *groups,
        "_range",
        *[
            zeroifnull(F.sum(count).over(preceding_window)).alias(f"{count}_so_far")
            for count in counts
        ],
        *[F.sum(count).over(group_window).alias(f"{count}_total") for count in counts],
    )
    # Repartition by ID, as the window's own hash partitioning would put several ranges in one task.
    repartitioned = partitioned.repartitionById(
        shuffle_partitions(frame.sparkSession), col("_range")
    )
    local_totals = {
        f"_{count}_within": F.sum(count).over(local_window) for count in counts
    }
    running_totals = {
        f"{count}_so_far": col(f"{count}_so_far") + col(f"_{count}_within")
        for count in counts
    }
    joined = repartitioned.withColumns(local_totals).join(
        materialize(offsets), [*groups, "_range"]
    )
    return joined.withColumns(running_totals).drop("_range", *local_totals)


def _partition_by_range(frame: DataFrame, order: Sequence[str]) -> DataFrame:
    return materialize(
        frame.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )


def _partition_prefix_sum(partitioned: DataFrame, size: Column) -> Column:
    """Return the sum of ``size`` over all preceding partitions. Collects one value per shuffle partition."""
    sums = dict(partitioned.groupBy("_range").agg(F.sum(size)).collect())
    offsets = accumulate(
        (sums.get(i, 0) for i in range(max(sums, default=0))), initial=0
    )
    return nested_literal(list(offsets), "array<bigint>")[col("_range")]
