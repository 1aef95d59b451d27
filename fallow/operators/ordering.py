"""Ranks and running totals within groups that may be too large for one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    when,
)

from fallow.session import materialize, get_shuffle_partitions

WINDOW_SETTING = "spark.fallow.maxWindowRows"
DEFAULT_WINDOW_ROWS = 100_000


def has_oversized_group(
    df: DataFrame, group_by: Sequence[str], at_most: float = math.inf
) -> bool:
    """Return whether any group exceeds the row limit for a window partition.

    ``at_most`` is a known upper bound on group size. If it is within the limit, no Spark job runs.
    """
    max_rows = int(df.sparkSession.conf.get(WINDOW_SETTING, str(DEFAULT_WINDOW_ROWS)))
    if at_most <= max_rows:
        return False
    return not df.groupBy(*group_by).count().filter(col("count") > max_rows).isEmpty()


def add_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_column: str,
    split: bool | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row.

    ``order_by`` must be unique within a group. With ``split``, rows are range-partitioned, summed
    within each range, and offset by the totals of the preceding ranges. If ``split`` is None, group
    sizes are checked to decide whether splitting is needed.
    """
    if split is None:
        split = has_oversized_group(df, group_by)
    if not split:
        return df.withColumn(
            output_column,
            F.sum(value).over(
                _cumulative_window(group_by, order_by, Window.currentRow)
            ),
        )

    # Range boundaries are sampled, so materialize to keep them consistent across both uses.
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *group_by, *order_by
    )
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", spark_partition_id())
    )
    partitioned_df = partitioned_df.withColumn("_value", value)
    offsets_df = (
        partitioned_df.groupBy(*group_by, "_range")
        .agg(F.sum("_value").alias("_value"))
        .withColumn(
            "_value", F.sum("_value").over(_cumulative_window(group_by, ["_range"], -1))
        )
    )
    # Union each offset as a row that sorts first in its range to avoid a join.
    range_window = _cumulative_window(
        [*group_by, "_range"], ["_is_row", *order_by], Window.currentRow
    )
    return (
        partitioned_df.withColumn("_is_row", lit(True))
        .unionByName(
            offsets_df.withColumn("_is_row", lit(False)), allowMissingColumns=True
        )
        .withColumn(output_column, F.sum("_value").over(range_window))
        .filter("_is_row")
        .drop("_range", "_value", "_is_row")
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    row_id: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their ``position`` and the ``group_size``.

    Each group is sharded by a hash of ``row_id``. Only the top ``n`` rows of each shard are
    included in the final ranking.
    """
    shard = pmod(F.hash(row_id), lit(get_shuffle_partitions(df.sparkSession)))
    shard_window = Window.partitionBy(*group_by, "_shard")
    group_window = Window.partitionBy(*group_by)
    first_row_shard_size = when(col("_place") == 1, col("_shard_size"))
    return (
        df.withColumn("_shard", shard)
        .withColumn("_place", row_number().over(shard_window.orderBy(*order_by)))
        .withColumn("_shard_size", count("*").over(shard_window))
        .filter(col("_place") <= n)
        .withColumn("position", row_number().over(group_window.orderBy(*order_by)))
        .withColumn("group_size", F.sum(first_row_shard_size).over(group_window))
        .filter(col("position") <= n)
        .drop("_shard", "_place", "_shard_size")
    )


def sort_with_salt(df: DataFrame, *order_by: Column) -> DataFrame:
    """Sort with a salt so that a skewed sort key can span multiple partitions."""
    return (
        df.withColumn("_from", spark_partition_id())
        .orderBy(*order_by, "_from")
        .drop("_from")
    )


def _cumulative_window(
    group_by: Sequence[str], order_by: Sequence[str], frame_end: int
):
    return (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
