"""Running aggregates over groups of any size.

A plain window processes each group in a single task. Here the rows are first range-partitioned
into roughly equal sizes, so a large group spans many partitions. The window runs within each
partition, and its result is combined with the group's aggregate over the preceding partitions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    struct,
)

from ledgerferry.sources.scratch import materialize

Order = Sequence[str | Column]


def with_row_number(
    df: DataFrame, group: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group. `order` must have no ties."""
    return with_running_sum(df, group, order, **{name: lit(1)})


def with_running_sum(
    df: DataFrame, group: Sequence[str], order: Order, **values: Column
) -> DataFrame:
    """Add the running sum of each value within its group, including the current row."""
    return _accumulate(
        df, group, order, values, F.sum, lambda a, b: coalesce(a + b, a, b)
    )


def with_running_max(
    df: DataFrame,
    group: Sequence[str],
    order: Order,
    n_ranges: int | None = None,
    **values: Column,
) -> DataFrame:
    """Add the running maximum of each value within its group, including the current row.

    Without `n_ranges`, Spark chooses the number of range partitions from the compressed data size.
    """
    return _accumulate(df, group, order, values, F.max, greatest, n_ranges)


def _accumulate(
    df: DataFrame,
    group: Sequence[str],
    order: Order,
    values: Mapping[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
    n_ranges: int | None = None,
) -> DataFrame:
    if not group:
        single_group_df = df.withColumn("_whole", lit(True))
        result_df = _accumulate(
            single_group_df, ["_whole"], order, values, aggregate, combine, n_ranges
        )
        return result_df.drop("_whole")

    sort_cols = [*group, *order]
    partitioned_df = (
        df.repartitionByRange(n_ranges, *sort_cols)
        if n_ranges
        else df.repartitionByRange(*sort_cols)
    )
    # Range boundaries are nondeterministic, so materialize to give both reads the same partitions.
    materialized_df = materialize(
        partitioned_df.withColumn("_range", spark_partition_id())
    )
    join_key = struct("_range", *group)

    range_window = Window.partitionBy(*group).orderBy("_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    # Only a partition's first group can start in an earlier one: at most one offset per partition.
    offsets_df = (
        materialized_df.groupBy("_range", *group)
        .agg(*[aggregate(value).alias(name) for name, value in values.items()])
        .select(
            join_key.alias("_piece"),
            count("*").over(preceding_window).alias("_n_earlier"),
            struct(
                *[aggregate(name).over(preceding_window).alias(name) for name in values]
            ).alias("_in"),
        )
        .filter(col("_n_earlier") > 0)
    )

    running_window = (
        Window.partitionBy("_range", *group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_cols = [
        combine(aggregate(value).over(running_window), col("_in")[name]).alias(name)
        for name, value in values.items()
    ]
    # One task per range; hash partitioning would give some tasks several ranges and others none.
    n_partitions = max(len(materialized_df.inputFiles()), 1)
    return (
        materialized_df.repartitionById(n_partitions, "_range")
        .join(broadcast(offsets_df), join_key == col("_piece"), "left")
        .select(*df.columns, *running_cols)
    )
