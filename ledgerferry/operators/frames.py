"""DataFrame helpers for unions, deduplication by key and time series gap filling."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    explode,
    lit,
    map_from_entries,
    max_by,
    min_by,
    struct,
    try_element_at,
)

IS_ROW = "is_row"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("nothing to union")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    left = union_all(dfs[:middle])
    right = union_all(dfs[middle:])
    return left.unionByName(right, allowMissingColumns=True)


def group_by_table(
    tables: Mapping[str, DataFrame],
    select_columns: Callable[[DataFrame], Sequence[Column]],
) -> GroupedData:
    """Union the tables and group by `table_name` so a single job can aggregate them all.

    `select_columns` projects each table onto a common schema. Each group also gets a placeholder
    row of nulls so empty tables appear in the result; `IS_ROW` is set only on real rows.
    """
    combined_df = union_all(
        df.select(
            lit(name).alias("table_name"), lit(True).alias(IS_ROW), *select_columns(df)
        )
        for name, df in tables.items()
    )
    placeholder_df = combined_df.sparkSession.tvf.explode(lit(list(tables))).toDF(
        "table_name"
    )
    return union_all([combined_df, placeholder_df]).groupBy("table_name")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: str | Column
) -> DataFrame:
    """Deduplicate by key, keeping the row with the smallest non-null `order` value."""
    return _deduplicate_by_key(rows, keys, order, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: str | Column
) -> DataFrame:
    """Deduplicate by key, keeping the row with the largest non-null `order` value."""
    return _deduplicate_by_key(rows, keys, order, max_by)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: str | Column,
    agg_fn: Callable[..., Column],
) -> DataFrame:
    # Partial aggregation reduces hot keys before the shuffle, and aggregating each column
    # separately still allows column pruning.
    agg_exprs = [
        agg_fn(name, order).alias(name) for name in rows.columns if name not in keys
    ]
    return rows.groupBy(*keys).agg(*agg_exprs).select(*rows.columns)


def fill_periods(
    totals: DataFrame, group_col: str, period_col: str, calendar: Column
) -> DataFrame:
    """Return one row per group and period in the `calendar` array, filling gaps with 0.

    `totals` must have at most one row per group and period, which bounds the `collect_list` size.
    """
    measures = [name for name in totals.columns if name not in (group_col, period_col)]
    by_period = map_from_entries(collect_list(struct(period_col, struct(*measures))))
    return (
        totals.groupBy(group_col)
        .agg(by_period.alias("by_period"))
        .withColumn(period_col, explode(calendar))
        .withColumn("found", try_element_at("by_period", period_col))
        .select(
            group_col,
            period_col,
            *[coalesce(f"found.{m}", lit(0)).alias(m) for m in measures],
        )
    )
