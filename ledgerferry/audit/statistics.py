"""Statistics of typed tables, each table read once: per column, and per range of keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    inline,
    least,
    lit,
    posexplode,
    when,
)

from ledgerferry.functions.digests import hashable_sql
from ledgerferry.functions.text import sql_name
from ledgerferry.operators.frames import IS_ROW, per_table, union_all
from ledgerferry.operators.sketches import DISTINCT_SKETCH_BITS, integer_quantiles
from ledgerferry.sources.erp import KEY, key_or_null
from ledgerferry.sources.scratch import materialize


def row_counts(tables: Mapping[str, DataFrame], name: str = "n_rows") -> DataFrame:
    """One row per table, empty ones too."""
    return per_table(tables, lambda rows: []).agg(count(IS_ROW).alias(name))


def column_statistics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column: exact numbers of rows and nulls, and an estimate of the distinct values.

    `max_key` is that of the column's table: 0 if it is empty, and null if it has no generated key.
    """
    return union_all(
        _statistics_of(name, rows) for name, rows in tables.items()
    ).select(
        "table_name",
        "column_name",
        "n_rows",
        (col("n_rows") - col("n_values")).alias("null_count"),
        least("distinct_estimate", "n_values").alias("distinct_estimate"),
        "max_key",
    )


def slice_bounds(
    tables: Mapping[str, DataFrame], n_slices: int, key: str = KEY
) -> DataFrame:
    """Cut each table into ranges of its key with nearly equal rows, whatever gaps the key has.

    A slice runs from above the previous bound up to its own. The bounds come from a sketch; the
    rows between them are then counted exactly.
    """
    keys = union_all(
        rows.select(lit(name).alias("table_name"), col(key).alias("key"))
        for name, rows in tables.items()
        if key in rows.columns
    ).filter(col("key").isNotNull())
    estimates = integer_quantiles("key", [n / n_slices for n in range(1, n_slices + 1)])
    all_bounds = array_append(F.slice(estimates, 1, n_slices - 1), F.max("key"))
    # Sketches are randomized, so the bounds are written down before they are used twice.
    # There is one row of them per table.
    bounds = materialize(keys.groupBy("table_name").agg(all_bounds.alias("bounds")))
    counts = (
        keys.join(broadcast(bounds), "table_name")
        .groupBy("table_name", _slice_index(0, n_slices - 1).alias("index"))
        .count()
    )
    return (
        bounds.select("table_name", posexplode("bounds").alias("index", f"upper_{key}"))
        .join(counts, ["table_name", "index"], "left")
        .select(
            "table_name",
            (col("index") + 1).alias("slice_no"),
            f"upper_{key}",
            coalesce("count", lit(0)).alias("n_rows"),
        )
    )


def _slice_index(first: int, last: int) -> Column:
    """The place of the first of the `bounds` that `key` does not exceed, by binary search."""
    if first == last:
        return lit(first)
    middle = (first + last) // 2
    in_front = col("key") <= col("bounds")[middle]
    return when(in_front, _slice_index(first, middle)).otherwise(
        _slice_index(middle + 1, last)
    )


def _statistics_of(name: str, rows: DataFrame) -> DataFrame:
    counts, estimates = [], []
    for field in rows.schema:
        column = sql_name(field.name)
        hashed = f"IF({column} IS NULL, NULL, xxhash64({hashable_sql(field)}))"
        counts.append(f"count({column})")
        estimates.append(
            f"hll_sketch_estimate(hll_sketch_agg({hashed}, {DISTINCT_SKETCH_BITS}))"
        )
    per_column = inline(arrays_zip("column_name", "n_values", "distinct_estimate"))
    without_rows = 0 if KEY in rows.columns else None
    return rows.select(
        count("*").alias("n_rows"),
        coalesce(F.max(key_or_null(rows)), lit(without_rows)).alias("max_key"),
        lit(rows.columns).alias("column_name"),
        expr(f"array({', '.join(counts)}) AS n_values"),
        expr(f"array({', '.join(estimates)}) AS distinct_estimate"),
    ).select(lit(name).alias("table_name"), "n_rows", "max_key", per_column)
