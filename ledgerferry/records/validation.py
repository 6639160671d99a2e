"""Record validation and default filling before load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    lit,
    size,
    struct,
    transform,
    when,
)

from ledgerferry.catalog import columns
from ledgerferry.dialects import Dialect
from ledgerferry.functions import defaults
from ledgerferry.records.layout import with_table_metadata


def check_shape(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add expected and actual cell counts, and a `reason` for a mismatch or an unknown table."""
    expected_count = coalesce("n_columns", lit(0))
    actual_count = size("vals")
    reason = (
        when(expected_count == 0, "unknown_table")
        .when(actual_count < expected_count, "too_few_cells")
        .when(actual_count > expected_count, "too_many_cells")
    )
    return with_table_metadata(
        records, catalog, count("*").cast("int").alias("n_columns")
    ).select(
        *records.columns,
        expected_count.alias("expected_cells"),
        actual_count.alias("found_cells"),
        reason.alias("reason"),
    )


def fill_defaults(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Apply column defaults to MySQL records and list each filled cell in `fills`.

    Defaults apply to missing cells and to nulls in NOT NULL columns. Temporal defaults are
    evaluated at the record's `read_at`, so reruns produce the same values.
    """
    default = col("column_default")
    has_usable_default = (
        ~columns.is_auto_increment()
        & ~defaults.is_null_default(default)
        & ~defaults.is_sequence_default(default)
    )
    default_spec = struct(
        "ordinal_position",
        "column_name",
        "column_default",
        defaults.parse_temporal_default(default).alias("clock"),
        (col("is_nullable") == "NO").alias("required"),
    )
    joined_df = with_table_metadata(
        records,
        columns.filter_by_engine(catalog, Dialect.MYSQL),
        collect_list(when(has_usable_default, default_spec)).alias("defaults"),
        F.max("ordinal_position").alias("width"),
        how="inner",
    )
    padding = array_repeat(lit(None).cast("string"), col("width") - size("vals"))
    filled_values = transform(concat("vals", padding), _cell_or_fill)
    return (
        joined_df.withColumn(
            "fills", array_compact(transform("defaults", _default_fill))
        )
        .withColumn("vals", filled_values)
        .select(*records.columns, "fills")
    )


def _default_fill(default: Column) -> Column:
    position = default["ordinal_position"]
    reason = when(~position.between(1, size("vals")), "absent").when(
        default["required"] & get("vals", position - 1).isNull(), "null"
    )
    temporal_value = defaults.evaluate_temporal_default(
        default["clock"], col("read_at")
    )
    fill = struct(
        position.alias("ordinal_position"),
        default["column_name"].alias("column_name"),
        reason.alias("reason"),
        coalesce(temporal_value, default["column_default"]).alias("filled_value"),
    )
    return when(reason.isNotNull(), fill)


def _cell_or_fill(cell: Column, index: Column) -> Column:
    matching_fills = F.filter(
        "fills", lambda fill: fill["ordinal_position"] == index + 1
    )
    return coalesce(cell, get(matching_fills, 0)["filled_value"])
