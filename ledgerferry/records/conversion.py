"""Conversion of record values for the target engine, and reporting of expected data loss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_if,
    get,
    greatest,
    inline,
    length,
    map_from_arrays,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from ledgerferry.catalog import columns
from ledgerferry.catalog.columns import COLUMN_KEY, TABLE_KEY
from ledgerferry.dialects import Dialect
from ledgerferry.functions import cells, types
from ledgerferry.functions.text import full_match
from ledgerferry.records.layout import extract_cells, with_table_metadata


def convert_records(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Convert the records of the tables in `catalog`. See `apply_conversions` for details."""
    return apply_conversions(
        with_table_metadata(records, catalog, collect_conversions(), how="inner")
    )


def collect_conversions() -> Column:
    """Aggregate a table's catalog rows into an array of conversion specs in column order."""
    max_length = col("character_maximum_length")
    spec = cells.build_conversion_spec(
        col("engine"), columns.declared_type(), max_length
    )
    spec_with_name = spec.withField("column_name", col("column_name"))
    spec_with_position = spec_with_name.withField(
        "ordinal_position", col("ordinal_position")
    )
    return columns.collect_in_column_order(spec_with_position).alias("conversions")


def apply_conversions(records: DataFrame) -> DataFrame:
    """Apply each record's `conversions` to its `vals` without exploding the array.

    Zero dates become null and are counted in `n_zero_dates`. Other values that the target cannot
    store also become null, and are listed in `rejects` and counted in `n_rejected`.
    """
    passthrough_columns = [
        name for name in records.columns if name not in ("vals", "conversions")
    ]
    rejects = F.filter("emptied", lambda cell: ~cell["is_zero_date"])
    return (
        records.withColumn("aligned", aligned_conversions())
        .withColumn("converted", zip_with("vals", "aligned", cells.convert_cell))
        .withColumn("emptied", array_compact(transform("vals", _describe_nulled_cell)))
        .select(
            *passthrough_columns,
            col("converted").alias("vals"),
            (size("emptied") - size(rejects)).alias("n_zero_dates"),
            size(rejects).alias("n_rejected"),
            rejects.alias("rejects"),
        )
    )


def aligned_conversions() -> Column:
    """Align conversion specs with `vals`. The spec is null or absent for a cell with no column."""
    specs = col("conversions")
    specs_by_position = map_from_arrays(specs["ordinal_position"], specs)
    matched_specs = transform(
        "vals", lambda _, index: try_element_at(specs_by_position, index + 1)
    )
    leading_specs = F.slice(specs, 1, size("vals"))
    return when(columns.has_contiguous_positions(specs), leading_specs).otherwise(
        matched_specs
    )


def rejected_cells(converted_df: DataFrame) -> DataFrame:
    """Return one row per rejected cell, with its column and original text."""
    return (
        converted_df.filter(col("n_rejected") > 0)
        .select("record_id", *TABLE_KEY, inline("rejects"))
        .drop("is_zero_date")
    )


def loss_report(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count values per PostgreSQL column that would overflow, be truncated or be rounded in MySQL.

    `n_flag_like` counts text values that a type-unaware loader would mistake for booleans.
    """
    data_type = columns.declared_type()
    cell = col("cell")
    max_length = types.mysql_text_length(data_type, col("character_maximum_length"))
    column_metadata_df = columns.filter_by_engine(catalog, Dialect.PGSQL).select(
        *COLUMN_KEY,
        "column_name",
        when(data_type.isin(*types.MYSQL_LENGTH_CAPS), max_length).alias("max_length"),
        (data_type == "numeric").alias("is_numeric"),
        data_type.startswith("timestamp").alias("is_timestamp"),
        (data_type == "boolean").alias("is_boolean"),
    )
    is_number = col("is_numeric") & full_match(cell, cells.PLAIN_NUMBER)
    overflows = cells.to_mysql_decimal(cell).isNull()
    loss_conditions = {
        "n_truncated": length(cell) > col("max_length"),
        "n_overflow": is_number & overflows,
        "n_rounded": is_number & cell.rlike(r"\.\d{8}0*+[1-9]") & ~overflows,
        "n_fraction_lost": col("is_timestamp") & cell.rlike(r"\.0*+[1-9]"),
        "n_flag_like": ~col("is_boolean") & cell.isin(*cells.FLAG_DIGITS),
    }
    return (
        extract_cells(records, column_metadata_df)
        .groupBy(*COLUMN_KEY, "column_name")
        .agg(
            count(cell).alias("n_values"),
            *[
                count_if(condition).alias(name)
                for name, condition in loss_conditions.items()
            ],
        )
        .filter(greatest(*loss_conditions) > 0)
    )


def _describe_nulled_cell(original: Column, index: Column) -> Column:
    """Return a struct describing the cell if the conversion set it to null, otherwise null."""
    spec = get("aligned", index)
    description = struct(
        (index + 1).alias("ordinal_position"),
        spec["column_name"].alias("column_name"),
        original.alias("original_text"),
        (spec["has_zero_dates"] & cells.is_zero_date(original)).alias("is_zero_date"),
    )
    return when(original.isNotNull() & get("converted", index).isNull(), description)
