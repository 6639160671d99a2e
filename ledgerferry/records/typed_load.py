"""Loading of text records from any number of tables into one shared table of typed values.

A typed cell is a struct with one field per type category (`kind`); only the field matching its
column's type is set. Parquet stores each field as a separate column, and the number of Spark jobs
and files does not depend on the number of tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    exists,
    lit,
    posexplode,
    size,
    struct,
    when,
    zip_with,
)

from ledgerferry.catalog import columns, translation
from ledgerferry.catalog.columns import COLUMN_KEY, TABLE_KEY
from ledgerferry.dialects import Dialect
from ledgerferry.errors import MissingTableError
from ledgerferry.functions import cells
from ledgerferry.functions.text import lookup_label, full_match
from ledgerferry.operators.frames import union_all
from ledgerferry.records.layout import with_table_metadata
from ledgerferry.sources.store import open_store

# Declared MySQL and PostgreSQL types, grouped by kind. Other types default to text.
TYPES_BY_KIND = {
    "integer": ("bigint", "boolean", "int", "integer", "smallint", "tinyint"),
    "decimal": ("decimal", "numeric"),
    "double": ("double", "double precision", "float", "real"),
    "day": ("date",),
    "moment": ("datetime",),
}
TEXT = "text"
NUMBER_KINDS = ("integer", "decimal", "double")


class TypedTables:
    """Typed tables for all hosted databases in a target folder, updated atomically."""

    def __init__(self, spark: SparkSession, target: str | None = None):
        self._store = open_store(spark, target, "typed")

    def load(self, records: DataFrame, catalog: DataFrame) -> None:
        """Overwrite all tables with the records that match their schema; quarantine the rest."""
        status = when(col("reason").isNull(), "loaded").otherwise("quarantined")
        validated_df = _cast_records(records, catalog)
        split_tables = self._store.write_split(
            validated_df, status, ["loaded", "quarantined"], order=TABLE_KEY
        )
        self._store.commit(
            {
                "loaded": split_tables["loaded"].showing(
                    ["record_id", *TABLE_KEY, "cells"]
                ),
                "quarantined": split_tables["quarantined"].showing(
                    [*records.columns, "reason"]
                ),
                "columns": self._store.write("columns", _build_target_schemas(catalog)),
            }
        )

    def quarantined(self) -> DataFrame:
        """Return the quarantined records in full, each with its rejection `reason`."""
        return self._store.read("quarantined")

    def columns(self) -> DataFrame:
        """Return each column's name, `kind`, nullability and default in the target engine."""
        return self._store.read("columns")

    def table(self, db_name: str, table_name: str) -> DataFrame:
        """Read one table with its own column names and types."""
        spark = self._store.spark
        version = self._store.current()
        table_filter = (col("db_name") == db_name) & (col("table_name") == table_name)
        schema = (
            version.table("columns")
            .read(spark, table_filter)
            .sort("ordinal_position")
            .collect()
        )
        if not schema:
            raise MissingTableError(f"database {db_name} has no table {table_name}")
        projection = [
            col("cells")[column.kind][index].alias(column.column_name)
            for index, column in enumerate(schema)
        ]
        return version.table("loaded").read(spark, table_filter).select(projection)

    def report(self) -> DataFrame:
        """Profile each column: table row counts, null count, and minimum and maximum values."""
        loaded_df = self._store.read("loaded")
        cell = col("cell")
        numeric_value = coalesce(*[cell[kind].cast("double") for kind in NUMBER_KINDS])
        timestamp_value = coalesce(cell["moment"], cell["day"].cast("timestamp_ntz"))
        column_stats_df = (
            loaded_df.select(*TABLE_KEY, posexplode("cells").alias("index", "cell"))
            .groupBy(*TABLE_KEY, (col("index") + 1).alias("ordinal_position"))
            .agg(
                count("*").alias("loaded_rows"),
                count_if(cell.isNull()).alias("null_cells"),
                F.min(numeric_value).alias("min_number"),
                F.max(numeric_value).alias("max_number"),
                F.min(timestamp_value).alias("min_time"),
                F.max(timestamp_value).alias("max_time"),
            )
        )
        quarantine_counts_df = (
            self.quarantined()
            .groupBy(*TABLE_KEY)
            .agg(count("*").alias("quarantined_rows"))
        )
        count_columns = ["loaded_rows", "quarantined_rows", "null_cells"]
        return (
            self.columns()
            .join(quarantine_counts_df, TABLE_KEY, "left")
            .join(column_stats_df, COLUMN_KEY, "left")
            .select(
                *COLUMN_KEY,
                *count_columns,
                "min_number",
                "max_number",
                "min_time",
                "max_time",
            )
            .fillna(0, count_columns)
        )


def _build_target_schemas(catalog: DataFrame) -> DataFrame:
    untranslated_df = catalog.filter(~col("engine").isin(*Dialect))
    translated_dfs = translation.to_mysql(catalog), translation.to_pgsql(catalog)
    nullable = (col("is_nullable") != "NO").alias("nullable")
    return union_all([*translated_dfs, untranslated_df]).select(
        *COLUMN_KEY,
        "column_name",
        _type_kind(),
        nullable,
        "target_default",
        "default_problem",
    )


def _cast_records(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace `vals` with typed `cells` for valid records, and set `reason` for invalid ones."""
    is_required = (col("is_nullable") == "NO").alias("is_required")
    layout = columns.collect_in_column_order(
        struct("ordinal_position", _type_kind(), is_required)
    )
    column_count = size("layout")
    cell_count = size("vals")

    def is_cast_failure(cell: Column) -> Column:
        non_null_flags = [
            when(cell[kind].isNotNull(), True) for kind in (TEXT, *TYPES_BY_KIND)
        ]
        return cell.isNotNull() & coalesce(*non_null_flags).isNull()

    null_violations = zip_with(
        "vals", "layout", lambda cell, column: cell.isNull() & column["is_required"]
    )
    reason = (
        when(col("layout").isNull(), "unknown_table")
        .when(cell_count > column_count, "surplus_cells")
        .when(
            (cell_count < column_count) | ~columns.has_contiguous_positions("layout"),
            "missing_cells",
        )
        .when(array_contains(null_violations, True), "null_in_required_column")
        .when(exists("cells", is_cast_failure), "unfit_cell")
    )
    is_valid = col("reason").isNull()
    return (
        with_table_metadata(records, catalog, layout.alias("layout"))
        .withColumn("cells", zip_with("vals", col("layout")["kind"], _cast_cell))
        .withColumn("reason", reason)
        .withColumns(
            {
                "vals": when(~is_valid, col("vals")),
                "cells": when(is_valid, col("cells")),
            }
        )
        .drop("layout")
    )


def _type_kind() -> Column:
    data_type = columns.declared_type()
    kind_by_type = {
        name: kind for kind, names in TYPES_BY_KIND.items() for name in names
    }
    fallback_kind = when(data_type.startswith("timestamp"), "moment").otherwise(TEXT)
    return lookup_label(data_type, kind_by_type, fallback_kind).alias("kind")


def _cast_cell(cell: Column, kind: Column) -> Column:
    """Cast a cell to a typed struct. Null stays null; an invalid value yields a struct of nulls."""
    is_finite = F.abs(cell.try_cast("double")) < float("inf")
    cast_rules = {
        "integer": (full_match(cell, r"-?\d++"), "bigint"),
        "decimal": (full_match(cell, r"-?\d{1,20}(?:\.\d{1,18})?"), "decimal(38,18)"),
        "double": (full_match(cell, cells.FLOATING_NUMBER) & is_finite, "double"),
        "day": (full_match(cell, cells.DAY), "date"),
        "moment": (
            full_match(cell, rf"{cells.DAY} {cells.TIME}(?:\.\d{{1,6}})?"),
            "timestamp_ntz",
        ),
        TEXT: (lit(True), "string"),
    }
    fields = [
        when((kind == name) & is_valid, cell.try_cast(data_type)).alias(name)
        for name, (is_valid, data_type) in cast_rules.items()
    ]
    return when(cell.isNotNull(), struct(*fields))
