"""Translate column definitions and defaults to the target engine."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from ledgerferry.catalog import columns
from ledgerferry.catalog.columns import COLUMN_KEY, TABLE_KEY
from ledgerferry.dialects import Dialect
from ledgerferry.functions import cells, defaults, types
from ledgerferry.functions.text import ascii_lower, is_true

DEFINITION_COLUMNS = [
    *COLUMN_KEY,
    "column_name",
    "column_default",
    "engine",
    "target_engine",
    "target_table",
    "target_column",
    "target_type",
    "target_default",
    "default_problem",
    "allows_null",
    "is_generated",
    "is_primary_key",
]


def build_target_definitions(catalog: DataFrame) -> DataFrame:
    """Build the target engine's definition of every column.

    `default_problem` holds the reason a default cannot be migrated, or null if it can.
    """
    return (
        to_mysql(catalog)
        .select(DEFINITION_COLUMNS)
        .unionByName(to_pgsql(catalog).select(DEFINITION_COLUMNS))
    )


def to_mysql(catalog: DataFrame) -> DataFrame:
    """Translate the catalog's PostgreSQL rows to MySQL, adding `DEFINITION_COLUMNS`."""
    is_generated = columns.has_sequence_default()
    default = col("column_default")
    mapped_type = types.to_mysql_type(
        columns.declared_type(), col("character_maximum_length")
    )
    has_default = ~is_generated & is_true(default != "")
    translated = (
        columns.filter_by_engine(catalog, Dialect.PGSQL)
        .withColumn("bare_default", when(has_default, defaults.strip_casts(default)))
        .withColumns(
            {
                "target_engine": lit(Dialect.MYSQL),
                "target_table": col("table_name"),
                "target_column": col("column_name"),
                "target_type": when(is_generated, "BIGINT").otherwise(mapped_type),
                "target_default": defaults.to_mysql_default(col("bare_default")),
                "has_default": has_default,
                "is_generated": is_generated,
            }
        )
    )
    return _with_constraints(translated, refused=lit(False), is_sequence=is_generated)


def to_pgsql(catalog: DataFrame) -> DataFrame:
    """Translate the catalog's MySQL rows to PostgreSQL, adding `DEFINITION_COLUMNS`."""
    is_generated = columns.contains_auto_increment()
    default = col("column_default")
    data_type = col("source_type")
    translated = (
        columns.filter_by_engine(catalog, Dialect.MYSQL)
        .withColumn("source_type", columns.declared_type())
        .withColumns(
            {
                "target_engine": lit(Dialect.PGSQL),
                "target_table": ascii_lower("table_name"),
                "target_column": ascii_lower("column_name"),
                "target_type": types.to_nearest_pgsql_type(data_type),
                "target_default": when(
                    ~is_generated, defaults.to_pgsql_default(default, data_type)
                ),
                "has_default": ~is_generated
                & is_true(~defaults.is_sequence_default(default)),
                "is_generated": is_generated,
            }
        )
    )
    is_invalid_default = _is_invalid_pgsql_default(default, data_type)
    is_sequence = ~is_generated & defaults.is_sequence_default(default)
    return _with_constraints(translated, is_invalid_default, is_sequence)


def summarize_default_outcomes(catalog: DataFrame) -> DataFrame:
    """Count applied, skipped and failed (table not staged) defaults per MySQL table."""
    is_applied = col("has_default") & columns.is_base_table()
    applied_names = columns.collect_in_column_order(
        when(is_applied, col("target_column"))
    )
    return (
        to_pgsql(catalog)
        .groupBy(*TABLE_KEY)
        .agg(
            count_if(is_applied).alias("n_applied"),
            count_if(~col("has_default")).alias("n_skipped"),
            count_if(col("has_default") & ~is_applied).alias("n_failed"),
            array_join(applied_names, ", ").alias("applied_columns"),
        )
    )


def count_defaults(catalog: DataFrame) -> DataFrame:
    """Count the columns and tables with a default in each MySQL database."""
    has_default = col("column_default").isNotNull() & ~columns.contains_auto_increment()
    return (
        columns.filter_by_engine(catalog, Dialect.MYSQL)
        .groupBy("db_name")
        .agg(
            count("*").alias("n_columns"),
            count_if(has_default).alias("columns_with_default"),
            count_distinct(when(has_default, col("table_name"))).alias(
                "tables_with_default"
            ),
        )
    )


def _with_constraints(
    translated: DataFrame, refused: Column, is_sequence: Column
) -> DataFrame:
    """Add the `is_primary_key`, `allows_null` and `default_problem` columns.

    A table's last generated column is its primary key, and generated columns are never nullable.
    Sequences are not migrated, so a sequence default is lost unless it is on the primary key.
    """
    is_generated = col("is_generated")
    position = col("ordinal_position")
    key_position = F.max(when(is_generated, position)).over(
        Window.partitionBy(*TABLE_KEY)
    )
    is_sequence_dropped = is_sequence & ~col("is_primary_key")
    problem = (
        when(~columns.is_base_table(), "not_a_base_table")
        .when(is_sequence_dropped, "sequence_dropped")
        .when(col("target_default").isNull(), "no_counterpart")
        .when(refused, "invalid_for_type")
    )
    return translated.withColumn(
        "is_primary_key", position.eqNullSafe(key_position)
    ).withColumns(
        {
            "allows_null": columns.is_declared_nullable() & ~is_generated,
            "default_problem": when(col("has_default") | is_sequence_dropped, problem),
        }
    )


def _is_invalid_pgsql_default(default: Column, data_type: Column) -> Column:
    """Check whether the default became a string literal invalid for its type, like `'curdate()'`."""
    is_numeric_type = data_type.isin("tinyint", *defaults.MYSQL_NUMBER_TYPES)
    is_invalid_date = (
        data_type.isin(*cells.MYSQL_DATE_TYPES)
        & default.try_cast("timestamp_ntz").isNull()
    )
    return col("target_default").startswith("'") & (is_numeric_type | is_invalid_date)
