"""Predicates and aggregates over the catalog's column and table metadata.

Several jobs collect the columns of one table into a list. This is safe at any scale, because the
engines limit a table to 1,600 (PostgreSQL) and 4,096 (MySQL) columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    map_from_entries,
    size,
    sort_array,
    struct,
)

from ledgerferry.dialects import DEFAULT_PREFIX, Dialect
from ledgerferry.functions.text import ascii_lower, is_true

TABLE_KEY = ["db_name", "table_name"]
COLUMN_KEY = [*TABLE_KEY, "ordinal_position"]

# PostgreSQL system schemas.
SYSTEM_SCHEMAS = ("information_schema", "pg_catalog", "pg_toast")


def filter_by_engine(catalog: DataFrame, engine: Dialect) -> DataFrame:
    return catalog.filter(is_engine(engine))


def is_engine(engine: Dialect) -> Column:
    return col("engine") == engine


def declared_type() -> Column:
    """Return the column's data type in lowercase, as all type rules expect."""
    return ascii_lower("data_type")


def has_prefix(prefix: str = DEFAULT_PREFIX) -> Column:
    return col("table_name").startswith(prefix)


def is_base_table() -> Column:
    return col("table_type") == "BASE TABLE"


def is_user_table() -> Column:
    """Check whether the table is a base table outside the system schemas."""
    return is_base_table() & ~col("table_schema").isin(*SYSTEM_SCHEMAS)


def is_declared_nullable() -> Column:
    return col("is_nullable") == "YES"


def has_sequence_default() -> Column:
    return is_true(col("column_default").contains("nextval"))


def is_auto_increment() -> Column:
    """Check whether `extra` is exactly `auto_increment`, as MySQL reports it."""
    return is_true(col("extra") == "auto_increment")


def contains_auto_increment() -> Column:
    """Match `auto_increment` leniently, since any variant must suppress a definition's default."""
    return is_true(ascii_lower("extra").contains("auto_increment"))


def is_generated() -> Column:
    """Check whether the column is auto-increment (MySQL) or sequence-backed (PostgreSQL)."""
    return is_auto_increment() | has_sequence_default()


def collect_in_column_order(value: Column) -> Column:
    """Collect `value` over a table's columns in ordinal order, keeping nulls and duplicates."""
    value_with_position = struct("ordinal_position", value.alias("value"))
    return sort_array(collect_list(value_with_position))["value"]


def collect_position_map(value: Column) -> Column:
    """Aggregate a table's columns into a map from ordinal position to `value`."""
    return map_from_entries(collect_list(struct("ordinal_position", value)))


def has_contiguous_positions(sorted_columns: Column | str) -> Column:
    """Check whether structs from `collect_in_column_order` have `ordinal_position` 1 through n."""
    first, last = (
        element_at(sorted_columns, index)["ordinal_position"] for index in (1, -1)
    )
    return (first == 1) & (last == size(sorted_columns))
