"""Generated keys: deduplication, next sequence values, and assignment of missing keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    greatest,
    lit,
    min_by,
    when,
)

from ledgerferry.catalog import columns
from ledgerferry.catalog.columns import COLUMN_KEY, TABLE_KEY
from ledgerferry.dialects import DEFAULT_PREFIX, Dialect
from ledgerferry.functions.cells import parse_numeric_key
from ledgerferry.operators.joins import join_lookup
from ledgerferry.operators.ordered import with_running_sum
from ledgerferry.records.layout import (
    ROW_KEY_COLUMNS,
    extract_cells,
    id_if_keyless,
    with_row_key,
)


def keep_first(keyed_df: DataFrame) -> DataFrame:
    """Keep the first record per `row_key` and count the dropped duplicates in `n_ignored`.

    All records with a null key are kept, as they would be in a table without a primary key.
    """
    non_key_columns = [name for name in keyed_df.columns if name not in ROW_KEY_COLUMNS]
    return (
        keyed_df.groupBy(*ROW_KEY_COLUMNS, id_if_keyless())
        .agg(
            *[min_by(name, "record_id").alias(name) for name in non_key_columns],
            (count("*") - 1).alias("n_ignored"),
        )
        .select(*keyed_df.columns, "n_ignored")
    )


def find_duplicate_keys(keyed_df: DataFrame) -> DataFrame:
    """Return each duplicate `row_key` and its lowest record ID (`first_id`). Does not read `vals`."""
    return (
        keyed_df.filter("row_key IS NOT NULL")
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.min("record_id").alias("first_id"), count("*").alias("n_records"))
        .filter("n_records > 1")
        .drop("n_records")
    )


def drop_duplicate_records(
    keyed_df: DataFrame, duplicate_keys_df: DataFrame
) -> DataFrame:
    """Drop all but the first record for each key returned by `find_duplicate_keys`."""
    joined_df = join_lookup(
        keyed_df, duplicate_keys_df, ROW_KEY_COLUMNS, "left", spread_by="record_id"
    )
    return joined_df.filter("first_id IS NULL OR first_id = record_id").select(
        keyed_df.columns
    )


def next_keys(
    records: DataFrame, catalog: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Compute each generated key's next value so that new rows do not collide with copied ones.

    PostgreSQL has a sequence per column, which never starts below 1. MySQL has one counter per
    table. Non-numeric values do not fail the job; they are counted in `unusable_cells`.
    """
    is_pgsql = columns.is_engine(Dialect.PGSQL)
    position = col("ordinal_position")
    has_sequence = is_pgsql & col("column_default").startswith("nextval")
    has_auto_increment = columns.is_engine(Dialect.MYSQL) & columns.is_auto_increment()
    generated_columns_df = catalog.filter(
        columns.has_prefix(prefix) & (has_sequence | has_auto_increment)
    )
    first_position = F.min(position).over(Window.partitionBy(*TABLE_KEY, "engine"))
    next_keys_df = _compute_next_key_values(records, generated_columns_df).withColumn(
        "is_first", position == first_position
    )
    return next_keys_df.filter(is_pgsql | col("is_first")).drop("is_first")


def next_target_keys(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Like `next_keys`, but for the columns that the DDL treats as generated, in all user tables."""
    is_pgsql = columns.is_engine(Dialect.PGSQL)
    has_auto_increment = (
        columns.is_engine(Dialect.MYSQL) & columns.contains_auto_increment()
    )
    is_generated = (is_pgsql & columns.has_sequence_default()) | has_auto_increment
    return _compute_next_key_values(
        records, catalog.filter(columns.is_user_table() & is_generated)
    )


def assign_keys(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Assign a `new_key` to records missing a generated key, starting after the table's maximum."""
    # A table's keyed records are aggregated into one offset row that seeds the running sum.
    key_offset = greatest(F.max(parse_numeric_key(col("row_key"))), lit(0))
    grouped_df = (
        with_row_key(records, catalog, how="inner")
        .groupBy(*TABLE_KEY, id_if_keyless())
        .agg(key_offset.alias("opening"))
    )
    is_offset_row = col("keyless_id").isNull()
    increment = when(is_offset_row, col("opening")).otherwise(1)
    return (
        with_running_sum(
            grouped_df, TABLE_KEY, [asc_nulls_first("keyless_id")], new_key=increment
        )
        .filter(~is_offset_row)
        .select(col("keyless_id").alias("record_id"), *TABLE_KEY, "new_key")
    )


def _compute_next_key_values(
    records: DataFrame, generated_columns_df: DataFrame
) -> DataFrame:
    key = parse_numeric_key(col("cell"))
    key_stats_df = (
        extract_cells(records, generated_columns_df.select(COLUMN_KEY))
        .groupBy(COLUMN_KEY)
        .agg(
            F.max(key).alias("max_key"), count_if(key.isNull()).alias("unusable_cells")
        )
    )
    lower_bound = when(columns.is_engine(Dialect.PGSQL), 0)
    return (
        generated_columns_df.join(key_stats_df, COLUMN_KEY, "left")
        .fillna(0, ["max_key", "unusable_cells"])
        .select(
            *COLUMN_KEY,
            "column_name",
            "engine",
            "max_key",
            (greatest("max_key", lower_bound) + 1).alias("next_key"),
            "unusable_cells",
        )
    )
