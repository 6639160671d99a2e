"""Record layout helpers: source/staging filters, catalog joins, and cell and key extraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, get, lit, when

from ledgerferry.catalog.columns import TABLE_KEY, is_generated
from ledgerferry.functions.digests import cells_digest
from ledgerferry.operators.joins import join_lookup
from ledgerferry.sources.scratch import materialize

SOURCE = "source"
STAGING = "staging"

RECORD_COLUMNS = ["record_id", *TABLE_KEY, "read_at", "vals"]
ROW_KEY_COLUMNS = [*TABLE_KEY, "row_key"]


def is_source() -> Column:
    return col("side") == SOURCE


def is_staging() -> Column:
    return col("side") == STAGING


def source_records(records: DataFrame) -> DataFrame:
    return records.filter(is_source()).select(RECORD_COLUMNS)


def staging_records(records: DataFrame) -> DataFrame:
    return records.filter(is_staging()).select(RECORD_COLUMNS)


def source_and_staging_records(records: DataFrame) -> DataFrame:
    return records.filter(col("side").isin(SOURCE, STAGING))


def union_sides(source_df: DataFrame, staging_df: DataFrame) -> DataFrame:
    """Union source and staging records, labeling each with its `side`."""
    return source_df.select(*RECORD_COLUMNS, lit(SOURCE).alias("side")).unionByName(
        staging_df.select(*RECORD_COLUMNS, lit(STAGING).alias("side"))
    )


def cell_at(position_column: str = "ordinal_position") -> Column:
    """Return the record's cell at a 1-based position, or null if the position is out of range."""
    return get("vals", col(position_column) - 1)


def with_table_metadata(
    records: DataFrame,
    catalog: DataFrame,
    *aggregations: Column,
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the catalog by table and join the result to the records."""
    table_metadata_df = catalog.groupBy(*TABLE_KEY).agg(*aggregations)
    return join_lookup(
        records,
        table_metadata_df,
        TABLE_KEY,
        how,
        spread_by="record_id",
        keys_like=keys_like,
    )


def with_row_key(
    records: DataFrame, catalog: DataFrame, how: str = "left"
) -> DataFrame:
    """Add `row_key`: the value of the table's last generated column, or null if there is none.

    With `how="inner"`, tables that have no generated column are excluded.
    """
    is_key_candidate = is_generated()
    joined_df = with_table_metadata(
        records,
        catalog.filter(is_key_candidate),
        key_position(is_key_candidate),
        how=how,
    )
    return joined_df.select(*records.columns, key_cell())


def key_position(is_candidate: Column) -> Column:
    """Aggregate a table's catalog rows to the position of its last candidate key column."""
    return F.max(when(is_candidate, col("ordinal_position"))).alias("key_position")


def key_cell() -> Column:
    """Extract `row_key` from a record that has been joined to its table's `key_position`."""
    return cell_at("key_position").alias("row_key")


def id_if_keyless() -> Column:
    """Return a grouping column that puts each record with a null key in its own group."""
    return when(col("row_key").isNull(), col("record_id")).alias("keyless_id")


def extract_cells(records: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """Join records to their table's `catalog_rows` and extract each column's value as `cell`."""
    joined_df = join_lookup(records, catalog_rows, TABLE_KEY, spread_by="record_id")
    return joined_df.withColumn("cell", cell_at())


def filter_mismatched_keys(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the records, with `row_key`, for keys that do not match between source and staging.

    A key matches if it appears exactly once in staging, exists in the source, and all its records
    have the same values. Comparing digests avoids shuffling the cells of matching records.
    """
    keyed_df = with_row_key(
        source_and_staging_records(records), catalog, how="inner"
    ).filter("row_key IS NOT NULL")
    mismatched_keys_df = materialize(
        keyed_df.withColumn("digest", cells_digest("vals"))
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(
            ((count_if(is_staging()) == 1) & bool_or(is_source())).alias("is_paired"),
            (F.min("digest") == F.max("digest")).alias("is_alike"),
        )
        .filter("NOT (is_paired AND is_alike)")
        .select(ROW_KEY_COLUMNS)
    )
    return join_lookup(
        keyed_df,
        mismatched_keys_df,
        ROW_KEY_COLUMNS,
        "left_semi",
        spread_by="record_id",
    )
