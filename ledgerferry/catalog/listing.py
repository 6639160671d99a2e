"""List catalog tables and databases, and detect identifier collisions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    left,
    length,
    lit,
    sequence,
    size,
    substr,
    substring,
)

from ledgerferry.catalog import columns
from ledgerferry.catalog.columns import COLUMN_KEY, TABLE_KEY
from ledgerferry.dialects import DEFAULT_PREFIX, Dialect
from ledgerferry.functions.text import ascii_lower, clean_identifier
from ledgerferry.operators.joins import join_lookup
from ledgerferry.operators.ordered import with_row_number

# Markers that a migration appends to the names of the staging and replaced databases.
STALE_DATABASE_MARKERS = ("_mig_", "_old_")


def list_tables(catalog: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """List the tables each engine returns for `LIKE '<prefix>%'`, numbered in name order.

    LIKE treats an underscore in the prefix as a wildcard, so `literal_prefix` distinguishes literal
    matches from wildcard matches. MySQL also lists views; PostgreSQL lists only user tables.
    """
    is_listed = columns.is_engine(Dialect.MYSQL) | (
        columns.is_engine(Dialect.PGSQL) & columns.is_user_table()
    )
    tables = (
        catalog.filter(col("table_name").like(f"{prefix}%") & is_listed)
        .groupBy(*TABLE_KEY)
        .agg(columns.collect_in_column_order(col("column_name")).alias("column_names"))
    )
    return with_row_number(tables, ["db_name"], ["table_name"], "list_position").select(
        *TABLE_KEY,
        size("column_names").alias("n_columns"),
        "column_names",
        columns.has_prefix(prefix).alias("literal_prefix"),
        col("list_position").cast("int"),
    )


def clean_identifiers(catalog: DataFrame) -> DataFrame:
    """Sanitize identifiers so they need no quoting, and flag any resulting collisions."""
    cleaned = catalog.select(
        *COLUMN_KEY,
        clean_identifier("db_name").alias("clean_db"),
        ascii_lower(clean_identifier("table_name")).alias("clean_table"),
        ascii_lower(clean_identifier("column_name")).alias("clean_column"),
    )
    clean_table_key = ["db_name", "clean_table"]
    table_collisions = cleaned.groupBy(*clean_table_key).agg(
        (F.min("table_name") != F.max("table_name")).alias("table_collides")
    )
    column_window = Window.partitionBy(*TABLE_KEY, "clean_column")
    return join_lookup(
        cleaned, table_collisions, clean_table_key, spread_by="table_name"
    ).select(
        *cleaned.columns,
        "table_collides",
        (count("*").over(column_window) > 1).alias("column_collides"),
    )


def find_stale_databases(catalog: DataFrame) -> DataFrame:
    """Find leftover staging and replaced databases, and map each to its production database.

    Each name is split at its markers and the prefix is used as a join key, avoiding a cross join.
    """
    name, start = col("db_name"), col("start")
    marker_length = len(STALE_DATABASE_MARKERS[0])
    marker_starts = F.filter(
        sequence(lit(1), length(name)),
        lambda position: substring(name, position, marker_length).isin(
            *STALE_DATABASE_MARKERS
        ),
    )
    candidates = (
        catalog.filter(name.rlike("|".join(STALE_DATABASE_MARKERS)))
        .groupBy("db_name")
        .agg(count_distinct("table_name").alias("n_tables"))
        .withColumn("start", explode(marker_starts))
        .select(
            left(name, start - 1).alias("production_db"),
            name.alias("stale_db"),
            substring(name, start + 1, marker_length - 2).alias("marker"),
            substr(name, start + marker_length).alias("suffix"),
            "n_tables",
        )
    )
    databases = catalog.select(name.alias("production_db")).distinct()
    return join_lookup(
        candidates, databases, "production_db", "left_semi", spread_by="stale_db"
    )
