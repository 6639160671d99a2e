"""Jobs that process the `catalog_columns` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from ledgerferry.catalog import foreign_keys, listing, statements, translation
from ledgerferry.catalog.columns import COLUMN_KEY
from ledgerferry.dialects import DEFAULT_PREFIX
from ledgerferry.functions.types import to_pgsql_type
from ledgerferry.sources.folder import read_catalog
from ledgerferry.sources.store import save


def table_listing(
    spark: SparkSession, data_dir: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """List each database's tables by prefix pattern, in order, flagging wildcard-only matches."""
    return listing.list_tables(read_catalog(spark, data_dir), prefix)


def identifier_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize database, table and column names, and flag the resulting collisions."""
    return listing.clean_identifiers(read_catalog(spark, data_dir))


def stale_staging_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale staging and replaced databases left by earlier migrations."""
    return listing.find_stale_databases(read_catalog(spark, data_dir))


def schema_to_mysql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MySQL type, nullability and key flags for each PostgreSQL column."""
    return translation.to_mysql(read_catalog(spark, data_dir)).select(
        *COLUMN_KEY,
        "column_name",
        col("target_type").alias("mysql_type"),
        "is_generated",
        "allows_null",
        "is_primary_key",
    )


def schema_to_pgsql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PostgreSQL name, explicit type and nullability for each MySQL column."""
    return translation.to_pgsql(read_catalog(spark, data_dir)).select(
        *COLUMN_KEY,
        "target_table",
        "target_column",
        to_pgsql_type(col("source_type")).alias("pg_type"),
        "is_generated",
        "allows_null",
    )


def defaults_to_mysql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate PostgreSQL column defaults to MySQL DEFAULT clauses, or null if untranslatable."""
    clause = concat(lit("DEFAULT "), "target_default")
    return (
        translation.to_mysql(read_catalog(spark, data_dir))
        .filter("has_default")
        .select(*COLUMN_KEY, "column_name", clause.alias("default_clause"))
    )


def defaults_to_pgsql(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Translate MySQL column defaults and store them with the PostgreSQL schema for staging.

    The stored schema has lowercase names and records the reason for each failed column default.
    """
    definitions = translation.to_pgsql(read_catalog(spark, data_dir)).select(
        translation.DEFINITION_COLUMNS
    )
    return save(definitions, target, "staged_schema").select(
        *COLUMN_KEY, "column_name", col("target_default").alias("pg_default")
    )


def defaults_outcomes_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the restored, skipped and failed defaults for each MySQL table."""
    return translation.summarize_default_outcomes(read_catalog(spark, data_dir))


def defaults_count_by_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the columns with defaults, and the tables containing them, per MySQL database."""
    return translation.count_defaults(read_catalog(spark, data_dir))


def lost_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the defaults from either engine that cannot be migrated, with the reason for each."""
    return (
        translation.build_target_definitions(read_catalog(spark, data_dir))
        .dropna(subset="default_problem")
        .select(
            *COLUMN_KEY,
            "column_name",
            "column_default",
            "target_engine",
            "default_problem",
        )
    )


def foreign_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each foreign key with its columns, its rules and whether it can be restored."""
    return foreign_keys.list_foreign_keys(read_catalog(spark, data_dir))


def table_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign load waves with parents before children, and flag tables blocked by cycles."""
    return foreign_keys.compute_load_order(read_catalog(spark, data_dir))


def create_table_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the full MySQL DDL for each PostgreSQL table."""
    return statements.build_mysql_ddl(read_catalog(spark, data_dir))


def create_table_statements_pgsql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the full PostgreSQL DDL for each MySQL table."""
    return statements.build_pgsql_ddl(read_catalog(spark, data_dir))


def foreign_key_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the statements that drop and restore each foreign key in the target engine."""
    return statements.build_foreign_key_statements(read_catalog(spark, data_dir))
