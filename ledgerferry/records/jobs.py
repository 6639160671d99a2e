"""Jobs that export, validate, convert and load the text records of hosted databases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, when

from ledgerferry.catalog import statements
from ledgerferry.catalog.columns import TABLE_KEY, filter_by_engine
from ledgerferry.dialects import DEFAULT_PREFIX, Dialect
from ledgerferry.records import conversion, keys, validation
from ledgerferry.records.export import export_database
from ledgerferry.records.layout import source_records, with_row_key
from ledgerferry.records.load_script import LoadScripts
from ledgerferry.records.typed_load import TypedTables
from ledgerferry.sources.folder import read_catalog, read_converted, read_records
from ledgerferry.sources.jdbc import open_source
from ledgerferry.sources.scratch import resolve_target_path
from ledgerferry.sources.store import open_store, save


def validate_export_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store records that match their table's column count; quarantine and return the rest."""
    validated_df = validation.check_shape(*_read_source_and_catalog(spark, data_dir))
    store = open_store(spark, target, "validated")
    status = when(col("reason").isNull(), "passed").otherwise("quarantined")
    store.commit(store.write_split(validated_df, status, ["passed", "quarantined"]))
    return store.read("quarantined").drop("read_at", "vals")


def convert_rows_to_mysql(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Convert and stage PostgreSQL records for MySQL, quarantining incompatible cells."""
    staged_df = _stage_converted(spark, data_dir, target, Dialect.PGSQL)
    return staged_df.select("record_id", *TABLE_KEY, "vals", "n_rejected")


def convert_rows_to_pgsql(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage MySQL records for PostgreSQL, nulling zero dates and quarantining rejected cells."""
    staged_df = _stage_converted(spark, data_dir, target, Dialect.MYSQL)
    return staged_df.select(
        "record_id", *TABLE_KEY, "vals", "n_zero_dates", "n_rejected"
    )


def conversion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report truncation, rounding and overflow per PostgreSQL column for a migration to MySQL."""
    return conversion.loss_report(*_read_source_and_catalog(spark, data_dir))


def fill_missing_defaults(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage MySQL records with column defaults applied, and return the filled cells."""
    filled_df = validation.fill_defaults(*_read_source_and_catalog(spark, data_dir))
    return save(filled_df, target, "completed_records").select(
        "record_id", inline("fills")
    )


def lenient_insert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage the first record per generated key, dropping duplicates and replacing any prior load."""
    deduplicated_df = keys.keep_first(
        with_row_key(*_read_source_and_catalog(spark, data_dir))
    )
    staged_df = save(deduplicated_df, target, "loaded_records")
    return staged_df.select("record_id", *TABLE_KEY, "row_key", "vals", "n_ignored")


def next_keys(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Compute and store the next value of each generated key after the copy."""
    return save(
        keys.next_keys(*_read_source_and_catalog(spark, data_dir), prefix),
        target,
        "next_keys",
    )


def key_reset_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build statements that reset sequences and auto-increment counters in the target engine."""
    return statements.build_sequence_resets(
        keys.next_target_keys(*_read_source_and_catalog(spark, data_dir))
    )


def assign_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign keys to records that have none, starting after each table's maximum key."""
    return keys.assign_keys(*_read_source_and_catalog(spark, data_dir))


def export_database_records(
    spark: SparkSession,
    source: str,
    new_dir: str | None = None,
    db_name: str = "erp",
    engine: Dialect = Dialect.PGSQL,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Export typed tables as the catalog and records of a hosted database, in a new data folder."""
    new_dir = resolve_target_path(spark, new_dir)
    export_database(
        spark, open_source(spark, str(source)), new_dir, db_name, engine, prefix
    )
    return read_records(spark, new_dir).drop("read_at")


def load_typed_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load `converted_rows` as typed tables, quarantine invalid records, and profile the result."""
    tables = TypedTables(spark, target)
    tables.load(read_converted(spark, data_dir), read_catalog(spark, data_dir))
    return tables.report()


def write_mysql_load_script(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store each PostgreSQL database as a MySQL load script, and return the INSERT statements."""
    scripts = LoadScripts(spark, target)
    scripts.write(*_read_source_and_catalog(spark, data_dir))
    return scripts.inserts()


def _read_source_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return source_records(read_records(spark, data_dir)), read_catalog(spark, data_dir)


def _stage_converted(
    spark: SparkSession, data_dir: str, target: str | None, engine: Dialect
) -> DataFrame:
    source, catalog = _read_source_and_catalog(spark, data_dir)
    store = open_store(spark, target, f"converted_from_{engine}")
    staged_table = store.write(
        "records", conversion.convert_records(source, filter_by_engine(catalog, engine))
    )
    rejected_table = store.write(
        "rejected_cells", conversion.rejected_cells(staged_table.read(spark))
    )
    store.commit({"records": staged_table, "rejected_cells": rejected_table})
    return staged_table.read(spark)
