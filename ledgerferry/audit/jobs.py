"""Jobs that verify and profile the exports and ERP tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerferry.audit import collation, content, counts, integrity, profile, statistics
from ledgerferry.dialects import DEFAULT_PREFIX
from ledgerferry.records.layout import union_sides, source_records, staging_records
from ledgerferry.sources.erp import Erp
from ledgerferry.sources.folder import (
    read_catalog,
    read_converted,
    read_records,
    tables_with_prefix,
)
from ledgerferry.sources.store import open_store, save


def verify_row_counts(
    spark: SparkSession, data_dir: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Compare row counts between each source table and its staging copy."""
    listed_tables = counts.get_tables_to_verify(read_catalog(spark, data_dir), prefix)
    row_counts = counts.count_rows_by_table(
        read_records(spark, data_dir), listed_tables
    )
    return row_counts.filter("is_listed").drop("is_listed")


def verify_gate(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    strict: bool = False,
) -> DataFrame:
    """Decide per database whether staging may go live, and store the verdicts for publishing."""
    listed_tables = counts.get_tables_to_verify(read_catalog(spark, data_dir), prefix)
    store = open_store(spark, target, counts.GATE_TABLE)
    store.commit(
        counts.write_verdicts(
            store, read_records(spark, data_dir), listed_tables, strict
        )
    )
    return store.read("verdicts").filter("n_tables > 0")


def verify_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each staging table contains the same rows as its source."""
    return content.compare_tables(read_records(spark, data_dir))


def verify_cell_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that differ between source and staging, for rows present on both sides."""
    return content.find_cell_differences(
        read_records(spark, data_dir), read_catalog(spark, data_dir)
    )


def verify_converted_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare `converted_rows` with the source records and return only unexpected differences."""
    source = source_records(read_records(spark, data_dir))
    converted = read_converted(spark, data_dir)
    return content.find_conversion_differences(
        union_sides(source, converted), read_catalog(spark, data_dir)
    )


def missing_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key ranges missing from staging, for backfill."""
    return content.find_missing_key_ranges(
        read_records(spark, data_dir), read_catalog(spark, data_dir)
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staging rows that violate each foreign key, since loads disable foreign key checks."""
    staging = staging_records(read_records(spark, data_dir))
    return integrity.count_foreign_key_orphans(staging, read_catalog(spark, data_dir))


def orphan_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows that are orphaned, directly or transitively."""
    source = source_records(read_records(spark, data_dir))
    return integrity.find_transitive_orphans(source, read_catalog(spark, data_dir))


def mart_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each mart join would drop or leave without a label."""
    return integrity.audit_mart_references(Erp(spark, data_dir))


def collation_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product references and company names that are equal only under MySQL's collation."""
    return collation.find_collation_collisions(Erp(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source column's declared metadata with a profile of its values."""
    source = source_records(read_records(spark, data_dir))
    return profile.profile_columns(source, read_catalog(spark, data_dir))


def not_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source values per required column that would violate NOT NULL in the target."""
    source = source_records(read_records(spark, data_dir))
    return profile.count_not_null_violations(source, read_catalog(spark, data_dir))


def refresh_table_statistics(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Store row, null and distinct-value statistics for every column, replacing earlier ones."""
    tables = tables_with_prefix(spark, data_dir, prefix)
    return save(
        statistics.compute_column_statistics(tables), target, "statistics"
    ).drop("max_key")


def copy_slice_bounds(
    spark: SparkSession, data_dir: str, n_slices: int = 16, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Partition each table into key ranges of roughly equal size for a parallel copy."""
    return statistics.compute_slice_bounds(
        tables_with_prefix(spark, data_dir, prefix), n_slices
    )
