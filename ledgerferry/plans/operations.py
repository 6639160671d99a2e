"""Operational jobs for a migration target: migrate, roll back, restore, export and clean up.

A `source` or `url` may be a JDBC URL. Credentials come from the session settings
`spark.ledgerferry.jdbc.user` and `spark.ledgerferry.jdbc.password`, never from arguments.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerferry.audit.statistics import count_rows
from ledgerferry.catalog.typed_tables import collect_declarations
from ledgerferry.dialects import DEFAULT_PREFIX, Direction
from ledgerferry.errors import MigrationError
from ledgerferry.functions.text import quote_spark_identifier
from ledgerferry.loadlog.files import read_log_files
from ledgerferry.marts.publishing import (
    LIVE,
    LIVE_MARTS,
    register_mart_views,
    stored_marts,
    view_columns,
)
from ledgerferry.plans.database_migration import TABLES, DatabaseMigration
from ledgerferry.plans.database_swap import swap_in
from ledgerferry.runtime import literal_frame, run_concurrently
from ledgerferry.sources.folder import SUFFIX, new_data_folder, read_load_log
from ledgerferry.sources.jdbc import Database, open_source
from ledgerferry.sources.scratch import resolve_target_path
from ledgerferry.sources.snapshots import SnapshotStore
from ledgerferry.sources.store import COMPRESSION, find_unreferenced_folders, open_store


def migrate(
    spark: SparkSession,
    direction: Direction,
    source: str,
    target: str,
    prefix: str = DEFAULT_PREFIX,
    resume: bool = False,
) -> DataFrame:
    """Migrate one ERP database from a data folder or JDBC URL; raise if it is not published."""
    migration = DatabaseMigration(
        spark, direction, open_source(spark, source), target, prefix
    )
    migration.run(resume)
    report_df = migration.report()
    if mismatches := report_df.filter("source_rows != staged_rows").collect():
        details = ", ".join(
            f"{r.table_name} ({r.staged_rows} of {r.source_rows})" for r in mismatches
        )
        raise MigrationError(
            f"nothing was published, because row counts differ: {details}"
        )
    return report_df


def roll_back(
    spark: SparkSession, target: str, version: int | None = None
) -> DataFrame:
    """Roll back the live tables and marts to an earlier version, by default the previous one."""
    live_version = open_store(spark, target, LIVE).rollback(version)
    register_mart_views(spark, target)
    return count_rows(
        live_version.read_group(spark, TABLES)
        | live_version.read_group(spark, LIVE_MARTS)
    )


def restore_snapshot(
    spark: SparkSession, target: str, data_dir: str, number: int | None = None
) -> DataFrame:
    """Verify a retained snapshot, by default the latest, and restore it to a new data folder."""
    tables = SnapshotStore(spark, target).restore(number)
    run_concurrently(
        spark, lambda n: tables[n].write.parquet(f"{data_dir}/{n}{SUFFIX}"), tables
    )
    return count_rows(tables)


def load_database(spark: SparkSession, target: str, url: str) -> DataFrame:
    """Swap the live version, with its keys and defaults, into a relational database."""
    live_version = open_store(spark, target, LIVE).current()
    declarations = collect_declarations(live_version.table("columns").read(spark))
    return swap_in(
        Database.from_settings(spark, url),
        live_version.read_group(spark, TABLES),
        declarations,
    )


def ingest_load_logs(
    spark: SparkSession, log_dir: str, new_dir: str | None = None
) -> DataFrame:
    """Ingest the bulk loader's text logs into the `load_log` table of a new data folder."""
    new_dir = resolve_target_path(spark, new_dir)
    with new_data_folder(spark, new_dir) as staging_dir:
        log_df = read_log_files(spark, log_dir)
        log_df.write.parquet(f"{staging_dir}/load_log{SUFFIX}", compression=COMPRESSION)
    return read_load_log(spark, new_dir)


def expose_catalog_views(spark: SparkSession, target: str, namespace: str) -> DataFrame:
    """Create catalog views over the live tables and marts for SQL clients and BI tools."""
    live_version = open_store(spark, target, LIVE).current()
    tables = live_version.group(TABLES) | live_version.group(
        LIVE_MARTS
    ) or stored_marts(spark, target)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_spark_identifier(namespace)}")
    for name, table in tables.items():
        [folder] = table.folders
        query = f"SELECT {', '.join(view_columns(name))} FROM parquet.{quote_spark_identifier(folder)}"
        spark.sql(
            f"CREATE OR REPLACE VIEW {quote_spark_identifier(namespace)}.{quote_spark_identifier(name)} AS {query}"
        )
    return spark.sql(f"SHOW VIEWS IN {quote_spark_identifier(namespace)}").filter(
        "NOT isTemporary"
    )


def leftovers(spark: SparkSession, target: str) -> DataFrame:
    """List the folders of expired snapshots and abandoned staging copies, which may be purged."""
    return literal_frame(
        spark, zip(find_unreferenced_folders(spark, target)), "folder string"
    )
