"""Migration of a single ERP database, from typed source tables to a published version with marts."""

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_add, when

from ledgerferry.audit.statistics import compute_column_statistics, count_rows
from ledgerferry.catalog import translation
from ledgerferry.catalog.typed_tables import describe_tables
from ledgerferry.dialects import DEFAULT_PREFIX, Dialect, Direction
from ledgerferry.errors import MigrationError
from ledgerferry.marts.publishing import (
    LIVE,
    LIVE_MARTS,
    register_mart_views,
    write_marts,
)
from ledgerferry.operators.frames import union_all
from ledgerferry.plans import table_copy
from ledgerferry.plans.workflow import Migration, WrittenTables
from ledgerferry.runtime import run_concurrently
from ledgerferry.sources.erp import Erp
from ledgerferry.sources.folder import Source, tables_with_prefix
from ledgerferry.sources.snapshots import SNAPSHOT, SnapshotStore
from ledgerferry.sources.store import (
    StoredTable,
    Version,
    prefix_table_names,
    open_store,
)

log = logging.getLogger(__name__)

# Name of the group that holds the migrated tables within a version.
TABLES = "tables"


def read_live_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Read the live tables in a target folder, all from the same version."""
    return open_store(spark, target, LIVE).current().read_group(spark, TABLES)


class DatabaseMigration(Migration):
    """Back up, copy, describe, verify, build marts and publish. The source is never modified."""

    STEPS = ("back_up", "copy", "describe", "verify", "build_marts", "publish")

    def __init__(
        self,
        spark: SparkSession,
        direction: Direction | str,
        source: Source,
        target: str | None = None,
        prefix: str = DEFAULT_PREFIX,
    ):
        self.direction = Direction(direction)
        self.dialect = self.direction.target
        self.prefix = prefix
        self._source = source
        super().__init__(spark, target, direction=direction, prefix=prefix)

    def back_up(self, staged: Version) -> WrittenTables:
        """Snapshot the source. The copy step uses the snapshot, so source rows are read only once."""
        return SnapshotStore(self.spark, self.target).create(self._open_source()).tables

    def copy(self, staged: Version) -> WrittenTables:
        """Write each table with the target's types; store lossy values and dropped rows separately."""
        tables = staged.read_group(self.spark, SNAPSHOT)
        copy_table = (
            self._copy_to_mysql
            if self.dialect is Dialect.MYSQL
            else self._copy_to_pgsql
        )
        written = run_concurrently(
            self.spark, lambda name: copy_table(name, tables[name]), tables
        )
        return {
            name: table
            for outputs in written.values()
            for name, table in outputs.items()
        }

    def describe(self, staged: Version) -> WrittenTables:
        """Write the staged tables' statistics, translated column definitions and next key values."""

        def write_metadata(name: str) -> StoredTable:
            if name == "columns":
                return self.staging.write(name, self._definitions())
            tables = staged.read_group(self.spark, TABLES)
            return self.staging.write(name, compute_column_statistics(tables))

        written = run_concurrently(
            self.spark, write_metadata, ["statistics", "columns"]
        )
        # A PostgreSQL sequence never starts below 1.
        is_below_min = (col("max_key") < 0) & lit(self.dialect is Dialect.PGSQL)
        next_key = (
            when(is_below_min, 1)
            .otherwise(try_add("max_key", lit(1)))
            .alias("next_key")
        )
        next_keys_df = (
            written["statistics"].read(self.spark).select("table_name", next_key)
        )
        return written | {
            "next_keys": self.staging.write("next_keys", next_keys_df.distinct())
        }

    def verify(self, staged: Version) -> WrittenTables:
        """Reconcile the staged row counts against the source itself rather than its snapshot."""
        stats_df = staged.table("statistics").read(self.spark)
        staged_counts_df = stats_df.groupBy("table_name").agg(
            F.max("n_rows").alias("staged_rows")
        )
        counts_df = count_rows(self._open_source(), "source_rows").join(
            staged_counts_df, "table_name", "left"
        )
        return {"row_counts": self.staging.write("row_counts", counts_df.fillna(0))}

    def build_marts(self, staged: Version) -> WrittenTables:
        """Build the marts if row counts match. A failed mart aborts the migration."""
        if self._mismatches(staged):
            return {}
        erp = Erp(
            self.spark, staged.read_group(self.spark, TABLES), self._target_prefix
        )
        return write_marts(erp, self.dialect, self.staging)

    def publish(self, staged: Version) -> WrittenTables:
        """Publish all tables and marts in a single commit, unless any row count differs."""
        if mismatches := self._mismatches(staged):
            log.warning("not published, row counts differ: %s", mismatches)
            return {}
        if not self._is_live(staged):
            release = {
                name: staged.table(name)
                for name in ("statistics", "columns", "next_keys")
            }
            for group in (TABLES, LIVE_MARTS):
                release |= prefix_table_names(group, staged.group(group))
            open_store(self.spark, self.target, LIVE).commit(
                release,
                name=staged.notes["name"],
                dialect=self.dialect,
                prefix=self._target_prefix,
            )
        register_mart_views(self.spark, self.target)
        return {}

    def report(self) -> DataFrame:
        """Return each table's row counts, lossy or null value counts, next key and publish status."""
        staged = self.staging.current()
        counts_df, next_keys_df = (
            staged.table(n).read(self.spark) for n in ("row_counts", "next_keys")
        )
        metrics_df = (
            self._losses(staged)
            if self.dialect is Dialect.MYSQL
            else self._nulls(staged)
        )
        return (
            counts_df.join(metrics_df, "table_name", "left")
            .fillna(0)
            .join(next_keys_df, "table_name", "left")
            .withColumn("published", lit(self._is_live(staged)))
        )

    @property
    def _target_prefix(self) -> str:
        return self.prefix.lower() if self.dialect is Dialect.PGSQL else self.prefix

    def _open_source(self) -> dict[str, DataFrame]:
        """Return the current source tables that match the prefix, keyed by target table name."""
        tables = tables_with_prefix(self.spark, self._source, self.prefix)
        if not tables:
            raise MigrationError(
                f"the source has no table that starts with {self.prefix}"
            )
        if self.dialect is Dialect.MYSQL:
            return tables
        return dict(
            zip(table_copy.lowercase_names(tables), tables.values(), strict=True)
        )

    def _definitions(self) -> DataFrame:
        """Translate the source's keys, nullability and defaults to the target dialect."""
        tables = tables_with_prefix(self.spark, self._source, self.prefix)
        catalog = describe_tables(
            self.spark, self._source, tables, "erp", self.direction.source
        )
        translate = (
            translation.to_mysql
            if self.dialect is Dialect.MYSQL
            else translation.to_pgsql
        )
        return translate(catalog.coalesce(1)).select(translation.DEFINITION_COLUMNS)

    def _mismatches(self, staged: Version) -> list[Row]:
        counts_df = staged.table("row_counts").read(self.spark)
        return counts_df.filter("source_rows != staged_rows").collect()

    def _copy_to_pgsql(self, name: str, df: DataFrame) -> dict[str, StoredTable]:
        return prefix_table_names(
            TABLES, {name: self.staging.write(name, table_copy.to_pgsql(df))}
        )

    def _copy_to_mysql(self, name: str, df: DataFrame) -> dict[str, StoredTable]:
        deduped_df, duplicates_df = table_copy.split_duplicates(df)
        outputs = {
            f"{TABLES}/{name}": table_copy.to_mysql(deduped_df),
            f"changed_values/{name}": table_copy.find_lossy_decimals(deduped_df),
        }
        if duplicates_df is not None:
            outputs[f"dropped_rows/{name}"] = duplicates_df
        return self.staging.write_all(outputs)

    def _nulls(self, staged: Version) -> DataFrame:
        stats_df = staged.table("statistics").read(self.spark)
        return stats_df.groupBy("table_name").agg(
            F.sum("null_count").alias("null_cells")
        )

    def _losses(self, staged: Version) -> DataFrame:
        changes_df = union_all(
            df.withColumn("table_name", lit(name))
            for name, df in staged.read_group(self.spark, "changed_values").items()
        )
        return changes_df.groupBy("table_name").agg(
            count("stored").alias("rounded_values"),
            count_if(col("stored").isNull()).alias("rejected_values"),
        )

    def _is_live(self, staged: Version) -> bool:
        live_version = open_store(self.spark, self.target, LIVE).current()
        return live_version.notes.get("name") == staged.notes["name"]
