"""Batch migration of hosted databases, each from MySQL to PostgreSQL or vice versa."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, when

from ledgerferry.audit import counts
from ledgerferry.catalog import columns
from ledgerferry.catalog.translation import build_target_definitions
from ledgerferry.dialects import DEFAULT_PREFIX, Dialect
from ledgerferry.plans.production import Production
from ledgerferry.plans.workflow import Migration, WrittenTables
from ledgerferry.records import conversion, keys, layout
from ledgerferry.sources.scratch import materialize
from ledgerferry.sources.snapshots import SNAPSHOT, SnapshotStore
from ledgerferry.sources.store import Version


class HostedMigration(Migration):
    """Back up, copy, describe, verify and publish all databases together.

    Tables and columns are rows in the catalog, so the number of Spark jobs does not grow with the
    number of databases. Each database is validated independently and published atomically.
    """

    STEPS = ("back_up", "copy", "describe", "verify", "publish")

    def __init__(
        self,
        records: DataFrame,
        catalog: DataFrame,
        target: str | None = None,
        prefix: str = DEFAULT_PREFIX,
    ):
        super().__init__(records.sparkSession, target, scope="hosted", prefix=prefix)
        self.prefix = prefix
        self._source = {"records": records, "catalog": catalog}

    def back_up(self, staged: Version) -> WrittenTables:
        """Snapshot the records and their catalog. All later steps read from the snapshot."""
        return SnapshotStore(self.spark, self.target).create(self._source).tables

    def copy(self, staged: Version) -> WrittenTables:
        """Stage the converted records, deduplicating by generated key for MySQL targets.

        All converted records are written first. Duplicates are then detected from the stored keys,
        and the keyed records are rewritten only if any are found.
        """
        becomes_primary_key = (
            columns.is_engine(Dialect.PGSQL) & columns.has_sequence_default()
        )
        enriched_df = layout.with_table_metadata(
            *self._snapshot(staged),
            bool_or(self._is_taken()).alias("is_taken"),
            layout.key_position(becomes_primary_key),
            conversion.collect_conversions(),
            how="inner",
        ).filter("is_taken")
        keyed_df = enriched_df.select(
            *layout.RECORD_COLUMNS, layout.key_cell(), "conversions"
        )
        split_name = when(col("row_key").isNull(), "keyless").otherwise("keyed")
        converted_df = conversion.apply_conversions(keyed_df)
        splits = self.staging.write_split(
            converted_df, split_name, ["keyed", "keyless"]
        )
        stored_df = splits["keyed"].read(self.spark)
        duplicate_keys_df = materialize(keys.find_duplicate_keys(stored_df))
        if not duplicate_keys_df.isEmpty():
            splits["keyed"] = self.staging.write(
                "keyed", keys.drop_duplicate_records(stored_df, duplicate_keys_df)
            )
        return {"records": splits["keyed"].extended_by(splits["keyless"])}

    def describe(self, staged: Version) -> WrittenTables:
        """Write the target's types and defaults, the next key values and the rejected cells."""
        staged_df = staged.table("records").read(self.spark)
        in_scope_catalog = self._snapshot(staged)[1].filter(self._is_taken())
        return self.staging.write_all(
            {
                "columns": build_target_definitions(in_scope_catalog),
                "next_keys": keys.next_keys(staged_df, in_scope_catalog, self.prefix),
                "rejected_cells": conversion.rejected_cells(staged_df),
            }
        )

    def verify(self, staged: Version) -> WrittenTables:
        """Reconcile source and staged row counts for each table."""
        records, catalog = self._snapshot(staged)
        combined_df = layout.union_sides(
            records, staged.table("records").read(self.spark)
        )
        return counts.write_verdicts(
            self.staging, combined_df, catalog.filter(self._is_taken())
        )

    def publish(self, staged: Version) -> WrittenTables:
        """Publish every database whose row counts match, even if all its tables are empty."""
        release = {
            name: staged.table(name) for name in ("records", "columns", "next_keys")
        }
        verified_df = (
            staged.table("verdicts").read(self.spark).filter("n_mismatched = 0")
        )
        Production(self.spark, self.target).switch(
            verified_df, release, staged.notes["name"]
        )
        return {}

    def report(self) -> DataFrame:
        """Return each database's table and row counts, and whether its staged version is live."""
        staged = self.staging.current()
        routes_df = Production(self.spark, self.target).store.read("routes")
        return (
            staged.table("verdicts")
            .read(self.spark)
            .filter("n_tables > 0")
            .join(routes_df, "db_name", "left")
            .select(
                "db_name",
                "n_tables",
                "source_rows",
                col("staging_rows").alias("staged_rows"),
                col("n_mismatched").alias("mismatched_tables"),
                col("live_version").eqNullSafe(staged.notes["name"]).alias("published"),
            )
        )

    def _is_taken(self) -> Column:
        return columns.has_prefix(self.prefix) & columns.is_user_table()

    def _snapshot(self, staged: Version) -> tuple[DataFrame, DataFrame]:
        tables = staged.read_group(self.spark, SNAPSHOT)
        return tables["records"], tables["catalog"]
