"""Compressed full-database snapshots, each with a manifest computed from the written files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from ledgerferry.errors import BackupError
from ledgerferry.functions.digests import checksum, row_hash
from ledgerferry.functions.text import lookup_label, quote_spark_identifier
from ledgerferry.operators.frames import IS_ROW, group_by_table
from ledgerferry.sources.erp import KEY, key_or_null
from ledgerferry.sources.paths import SharedPath
from ledgerferry.sources.store import (
    StoredTable,
    Version,
    prefix_table_names,
    open_store,
)

RETAINED_SNAPSHOTS = 5
MIN_SNAPSHOT_BYTES = 10
# Group prefix for the names of a snapshot's tables.
SNAPSHOT = "snapshot"


class SnapshotStore:
    """Snapshots in a target folder. A snapshot is only visible once its manifest is committed."""

    def __init__(
        self,
        spark: SparkSession,
        target: str | None = None,
        keep: int = RETAINED_SNAPSHOTS,
    ):
        self._spark = spark
        self.store = open_store(spark, target, "backups", keep)

    def create(self, tables: Mapping[str, DataFrame]) -> Version:
        """Write and validate a snapshot. The oldest one expires if the retention limit is exceeded."""
        if not tables:
            raise BackupError("there are no tables to back up")
        stored_tables = self.store.write_all(tables)
        manifest = self.store.write("manifest", self._describe(stored_tables))
        return self.store.commit(
            {**prefix_table_names(SNAPSHOT, stored_tables), "manifest": manifest}
        )

    def kept(self) -> list[Version]:
        """Return the snapshots that can be restored, newest first."""
        return self.store.kept()

    def restore(self, version_number: int | None = None) -> dict[str, DataFrame]:
        """Verify a retained snapshot (default: latest) against its manifest and return its tables."""
        snapshot = next(
            (v for v in self.kept() if version_number in (None, v.number)), None
        )
        if snapshot is None:
            raise BackupError(f"no such snapshot is kept in {self.store.folder}")
        manifest_df = snapshot.table("manifest").read(self._spark)
        if (
            mismatch := self._describe(snapshot.group(SNAPSHOT))
            .subtract(manifest_df)
            .first()
        ):
            raise BackupError(
                f"table {mismatch.table_name} no longer matches its manifest"
            )
        return snapshot.read_group(self._spark, SNAPSHOT)

    def _describe(self, tables: Mapping[str, StoredTable]) -> DataFrame:
        """Build the manifest by reading back the written files."""
        sizes = {
            name: self._checked_size(name, table) for name, table in tables.items()
        }
        table_dfs = {name: table.read(self._spark) for name, table in tables.items()}
        column_counts = {name: len(df.columns) for name, df in table_dfs.items()}
        return group_by_table(table_dfs, _row_metadata_columns).agg(
            lookup_label(col("table_name"), column_counts).alias("n_columns"),
            count(IS_ROW).alias("n_rows"),
            coalesce(F.sum("null_cells"), lit(0)).alias("null_cells"),
            F.min(KEY).alias(f"min_{KEY}"),
            F.max(KEY).alias(f"max_{KEY}"),
            lookup_label(col("table_name"), sizes).cast("bigint").alias("size_bytes"),
            checksum(col("row_hash")).alias("checksum"),
        )

    def _checked_size(self, name: str, table: StoredTable) -> int:
        size_bytes = sum(
            SharedPath(self._spark, folder).size_bytes() for folder in table.folders
        )
        if size_bytes < MIN_SNAPSHOT_BYTES:
            raise BackupError(
                f"the snapshot of {name} is missing or has only {size_bytes} bytes"
            )
        return size_bytes


def _row_metadata_columns(rows: DataFrame) -> list[Column]:
    null_count_sql = " + ".join(
        f"int({quote_spark_identifier(name)} IS NULL)" for name in rows.columns
    )
    return [
        key_or_null(rows),
        expr(null_count_sql).alias("null_cells"),
        row_hash(rows.schema).alias("row_hash"),
    ]
