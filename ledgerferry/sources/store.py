"""A versioned store of Parquet tables with atomic multi-table commits.

Tables are always written to new folders. A small commit record, created atomically, then points
the store at those folders. Readers therefore see all tables of a version or none, an interrupted
job leaves the previous version in place, and a rollback is just another commit record.
Nothing is overwritten, and a run deletes only its own output; `find_unreferenced_folders` lists
the other folders that can be purged.
"""

import bisect
import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ledgerferry.errors import MissingTableError, VersionError
from ledgerferry.operators.frames import union_all
from ledgerferry.runtime import run_concurrently
from ledgerferry.sources.paths import ManagedFolder, SharedPath
from ledgerferry.sources.scratch import resolve_target_path

log = logging.getLogger(__name__)

COMPRESSION = "zstd"
RETAINED_VERSIONS = 5
PARTITION_COLUMN = "partition_no"


@dataclass(frozen=True)
class StoredTable:
    """The fully written Parquet folders that make up one table, with its schema as JSON."""

    schema: str
    folders: list[str]
    is_partitioned: bool = False

    def read(self, spark: SparkSession, where: Column | None = None) -> DataFrame:
        """Read the table. If it is partitioned, `where` may also reference `PARTITION_COLUMN`."""
        condition = lit(True) if where is None else where
        if not self.is_partitioned:
            return (
                spark.read.schema(self._struct())
                .parquet(*self.folders)
                .filter(condition)
            )
        reader = spark.read.schema(self._struct().add(PARTITION_COLUMN, "integer"))
        return (
            union_all(map(reader.parquet, self.folders))
            .filter(condition)
            .drop(PARTITION_COLUMN)
        )

    def showing(self, columns: Sequence[str]) -> "StoredTable":
        """Return a projection of the table onto `columns`, backed by the same files."""
        return replace(
            self, schema=StructType([self._struct()[name] for name in columns]).json()
        )

    def extended_by(self, other: "StoredTable") -> "StoredTable":
        return replace(self, folders=self.folders + other.folders)

    def _struct(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema))


@dataclass(frozen=True)
class Version:
    """A commit record. After a rollback, the version `number` is below the commit ID `switch`."""

    switch: int = 0
    number: int = 0
    switched_at: str | None = None
    tables: dict[str, StoredTable] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    kept_versions: int = RETAINED_VERSIONS

    def table(self, name: str) -> StoredTable:
        if name not in self.tables:
            raise MissingTableError(f"table {name} has not been stored")
        return self.tables[name]

    def group(self, group: str) -> dict[str, StoredTable]:
        """Return the tables grouped by `prefix_table_names`, keyed by their unprefixed names."""
        return {
            name.removeprefix(f"{group}/"): table
            for name, table in self.tables.items()
            if name.startswith(f"{group}/")
        }

    def read_group(self, spark: SparkSession, group: str) -> dict[str, DataFrame]:
        return {name: table.read(spark) for name, table in self.group(group).items()}


def prefix_table_names(
    group: str, tables: Mapping[str, StoredTable]
) -> dict[str, StoredTable]:
    """Prefix table names with `group` to avoid name collisions within a version."""
    return {f"{group}/{name}": table for name, table in tables.items()}


class Store:
    """Versioned tables under one root folder. Before the first commit, version 0 has no tables."""

    def __init__(
        self, spark: SparkSession, folder: str, kept_versions: int = RETAINED_VERSIONS
    ):
        self.spark = spark
        self.folder = SharedPath(spark, folder)
        self.kept_versions = kept_versions
        self._own_folders: list[ManagedFolder] = []

    def current(self) -> Version:
        return self._load(self._last_switch())

    def history(self) -> list[Version]:
        """Return all commits, oldest first."""
        return [
            self._load(commit_id) for commit_id in range(1, self._last_switch() + 1)
        ]

    def kept(self) -> list[Version]:
        """Return the retained commits, newest first. Their folders must not be purged."""
        current = self.current()
        last_expired_id = max(current.switch - current.kept_versions, 0)
        return [
            self._load(commit_id)
            for commit_id in range(current.switch, last_expired_id, -1)
        ]

    def read(self, name: str) -> DataFrame:
        return self.current().table(name).read(self.spark)

    def fresh_folder(self, name: str) -> str:
        self._own_folders.append(
            folder := ManagedFolder(self.spark, f"{self.folder}/data", name)
        )
        return str(folder)

    def remove_own(
        self, tables: Iterable[StoredTable], exclude: Iterable[StoredTable] = ()
    ) -> None:
        """Delete the folders of `tables` that this instance wrote, except those in `exclude`."""
        expired = _get_table_folders(tables) - _get_table_folders(exclude)
        for folder in [path for path in self._own_folders if str(path) in expired]:
            try:
                folder.remove()
            except Py4JJavaError as error:
                log.warning("%s could not be removed: %s", folder, error.java_exception)
            if not folder.exists():
                self._own_folders.remove(folder)

    def remove_expired(self) -> None:
        """Apply `remove_own` to the version that expired with the latest commit."""
        retained = self.kept()
        expired = self._load(retained[-1].switch - 1)
        self.remove_own(
            expired.tables.values(), [t for v in retained for t in v.tables.values()]
        )

    def write(
        self, name: str, df: DataFrame, partition: Column | None = None
    ) -> StoredTable:
        """Stage a table, invisible until committed and optionally partitioned by an integer."""
        folder = self.fresh_folder(name)
        output_df = df
        partition_by = None
        if partition is not None:
            output_df = df.withColumn(PARTITION_COLUMN, partition).hint(
                "rebalance", PARTITION_COLUMN
            )
            partition_by = PARTITION_COLUMN
        output_df.write.parquet(
            folder, partitionBy=partition_by, compression=COMPRESSION
        )
        return StoredTable(
            df.schema.json(), [folder], is_partitioned=partition_by is not None
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, StoredTable]:
        return run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def write_split(
        self,
        df: DataFrame,
        destination: Column,
        names: Sequence[str],
        order: Sequence[str] = (),
    ) -> dict[str, StoredTable]:
        """Route each row to its `destination` table, one of `names`, in a single pass.

        Each file is sorted by `order` to enable data skipping for filters on those columns.
        """
        folder = SharedPath(self.spark, self.fresh_folder("_".join(names)))
        routed_df = df.withColumn("destination", destination)
        routed_df.sortWithinPartitions("destination", *order).write.parquet(
            str(folder), partitionBy="destination", compression=COMPRESSION
        )
        tables = {}
        for name in names:
            partition_path = folder / f"destination={name}"
            partition_path.make_folder()
            tables[name] = StoredTable(df.schema.json(), [str(partition_path)])
        return tables

    def commit(self, tables: Mapping[str, StoredTable], **notes: Any) -> Version:
        """Commit a new version containing exactly these tables."""
        return self.update(Version(switch=self._last_switch()), tables, **notes)

    def update(
        self, base: Version, tables: Mapping[str, StoredTable], **notes: Any
    ) -> Version:
        """Commit the given tables and notes on top of `base`. Fails if `base` is not current."""
        new_version = Version(
            number=base.switch + 1,
            tables={**base.tables, **tables},
            notes={**base.notes, **notes},
            kept_versions=self.kept_versions,
        )
        return self._switch(base, new_version)

    def rollback(self, number: int | None = None) -> Version:
        """Roll back to a committed version, by default the one that the current version replaced."""
        current = self.current()
        if number is None:
            number = self._load(max(current.number - 1, 0)).number
        if not 1 <= number <= current.switch or self._load(number).number != number:
            raise VersionError(f"{self.folder} has no version {number}")
        if current.number == number:
            return current
        target_version = self._load(number)
        for name, table in target_version.tables.items():
            if not all(
                SharedPath(self.spark, folder).exists() for folder in table.folders
            ):
                raise VersionError(f"table {name} of version {number} has been purged")
        return self._switch(current, target_version)

    def _switch(self, base: Version, version: Version) -> Version:
        now = datetime.now(UTC).isoformat(timespec="seconds")
        version = replace(version, switch=base.switch + 1, switched_at=now)
        try:
            self._record(version.switch).create_text(
                json.dumps(asdict(version), indent=1)
            )
        except FileExistsError as error:
            raise VersionError(f"another writer changed {self.folder} first") from error
        return version

    def _record(self, commit_id: int) -> SharedPath:
        return self.folder / f"commits/{commit_id:010d}.json"

    def _last_switch(self) -> int:
        # Commit IDs are contiguous, so exponential search avoids listing a stream's long history.
        upper_bound = 1
        while self._record(upper_bound).exists():
            upper_bound *= 2
        return bisect.bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda n: not self._record(n).exists(),
        )

    def _load(self, commit_id: int) -> Version:
        if commit_id == 0:
            return Version()
        record = json.loads(self._record(commit_id).read_text())
        tables = {
            name: StoredTable(**table) for name, table in record.pop("tables").items()
        }
        return Version(tables=tables, **record)


def open_store(
    spark: SparkSession,
    target: str | None,
    name: str,
    kept_versions: int = RETAINED_VERSIONS,
) -> Store:
    """Open the store `name` in a job's target folder."""
    return Store(spark, f"{resolve_target_path(spark, target)}/{name}", kept_versions)


def save(df: DataFrame, target: str | None, name: str) -> DataFrame:
    """Replace the single table in the store `name` and return the committed data."""
    store = open_store(df.sparkSession, target, name)
    return store.commit({name: store.write(name, df)}).tables[name].read(store.spark)


def load(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Read a table written by `save`."""
    return open_store(spark, target, name).read(name)


def find_unreferenced_folders(spark: SparkSession, target: str) -> list[str]:
    """List data folders that no retained version references: expired, replaced or incomplete.

    This includes folders that a running job has not committed yet, so only purge between runs.
    """
    stores = [
        open_store(spark, target, name)
        for name in SharedPath(spark, target).child_names()
    ]
    referenced_folders = {
        folder.split("/destination=")[0]
        for store in stores
        for version in store.kept()
        for table in version.tables.values()
        for folder in table.folders
    }
    data_folders = (
        f"{store.folder}/data/{name}"
        for store in stores
        for name in (store.folder / "data").child_names()
    )
    return [folder for folder in data_folders if folder not in referenced_folders]


def _get_table_folders(tables: Iterable[StoredTable]) -> set[str]:
    return {folder for table in tables for folder in table.folders}
