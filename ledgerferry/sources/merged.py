"""Merge-on-read tables that accept incremental changes without a full rewrite each time."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit, pmod

from ledgerferry.sources.paths import SharedPath
from ledgerferry.sources.store import PARTITION_COLUMN, Store, StoredTable, Version

KEYS_PER_RANGE = 2**20
# Key ranges map to partitions round-robin, which caps the folders per part and any partition list.
MAX_PARTITIONS = 4096


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table stored as parts that `merge` reduces to one row per key.

    `merge` must return the same result however its input is split into parts, e.g. by taking the
    latest row or summing counts. Each write appends one small part. Once there are `max_parts`,
    the next write compacts the newer ones. A part is only rewritten once the later parts together
    are at least as large, so write cost does not scale with table size.

    If `ranged_by` is set, parts are range-partitioned on that integer column.
    """

    store: Store
    name: str
    merge: Callable[[DataFrame], DataFrame]
    max_parts: int = 16
    ranged_by: str | None = None

    def read(
        self, version: Version | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read merged rows. `where` runs pre-merge, so it must match all or none of a key's rows."""
        table = (version or self.store.current()).table(self.name)
        df = table.read(self.store.spark, where)
        return df if len(table.folders) == 1 else self.merge(df)

    def near(self, df: DataFrame) -> Column:
        """Build a `where` predicate that prunes the scan to the partitions for the keys in `df`."""
        return col(PARTITION_COLUMN).isin(
            df.select(collect_set(self._partition())).first()[0]
        )

    def write(self, base: Version, changes: DataFrame) -> dict[str, StoredTable]:
        """Write the changes on top of `base` and return the table, ready to be committed."""
        table = base.tables.get(self.name)
        if table and len(table.folders) >= self.max_parts:
            n_retained = self._count_settled(table.folders)
            to_compact = replace(table, folders=table.folders[n_retained:])
            changes = to_compact.read(changes.sparkSession).unionByName(changes)
            table = replace(table, folders=table.folders[:n_retained])
        partition = self._partition() if self.ranged_by else None
        new_part = self.store.write(self.name, self.merge(changes), partition)
        return {self.name: table.extended_by(new_part) if table else new_part}

    def _partition(self) -> Column:
        key_range = expr(f"ifnull({self.ranged_by}, 0) div {KEYS_PER_RANGE}")
        return pmod(key_range, lit(MAX_PARTITIONS)).cast("int")

    def _count_settled(self, parts: list[str]) -> int:
        """Count the oldest parts that skip compaction, each larger than all later ones combined."""
        sizes = [SharedPath(self.store.spark, part).size_bytes() for part in parts]
        n_retained = 0
        while n_retained < len(parts) - 1 and sizes[n_retained] > sum(
            sizes[n_retained + 1 :]
        ):
            n_retained += 1
        return n_retained
