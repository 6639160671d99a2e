"""Retention cleanup for expired snapshots and staged copies.

Expiry is determined from each store's commit history. A store instance only deletes folders that
it wrote itself, so data from earlier runs is reported as not removed. Use `leftovers` to list it.
"""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerferry.plans.publication import PublishedTable
from ledgerferry.runtime import literal_frame
from ledgerferry.sources.paths import SharedPath
from ledgerferry.sources.snapshots import SNAPSHOT, SnapshotStore
from ledgerferry.sources.store import StoredTable

RETAINED_STATES = ("kept", "live")
REPORT_SCHEMA = """kind string, release_no int, n_rows bigint, state string, removed boolean,
    rows_left bigint"""


class _Release(NamedTuple):
    number: int
    n_rows: int
    state: str
    tables: list[StoredTable]


def purge(snapshots: SnapshotStore, published_table: PublishedTable) -> DataFrame:
    """Delete data other than the latest snapshots and the live copy, and report on each release.

    A failed deletion is reported with `removed` false and does not block the others; purge again
    to retry. Manifests and commit records are retained. A purged version cannot be rolled back to.
    """
    spark = published_table.store.spark
    report_rows = []
    for kind, store, releases in [
        ("snapshot", snapshots.store, _snapshot_releases(snapshots)),
        ("copy", published_table.copies, _copy_releases(published_table)),
    ]:
        for release_no, n_rows, state, tables in releases:
            if state not in RETAINED_STATES:
                store.remove_own(tables)
            remaining_counts = [
                table.read(spark).count() for table in tables if _exists(spark, table)
            ]
            report_rows.append(
                (
                    kind,
                    release_no,
                    n_rows,
                    state,
                    not remaining_counts,
                    sum(remaining_counts),
                )
            )
    return literal_frame(spark, report_rows, REPORT_SCHEMA)


def _snapshot_releases(snapshots: SnapshotStore) -> Iterator[_Release]:
    retained_versions = snapshots.kept()
    for version in snapshots.store.history():
        manifest_df = version.table("manifest").read(snapshots.store.spark)
        [n_rows] = manifest_df.agg(F.sum("n_rows")).first()
        state = "kept" if version in retained_versions else "expired"
        yield _Release(
            version.number, n_rows, state, list(version.group(SNAPSHOT).values())
        )


def _copy_releases(published_table: PublishedTable) -> Iterator[_Release]:
    live_tables = published_table.store.current().tables
    publish_history = [version.tables for version in published_table.store.history()]
    for staged in published_table.copies.history():
        inactive_state = "replaced" if staged.tables in publish_history else "abandoned"
        state = "live" if staged.tables == live_tables else inactive_state
        yield _Release(
            staged.number, staged.notes["n_rows"], state, list(staged.tables.values())
        )


def _exists(spark: SparkSession, table: StoredTable) -> bool:
    return any(SharedPath(spark, folder).exists() for folder in table.folders)
