"""Tests that a purge deletes only expired data written by the current run."""

from pathlib import Path

import pytest

from ledgerferry.errors import VersionError
from ledgerferry.plans.publication import PublishedTable
from ledgerferry.plans.purging import purge
from ledgerferry.sources.paths import ManagedFolder
from ledgerferry.sources.snapshots import SnapshotStore
from ledgerferry.sources.store import find_unreferenced_folders, open_store
from tests.helpers import assert_rows_equal


@pytest.fixture
def releases(spark, target) -> tuple[SnapshotStore, PublishedTable]:
    snapshots = SnapshotStore(spark, target, keep=2)
    published = PublishedTable(spark, "t", target)
    for n_rows, write_version in (
        (1, published.publish),
        (2, published.publish),
        (3, published.stage),
    ):
        snapshots.create({"t": spark.range(n_rows)})
        write_version(spark.range(n_rows))
    return snapshots, published


def test_purge_removes_expired_data_and_keeps_live_data_and_unmanaged_files(
    releases, target
):
    unmanaged_file = Path(target, "backups", "data", "notes.txt")
    unmanaged_file.write_text("not the store's")
    for _ in range(2):
        assert_rows_equal(
            purge(*releases),
            [
                ("snapshot", 1, 1, "expired", True, 0),
                ("snapshot", 2, 2, "kept", False, 2),
                ("snapshot", 3, 3, "kept", False, 3),
                ("copy", 1, 1, "replaced", True, 0),
                ("copy", 2, 2, "live", False, 2),
                ("copy", 3, 3, "abandoned", True, 0),
            ],
        )
    snapshots, published = releases
    assert (
        unmanaged_file.exists()
        and published.read().count() == snapshots.restore(2)["t"].count() == 2
    )
    with pytest.raises(VersionError, match="purged"):
        published.roll_back()


def test_failed_removal_is_reported_and_can_be_retried(releases, monkeypatch):
    monkeypatch.setattr(ManagedFolder, "remove", lambda _: monkeypatch.undo())
    assert [purge(*releases).filter("removed").count() for _ in range(2)] == [2, 3]


def test_purge_keeps_data_from_previous_runs(spark, releases, target):
    report_df = purge(SnapshotStore(spark, target), PublishedTable(spark, "t", target))
    assert (
        report_df.count()
        == report_df.filter("NOT removed AND rows_left = n_rows").count()
        == 6
    )


def test_remove_expired_keeps_only_folders_of_retained_versions(spark, target):
    store = open_store(spark, target, "totals", kept_versions=2)
    store.commit({"constant": store.write("constant", spark.range(1))})
    for n_rows in range(5):
        store.update(
            store.current(), {"changing": store.write("changing", spark.range(n_rows))}
        )
        store.remove_expired()
    assert not find_unreferenced_folders(spark, target)
    assert [t.read(spark).count() for v in store.kept() for t in v.tables.values()] == [
        1,
        4,
        1,
        3,
    ]
