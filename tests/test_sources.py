"""Tests for stores, snapshots, text backups and JDBC sources."""

import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error, spark_partition_id

from ledgerferry.errors import BackupError, MissingTableError, VersionError
from ledgerferry.functions import digests
from ledgerferry.plans.publication import PublishedTable
from ledgerferry.runtime import literal_frame
from ledgerferry.sources.jdbc import Database, embedded_url
from ledgerferry.sources.merged import MergedTable
from ledgerferry.sources.scratch import materialize, new_scratch_path, scratch_scope
from ledgerferry.sources.snapshots import SnapshotStore
from ledgerferry.sources.store import find_unreferenced_folders, open_store
from ledgerferry.sources.text_backup import read_text_backup, write_text_backup
from tests.helpers import assert_rows_equal, read_table, collect_rows


def make_failing_df(spark):
    return spark.range(3).select(raise_error("stopped").cast("bigint").alias("id"))


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    scratch_path = new_scratch_path(spark, "step")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path.startswith(checkpoint_dir) and scratch_path != new_scratch_path(
        spark, "step"
    )


def test_scratch_scope_removes_only_data_materialized_in_scope(spark):
    [unscoped_file] = materialize(spark.range(3).coalesce(1)).inputFiles()
    with scratch_scope():
        [scoped_file] = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert to_local_path(scoped_file).exists()
    assert (
        to_local_path(unscoped_file).exists()
        and not to_local_path(scoped_file).exists()
    )


def test_multi_table_commit_is_atomic(spark, target):
    store = open_store(spark, target, "pair")
    with pytest.raises(MissingTableError):
        store.read("a")
    store.commit(store.write_all({"a": spark.range(1), "b": spark.range(1)}))
    with pytest.raises(Exception, match="stopped"):
        store.commit(
            store.write_all({"a": spark.range(5), "b": make_failing_df(spark)})
        )
    assert store.read("a").count() == store.read("b").count() == 1
    assert any(
        folder.endswith("_a") for folder in find_unreferenced_folders(spark, target)
    )


def test_update_rejects_stale_base_version(spark, target):
    store = open_store(spark, target, "notes")
    base = store.commit({}, writer="nobody")
    store.update(base, {}, writer="first")
    with pytest.raises(VersionError):
        store.update(base, {}, writer="second")
    assert store.current().notes == {"writer": "first"}


def test_current_returns_latest_version_as_history_grows(spark, target):
    store = open_store(spark, target, "long")
    for version_number in range(1, 20):
        assert store.commit({}).number == store.current().number == version_number


def test_rollback_switches_live_version_without_modifying_versions(spark, target):
    published = PublishedTable(spark, "numbers", target)
    assert [published.publish(spark.range(n, n + 1)) for n in (10, 20, 30)] == [1, 2, 3]
    assert published.roll_back() == published.roll_back(2) == 2
    assert_rows_equal(published.read(), [(20, 2)])
    assert [version.number for version in published.store.history()] == [1, 2, 3, 2]
    for unknown_version in (0, 4, 9):
        with pytest.raises(VersionError):
            published.roll_back(unknown_version)

    published.publish(spark.range(1))
    assert published.roll_back() == 2
    published.roll_back(3)
    assert_rows_equal(published.read(), [(30, 3)])


def test_merged_table_compacts_small_parts_without_rewriting_large_part(spark, target):
    store = open_store(spark, target, "totals")
    totals = MergedTable(
        store, "t", lambda df: df.groupBy("id").agg(F.sum("n").alias("n")), 3
    )
    for step, n_parts in enumerate([1, 2, 3, 2, 3], start=1):
        base = store.current()
        ids_df = spark.range(2 if step > 1 else 100_000)
        store.update(base, totals.write(base, ids_df.withColumn("n", lit(1))))
        assert len(store.current().table("t").folders) == n_parts
        assert_rows_equal(
            totals.read().filter("id < 3"), [(0, step), (1, step), (2, 1)]
        )
    assert len({version.table("t").folders[0] for version in store.history()}) == 1


def test_checksum_depends_on_content_not_row_order_or_partitioning(spark):
    def compute_checksum(rows: list, n_partitions: int = 1) -> str:
        df = literal_frame(spark, rows, "a string, b string").repartition(n_partitions)
        return df.select(digests.checksum(digests.row_hash(df.schema))).first()[0]

    row_a, row_b = ("x", None), ("y", "z")
    assert compute_checksum([row_a, row_b]) == compute_checksum(
        [row_b, row_a], n_partitions=3
    )
    variants = [
        [],
        [row_a],
        [row_a] * 2,
        [row_a] * 3,
        [(None, "x")],
        [("x", "")],
        [(None, None)],
    ]
    assert len({compute_checksum(rows) for rows in variants} - {None}) == len(variants)


def test_retains_only_latest_five_completed_snapshots(spark, target):
    snapshots = SnapshotStore(spark, target)
    with pytest.raises(BackupError):
        snapshots.restore()
    oldest_snapshot, *_ = [snapshots.create({"t": spark.range(n)}) for n in range(1, 7)]
    expired_folders = {
        folder for table in oldest_snapshot.tables.values() for folder in table.folders
    }
    assert set(find_unreferenced_folders(spark, target)) == expired_folders

    with pytest.raises(Exception, match="stopped"):
        snapshots.create({"t": spark.range(9), "u": make_failing_df(spark)})
    assert [snapshot.number for snapshot in snapshots.kept()] == [6, 5, 4, 3, 2]
    assert snapshots.restore()["t"].count() == 6
    assert snapshots.restore(2)["t"].count() == 2
    with pytest.raises(BackupError):
        snapshots.restore(1)


def test_restore_rejects_corrupted_snapshot(spark, target):
    snapshots = SnapshotStore(spark, target)
    [folder] = snapshots.create({"t": spark.range(3)}).table("snapshot/t").folders
    spark.range(1).write.parquet(folder, mode="append")
    with pytest.raises(BackupError, match="no longer matches"):
        snapshots.restore()
    for file in to_local_path(folder).iterdir():
        file.write_bytes(b"")
    with pytest.raises(BackupError, match="only 0 bytes"):
        snapshots.restore()


# Synthetic test records; the first two are deliberately malformed.
@pytest.mark.parametrize("line", ['{"id": ', '{"id": "seven"}', '{"id": 7}'])
def test_restore_rejects_malformed_or_extra_record(spark, target, line):
    write_text_backup(spark.range(3), target)
    assert (
        json.loads((Path(target) / "manifest.json").read_text())["fingerprint"][
            "n_rows"
        ]
        == 3
    )
    (Path(target) / "rows" / "more.json.gz").write_bytes(gzip.compress(line.encode()))
    with pytest.raises(BackupError):
        read_text_backup(spark, target)


def test_restore_rejects_incomplete_text_backup(spark, target):
    spark.range(3).write.json(f"{target}/rows", compression="gzip")
    with pytest.raises(BackupError, match="no finished backup"):
        read_text_backup(spark, target)


@pytest.mark.parametrize("n_slices", [1, 4, 50])
def test_jdbc_partitions_are_complete_and_balanced_despite_key_gaps(
    spark, target, n_slices
):
    keys = [-(2**63), *range(400), 2**63 - 1, None]
    database = Database(spark, embedded_url(spark, target), n_slices=n_slices)
    database.write(literal_frame(spark, zip(keys), "rowid bigint"), 'odd "name"')
    assert list(database) == ['odd "name"']
    df = database['odd "name"']
    assert_rows_equal(df, zip(keys))
    partition_sizes = [
        row["count"] for row in collect_rows(df.groupBy(spark_partition_id()).count())
    ]
    assert (
        len(partition_sizes) == n_slices
        and max(partition_sizes) <= len(keys) / n_slices + 2
    )


def test_jdbc_write_reloads_table_when_task_retry_duplicates_rows(
    spark, target, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(*args, **kwargs):
        monkeypatch.undo()
        original_jdbc(*args, **kwargs)
        original_jdbc(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    database = Database(spark, embedded_url(spark, target))
    database.write(spark.range(3), "t")
    assert_rows_equal(database["t"], [(0,), (1,), (2,)])


def test_jdbc_partitioning_skips_low_cardinality_column(spark, target):
    database = Database(spark, embedded_url(spark, target))
    database.write(
        spark.range(800).selectExpr("id % 2 AS entity", "id AS fk_soc"), "links"
    )
    partition_sizes = collect_rows(
        database["links"].groupBy(spark_partition_id()).count()
    )
    assert [row["count"] for row in partition_sizes] == [100] * 8


def test_jdbc_reads_full_table_without_integer_column(spark, target):
    database = Database(spark, embedded_url(spark, target))
    database.write(literal_frame(spark, [("a",), (None,)], "name string"), "names")
    assert_rows_equal(database["names"], [("a",), (None,)])


def test_password_is_not_exposed_in_query_plan_or_repr(spark, target, capsys):
    # Dummy password used only in this test.
    url = embedded_url(spark, target)
    database = Database(spark, url, user="app", password="made-up-secret")
    database.write(spark.range(20).toDF("rowid"), "t")
    database["t"].explain(extended=True)
    assert "made-up-secret" not in capsys.readouterr().out + repr(database)
