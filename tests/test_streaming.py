"""Tests that streaming jobs match batch results despite out-of-order input and restarts."""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from ledgerferry.sources.store import Store, open_store
from ledgerferry.streaming import jobs
from tests.awkward_data import generate_edge_case_tables
from tests.helpers import (
    Stopped,
    assert_rows_equal,
    make_catalog_row,
    make_record,
    run_sql,
    write_table,
)

STREAMED_TABLES = {
    jobs.stream_copy_progress: "dump_rows",
    jobs.stream_daily_sales: "llx_facturedet",
    jobs.stream_load_errors: "load_log",
    jobs.stream_replicate_to_staging: "dump_rows",
    jobs.stream_ticket_upsert: "llx_ticket",
    jobs.stream_unconfirmed_rows: "dump_rows",
}


def fail_stream_at_commit(monkeypatch, after_commit: bool) -> None:
    """Fail the stream at its next store commit, before Spark checkpoints the batch as complete."""
    original_update = Store.update

    def failing_update(self, *args, **kwargs):
        monkeypatch.undo()
        if after_commit:
            original_update(self, *args, **kwargs)
        raise Stopped

    monkeypatch.setattr(Store, "update", failing_update)


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
@pytest.mark.usefixtures("cluster_settings")
def test_stream_matches_batch_with_out_of_order_input_and_restarts(
    spark, tmp_path, target, monkeypatch, job
):
    data_dir = str(tmp_path / "data")
    tables = generate_edge_case_tables()
    stream_rows = tables.pop(STREAMED_TABLES[job])
    Random(5).shuffle(stream_rows)
    for name, rows in tables.items():
        write_table(data_dir, name, rows)
    sql = (Path(jobs.__file__).parent / "sql" / f"{job.__name__}.sql").read_text()

    batch_1, batch_2, batch_3 = (stream_rows[start::3] for start in range(3))
    for rows, fail_after_commit in [
        (batch_1, None),
        ([], None),
        (batch_2, False),
        (batch_3, True),
    ]:
        write_table(data_dir, STREAMED_TABLES[job], rows)
        if fail_after_commit is not None:
            fail_stream_at_commit(monkeypatch, fail_after_commit)
            with pytest.raises(StreamingQueryException, match="Stopped"):
                job(spark, data_dir, target)
        assert_rows_equal(job(spark, data_dir, target), run_sql(data_dir, sql))
    assert_rows_equal(job(spark, data_dir, target), run_sql(data_dir, sql))


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_stream_without_input_files_returns_empty_result(spark, tmp_path, job):
    for name in ("catalog_columns", "llx_facture", "llx_lookup"):
        write_table(tmp_path, name, [])
    (tmp_path / f"{STREAMED_TABLES[job]}.parquet").mkdir()
    assert job(spark, str(tmp_path)).isEmpty()


def test_records_without_key_are_quarantined(spark, tmp_path, target):
    write_table(
        tmp_path,
        "catalog_columns",
        [make_catalog_row("t", 1, "rowid", extra="auto_increment")],
    )
    for batch in (
        [make_record(1, "t", ["1"]), make_record(2, "t", [None])],
        [make_record(3, "u", ["1"])],
    ):
        write_table(tmp_path, "dump_rows", batch)
        jobs.stream_replicate_to_staging(spark, str(tmp_path), target)
    keyless_df = open_store(spark, target, "replica").read("keyless")
    assert_rows_equal(keyless_df.select("record_id"), [(2,), (3,)])
