"""Streaming jobs over a data folder.

Each job processes the available files, stores its result and checkpoint in `target`, and returns
the result. A rerun with the same target reads only new files. If `every` is set to a trigger
interval, such as `"1 minute"`, the job keeps running.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerferry.sources import schemas
from ledgerferry.sources.erp import Erp
from ledgerferry.sources.folder import read_catalog, stream_table
from ledgerferry.sources.store import open_store
from ledgerferry.streaming import business, copies, loads


def stream_replicate_to_staging(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert exported rows to keep staging in sync with a live source."""
    records = stream_table(spark, data_dir, "dump_rows", schemas.DUMP_ROWS_SCHEMA)
    store = open_store(spark, target, "replica")
    return copies.replicate(records, read_catalog(spark, data_dir), store, every)


def stream_copy_progress(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track copy progress as source and staging row counts per table."""
    records = stream_table(spark, data_dir, "dump_rows", schemas.DUMP_ROWS_SCHEMA)
    return copies.copy_progress(
        records, open_store(spark, target, "copy_progress"), every
    )


def stream_unconfirmed_rows(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flag the source rows that did not reach staging unchanged within ten minutes."""
    records = stream_table(spark, data_dir, "dump_rows", schemas.DUMP_ROWS_SCHEMA)
    return copies.find_unconfirmed_rows(
        records, open_store(spark, target, "confirmations"), every
    )


def stream_load_errors(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count the loader's error lines per database in five-minute windows."""
    log = stream_table(spark, data_dir, "load_log", schemas.LOAD_LOG_SCHEMA)
    return loads.error_windows(log, open_store(spark, target, "load_errors"), every)


def stream_ticket_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each ticket from extracts that arrive out of order."""
    extracts = stream_table(
        spark, data_dir, "llx_ticket", schemas.TICKET_EXTRACTS_SCHEMA
    )
    store = open_store(spark, target, "current_tickets")
    return business.current_tickets(extracts, Erp(spark, data_dir), store, every)


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily revenue and margin, handling duplicate and late-arriving sales lines."""
    lines = stream_table(spark, data_dir, "llx_facturedet", schemas.SALES_LINES_SCHEMA)
    store = open_store(spark, target, "daily_sales")
    return business.daily_sales(lines, Erp(spark, data_dir), store, every)
