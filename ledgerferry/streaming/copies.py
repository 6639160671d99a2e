"""Streaming replication, copy progress tracking, and detection of rows missing from staging."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    struct,
    unix_date,
    when,
)

from ledgerferry.catalog.columns import TABLE_KEY
from ledgerferry.functions.digests import cells_digest
from ledgerferry.functions.text import is_true
from ledgerferry.operators.frames import last_per_key
from ledgerferry.operators.joins import join_lookup
from ledgerferry.records import layout
from ledgerferry.records.layout import (
    ROW_KEY_COLUMNS,
    source_and_staging_records,
    is_source,
    is_staging,
)
from ledgerferry.sources.merged import MergedTable
from ledgerferry.sources.scratch import materialize
from ledgerferry.sources.store import Store, StoredTable, Version
from ledgerferry.streaming.sink import stream_into

CONFIRMATION_MINUTES = 10


def replicate(
    records: DataFrame, catalog: DataFrame, store: Store, every: str | None = None
) -> DataFrame:
    """Upsert the latest source record per key into `rows`. Null-key records go to `keyless`."""
    latest_per_key = partial(
        last_per_key, keys=ROW_KEY_COLUMNS, order=struct("read_at", "record_id")
    )
    rows_table = MergedTable(store, "rows", latest_per_key)
    keyless_table = MergedTable(store, "keyless", lambda df: df)

    def apply_batch(base: Version, batch: DataFrame) -> dict[str, StoredTable]:
        keyed = layout.with_row_key(batch, catalog)
        keyed = materialize(
            keyed.select(*ROW_KEY_COLUMNS, "record_id", "read_at", "vals")
        )
        has_key = col("row_key").isNotNull()
        return rows_table.write(base, keyed.filter(has_key)) | keyless_table.write(
            base, keyed.filter(~has_key)
        )

    stream_into(layout.source_records(records), store, apply_batch, every)
    return rows_table.read()


def copy_progress(
    records: DataFrame, store: Store, every: str | None = None
) -> DataFrame:
    """Maintain source and staging row counts and latest read timestamps for each table."""

    def aggregate_progress(progress: DataFrame) -> DataFrame:
        return progress.groupBy(*TABLE_KEY).agg(
            *[
                F.sum(name).alias(name)
                for name in ("source_rows", "staging_rows", "rows_behind")
            ],
            *[
                F.max(name).alias(name)
                for name in ("last_source_at", "last_staging_at")
            ],
        )

    increments = source_and_staging_records(records).select(
        *TABLE_KEY,
        is_source().cast("bigint").alias("source_rows"),
        is_staging().cast("bigint").alias("staging_rows"),
        when(is_source(), 1).otherwise(-1).alias("rows_behind"),
        when(is_source(), col("read_at")).alias("last_source_at"),
        when(is_staging(), col("read_at")).alias("last_staging_at"),
    )
    counts_table = MergedTable(store, "counts", aggregate_progress)
    stream_into(increments, store, counts_table.write, every)
    return counts_table.read()


def find_unconfirmed_rows(
    records: DataFrame, store: Store, every: str | None = None
) -> DataFrame:
    """Return source records not followed by a matching staging record within ten minutes.

    Records are bucketed into ten-minute slots. A record is confirmed if and only if the last
    matching arrival in its slot is at or after its read time, or the first in the next slot meets
    the deadline. Staging state is therefore only two timestamps per digest and slot, which avoids
    a many-to-many join between identical rows.
    """
    arrivals_table = MergedTable(store, "arrivals", _aggregate_arrivals)
    prefer_confirmed = partial(last_per_key, keys=["record_id"], order="confirmed")
    reads_table = MergedTable(store, "reads", prefer_confirmed)

    def apply_batch(base: Version, batch: DataFrame) -> dict[str, StoredTable]:
        batch = materialize(batch)
        tables = arrivals_table.write(
            base, _assign_arrival_slots(batch.filter(is_staging()))
        )
        pending = (
            batch.filter(is_source()).drop("side").withColumn("is_stored", lit(False))
        )
        slot_filter = lit(True)
        if base.tables:
            # Only slots in or just before this batch's range matter, so scans can skip the rest.
            min_slot, max_slot = batch.select(F.min("slot") - 1, F.max("slot")).first()
            slot_filter = col("slot").between(min_slot, max_slot)
            unconfirmed = (
                reads_table.read(base, where=slot_filter)
                .filter(~col("confirmed"))
                .drop("confirmed")
            )
            pending = pending.unionByName(
                unconfirmed.withColumn("is_stored", lit(True))
            )
        flagged = _flag_confirmed(
            pending, arrivals_table.read(Version(tables=tables), where=slot_filter)
        )
        # Upsert only new unconfirmed records and stored records that are now confirmed.
        changes = flagged.filter(col("confirmed") == col("is_stored")).drop("is_stored")
        return tables | reads_table.write(base, changes)

    hashed_records = source_and_staging_records(records).select(
        "record_id",
        *TABLE_KEY,
        "read_at",
        "side",
        cells_digest(concat(array(*TABLE_KEY), "vals")).alias("digest"),
        _time_slot(col("read_at")).alias("slot"),
    )
    stream_into(hashed_records, store, apply_batch, every)
    return (
        reads_table.read()
        .filter(~col("confirmed"))
        .select("record_id", *TABLE_KEY, "read_at")
    )


def _time_slot(timestamp: Column) -> Column:
    days = unix_date(timestamp.cast("date")).cast("bigint")
    return floor(
        ((days * 24 + hour(timestamp)) * 60 + minute(timestamp)) / CONFIRMATION_MINUTES
    )


def _assign_arrival_slots(staging_records: DataFrame) -> DataFrame:
    """Assign each staging record to both its own time slot and the previous one."""
    current_slot = staging_records.selectExpr("digest", "slot", "read_at AS last_here")
    previous_slot = staging_records.selectExpr(
        "digest", "slot - 1 AS slot", "read_at AS first_next"
    )
    return current_slot.unionByName(previous_slot, allowMissingColumns=True)


def _aggregate_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("digest", "slot").agg(
        F.max("last_here").alias("last_here"), F.min("first_next").alias("first_next")
    )


def _flag_confirmed(source_records: DataFrame, arrivals: DataFrame) -> DataFrame:
    read_at = col("read_at")
    deadline = read_at + make_dt_interval(mins=lit(CONFIRMATION_MINUTES))
    confirmed = is_true((col("last_here") >= read_at) | (col("first_next") <= deadline))
    return join_lookup(
        source_records, arrivals, ["digest", "slot"], "left", spread_by="record_id"
    ).select(*source_records.columns, confirmed.alias("confirmed"))
