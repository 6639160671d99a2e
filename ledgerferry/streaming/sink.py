"""Exactly-once delivery of a stream into a store.

These streams use no watermark, because rows can arrive weeks late and none may be dropped. Each
micro-batch is therefore reduced and merged into stored tables instead of Spark's state store.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from ledgerferry.runtime import literal_frame
from ledgerferry.sources.merged import MergedTable
from ledgerferry.sources.scratch import materialize, scratch_scope
from ledgerferry.sources.store import Store, StoredTable, Version

ApplyBatch = Callable[[Version, DataFrame], Mapping[str, StoredTable]]


def with_deduplication(
    store: Store, keys: Sequence[str], apply_batch: ApplyBatch
) -> ApplyBatch:
    """Wrap `apply_batch` to deduplicate by key, passing on each key only in its first batch.

    Rows with the same key must be identical. Seen keys are committed with the results and
    range-partitioned by the first key column, which must be an integer, so a batch is only
    compared with the ranges it overlaps.
    """
    seen_table = MergedTable(store, "seen_keys", lambda df: df, ranged_by=keys[0])

    def apply_to_new_rows(base: Version, batch: DataFrame) -> dict[str, StoredTable]:
        new_rows = materialize(batch.dropDuplicates(list(keys)))
        if seen_table.name in base.tables:
            seen_keys = base.table(seen_table.name).read(
                batch.sparkSession, seen_table.near(new_rows)
            )
            new_rows = materialize(new_rows.join(seen_keys, list(keys), "left_anti"))
        return {
            **apply_batch(base, new_rows),
            **seen_table.write(base, new_rows.select(*keys)),
        }

    return apply_to_new_rows


def stream_into(
    stream: DataFrame, store: Store, apply_batch: ApplyBatch, every: str | None = None
) -> None:
    """Run `apply_batch` on each micro-batch and commit its output tables with the batch ID.

    Returns once all available files are processed. If `every` is set to a trigger interval, such
    as `"1 minute"`, polls for new files until the query is stopped. Parts written by this run are
    removed once no retained version of the store references them.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        base = store.current()
        if batch_id > base.notes.get("batch_id", -1):
            with scratch_scope():
                store.update(base, apply_batch(base, batch), batch_id=batch_id)
            store.remove_expired()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    query = writer.option("checkpointLocation", f"{store.folder}/progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not store.current().tables:
        empty_batch = literal_frame(stream.sparkSession, [], stream.schema.toDDL())
        store.commit(apply_batch(Version(), empty_batch))
