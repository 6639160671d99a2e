"""A persisted staging copy that can be resumed or repaired without a full reload."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, desc, lit, min_by, when

from ledgerferry.catalog.columns import TABLE_KEY
from ledgerferry.functions.digests import cells_digest
from ledgerferry.operators.frames import union_all
from ledgerferry.operators.joins import join_lookup
from ledgerferry.operators.ordered import with_running_sum
from ledgerferry.records.layout import (
    RECORD_COLUMNS,
    ROW_KEY_COLUMNS,
    is_source,
    is_staging,
    filter_mismatched_keys,
    union_sides,
    with_row_key,
)
from ledgerferry.sources.scratch import materialize
from ledgerferry.sources.store import open_store


class StagingCopy:
    """Staged records in a target folder. Each change is applied in a single commit.

    `initial_df` holds the records staged by an earlier copy attempt. It initializes the store on
    first use and is ignored afterwards, since the stored copy is more up to date.
    """

    def __init__(
        self, initial_df: DataFrame, catalog: DataFrame, target: str | None = None
    ):
        self._spark = initial_df.sparkSession
        self._catalog = catalog
        self.store = open_store(self._spark, target, "staging")
        if not self.store.current().tables:
            self.store.commit(
                {
                    "records": self.store.write(
                        "records", initial_df.select(RECORD_COLUMNS)
                    )
                }
            )

    def resume(self, source_df: DataFrame) -> DataFrame:
        """Append missing source records and return before, added and after counts per table."""
        base_version = self.store.current()
        existing_table = base_version.table("records")
        missing_df = find_missing_records(
            source_df, existing_table.read(self._spark), self._catalog
        )
        added_table = self.store.write("records", missing_df)
        updated_table = self.store.update(
            base_version, {"records": existing_table.extended_by(added_table)}
        ).table("records")

        tables_by_metric = {
            "staged_before": existing_table,
            "added_rows": added_table,
            "staged_after": updated_table,
        }
        tagged_df = union_all(
            table.read(self._spark).select(*TABLE_KEY, lit(True).alias(name))
            for name, table in tables_by_metric.items()
        )
        return tagged_df.groupBy(*TABLE_KEY).agg(
            *[count(name).alias(name) for name in tables_by_metric]
        )

    def repair(self, source_df: DataFrame) -> DataFrame:
        """Apply inserts, updates and deletes so staging holds only the first source record per key.

        Returns each key's `action` and its resulting staged values. The changeset is stored
        alongside the records. Records without a key are left unchanged.
        """
        base_version = self.store.current()
        staged_df = base_version.table("records").read(self._spark)
        changes_table = self.store.write(
            "changes", compute_changeset(source_df, staged_df, self._catalog)
        )
        changes_df = changes_table.read(self._spark)
        is_delete = col("action") == "delete"
        keyed_df = with_row_key(staged_df, self._catalog)
        unchanged_df = join_lookup(
            keyed_df,
            changes_df.select(ROW_KEY_COLUMNS),
            ROW_KEY_COLUMNS,
            "left_anti",
            spread_by="record_id",
        )
        retained_df = unchanged_df.withColumn("action", lit("keep"))
        records_table = self.store.write(
            "records", retained_df.unionByName(changes_df.filter(~is_delete))
        )
        self.store.update(
            base_version,
            {
                "records": records_table.showing(RECORD_COLUMNS),
                "changes": changes_table,
            },
        )

        repaired_df = records_table.read(self._spark).filter(col("row_key").isNotNull())
        return repaired_df.unionByName(changes_df.filter(is_delete)).select(
            *ROW_KEY_COLUMNS, "action", "vals"
        )


def find_missing_records(
    source_df: DataFrame, staged_df: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the first source record per key missing from staging, plus missing keyless records.

    Keyless records are matched one-to-one on their full content, so duplicates count. Only keys
    and digests are compared; cell values are fetched just for the missing records.
    """
    fingerprints_df = materialize(record_keys_or_digests(source_df, staged_df, catalog))
    has_key = col("row_key").isNotNull()
    missing_keyed_df = (
        fingerprints_df.filter(has_key)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(
            bool_or("is_staged").alias("is_staged"),
            F.min("record_id").alias("record_id"),
        )
        .filter("NOT is_staged")
    )
    # Staged rows sort first and count as -1, so the running sum turns positive at the first source
    # row with no match in staging.
    missing_keyless_df = with_running_sum(
        fingerprints_df.filter(~has_key),
        group=["digest", *TABLE_KEY],
        order=[desc("is_staged"), "record_id"],
        balance=when(col("is_staged"), -1).otherwise(1),
    ).filter(col("balance") > 0)
    missing_ids_df = materialize(
        missing_keyed_df.select("record_id").union(
            missing_keyless_df.select("record_id")
        )
    )
    return source_df.join(missing_ids_df, "record_id", "left_semi").select(
        RECORD_COLUMNS
    )


def record_keys_or_digests(
    source_df: DataFrame, staged_df: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Reduce each source and staged record to its `row_key`, or to a `digest` if it has no key."""
    digest = when(col("row_key").isNull(), cells_digest("vals")).alias("digest")
    keyed_df = with_row_key(union_sides(source_df, staged_df), catalog)
    return keyed_df.select(
        "record_id", *ROW_KEY_COLUMNS, digest, is_staging().alias("is_staged")
    )


def compute_changeset(
    source_df: DataFrame, staged_df: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each key that needs an `insert`, `update` or `delete`, with its expected record."""
    source_id = when(is_source(), col("record_id"))
    expected_cols = [
        min_by(name, source_id).alias(name)
        for name in RECORD_COLUMNS
        if name not in TABLE_KEY
    ]
    action = (
        when(col("record_id").isNull(), "delete")
        .when(col("n_staged") == 0, "insert")
        .when((col("n_staged") > 1) | (col("staged_vals") != col("vals")), "update")
    )
    return (
        filter_mismatched_keys(union_sides(source_df, staged_df), catalog)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(
            *expected_cols,
            count_if(is_staging()).alias("n_staged"),
            F.max(when(is_staging(), col("vals"))).alias("staged_vals"),
        )
        .select(*RECORD_COLUMNS, "row_key", action.alias("action"))
        .filter(col("action").isNotNull())
    )
