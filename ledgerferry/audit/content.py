"""Reconcile source and staging content to detect differences that row counts miss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    to_json,
    when,
    zip_with,
)

from ledgerferry.catalog.columns import COLUMN_KEY, TABLE_KEY, is_generated
from ledgerferry.functions import cells
from ledgerferry.functions.digests import cells_digest, multiset_digest
from ledgerferry.functions.text import is_true
from ledgerferry.operators.joins import join_lookup
from ledgerferry.operators.ordered import with_running_sum
from ledgerferry.records import conversion, layout
from ledgerferry.records.layout import (
    ROW_KEY_COLUMNS,
    source_and_staging_records,
    is_source,
    is_staging,
    with_row_key,
)
from ledgerferry.sources.scratch import materialize


def compare_tables(records: DataFrame) -> DataFrame:
    """Count missing and extra staging rows per table, and compute a digest of each side."""
    source_count = col("in_source")
    staging_count = col("in_staging")
    return (
        source_and_staging_records(records)
        .groupBy(*TABLE_KEY, cells_digest("vals").alias("digest"))
        .agg(
            count_if(is_source()).alias("in_source"),
            count_if(is_staging()).alias("in_staging"),
        )
        .groupBy(*TABLE_KEY)
        .agg(
            F.sum(source_count).alias("source_rows"),
            F.sum(staging_count).alias("staging_rows"),
            F.sum(greatest(source_count - staging_count, lit(0))).alias("missing_rows"),
            F.sum(greatest(staging_count - source_count, lit(0))).alias("extra_rows"),
            bool_and(source_count == staging_count).alias("identical"),
            multiset_digest("digest", source_count).alias("source_digest"),
            multiset_digest("digest", staging_count).alias("staging_digest"),
        )
    )


def find_cell_differences(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return differing cells for keys present on both sides, comparing each side's first record."""
    pairs = (
        layout.filter_mismatched_keys(records, catalog)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(
            min_by("vals", when(is_source(), col("record_id"))).alias("source_value"),
            min_by("vals", when(is_staging(), col("record_id"))).alias("staging_value"),
        )
        .filter(col("source_value") != col("staging_value"))
    )
    return _with_column_names(materialize(_explode_cell_differences(pairs)), catalog)


def find_conversion_differences(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return all differences between a converted staging copy and its expected content.

    Expected values come from converting the source: flags to digits, decimals and times to the
    target's precision, text to its length, zero dates to null. A cell that would fail conversion
    is left unchanged, so its loss is reported. A key with one unmatched row on each side is
    reported per cell, as `lost_value` or `changed_value`. Any other unmatched row is reported
    in full, as `missing_row` or `extra_row`, with the number of copies and its cells as JSON.
    """
    count_diff = col("surplus")
    record_key = ["side", "record_id"]
    # Match rows by digest, then re-read only one representative record per unmatched digest.
    representative_keys = materialize(
        _apply_expected_conversions(source_and_staging_records(records), catalog)
        .groupBy(*TABLE_KEY, cells_digest("vals").alias("digest"))
        .agg(
            F.sum(when(is_source(), 1).otherwise(-1)).alias("surplus"),
            F.min(struct(*record_key)).alias("witness"),
        )
        .filter(count_diff != 0)
        .select("witness.*", "digest", "surplus")
    )
    candidates = _apply_expected_conversions(
        materialize(records.join(representative_keys, record_key)), catalog
    )
    unmatched = materialize(candidates.filter(cells_digest("vals") == col("digest")))
    # The sums check that a key has exactly one unmatched row per side, with equal cell counts.
    is_pair = (F.sum(F.abs(count_diff)) == 2) & (F.sum(count_diff * size("vals")) == 0)
    pairs = materialize(
        unmatched.filter(col("row_key").isNotNull())
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(
            max_by("vals", count_diff).alias("source_value"),
            min_by("vals", count_diff).alias("staging_value"),
            is_pair.alias("is_pair"),
        )
        .filter("is_pair")
    )
    is_lost = col("staging_value").isNull()
    changed_cells = _with_column_names(
        _explode_cell_differences(pairs), catalog
    ).withColumns(
        {
            "difference": when(is_lost, "lost_value").otherwise("changed_value"),
            "n_rows": lit(1),
        }
    )
    unpaired_rows = join_lookup(
        unmatched, pairs, ROW_KEY_COLUMNS, "left_anti", spread_by="vals"
    ).select(
        *ROW_KEY_COLUMNS,
        when(count_diff > 0, to_json("vals")).alias("source_value"),
        when(count_diff < 0, to_json("vals")).alias("staging_value"),
        when(count_diff > 0, "missing_row").otherwise("extra_row").alias("difference"),
        F.abs(count_diff).alias("n_rows"),
    )
    differences = changed_cells.unionByName(unpaired_rows, allowMissingColumns=True)
    return differences.withColumnRenamed("source_value", "expected_value")


def find_missing_key_ranges(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the maximal ranges of consecutive source keys missing from staging, for backfill."""
    source_keys = (
        with_row_key(source_and_staging_records(records), catalog, how="inner")
        .groupBy(*TABLE_KEY, cells.parse_numeric_key(col("row_key")).alias("key"))
        .agg(
            bool_or(is_source()).alias("wanted"), bool_or(is_staging()).alias("copied")
        )
        .filter("wanted AND key IS NOT NULL")
    )
    # Gaps and islands: missing keys share a run iff they have the same running count of copied keys.
    return (
        with_running_sum(source_keys, TABLE_KEY, ["key"], run=col("copied").cast("int"))
        .filter(~col("copied"))
        .groupBy(*TABLE_KEY, "run")
        .agg(
            F.min("key").alias("first_key"),
            F.max("key").alias("last_key"),
            count("*").alias("n_keys"),
        )
        .drop("run")
    )


def _apply_expected_conversions(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Apply the expected load conversions to source records and add `row_key` to all records."""
    metadata_aggs = conversion.collect_conversions(), layout.key_position(
        is_generated()
    )
    expected_values = zip_with(
        "vals", conversion.aligned_conversions(), _expected_cell_value
    )
    return (
        layout.with_table_metadata(records, catalog, *metadata_aggs)
        .withColumn("vals", when(is_source(), expected_values).otherwise(col("vals")))
        .select(*records.columns, layout.key_cell())
    )


def _expected_cell_value(cell: Column, conversion: Column) -> Column:
    is_zero_date = is_true(conversion["has_zero_dates"] & cells.is_zero_date(cell))
    return when(~is_zero_date, coalesce(cells.convert_cell(cell, conversion), cell))


def _explode_cell_differences(pairs: DataFrame) -> DataFrame:
    """Explode the `source_value` and `staging_value` arrays into one row per differing position."""
    exploded_cells = posexplode(arrays_zip("source_value", "staging_value")).alias(
        "index", "place"
    )
    return (
        pairs.select(*ROW_KEY_COLUMNS, exploded_cells)
        .select(
            *ROW_KEY_COLUMNS, (col("index") + 1).alias("ordinal_position"), "place.*"
        )
        .filter(~col("source_value").eqNullSafe(col("staging_value")))
    )


def _with_column_names(differences: DataFrame, catalog: DataFrame) -> DataFrame:
    column_names = catalog.select(*COLUMN_KEY, "column_name")
    return join_lookup(
        differences, column_names, COLUMN_KEY, "left", spread_by="row_key"
    ).select(
        *ROW_KEY_COLUMNS,
        "ordinal_position",
        "column_name",
        "source_value",
        "staging_value",
    )
