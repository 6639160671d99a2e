"""Row count reconciliation between source and staging, and the publish gate based on it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from ledgerferry.catalog import columns
from ledgerferry.catalog.columns import TABLE_KEY
from ledgerferry.dialects import DEFAULT_PREFIX, Dialect
from ledgerferry.records.layout import is_source, is_staging
from ledgerferry.sources.store import Store, StoredTable

# Store in the target directory that holds the verdicts for the publish step.
GATE_TABLE = "gate"
MAX_REPORTED_MISMATCHES = 5
PASS = "pass"


def get_tables_to_verify(catalog: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Return catalog rows for the prefixed tables each engine lists. MySQL also lists views."""
    is_listed = columns.is_engine(Dialect.MYSQL) | columns.is_user_table()
    return catalog.filter(columns.has_prefix(prefix) & is_listed)


def count_rows_by_table(records: DataFrame, listed_tables: DataFrame) -> DataFrame:
    """Count records per table and side. `is_listed` flags the tables to verify, even if empty."""
    listed = listed_tables.select(*TABLE_KEY, lit(True).alias("is_listed"))
    return (
        records.select(*TABLE_KEY, "side")
        .unionByName(listed, allowMissingColumns=True)
        .groupBy(*TABLE_KEY)
        .agg(
            count_if(is_source()).alias("source_rows"),
            count_if(is_staging()).alias("staging_rows"),
            (count("is_listed") > 0).alias("is_listed"),
        )
        .withColumn("counts_match", col("source_rows") == col("staging_rows"))
    )


def compute_verdicts(counts: DataFrame, strict: bool = False) -> DataFrame:
    """Compute a `verdict` per database from `count_rows_by_table`: `mismatch`, `empty` or `pass`.

    Tables are compared individually, since totals can match by coincidence. An empty staging copy
    never passes, even if the source is also empty. With `strict`, a table that has records only
    in staging is treated as listed, and therefore as a mismatch.
    """
    is_staging_only = (col("source_rows") == 0) & (col("staging_rows") > 0)
    is_listed = col("is_listed") | (lit(strict) & is_staging_only)
    is_mismatch = is_listed & ~col("counts_match")
    mismatch_entry = format_string(
        "%s (source=%d staging=%d)", "table_name", "source_rows", "staging_rows"
    )
    rank_window = Window.partitionBy("db_name").orderBy("table_name")
    # Spark applies the rank filter within each task first, so only candidates are shuffled.
    reported_mismatches = (
        counts.filter(is_mismatch)
        .select(
            "db_name",
            row_number().over(rank_window).alias("place"),
            mismatch_entry.alias("entry"),
        )
        .filter(col("place") <= MAX_REPORTED_MISMATCHES)
        .groupBy("db_name")
        .agg(
            sort_array(collect_list(struct("place", "entry")))["entry"].alias("entries")
        )
    )
    totals = counts.groupBy("db_name").agg(
        count_if(is_listed).alias("n_tables"),
        F.sum(when(is_listed, col("source_rows")).otherwise(0)).alias("source_rows"),
        F.sum(when(is_listed, col("staging_rows")).otherwise(0)).alias("staging_rows"),
        count_if(is_mismatch).alias("n_mismatched"),
        (F.sum("staging_rows") == 0).alias("is_empty"),
    )
    truncation_suffix = when(
        col("n_mismatched") > MAX_REPORTED_MISMATCHES, "..."
    ).otherwise("")
    verdict = when(col("n_mismatched") > 0, "mismatch").when(col("is_empty"), "empty")
    return (
        totals.join(reported_mismatches, "db_name", "left")
        .withColumn(
            "mismatch_list", concat(concat_ws(", ", "entries"), truncation_suffix)
        )
        .withColumn("verdict", verdict.otherwise(PASS))
        .drop("entries", "is_empty")
    )


def write_verdicts(
    store: Store, records: DataFrame, listed_tables: DataFrame, strict: bool = False
) -> dict[str, StoredTable]:
    """Write `row_counts` and the derived `verdicts`, and return them for the caller to commit."""
    row_counts = store.write("row_counts", count_rows_by_table(records, listed_tables))
    verdicts = store.write(
        "verdicts", compute_verdicts(row_counts.read(store.spark), strict)
    )
    return {"row_counts": row_counts, "verdicts": verdicts}
