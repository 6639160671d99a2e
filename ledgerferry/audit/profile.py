"""Profile the exported values of each column against its catalog definition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, posexplode, transform, when

from ledgerferry.catalog import columns
from ledgerferry.catalog.columns import COLUMN_KEY, TABLE_KEY
from ledgerferry.functions.cells import MYSQL_DATE_TYPES, is_zero_date
from ledgerferry.operators.joins import join_lookup
from ledgerferry.records.layout import cell_at


def profile_columns(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts and min/max text length per catalog column."""
    cell = col("cell")
    value_stats = (
        records.select(*TABLE_KEY, posexplode("vals").alias("index", "cell"))
        .filter(cell.isNotNull())
        .groupBy(*TABLE_KEY, (col("index") + 1).alias("ordinal_position"), cell)
        .count()
        .groupBy(*COLUMN_KEY)
        .agg(
            F.sum("count").alias("n_values"),
            count("*").alias("distinct_values"),
            F.min(length(cell)).alias("min_length"),
            F.max(length(cell)).alias("max_length"),
        )
    )
    return (
        catalog.join(
            records.groupBy(*TABLE_KEY).agg(count("*").alias("n_rows")),
            TABLE_KEY,
            "left",
        )
        .join(value_stats, COLUMN_KEY, "left")
        .fillna(0, ["n_rows", "n_values", "distinct_values"])
        .select(
            *COLUMN_KEY,
            "column_name",
            "data_type",
            "character_maximum_length",
            "is_nullable",
            "column_default",
            "n_rows",
            (col("n_rows") - col("n_values")).alias("null_cells"),
            "distinct_values",
            "min_length",
            "max_length",
        )
    )


def count_not_null_violations(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count nulls and zero dates (which convert to null) for each required column."""
    required_columns = catalog.filter(
        ~columns.is_declared_nullable() | columns.is_generated()
    ).select(
        *COLUMN_KEY,
        "column_name",
        columns.declared_type().isin(*MYSQL_DATE_TYPES).alias("is_date"),
    )
    # Only the pattern of nulls and zero dates matters, so no cell text is shuffled.
    patterns = records.groupBy(
        *TABLE_KEY, transform("vals", is_zero_date).alias("vals")
    ).agg(count("*").alias("n_rows"), F.min("record_id").alias("record_id"))
    is_null = cell_at().isNull()
    is_zero = col("is_date") & cell_at()
    totals = (
        join_lookup(
            patterns,
            required_columns,
            TABLE_KEY,
            spread_by="record_id",
            keys_like=records,
        )
        .groupBy(*COLUMN_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(when(is_null, col("n_rows"))).alias("null_cells"),
            F.sum(when(is_zero, col("n_rows"))).alias("zero_dates"),
            F.min(when(is_null | is_zero, col("record_id"))).alias("first_record_id"),
        )
    )
    violation_counts = required_columns.drop("is_date").join(totals, COLUMN_KEY, "left")
    return violation_counts.fillna(0, ["n_rows", "null_cells", "zero_dates"])
