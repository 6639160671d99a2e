"""Load outcomes and the per-table statistics reported by the loader."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    get,
    length,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    substr,
    when,
)

from ledgerferry.dialects import DEFAULT_PREFIX
from ledgerferry.functions import log_lines
from ledgerferry.loadlog.messages import ERRORS_IN_SUMMARY, LINE_KEY, error_messages

ERRORS_IN_EMPTY_LOAD_SUMMARY = 15


def classify_loads(log: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Classify each load as `unfinished`, `failed`, `empty`, `warnings` or `ok`.

    The row count comes from the loader's first total line. If that is missing or 0, it falls back
    to the sum of the row counts of the prefixed tables that loaded without errors.
    """
    line = col("line")
    parsed = log.select(
        *LINE_KEY,
        "exit_code",
        log_lines.parse_total_rows(line).alias("total"),
        log_lines.parse_error_free_row_count(line, col("db_name"), prefix).alias(
            "imported"
        ),
        log_lines.is_error(line).alias("is_error"),
    ).distinct()
    reported_total = min_by("total", _line_no_if_not_null("total"))
    verdict = (
        when(col("exit_code").isNull(), "unfinished")
        .when(col("exit_code") != 0, "failed")
        .when(col("total_rows") == 0, "empty")
        .when(col("n_error_lines") > 0, "warnings")
        .otherwise("ok")
    )
    return (
        parsed.groupBy("load_id")
        .agg(
            max_by("exit_code", _line_no_if_not_null("exit_code")).alias("exit_code"),
            when(reported_total > 0, reported_total)
            .otherwise(F.sum("imported"))
            .alias("total_rows"),
            count_if("is_error").alias("n_error_lines"),
        )
        .withColumn("verdict", verdict)
    )


def load_reports(log: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Return each load's outcome and `first_errors` (up to 10, or 15 for an empty load)."""
    load_window = Window.partitionBy("load_id").orderBy("line_no")
    # Spark applies the rank filter within each task first, so a burst of errors is not shuffled.
    first_errors = (
        error_messages(log)
        .withColumn("place", row_number().over(load_window))
        .filter(col("place") <= ERRORS_IN_EMPTY_LOAD_SUMMARY)
        .groupBy("load_id")
        .agg(
            sort_array(collect_list(struct("place", "message")))["message"].alias(
                "errors"
            )
        )
    )
    is_empty = col("verdict") == "empty"
    error_limit = when(is_empty, ERRORS_IN_EMPTY_LOAD_SUMMARY).otherwise(
        ERRORS_IN_SUMMARY
    )
    return (
        classify_loads(log, prefix)
        .join(first_errors, "load_id", "left")
        .withColumn(
            "first_errors", F.slice(coalesce("errors", array()), 1, error_limit)
        )
        .drop("errors")
    )


def parse_table_stats(log: DataFrame) -> DataFrame:
    """Parse the loader's per-table summary lines into numeric columns and deduplicate them."""
    line, fields = col("line"), col("fields")
    metric_columns = [
        get(fields, index).try_cast("bigint").alias(name)
        for index, name in enumerate(("errors", "read", "imported"), start=1)
    ]
    table_name = substr(get(fields, 0), length("db_name") + 2).alias("table_name")
    return (
        log.filter(log_lines.is_table_summary(line, col("db_name")))
        .withColumn("fields", log_lines.split_fields(line))
        .select(*LINE_KEY, "logged_at", "db_name", table_name, *metric_columns)
        .distinct()
    )


def summarize_table_history(log: DataFrame) -> DataFrame:
    """Return each table's latest load statistics along with aggregates over all its loads."""
    load_stats = struct("logged_at", *LINE_KEY, "errors", "read", "imported")
    load_with_errors = when(col("errors") > 0, col("load_id"))
    output_fields = ("load_id", "errors", "read", "imported")
    return (
        parse_table_stats(log)
        .groupBy("db_name", "table_name")
        .agg(
            count_distinct("load_id").alias("n_loads"),
            count_distinct(load_with_errors).alias("loads_with_errors"),
            F.max("imported").alias("max_imported"),
            F.max(load_stats).alias("latest"),
        )
        .withColumns({f"last_{name}": col("latest")[name] for name in output_fields})
        .drop("latest")
    )


def _line_no_if_not_null(column: str) -> Column:
    return when(col(column).isNotNull(), col("line_no"))
