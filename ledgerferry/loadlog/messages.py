"""Log message processing: error numbering, error signatures, redaction and decoding.

Redelivered lines are exact duplicates. Each job filters and projects before deduplicating,
so that only the data it needs is shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    is_valid_utf8,
    make_valid_utf8,
    octet_length,
)

from ledgerferry.functions import log_lines
from ledgerferry.functions.text import is_true, preview
from ledgerferry.operators.ordered import with_row_number

LINE_KEY = ["load_id", "line_no"]
ERRORS_IN_SUMMARY = 10


def error_messages(log: DataFrame) -> DataFrame:
    """Return trimmed, deduplicated error lines."""
    message = log_lines.trim_line(col("line")).alias("message")
    return _filter_errors(log).select(*LINE_KEY, "db_name", message).distinct()


def number_errors(log: DataFrame) -> DataFrame:
    """Number each load's error lines and flag those shown in its summary."""
    numbered = with_row_number(
        error_messages(log), ["load_id"], ["line_no"], "error_no"
    )
    error_no = col("error_no")
    return numbered.withColumns(
        {"error_no": error_no.cast("int"), "in_summary": error_no <= ERRORS_IN_SUMMARY}
    )


def error_signatures(log: DataFrame) -> DataFrame:
    """Aggregate error lines by signature across all loads."""
    signature = log_lines.signature(col("line")).alias("signature")
    return (
        _filter_errors(log)
        .select(*LINE_KEY, "db_name", "logged_at", signature)
        .distinct()
        .groupBy("signature")
        .agg(
            count("*").alias("n_lines"),
            count_distinct("load_id").alias("n_loads"),
            count_distinct("db_name").alias("n_databases"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )


def redact(log: DataFrame) -> DataFrame:
    """Redact passwords and script paths from the log. Unredacted text is never shuffled."""
    return (
        log.withColumn("message", log_lines.redact_line(col("line")))
        .select(
            *LINE_KEY,
            "message",
            is_true(col("message") != col("line")).alias("redacted"),
        )
        .distinct()
        .select(*LINE_KEY, "message", preview("message").alias("preview"), "redacted")
    )


def decode_error_details(log: DataFrame) -> DataFrame:
    """Decode raw server messages as UTF-8, replacing each invalid byte sequence with U+FFFD."""
    text = col("detail").cast("string")
    return (
        log.filter(col("detail").isNotNull())
        .select(*LINE_KEY, "detail")
        .distinct()
        .select(
            *LINE_KEY,
            octet_length("detail").alias("n_bytes"),
            is_valid_utf8(text).alias("was_valid"),
            make_valid_utf8(text).alias("message"),
        )
        .withColumn("preview", preview("message"))
    )


def _filter_errors(log: DataFrame) -> DataFrame:
    return log.filter(log_lines.is_error(col("line")))
