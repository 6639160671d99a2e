"""Streaming error monitoring for loader logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, window

from ledgerferry.functions.log_lines import is_error
from ledgerferry.functions.text import to_int_flag
from ledgerferry.loadlog.messages import LINE_KEY
from ledgerferry.sources.merged import MergedTable
from ledgerferry.sources.store import Store
from ledgerferry.streaming.sink import with_deduplication, stream_into

WINDOW_DURATION = "5 minutes"


def error_windows(log: DataFrame, store: Store, every: str | None = None) -> DataFrame:
    """Maintain line, error line and failed exit counts per database and five-minute window."""
    metrics = {
        "n_lines": lit(1),
        "n_error_lines": to_int_flag(is_error(col("line"))),
        "n_failed_exits": to_int_flag(col("exit_code") != 0),
    }

    def sum_metrics(counts: DataFrame) -> DataFrame:
        return counts.groupBy("db_name", "window_start").agg(
            *[F.sum(name).alias(name) for name in metrics]
        )

    lines = log.select(
        *LINE_KEY,
        "db_name",
        window("logged_at", WINDOW_DURATION)["start"].alias("window_start"),
        *[metric.alias(name) for name, metric in metrics.items()],
    )
    windows_table = MergedTable(store, "windows", sum_metrics)
    apply_batch = with_deduplication(
        store,
        LINE_KEY,
        lambda base, batch: windows_table.write(base, sum_metrics(batch)),
    )
    stream_into(lines, store, apply_batch, every)
    return windows_table.read()
