"""Jobs that process the `load_log` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerferry.dialects import DEFAULT_PREFIX
from ledgerferry.loadlog import messages, outcomes, retention
from ledgerferry.sources.folder import read_load_log
from ledgerferry.sources.snapshots import RETAINED_SNAPSHOTS
from ledgerferry.sources.store import save


def load_verdict(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Classify each bulk load's outcome and save a report that lists its first errors."""
    reports = outcomes.load_reports(read_load_log(spark, data_dir), prefix)
    return save(reports, target, "load_reports").drop("first_errors")


def load_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each table's latest load and load history from the loader's summary lines."""
    return outcomes.summarize_table_history(read_load_log(spark, data_dir))


def load_error_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each load's error lines and flag those shown in its summary."""
    return messages.number_errors(read_load_log(spark, data_dir))


def load_error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group error lines from all loads by signature to identify recurring causes."""
    return messages.error_signatures(read_load_log(spark, data_dir))


def redact_load_log(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save a shareable copy of the log with passwords and internal script paths redacted."""
    return save(messages.redact(read_load_log(spark, data_dir)), target, "redacted_log")


def clean_error_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw server messages of unknown encoding to valid UTF-8."""
    return messages.decode_error_details(read_load_log(spark, data_dir))


def backup_retention(
    spark: SparkSession, data_dir: str, keep: int = RETAINED_SNAPSHOTS
) -> DataFrame:
    """Flag each folder's latest snapshots and settings backups to retain; others may be deleted."""
    return retention.rank_backup_files(read_load_log(spark, data_dir), keep)
