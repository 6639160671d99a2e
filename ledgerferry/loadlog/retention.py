"""Retention policy for the backup files written by loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, left, length, substring_index, when

from ledgerferry.functions.text import is_true
from ledgerferry.operators.ordered import with_row_number
from ledgerferry.sources.snapshots import RETAINED_SNAPSHOTS, MIN_SNAPSHOT_BYTES


def rank_backup_files(log: DataFrame, keep: int = RETAINED_SNAPSHOTS) -> DataFrame:
    """Rank snapshots and settings backups by age per folder and family. No files are modified."""
    path = col("file_path")
    name = substring_index(path, "/", -1)
    is_snapshot = name.contains("_backup_") & name.endswith(".sql.gz")
    family = when(is_snapshot, "snapshot").when(
        name.startswith("conf.php.bak."), "settings"
    )
    files = (
        log.filter(path.isNotNull() & family.isNotNull())
        .groupBy(path)
        .agg(
            F.max("logged_at").alias("modified_at"),
            F.max("file_bytes").alias("size_bytes"),
        )
        .select(
            path,
            left(path, length(path) - length(name) - 1).alias("folder"),
            family.alias("family"),
            "modified_at",
            "size_bytes",
        )
    )
    newest_first = [desc("modified_at"), desc("file_path")]
    return with_row_number(
        files, ["folder", "family"], newest_first, "age_rank"
    ).withColumns(
        {
            "age_rank": col("age_rank").cast("int"),
            "is_kept": col("age_rank") <= keep,
            "undersized": is_snapshot
            & ~is_true(col("size_bytes") >= MIN_SNAPSHOT_BYTES),
        }
    )
