"""Read the bulk loader's raw text logs into numbered lines for reporting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    length,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    when,
)
from pyspark.sql.types import StructType

from ledgerferry.functions.dates import to_utc
from ledgerferry.operators.joins import join_lookup
from ledgerferry.sources.paths import SharedPath
from ledgerferry.sources.schemas import LOAD_LOG_SCHEMA
from ledgerferry.sources.scratch import materialize

# JSON Lines sidecar file with each load's database and exit code.
LOAD_METADATA_FILE = "loads.jsonl"
LOAD_METADATA_SCHEMA = "load_id bigint, db_name string, exit_code int"
LOG_FILE_GLOB = "*.{log,txt}"
# A load's log is `<load_id>.log`, or the files in a `load_id=<load_id>` directory in name order.
LOAD_ID_IN_PATH = r"((?<=/load_id=)-?\d+(?=/[^/]+$)|(?<=/)-?\d+(?=\.\w+$))"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# By default, Spark creates one task and one output file per 32 logs, however small they are.
BYTES_PER_TASK = 32 * 2**20


def read_log_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read all log files into the `load_log` schema, with one row per line.

    Lines are split on line feeds only, and invalid UTF-8 bytes are replaced. `logged_at` is the
    file's modification time. Spark reads a large file in several splits, so lines are numbered
    within each split and only the per-split counts are combined.
    """
    n_tasks = SharedPath(spark, log_dir).size_bytes() // BYTES_PER_TASK
    lines = materialize(
        spark.read.options(
            lineSep="\n", recursiveFileLookup=True, pathGlobFilter=LOG_FILE_GLOB
        )
        .text(log_dir)
        .select(
            struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
            "_metadata.file_size",
            to_utc(col("_metadata.file_modification_time")).alias("logged_at"),
            monotonically_increasing_id().alias("place"),
            col("value").cast("binary"),
        )
        .coalesce(max(n_tasks, spark.sparkContext.defaultParallelism))
    )
    splits = materialize(
        _summarize_splits(lines).join(
            _read_load_metadata(spark, log_dir), "load_id", "left"
        )
    )
    index_in_split = col("place") - col("first_place")
    bom = when(col("lost_mark") & (index_in_split == 0), BYTE_ORDER_MARK).otherwise("")
    return (
        join_lookup(lines, splits, "split", spread_by="place")
        .withColumn("line_no", col("n_before") + index_in_split + 1)
        .withColumn("line", concat(bom, make_valid_utf8(col("value").cast("string"))))
        .withColumn(
            "exit_code", when(col("line_no") == col("n_in_load"), col("exit_code"))
        )
        .to(StructType.fromDDL(LOAD_LOG_SCHEMA))
    )


def _summarize_splits(lines: DataFrame) -> DataFrame:
    load_window = Window.partitionBy("load_id")
    file_window = Window.partitionBy("split.file_path")
    # Spark's reader strips a byte order mark. Detect it by the three bytes missing from the lines.
    has_missing_bytes = col("file_size") > F.sum("n_bytes").over(file_window)
    load_id = regexp_extract("split.file_path", LOAD_ID_IN_PATH, 1).try_cast("bigint")
    return (
        lines.groupBy("split", "file_size")
        .agg(
            count("*").alias("n_lines"),
            F.sum(length("value") + 1).alias("n_bytes"),
            F.min("place").alias("first_place"),
        )
        .withColumn("load_id", load_id)
        .dropna(subset="load_id")
        .select(
            "split",
            "load_id",
            "first_place",
            (
                F.sum("n_lines").over(load_window.orderBy("split")) - col("n_lines")
            ).alias("n_before"),
            F.sum("n_lines").over(load_window).alias("n_in_load"),
            (has_missing_bytes & (col("split.file_block_start") == 0)).alias(
                "lost_mark"
            ),
        )
    )


def _read_load_metadata(spark: SparkSession, log_dir: str) -> DataFrame:
    paths = [
        str(path)
        for path in [SharedPath(spark, log_dir) / LOAD_METADATA_FILE]
        if path.exists()
    ]
    metadata = spark.read.schema(LOAD_METADATA_SCHEMA).json(paths, mode="FAILFAST")
    return metadata.groupBy("load_id").agg(
        *[F.max(c).alias(c) for c in ("db_name", "exit_code")]
    )
