"""Lossless backups as gzip-compressed JSON Lines, readable without Spark.

JSON distinguishes null from any string and escapes newlines, so each record is exactly one line.
"""

import json

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from ledgerferry.errors import BackupError
from ledgerferry.functions.digests import checksum, row_hash
from ledgerferry.sources.paths import SharedPath

MANIFEST = "manifest.json"
# Spark's default timestamp formats truncate to milliseconds.
TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_text_backup(df: DataFrame, folder: str) -> None:
    """Back up a table to a new folder. The manifest is written last as a completion marker."""
    fingerprint = _compute_fingerprint(df)
    df.write.options(**TIME_FORMATS).json(f"{folder}/rows", compression="gzip")
    manifest = {"schema": df.schema.jsonValue(), "fingerprint": fingerprint}
    (SharedPath(df.sparkSession, folder) / MANIFEST).create_text(
        json.dumps(manifest, indent=1)
    )


def read_text_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Restore a self-contained backup, verifying row count and checksum against the manifest."""
    manifest_path = SharedPath(spark, folder) / MANIFEST
    if not manifest_path.exists():
        raise BackupError(f"{folder} holds no finished backup")
    manifest = json.loads(manifest_path.read_text())
    reader = spark.read.schema(StructType.fromJson(manifest["schema"])).options(
        **TIME_FORMATS
    )
    try:
        df = reader.json(f"{folder}/rows", mode="FAILFAST")
        actual = _compute_fingerprint(df)
    except (PySparkException, Py4JJavaError) as error:
        raise BackupError(f"the backup in {folder} cannot be read") from error
    if actual != manifest["fingerprint"]:
        raise BackupError(
            f"{folder} holds {actual}, but {manifest['fingerprint']} was backed up"
        )
    return df


def _compute_fingerprint(df: DataFrame) -> dict:
    checksum_col = checksum(row_hash(df.schema)).alias("checksum")
    return df.select(count("*").alias("n_rows"), checksum_col).first().asDict()
