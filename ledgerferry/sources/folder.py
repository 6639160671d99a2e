"""Tables in a data folder, each stored as a Parquet file or directory named `<table>.parquet`."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerferry.errors import VersionError
from ledgerferry.runtime import run_concurrently
from ledgerferry.sources import schemas
from ledgerferry.sources.paths import SharedPath, timestamped_name

SUFFIX = ".parquet"

# A data folder path, or a mapping from table name to DataFrame (e.g. a relational database).
Source = str | Mapping[str, DataFrame]


class TableFolder(Mapping[str, DataFrame]):
    """Mapping from table name to DataFrame, backed by a data folder. Tables are opened lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._folder = SharedPath(spark, data_dir)

    def __contains__(self, name: object) -> bool:
        return (self._folder / f"{name}{SUFFIX}").exists()

    def __getitem__(self, name: str) -> DataFrame:
        path = self._folder / f"{name}{SUFFIX}"
        if not path.exists():
            raise KeyError(name)
        schema = _stored_schema(self._spark, str(path), path.modified_at())
        return self._spark.read.schema(schema).parquet(str(path))

    def __iter__(self) -> Iterator[str]:
        names = self._folder.child_names()
        return (name.removesuffix(SUFFIX) for name in names if name.endswith(SUFFIX))

    def __len__(self) -> int:
        return sum(1 for _ in self)


@lru_cache(maxsize=1024)
def _stored_schema(spark: SparkSession, path: str, modified_at: int) -> StructType:
    """Return the Parquet schema, cached by modification time as a footer read costs a Spark job."""
    return spark.read.parquet(path).schema


def open_tables(spark: SparkSession, source: Source) -> Mapping[str, DataFrame]:
    return source if isinstance(source, Mapping) else TableFolder(spark, source)


def tables_with_prefix(
    spark: SparkSession, source: Source, prefix: str
) -> dict[str, DataFrame]:
    """Return the tables in `source` whose names start with `prefix`, keyed by name."""
    tables = open_tables(spark, source)
    names = sorted(name for name in tables if name.startswith(prefix))
    return run_concurrently(spark, lambda name: tables[name], names)


@contextmanager
def new_data_folder(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield a staging directory that is renamed to `data_dir` only if the block succeeds."""
    target_dir = SharedPath(spark, data_dir)
    if target_dir.exists():
        raise VersionError(f"{target_dir} exists already")
    staging_dir = SharedPath(spark, f"{target_dir}.{timestamped_name('unfinished')}")
    yield str(staging_dir)
    staging_dir.rename_to(target_dir)


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog, which has one row per column of every hosted database."""
    return spark.read.schema(schemas.CATALOG_COLUMNS_SCHEMA).parquet(
        f"{data_dir}/catalog_columns{SUFFIX}"
    )


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source and staging rows of the hosted databases as arrays of strings."""
    return spark.read.schema(schemas.DUMP_ROWS_SCHEMA).parquet(
        f"{data_dir}/dump_rows{SUFFIX}"
    )


def read_converted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows as stored by the target engine after a copy. `read_at` may be absent."""
    reader = spark.read.schema(schemas.DUMP_ROWS_SCHEMA)
    return reader.parquet(f"{data_dir}/converted_rows{SUFFIX}").drop("side")


def read_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bulk load log, which may contain duplicate lines from redelivery."""
    return spark.read.schema(schemas.LOAD_LOG_SCHEMA).parquet(
        f"{data_dir}/load_log{SUFFIX}"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    files_per_batch: int = 4_000,
) -> DataFrame:
    """Read a table as a file stream, including late-arriving files regardless of age."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # A file stream requires a directory or glob; the braces turn a single file path into a glob.
    return reader.schema(schema).parquet(f"{data_dir}/{{{name}}}{SUFFIX}")
