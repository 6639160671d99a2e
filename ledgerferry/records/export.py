"""Export of typed tables to the catalog and text records read by the hosted database jobs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    current_timestamp,
    lit,
    lower,
    monotonically_increasing_id,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    MapType,
    StructType,
    TimestampType,
)

from ledgerferry.audit.statistics import count_rows
from ledgerferry.catalog.typed_tables import describe_tables
from ledgerferry.dialects import Dialect
from ledgerferry.errors import MigrationError
from ledgerferry.functions.dates import to_utc
from ledgerferry.functions.text import quote_spark_identifier
from ledgerferry.operators.frames import union_all
from ledgerferry.records.layout import SOURCE
from ledgerferry.sources.folder import (
    SUFFIX,
    Source,
    new_data_folder,
    read_records,
    tables_with_prefix,
)
from ledgerferry.sources.store import COMPRESSION


def export_database(
    spark: SparkSession,
    source: Source,
    folder: str,
    db_name: str,
    engine: Dialect,
    prefix: str,
) -> None:
    """Export the tables starting with `prefix`, publishing `folder` only if row counts match."""
    engine = Dialect(engine)
    tables = tables_with_prefix(spark, source, prefix)
    if not tables:
        raise MigrationError(f"the source has no table that starts with {prefix}")
    with new_data_folder(spark, folder) as temp_dir:
        catalog = describe_tables(spark, source, tables, db_name, engine)
        catalog.coalesce(1).write.parquet(f"{temp_dir}/catalog_columns{SUFFIX}")
        records = as_records(tables, db_name, engine)
        records.write.parquet(f"{temp_dir}/dump_rows{SUFFIX}", compression=COMPRESSION)

        exported_counts_df = read_records(spark, temp_dir).groupBy("table_name").count()
        counts_df = (
            count_rows(tables).join(exported_counts_df, "table_name", "left").fillna(0)
        )
        if mismatches := counts_df.filter("n_rows != count").collect():
            details = ", ".join(
                f"{name} ({actual} of {expected})"
                for name, expected, actual in mismatches
            )
            raise MigrationError(f"the export does not match its source: {details}")


def as_records(
    tables: Mapping[str, DataFrame], db_name: str, engine: Dialect
) -> DataFrame:
    """Convert each row to a source record with an ID unique across tables, without a shuffle."""

    def serialize_row(df: DataFrame) -> Column:
        return array(
            *[
                format_value(df[quote_spark_identifier(f.name)], f.dataType, engine)
                for f in df.schema
            ]
        )

    return union_all(
        df.select(lit(name).alias("table_name"), serialize_row(df).alias("vals"))
        for name, df in tables.items()
    ).select(
        monotonically_increasing_id().alias("record_id"),
        lit(db_name).alias("db_name"),
        "table_name",
        lit(SOURCE).alias("side"),
        to_utc(current_timestamp()).alias("read_at"),
        "vals",
    )


def format_value(value: Column, data_type: DataType, engine: Dialect) -> Column:
    """Serialize a value losslessly in the engine's text format."""
    is_pgsql = engine is Dialect.PGSQL
    match data_type:
        case BooleanType():
            true_text, false_text = "tf" if is_pgsql else "10"
            return when(value, true_text).when(~value, false_text)
        case BinaryType():
            return concat(lit("\\x" if is_pgsql else "0x"), lower(F.hex(value)))
        case TimestampType():
            return concat(to_utc(value).cast("string"), lit("+00" if is_pgsql else ""))
        case ArrayType() | MapType() | StructType():
            return to_json(value)
    # Unlike a plain cast outside ANSI mode, try_cast never formats decimals in scientific notation.
    return value.try_cast("string")
