"""Build catalog rows from DataFrame schemas, and column declarations from the catalog."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from ledgerferry.catalog.statements import ddl_default
from ledgerferry.dialects import Dialect
from ledgerferry.runtime import literal_frame
from ledgerferry.sources.declarations import ERP_DECLARATIONS, Declaration, Declarations
from ledgerferry.sources.folder import Source
from ledgerferry.sources.jdbc import Database
from ledgerferry.sources.schemas import CATALOG_COLUMNS_SCHEMA

# Maps each Spark type to its (MySQL, PostgreSQL) catalog type names. Nested types map to JSON.
TYPE_NAMES = {
    "binary": ("longblob", "bytea"),
    "boolean": ("tinyint", "boolean"),
    "byte": ("tinyint", "smallint"),
    "date": ("date", "date"),
    "decimal": ("decimal", "numeric"),
    "double": ("double", "double precision"),
    "float": ("float", "real"),
    "integer": ("int", "integer"),
    "long": ("bigint", "bigint"),
    "short": ("smallint", "smallint"),
    "string": ("longtext", "text"),
    "timestamp": ("timestamp", "timestamp with time zone"),
    "timestamp_ntz": ("datetime", "timestamp without time zone"),
    "char": ("char", "character"),
    "varchar": ("varchar", "character varying"),
    **dict.fromkeys(["array", "map", "struct"], ("json", "jsonb")),
}
# Metadata key under which Spark stores a string column's declared type, e.g. `varchar(30)`.
CHAR_VARCHAR_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"


def describe_tables(
    spark: SparkSession,
    source: Source,
    tables: Mapping[str, DataFrame],
    db_name: str,
    engine: Dialect,
) -> DataFrame:
    """Build catalog rows for the given tables of `source`, as `engine` would report them.

    Database sources provide their own keys, required columns and defaults. File sources use
    `ERP_DECLARATIONS`.
    """
    field_names = StructType.fromDDL(CATALOG_COLUMNS_SCHEMA).names
    rows = []
    common_metadata = {
        "db_name": db_name,
        "engine": str(engine),
        "table_schema": "public" if engine is Dialect.PGSQL else db_name,
        "table_type": "BASE TABLE",
    }
    for table, df in tables.items():
        declarations = (
            source.declarations(table)
            if isinstance(source, Database)
            else ERP_DECLARATIONS
        )
        for position, field in enumerate(df.schema, start=1):
            metadata = _get_column_metadata(
                table, field, declarations.get(field.name, Declaration()), engine
            )
            rows.append(
                map(
                    (common_metadata | metadata | {"ordinal_position": position}).get,
                    field_names,
                )
            )
    return literal_frame(spark, rows, CATALOG_COLUMNS_SCHEMA)


def collect_declarations(definitions: DataFrame) -> dict[str, Declarations]:
    """Collect one database's `translation.build_target_definitions`, keyed by table and column."""
    declarations = defaultdict(dict)
    constraint_columns = ~col("allows_null"), ddl_default(), "is_primary_key"
    constraints_df = definitions.select(
        "target_table", "target_column", *constraint_columns
    )
    for table, column, *constraints in constraints_df.collect():
        declarations[table][column] = Declaration(*constraints)
    return declarations


def _get_column_metadata(
    table: str, field: StructField, declaration: Declaration, engine: Dialect
) -> dict:
    type_string = field.metadata.get(
        CHAR_VARCHAR_METADATA_KEY, field.dataType.typeName()
    )
    spark_type, _, length = type_string.rstrip(")").partition("(")
    mysql_type, pgsql_type = TYPE_NAMES.get(spark_type, TYPE_NAMES["string"])
    metadata = {
        "table_name": table,
        "column_name": field.name,
        "data_type": pgsql_type if engine is Dialect.PGSQL else mysql_type,
        "character_maximum_length": int(length) if length else None,
        "is_nullable": "NO" if declaration.is_required or not field.nullable else "YES",
        "column_default": declaration.default,
    }
    if declaration.is_key and engine is Dialect.PGSQL:
        metadata["column_default"] = f"nextval('{table}_{field.name}_seq'::regclass)"
    elif declaration.is_key:
        metadata["extra"] = "auto_increment"
    return metadata
