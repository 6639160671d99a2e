"""Type mappings between PostgreSQL and MySQL for declared types and DataFrame columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    least,
    lit,
    regexp_extract,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DayTimeIntervalType,
    DecimalType,
    FloatType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
    YearMonthIntervalType,
)

from ledgerferry.functions.dates import to_utc, truncate_to_seconds
from ledgerferry.functions.text import lookup_label

MYSQL_DECIMAL = "DECIMAL(20,8)"
MYSQL_FALLBACK_TYPE = "LONGTEXT"
DEFAULT_TEXT_LENGTH = 255

# PostgreSQL types that map to a fixed MySQL type.
MYSQL_TYPES = {
    "bigint": "BIGINT",
    "boolean": "TINYINT(1)",
    "bytea": "LONGBLOB",
    "date": "DATE",
    "double precision": "DOUBLE",
    "integer": "INT",
    "numeric": MYSQL_DECIMAL,
    "real": "FLOAT",
    "smallint": "SMALLINT",
    "time without time zone": "TIME",
    "timestamp with time zone": "DATETIME",
    "timestamp without time zone": "DATETIME",
}
# Maximum MySQL column length for each PostgreSQL character type.
MYSQL_LENGTH_CAPS = {"character": 255, "character varying": 16383}
# VARCHAR lengths for PostgreSQL types that have no MySQL equivalent.
MYSQL_TEXT_LENGTHS = {"inet": 45, "interval": 64, "uuid": 36}

# MySQL types with an explicit PostgreSQL mapping. Lengths are dropped.
PGSQL_TYPES = {
    "bigint": "bigint",
    "blob": "bytea",
    "char": "text",
    "date": "date",
    "datetime": "timestamp",
    "decimal": "numeric",
    "double": "float8",
    "enum": "text",
    "float": "float",
    "int": "int",
    "longtext": "text",
    "mediumtext": "text",
    "set": "text",
    "smallint": "smallint",
    "tinyint": "smallint",
    "tinytext": "text",
    "varchar": "text",
}
# Closest PostgreSQL type for the remaining MySQL types. Unlisted types fall back to text.
PGSQL_NEAREST_TYPES = {
    "binary": "bytea",
    "integer": "int",
    "longblob": "bytea",
    "mediumblob": "bytea",
    "mediumint": "int",
    "numeric": "numeric",
    "real": "float8",
    "time": "time",
    "timestamp": "timestamp",
    "tinyblob": "bytea",
    "varbinary": "bytea",
    "year": "smallint",
}


def mysql_text_length(pg_type: Column, declared_length: Column) -> Column:
    """Return the length of the MySQL CHAR or VARCHAR column, or null for other types.

    All functions in this module expect declared types in lowercase.
    """
    length = coalesce(declared_length, lit(DEFAULT_TEXT_LENGTH))
    capped = {name: least(length, lit(cap)) for name, cap in MYSQL_LENGTH_CAPS.items()}
    return lookup_label(pg_type, capped | MYSQL_TEXT_LENGTHS)


def to_mysql_type(pg_type: Column, declared_length: Column) -> Column:
    type_prefix = when(pg_type == "character", "CHAR(").otherwise("VARCHAR(")
    sized_type = concat(
        type_prefix, mysql_text_length(pg_type, declared_length), lit(")")
    )
    return coalesce(sized_type, lookup_label(pg_type, MYSQL_TYPES, MYSQL_FALLBACK_TYPE))


def to_pgsql_type(mysql_type: Column) -> Column:
    """Map a MySQL type to PostgreSQL, returning null if there is no explicit mapping."""
    return lookup_label(mysql_type, PGSQL_TYPES)


def to_nearest_pgsql_type(mysql_type: Column) -> Column:
    """Return the closest PostgreSQL type, defaulting to text because DDL requires a type."""
    return lookup_label(mysql_type, PGSQL_TYPES | PGSQL_NEAREST_TYPES, "text")


def as_mysql_value(value: Column, data_type: DataType) -> Column:
    """Convert a PostgreSQL value to its MySQL form. Decimals that overflow become null."""
    match data_type:
        case BooleanType():
            return value.cast("tinyint")
        case DecimalType():
            return value.try_cast(MYSQL_DECIMAL)
        case TimestampNTZType():
            return truncate_to_seconds(value)
        case TimestampType():
            return truncate_to_seconds(to_utc(value))
        case ArrayType() | MapType() | StructType():
            return to_json(value)
        case DayTimeIntervalType() | YearMonthIntervalType():
            return regexp_extract(value.cast("string"), "'(.*)'", 1)
    return value


def as_pgsql_value(value: Column, data_type: DataType) -> Column:
    """Convert a MySQL value to its PostgreSQL form using only lossless, widening casts."""
    match data_type:
        case BooleanType() | ByteType():
            return value.cast("smallint")
        case FloatType():
            # Cast via string so that 0.1 stays 0.1 instead of becoming 0.10000000149.
            return value.cast("string").cast("double")
    return value
