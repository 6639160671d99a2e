"""Convert exported cells, which are strings in the source engine's output format."""

from enum import IntEnum, auto

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    greatest,
    left,
    lit,
    regexp_replace,
    regexp_substr,
    rpad,
    struct,
    substring,
    when,
)

from ledgerferry.dialects import Dialect
from ledgerferry.functions.text import lookup_label, full_match
from ledgerferry.functions.types import MYSQL_DECIMAL, mysql_text_length

# MySQL's sentinel values for unset dates.
ZERO_DATES = ("0000-00-00", "0000-00-00 00:00:00")
MYSQL_DATE_TYPES = ("date", "datetime", "timestamp")
# Maps PostgreSQL's boolean output to the digits that MySQL stores.
FLAG_DIGITS = {"f": "0", "t": "1"}
# Maps MySQL integer types to the bit width of the corresponding signed PostgreSQL type.
INTEGER_BITS = {"tinyint": 16, "smallint": 16, "int": 32, "bigint": 64}

PLAIN_NUMBER = r"-?\d++(?:\.\d++)?"
FLOATING_NUMBER = rf"{PLAIN_NUMBER}(?:[eE][+-]?\d++)?"
DAY = r"(?!0000)\d{4}-\d\d-\d\d"
TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_DAY_AND_TIME = rf"{DAY} {TIME}(?:\.\d++)?"
_OFFSET = r"[+-](?:[01]\d|2[0-3])(?::[0-5]\d){0,2}"


class ConversionRule(IntEnum):
    """The conversion applied to a column's cells."""

    KEEP = auto()
    FLAG = auto()
    FIXED_POINT = auto()
    CUT_TEXT = auto()
    UTC_TIMESTAMP = auto()
    DAY = auto()
    TIMESTAMP = auto()
    INTEGER = auto()
    NUMBER = auto()


def build_conversion_spec(
    engine: Column, data_type: Column, declared_length: Column
) -> Column:
    """Build a column's conversion spec for `convert_cell` from its lowercase type name.

    Returns a struct of `rule`, `limit` (maximum length or integer value) and `has_zero_dates`.
    """
    max_length = mysql_text_length(data_type, declared_length)
    to_mysql_fallback = (
        when(data_type.startswith("timestamp"), ConversionRule.UTC_TIMESTAMP)
        .when(max_length.isNotNull(), ConversionRule.CUT_TEXT)
        .otherwise(ConversionRule.KEEP)
    )
    to_mysql_rules = {
        "boolean": ConversionRule.FLAG,
        "numeric": ConversionRule.FIXED_POINT,
        "date": ConversionRule.DAY,
    }
    to_pgsql_rule = (
        when(data_type.isin(*INTEGER_BITS), ConversionRule.INTEGER)
        .when(data_type.isin("decimal", "double", "float"), ConversionRule.NUMBER)
        .when(data_type == "date", ConversionRule.DAY)
        .when(data_type.isin(*MYSQL_DATE_TYPES), ConversionRule.TIMESTAMP)
        .otherwise(ConversionRule.KEEP)
    )
    max_values = {name: 2 ** (bits - 1) - 1 for name, bits in INTEGER_BITS.items()}
    rules = {
        Dialect.PGSQL: lookup_label(data_type, to_mysql_rules, to_mysql_fallback),
        Dialect.MYSQL: to_pgsql_rule,
    }
    limits = {
        Dialect.PGSQL: max_length,
        Dialect.MYSQL: lookup_label(data_type, max_values),
    }
    return struct(
        lookup_label(engine, rules, ConversionRule.KEEP).alias("rule"),
        greatest(lookup_label(engine, limits), lit(0)).alias("limit"),
        ((engine == Dialect.MYSQL) & data_type.isin(*MYSQL_DATE_TYPES)).alias(
            "has_zero_dates"
        ),
    )


def convert_cell(cell: Column, conversion: Column) -> Column:
    """Convert a cell for the target engine, or return null if the target cannot store it.

    The cell is returned unchanged when `conversion` is null.
    """
    limit = conversion["limit"]
    in_range = cell.try_cast("bigint").between(-limit - 1, limit)
    converted_by_rule = {
        ConversionRule.KEEP: cell,
        ConversionRule.INTEGER: when(full_match(cell, r"-?\d++") & in_range, cell),
        ConversionRule.CUT_TEXT: left(cell, limit.cast("int")),
        ConversionRule.FLAG: lookup_label(cell, FLAG_DIGITS),
        ConversionRule.NUMBER: when(full_match(cell, FLOATING_NUMBER), cell),
        # Unlike a plain cast outside ANSI mode, try_cast never uses scientific notation.
        ConversionRule.FIXED_POINT: to_mysql_decimal(cell).try_cast("string"),
        ConversionRule.DAY: when(_is_valid_date(cell, DAY), cell),
        ConversionRule.TIMESTAMP: when(_is_valid_date(cell, _DAY_AND_TIME), cell),
        ConversionRule.UTC_TIMESTAMP: _utc_timestamp(cell),
    }
    return lookup_label(conversion["rule"], converted_by_rule, cell)


def is_zero_date(cell: Column) -> Column:
    return cell.isin(*ZERO_DATES)


def to_mysql_decimal(cell: Column) -> Column:
    """Cast to a MySQL decimal, rounding half away from zero; null on invalid input or overflow."""
    # Rounding depends only on the ninth decimal place, so later digits can be dropped.
    truncated = regexp_replace(cell, r"(?<=\.\d{9})\d+", "")
    return when(full_match(cell, PLAIN_NUMBER), truncated.try_cast(MYSQL_DECIMAL))


def parse_numeric_key(cell: Column) -> Column:
    """Parse a key as a bigint; null unless it has 1 to 18 digits, leaving room to increment it."""
    return when(full_match(cell, r"-?\d{1,18}"), cell.try_cast("bigint"))


def _is_valid_date(cell: Column, pattern: str) -> Column:
    return (
        full_match(cell, pattern) & substring(cell, 1, 10).try_cast("date").isNotNull()
    )


def _utc_timestamp(cell: Column) -> Column:
    local_timestamp = substring(cell, 1, 19).try_cast("timestamp_ntz")
    offset = coalesce(regexp_substr(cell, lit(rf"{_OFFSET}\z")), lit("+00"))
    offset_interval = rpad(offset, 9, ":00").try_cast("interval hour to second")
    utc_string = (local_timestamp - offset_interval).cast("string")
    # Applying the offset can push a boundary date outside the years 1 to 9999.
    valid_utc_string = regexp_substr(utc_string, lit(rf"\A{_DAY_AND_TIME}"))
    return when(
        _is_valid_date(cell, rf"{_DAY_AND_TIME}(?:{_OFFSET})?"), valid_utc_string
    )
