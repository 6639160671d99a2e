"""Translate column defaults between MySQL and PostgreSQL syntax."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    substring,
    when,
)

from ledgerferry.functions.cells import PLAIN_NUMBER, is_zero_date
from ledgerferry.functions.text import (
    ascii_lower,
    ascii_trim,
    lookup_label,
    full_match,
    quote_text,
)

# Maps PostgreSQL keyword defaults to their MySQL equivalents.
MYSQL_KEYWORDS = {
    "current_date": "(CURRENT_DATE)",
    "current_timestamp": "CURRENT_TIMESTAMP",
    "false": "0",
    "now()": "CURRENT_TIMESTAMP",
    "null": "NULL",
    "true": "1",
}
# MySQL types whose numeric defaults PostgreSQL accepts unchanged.
MYSQL_NUMBER_TYPES = (
    "bigint",
    "decimal",
    "double",
    "float",
    "int",
    "mediumint",
    "numeric",
    "real",
    "smallint",
    "year",
)
# Maps PostgreSQL temporal defaults to their (start, length) within `yyyy-MM-dd HH:mm:ss`.
TIMESTAMP_SUBSTRING_RANGES = {
    "now()": (1, 19),
    "CURRENT_DATE": (1, 10),
    "CURRENT_TIME": (12, 8),
}
# Maximum number of digits that PostgreSQL accepts before the decimal point.
PGSQL_MAX_DIGITS = 131_072

_SCIENTIFIC = r"([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:e([+-]?\d++))?"
_QUOTED_TEXT_OR_CAST = r"('[^']*+')|::[\w ]++(?:\[\])?"


def strip_casts(pg_default: Column) -> Column:
    """Remove `::type` casts from a PostgreSQL default, preserving string literals."""
    return ascii_trim(regexp_replace(pg_default, _QUOTED_TEXT_OR_CAST, "$1"))


def to_mysql_default(stripped_default: Column) -> Column:
    """Translate a default from `strip_casts` to MySQL; null if there is no equivalent."""
    unquoted = regexp_extract(stripped_default, r"(?s)\A'(.*)'\z", 1)
    escaped = regexp_replace(
        replace(unquoted, lit("''"), lit("'")), r"""[\\'"]""", r"\\$0"
    )
    literal = when(full_match(stripped_default, PLAIN_NUMBER), stripped_default).when(
        full_match(stripped_default, "(?s)'.*'"), concat(lit("'"), escaped, lit("'"))
    )
    return lookup_label(ascii_lower(stripped_default), MYSQL_KEYWORDS, literal)


def to_pgsql_default(default: Column, data_type: Column) -> Column:
    """Translate a MySQL default to PostgreSQL; null if there is no default to restore."""
    normalized = _normalize_default(default)
    is_number = full_match(normalized, _SCIENTIFIC)
    return (
        when(is_null_default(default), "NULL")
        .when(is_number & (data_type == "tinyint"), _integer_part(normalized))
        .when(is_number & data_type.isin(*MYSQL_NUMBER_TYPES), default)
        .when(
            ~is_sequence_default(default),
            coalesce(parse_temporal_default(default), quote_text(default)),
        )
    )


def is_null_default(default: Column) -> Column:
    """Check whether a MySQL default is the NULL keyword or a zero date."""
    return (_normalize_default(default) == "null") | is_zero_date(default)


def is_sequence_default(default: Column) -> Column:
    return default.startswith("nextval(")


def parse_temporal_default(default: Column) -> Column:
    """Map a MySQL current date/time default to its `TIMESTAMP_SUBSTRING_RANGES` key, else null."""
    normalized = _normalize_default(default)
    now = when(normalized.startswith("current_timestamp"), "now()")
    return lookup_label(
        normalized, {name.lower(): name for name in TIMESTAMP_SUBSTRING_RANGES}, now
    )


def evaluate_temporal_default(temporal_default: Column, timestamp: Column) -> Column:
    """Evaluate a default from `parse_temporal_default` as of the given timestamp."""
    timestamp_string = timestamp.cast("string")
    return lookup_label(
        temporal_default,
        {
            name: substring(timestamp_string, *span)
            for name, span in TIMESTAMP_SUBSTRING_RANGES.items()
        },
    )


def _normalize_default(default: Column) -> Column:
    return ascii_lower(ascii_trim(default))


def _integer_part(number: Column) -> Column:
    """Truncate a number toward zero, using string operations to avoid rounding."""
    sign, whole, fraction, exponent = (
        regexp_extract(number, _SCIENTIFIC, group) for group in (1, 2, 3, 4)
    )
    digits = ltrim(concat(whole, fraction), lit("0"))
    shift = coalesce(exponent.try_cast("double"), lit(0))
    n_digits = length(digits) - length(fraction) + shift
    magnitude = rpad(digits, n_digits.try_cast("int"), "0")
    return when((digits == "") | (n_digits <= 0), "0").when(
        n_digits <= PGSQL_MAX_DIGITS, concat(replace(sign, lit("+")), magnitude)
    )
