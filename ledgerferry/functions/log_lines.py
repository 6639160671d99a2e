"""Column expressions for parsing bulk load log lines.

Lines can be very long, so the regexes avoid backtracking and rescanning the same characters.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    call_function,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
    when,
)

from ledgerferry.functions.text import ascii_lower, is_true, full_match

# Placeholders for passwords and script paths in redacted lines.
PASSWORD_MASK = ":***@"
PATH_MASK = "[fichier interne]"

_COUNT_PATTERN = r"\d{1,15}"


def is_error(line: Column) -> Column:
    """Check for KABOOM anywhere in the line, or ERROR or FATAL as a whole word, ignoring case."""
    return is_true(line.rlike(r"(?i)KABOOM|(?<!\w)(?:ERROR|FATAL)(?!\w)"))


def trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\n\r\v\0"))


def signature(line: Column) -> Column:
    """Build a line's signature: mask quoted values and numbers, normalize whitespace and case."""
    for pattern, placeholder in (('"[^"]*+"', "?"), (r"\d+", "#"), (r"\s+", " ")):
        line = regexp_replace(line, pattern, placeholder)
    return ascii_lower(trim(line))


def redact_line(line: Column) -> Column:
    """Mask possible passwords (anything from a colon to an `@`), then all script paths."""
    masked = regexp_replace(line, r"(?<![^@])([^:@]*+):[^@]++@", f"$1{PASSWORD_MASK}")
    return regexp_replace(
        masked, r"(?<![\w/.-])([\w.-]*+)/[\w/.-]+\.php", f"$1{PATH_MASK}"
    )


def parse_total_rows(line: Column) -> Column:
    """The rows that a `Total import time` line reports; null for any other line."""
    raw_count = regexp_extract(line, r"Total import time\s[✓\s]*+([\d,]++)", 1)
    return when(raw_count != "", _parse_count(replace(raw_count, lit(","))))


def parse_error_free_row_count(line: Column, db_name: Column, prefix: str) -> Column:
    """Parse the row count of a prefixed table loaded without errors; 0 for any other line."""
    qualified_prefix = concat(db_name, lit(f".{prefix}"))
    escaped_prefix = regexp_replace(qualified_prefix, r"\W", r"\\$0")
    pattern = concat(escaped_prefix, lit(r"\S++\s++0\s++\d++\s++(\d++)"))
    raw_count = call_function("regexp_extract", line, pattern, lit(1))
    return when(line.contains(qualified_prefix), _parse_count(raw_count)).otherwise(0)


def is_table_summary(line: Column, db_name: Column) -> Column:
    """Check whether the line starts with `<db_name>.<table> <errors> <read> <imported>`."""
    qualified_name = regexp_extract(
        line, rf"\A\s*+(\S++)(?:\s++{_COUNT_PATTERN}){{3}}(?!\S)", 1
    )
    db_prefix = concat(db_name, lit("."))
    return (
        line.contains(db_prefix)
        & qualified_name.startswith(db_prefix)
        & (qualified_name != db_prefix)
    )


def split_fields(line: Column) -> Column:
    """Split the line into whitespace-delimited fields."""
    return regexp_extract_all(line, lit(r"\S+"), 0)


def _parse_count(raw_count: Column) -> Column:
    return when(
        full_match(raw_count, _COUNT_PATTERN), raw_count.try_cast("bigint")
    ).otherwise(0)
