"""String helpers for regex matching, identifiers, quoting and MySQL collation keys."""

import string
import unicodedata
from collections.abc import Mapping
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    concat,
    length,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    rtrim,
    substring,
    translate,
    when,
)

from ledgerferry.dialects import Dialect

PREVIEW_LENGTH = 100


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike `$`, do not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def lookup_label(
    code: Column, labels: Mapping, default: Column | str | None = None
) -> Column:
    """Map a code to its label, returning `default` for unmapped or null codes."""
    (first_code, first_label), *rest = labels.items()
    label = when(code == first_code, first_label)
    for other_code, other_label in rest:
        label = label.when(code == other_code, other_label)
    return label.otherwise(default)


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def to_int_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, otherwise 0."""
    return is_true(condition).cast("int")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, as both database engines do for identifiers."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_trim(text: Column | str) -> Column:
    return btrim(text, lit(string.whitespace))


def preview(text: Column | str) -> Column:
    """Truncate a message to `PREVIEW_LENGTH` characters for display in a summary."""
    return substring(text, 1, PREVIEW_LENGTH)


def clean_identifier(name: Column | str, fallback: str = "unnamed") -> Column:
    """Keep ASCII letters, digits and underscores; use `fallback` if nothing is left."""
    cleaned = regexp_replace(name, "[^A-Za-z0-9_]+", "")
    return coalesce(nullif(cleaned, lit("")), lit(fallback))


def quote_text(text: Column | str, quote: str = "'") -> Column:
    """Wrap the text in quotes, escaping embedded quotes by doubling them."""
    return concat(lit(quote), replace(text, lit(quote), lit(quote * 2)), lit(quote))


def quote_identifier(name: Column | str, dialect: Dialect) -> Column:
    """Quote and escape an identifier for the given SQL dialect."""
    return quote_text(name, "`" if dialect == Dialect.MYSQL else '"')


def quote_spark_identifier(name: str) -> str:
    """Quote a column name for Spark SQL, escaping embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def collation_key(text: Column) -> Column:
    """Build a comparison key that ignores case, accents and trailing spaces, as MySQL does.

    Spark has no Unicode decomposition, so an Arrow UDF normalizes the non-ASCII values only.
    """

    @arrow_udf("string")
    def normalize(texts: pa.Array) -> pa.Array:
        decomposed = pc.utf8_normalize(texts, "NFD")
        return pc.utf8_lower(pc.replace_substring_regex(decomposed, r"\p{Mn}+", ""))

    non_ascii_text = when(octet_length(text) > length(text), text)
    return rtrim(coalesce(normalize(non_ascii_text), ascii_lower(text)))


def latin_collation_key(text: Column) -> Column:
    """Build the equivalent of `collation_key` for Latin-script text, entirely in the JVM."""
    without_marks = regexp_replace(text, r"\p{Mn}+", "")
    return rtrim(translate(without_marks, *_build_latin_translation_table()))


@cache
def _build_latin_translation_table() -> tuple[str, str]:
    """Return `translate` arguments that map characters to their lowercase ASCII base letters."""
    characters = map(chr, range(ord("\N{ANGSTROM SIGN}") + 1))
    bases = {
        character: unicodedata.normalize("NFD", character)[0]
        for character in characters
    }
    letters = {
        character: base
        for character, base in bases.items()
        if base in string.ascii_letters
    }
    return "".join(letters), "".join(letters.values()).lower()
