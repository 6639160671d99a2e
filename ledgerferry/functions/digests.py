"""Fingerprints of rows and tables that do not depend on row order or file layout."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    expr,
    lit,
    md5,
    sha2,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from ledgerferry.functions.text import sql_name


def cells_digest(cells: Column | str) -> Column:
    """SHA-256 of a list of cells, so that 32 bytes are shuffled instead of whole texts.

    JSON keeps the length of the list, the place of each null, and null apart from any text.
    """
    return unhex(sha2(to_json(cells), 256))


def multiset_digest(digest: Column | str, copies: Column) -> Column:
    """Aggregate: one text for all `cells_digest` values of a group, each taken `copies` times."""
    words = [xxhash64(lit(seed), digest).cast("decimal(19,0)") for seed in (0, 1)]
    sums = [F.sum(word * copies) for word in words]
    return sha2(concat_ws(":", F.sum(copies), *sums), 256)


def hashable_sql(field: StructField) -> str:
    """SQL for a column's value as it goes into a hash. Nested values keep their shape as JSON."""
    is_nested = isinstance(field.dataType, ArrayType | MapType | StructType)
    return f"to_json({sql_name(field.name)})" if is_nested else sql_name(field.name)


def row_hash(schema: StructType) -> Column:
    """A 64-bit hash of a typed row. The hash skips nulls, so their places are hashed as well."""
    cells = [
        f"{hashable_sql(field)}, {sql_name(field.name)} IS NULL" for field in schema
    ]
    return expr(f"xxhash64({', '.join(cells)})")


def checksum(row_hash: Column) -> Column:
    """Aggregate: a text that changes when a value changes or a row is added or removed."""
    # A sum, unlike an exclusive or, does not cancel repeated rows.
    return md5(concat_ws(":", count(row_hash), F.sum(row_hash.cast("decimal(28,0)"))))
