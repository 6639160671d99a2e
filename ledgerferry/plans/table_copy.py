"""What happens to one typed table on its way to the other engine."""

from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from ledgerferry.errors import MigrationError
from ledgerferry.functions.digests import row_hash
from ledgerferry.functions.text import sql_name
from ledgerferry.functions.types import as_mysql_value, as_pgsql_value
from ledgerferry.operators.frames import first_per_key
from ledgerferry.operators.joins import fits_broadcast
from ledgerferry.sources.erp import KEY, key_or_null
from ledgerferry.sources.scratch import materialize


def lower_cased(names: Iterable[str]) -> list[str]:
    """Names as PostgreSQL gets them. Two that differ only in case cannot both move."""
    lowered = [name.lower() for name in names]
    if clashing := [name for name, uses in Counter(lowered).items() if uses > 1]:
        raise MigrationError(f"names differ only in case: {', '.join(clashing)}")
    return lowered


def to_pgsql(rows: DataFrame) -> DataFrame:
    """Every row, under lower-cased names and PostgreSQL's wider types."""
    return _convert(rows.toDF(*lower_cased(rows.columns)), as_pgsql_value)


def to_mysql(rows: DataFrame) -> DataFrame:
    """Every row under MySQL's narrower types; `changed_decimals` tells what that costs."""
    return _convert(rows, as_mysql_value)


def changed_decimals(rows: DataFrame) -> DataFrame:
    """The decimals that MySQL stores as another number, or as null because they are too big."""
    changes = [
        _decimal_change(field.name, field.dataType)
        for field in rows.schema
        if isinstance(field.dataType, DecimalType)
    ]
    schema = "array<struct<column_name string, original string, stored string>>"
    listed = array_compact(array(*changes).cast(schema))
    affected = rows.filter(coalesce(*changes, lit(None)).isNotNull())
    return affected.select(key_or_null(rows), inline(listed))


def split_repeats(rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """One row per key, as a primary key allows, and the displaced rows with their `n_copies`.

    Of several versions of a row, the one read first stays. Only the keys are shuffled to find
    repeats, so a table with few or none, the usual case, is copied straight from scan to file.
    """
    if KEY not in rows.columns:
        return rows, None
    uses = rows.groupBy(KEY).count()
    repeated = materialize(
        uses.filter(col(KEY).isNotNull() & (col("count") > 1)).select(KEY)
    )
    if repeated.isEmpty():
        return rows, None

    if fits_broadcast(repeated):
        contested = rows.join(repeated, KEY, "semi")
        uncontested = rows.join(repeated, KEY, "anti")
    else:
        contested = rows.dropna(subset=KEY)
        uncontested = rows.filter(col(KEY).isNull())
    columns = [sql_name(name) for name in rows.columns]
    content = row_hash(rows.schema)
    versions = materialize(
        contested.groupBy(*columns).agg(count("*").alias("n_copies"))
    )
    order = struct("read_at", content) if "read_at" in rows.columns else content
    winners = first_per_key(versions.drop("n_copies"), [KEY], order)
    displaced = (
        versions.unionByName(winners.withColumn("n_copies", lit(-1)))
        .groupBy(*columns)
        .agg(F.sum("n_copies").alias("n_copies"))
        .filter(col("n_copies") > 0)
    )
    return winners.unionByName(uncontested), displaced


def _convert(
    rows: DataFrame, convert: Callable[[Column, DataType], Column]
) -> DataFrame:
    return rows.select(
        *[convert(rows[sql_name(field.name)], field.dataType) for field in rows.schema]
    ).toDF(*rows.columns)


def _decimal_change(name: str, data_type: DecimalType) -> Column:
    original = col(sql_name(name))
    stored = as_mysql_value(original, data_type)
    change = struct(lit(name), original.try_cast("string"), stored.try_cast("string"))
    return when(~original.eqNullSafe(stored.try_cast(data_type)), change)
