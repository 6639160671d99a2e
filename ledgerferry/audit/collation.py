"""Detect values distinct in PostgreSQL but equal in MySQL, which break unique keys and joins."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from ledgerferry.functions.text import collation_key
from ledgerferry.operators.frames import union_all
from ledgerferry.operators.joins import join_lookup
from ledgerferry.sources.erp import KEY, Erp
from ledgerferry.sources.scratch import materialize

# Human-readable identifier columns for products and companies, keyed by table.
NAME_COLUMN_BY_TABLE = {"product": "ref", "societe": "nom"}


def find_collation_collisions(
    erp: Erp, columns: Mapping[str, str] = NAME_COLUMN_BY_TABLE
) -> DataFrame:
    """Return rows whose value equals a differently spelled value under MySQL's collation."""
    spellings = union_all(
        erp.table(table)
        .dropna(subset=column)
        .select(
            lit(erp.prefix + table).alias("table_name"),
            KEY,
            col(column).alias("spelling"),
        )
        for table, column in columns.items()
    )
    normalized = materialize(
        spellings.withColumn("form", collation_key(col("spelling")))
    )
    group_keys = ["table_name", "form"]
    collision_groups = (
        normalized.groupBy(*group_keys)
        .agg(
            F.min(KEY).alias("group_id"),
            count("*").alias("n_rows"),
            count_distinct("spelling").alias("n_spellings"),
        )
        .filter(col("n_spellings") > 1)
    )
    return join_lookup(normalized, collision_groups, group_keys, spread_by=KEY).drop(
        "form"
    )
