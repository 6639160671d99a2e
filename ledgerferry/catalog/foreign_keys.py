"""List declared foreign keys and derive the table load order from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    collect_set,
    count,
    min_by,
)

from ledgerferry.catalog.columns import TABLE_KEY, collect_in_column_order
from ledgerferry.functions.text import is_true
from ledgerferry.operators.graph import longest_levels
from ledgerferry.operators.joins import join_lookup


def get_foreign_key_columns(catalog: DataFrame) -> DataFrame:
    """Return the catalog rows that are part of a named foreign key."""
    return catalog.filter(
        "constraint_name IS NOT NULL AND referenced_table_name IS NOT NULL"
    )


def list_foreign_keys(catalog: DataFrame) -> DataFrame:
    """Return one row per foreign key, flagged `restorable` if all its referenced columns exist."""
    foreign_keys = (
        get_foreign_key_columns(catalog)
        .groupBy(*TABLE_KEY, "constraint_name")
        .agg(
            collect_in_column_order(col("column_name")).alias("child_columns"),
            min_by("referenced_table_name", "ordinal_position").alias("parent_table"),
            collect_in_column_order(col("referenced_column_name")).alias(
                "parent_columns"
            ),
            min_by("update_rule", "ordinal_position").alias("update_rule"),
            min_by("delete_rule", "ordinal_position").alias("delete_rule"),
        )
    )
    parents = catalog.groupBy("db_name", col("table_name").alias("parent_table")).agg(
        collect_set("column_name").alias("existing")
    )
    n_missing_columns = array_size(array_except("parent_columns", "existing"))
    return join_lookup(
        foreign_keys,
        parents,
        ["db_name", "parent_table"],
        "left",
        spread_by="table_name",
        keys_like=get_foreign_key_columns(catalog).withColumnRenamed(
            "referenced_table_name", "parent_table"
        ),
        may_broadcast=False,
    ).select(*foreign_keys.columns, is_true(n_missing_columns == 0).alias("restorable"))


def compute_load_order(catalog: DataFrame) -> DataFrame:
    """Assign each table a load `wave` in topological order, with parents before children.

    A table in or downstream of a foreign key cycle has no wave and is `blocked`. Self-references
    and references to missing tables are ignored.
    """
    tables = catalog.select(*TABLE_KEY).distinct()
    references = (
        catalog.filter(col("referenced_table_name") != col("table_name"))
        .select(*TABLE_KEY, col("referenced_table_name").alias("parent"))
        .distinct()
    )
    parents = tables.toDF("db_name", "parent")
    dependencies = join_lookup(
        references, parents, parents.columns, "left_semi", spread_by="table_name"
    )
    edges = tables.unionByName(dependencies, allowMissingColumns=True)
    waves = longest_levels(edges.toDF("graph", "child", "parent")).toDF(
        *TABLE_KEY, "wave"
    )
    return (
        edges.unionByName(waves, allowMissingColumns=True)
        .groupBy(*TABLE_KEY)
        .agg(
            count("parent").cast("int").alias("n_parents"), F.max("wave").alias("wave")
        )
        .withColumn("blocked", col("wave").isNull())
    )
