"""Referential integrity checks for exported records and typed ERP tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    explode,
    flatten,
    get,
    isnull,
    length,
    lit,
    map_filter,
    map_keys,
    posexplode,
    struct,
    transform,
    when,
)

from ledgerferry.catalog.columns import (
    TABLE_KEY,
    collect_position_map,
    collect_in_column_order,
)
from ledgerferry.catalog.foreign_keys import get_foreign_key_columns
from ledgerferry.operators.frames import union_all
from ledgerferry.operators.graph import shortest_levels
from ledgerferry.operators.joins import join_lookup
from ledgerferry.records.layout import with_table_metadata
from ledgerferry.runtime import literal_frame
from ledgerferry.sources.erp import KEY, Erp
from ledgerferry.sources.scratch import materialize

FOREIGN_KEY = [*TABLE_KEY, "constraint_name", "referenced_table_name"]


def count_foreign_key_orphans(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the checked and orphaned records for each declared foreign key.

    Children and parents are both reduced to distinct key values before the join, so neither hot
    keys nor duplicate parents cause fan-out.
    """
    keys = (
        get_foreign_key_columns(catalog)
        .groupBy(*FOREIGN_KEY)
        .agg(
            collect_in_column_order(col("ordinal_position")).alias("positions"),
            collect_in_column_order(col("referenced_column_name")).alias(
                "parent_columns"
            ),
        )
    )
    join_keys = ["db_name", "referenced_table_name", "parent_columns", "key_cells"]
    # Parent keys have a null constraint name, so one scan extracts both child and parent values.
    child_and_parent_keys = materialize(
        union_all([keys, _resolve_parent_positions(keys, catalog)])
    )
    key_values = materialize(
        _with_key_cells(records, child_and_parent_keys)
        .groupBy(*FOREIGN_KEY, "parent_columns", "key_cells")
        .agg(count("*").alias("n_rows"), F.min("record_id").alias("record_id"))
    )
    child_values = key_values.filter("constraint_name IS NOT NULL")
    parent_values = key_values.filter("constraint_name IS NULL").select(join_keys)
    is_orphan = col("found").isNull()
    totals = (
        child_values.join(
            parent_values.withColumn("found", lit(True)), join_keys, "left"
        )
        .groupBy(*FOREIGN_KEY)
        .agg(
            F.sum("n_rows").alias("checked_rows"),
            F.sum(when(is_orphan, col("n_rows"))).alias("orphan_rows"),
            F.min(when(is_orphan, col("record_id"))).alias("first_record_id"),
        )
    )
    orphan_counts = keys.select(FOREIGN_KEY).join(totals, FOREIGN_KEY, "left")
    return orphan_counts.fillna(0, ["checked_rows", "orphan_rows"])


def find_transitive_orphans(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return orphaned records (`depth` 0) and their descendants, with the hop count as `depth`.

    The traversal runs over key values instead of records, so a key that many records share or
    reference never fans out into record pairs.
    """
    references_key = col("referenced_table_name").isNotNull() & (
        col("referenced_column_name") == KEY
    )
    is_key = col("column_name") == KEY
    records_with_metadata = with_table_metadata(
        records,
        catalog.filter(references_key | is_key),
        _collect_node_columns(references_key, "referenced_table_name").alias(
            "link_columns"
        ),
        _collect_node_columns(is_key, "table_name").alias("key_columns"),
        how="inner",
    )
    record_nodes = materialize(
        records_with_metadata.select(
            "record_id",
            col("db_name").alias("graph"),
            "table_name",
            _build_node_ids("link_columns").alias("links"),
            _build_node_ids("key_columns").alias("keys"),
        )
    )
    references = record_nodes.withColumn("parent", explode("links"))
    missing_nodes = (
        record_nodes.select(
            "graph", posexplode(array("links", "keys")).alias("is_key", "nodes")
        )
        .select("graph", "is_key", explode("nodes").alias("child"))
        .groupBy("graph", "child")
        .agg(F.max("is_key").alias("is_key"))
        .filter(col("is_key") == 0)
    )
    edges = references.select("graph", "parent", explode("keys").alias("child"))
    levels = shortest_levels(edges.unionByName(missing_nodes, allowMissingColumns=True))
    affected_parents = materialize(levels.withColumnRenamed("child", "parent"))
    return (
        join_lookup(
            references, affected_parents, ["graph", "parent"], spread_by="record_id"
        )
        .groupBy("record_id", col("graph").alias("db_name"), "table_name")
        .agg(F.min("level").alias("depth"))
    )


def audit_mart_references(erp: Erp) -> DataFrame:
    """Count null and orphaned references for each foreign key that the marts join on."""
    parent_tables = {
        "country": erp.countries,
        "product": erp.products,
        "purchase": erp.purchase_invoices,
        "sale": erp.sales_invoices,
        "third_party": erp.third_parties,
        "user": erp.users,
        "warehouse": erp.warehouses,
    }
    foreign_keys = {
        "facture": {"fk_soc": "third_party", "fk_user_author": "user"},
        "facture_fourn_det": {"fk_facture_fourn": "purchase", "fk_product": "product"},
        "facturedet": {"fk_facture": "sale", "fk_product": "product"},
        "product_stock": {"fk_entrepot": "warehouse", "fk_product": "product"},
        "propal": {"fk_soc": "third_party", "fk_user_author": "user"},
        "societe": {"fk_pays": "country"},
        "ticket": {"fk_soc": "third_party", "fk_user_assign": "user"},
    }
    deduplicated_tables = {
        "facturedet": erp.sales_lines.dropDuplicates([KEY]),
        "ticket": erp.tickets,
    }
    reference_key = ["child_table", "child_column"]
    references = literal_frame(
        erp.spark,
        [
            (erp.prefix + name, *pair)
            for name in foreign_keys
            for pair in foreign_keys[name].items()
        ],
        "child_table string, child_column string, parent string",
    )
    child_values = union_all(
        deduplicated_tables.get(name, erp.table(name))
        .unpivot([], list(foreign_keys[name]), "child_column", KEY)
        .withColumn("child_table", lit(erp.prefix + name))
        for name in foreign_keys
    )
    parent_values = union_all(
        df.selectExpr(KEY, f"'{parent}' AS parent", "true AS found")
        for parent, df in parent_tables.items()
    )
    is_orphan = col(KEY).isNotNull() & col("found").isNull()
    totals = (
        child_values.groupBy(*reference_key, KEY)
        .count()
        .join(broadcast(references), reference_key)
        .join(parent_values, ["parent", KEY], "left")
        .groupBy(*reference_key)
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(col(KEY).isNull(), col("count"))).alias("null_refs"),
            F.sum(when(is_orphan, col("count"))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_values"),
        )
    )
    return (
        references.select(reference_key).join(totals, reference_key, "left").fillna(0)
    )


def _with_key_cells(records: DataFrame, keys: DataFrame) -> DataFrame:
    """Join records to their table's keys and add `key_cells`, dropping rows where any is null."""
    return (
        join_lookup(records, keys, TABLE_KEY, spread_by="record_id")
        .withColumn(
            "key_cells", transform("positions", lambda pos: get("vals", pos - 1))
        )
        .filter(~exists("key_cells", isnull))
    )


def _resolve_parent_positions(keys: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolve referenced column names to parent table positions, once per distinct parent key.

    A missing column name yields no row, and a duplicate name yields one row per combination.
    """

    def extend_combinations(acc: Column, name: Column) -> Column:
        positions = map_keys(
            map_filter("names", lambda _, column_name: column_name == name)
        )
        extended = transform(
            acc,
            lambda prefix: transform(positions, lambda pos: array_append(prefix, pos)),
        )
        return flatten(extended)

    parent_keys = keys.select(
        "db_name",
        col("referenced_table_name").alias("table_name"),
        "referenced_table_name",
        "parent_columns",
    ).distinct()
    column_names = catalog.groupBy(*TABLE_KEY).agg(
        collect_position_map(col("column_name")).alias("names")
    )
    combinations = aggregate(
        "parent_columns", array(array()).cast("array<array<int>>"), extend_combinations
    )
    return parent_keys.join(column_names, TABLE_KEY).select(
        *parent_keys.columns, explode(combinations).alias("positions")
    )


def _collect_node_columns(condition: Column, table_column: str) -> Column:
    """Collect the position of each column matching `condition` and the table whose keys it holds."""
    return collect_list(
        when(condition, struct("ordinal_position", col(table_column).alias("table")))
    )


def _build_node_ids(node_columns: str) -> Column:
    """Build a node ID string from the table name and key value of each non-null node cell."""

    def to_node_id(column: Column) -> Column:
        cell = get("vals", column["ordinal_position"] - 1)
        return concat(length(column["table"]), lit(":"), column["table"], cell)

    return array_compact(transform(node_columns, to_node_id))
