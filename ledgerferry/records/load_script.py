"""Generation of MySQL load scripts from PostgreSQL databases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    lit,
    posexplode,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from ledgerferry.catalog import columns, statements
from ledgerferry.catalog.columns import TABLE_KEY
from ledgerferry.dialects import Dialect
from ledgerferry.functions.cells import FLAG_DIGITS
from ledgerferry.functions.text import lookup_label, quote_identifier
from ledgerferry.operators.frames import union_all
from ledgerferry.operators.ordered import with_row_number
from ledgerferry.records.layout import with_table_metadata
from ledgerferry.sources.scratch import materialize
from ledgerferry.sources.store import open_store

ROWS_PER_INSERT = 500
HEADER_STATEMENTS = [
    "SET FOREIGN_KEY_CHECKS = 0",
    "SET UNIQUE_CHECKS = 0",
    "SET SESSION sql_mode = ''",
]
FOOTER_STATEMENTS = ["SET UNIQUE_CHECKS = 1", "SET FOREIGN_KEY_CHECKS = 1"]
# Escape sequences for control characters in MySQL string literals.
ESCAPES = {"\0": r"\0", "\n": r"\n", "\r": r"\r", "\x1a": r"\Z"}

# Sections are header (0), tables (1) and footer (2). INSERT statements start at step 1.
SCRIPT_ORDER = ["db_name", "section", "table_name", "step"]


class LoadScripts:
    """Load scripts for all databases in a target folder, stored as one row per statement."""

    def __init__(self, spark: SparkSession, target: str | None = None):
        self._store = open_store(spark, target, "load_scripts")

    def write(self, records: DataFrame, catalog: DataFrame) -> None:
        """Overwrite the scripts, quarantining records whose cells do not align with their columns."""
        catalog = catalog.filter(
            columns.is_engine(Dialect.PGSQL) & columns.is_user_table()
        )
        value_lists_df = materialize(_build_value_lists(records, catalog))
        inserts_df = _build_inserts(value_lists_df.dropna(subset="value_list"), catalog)
        script_df = union_all(
            [inserts_df, _build_non_insert_statements(catalog)]
        ).sortWithinPartitions(SCRIPT_ORDER)
        invalid_df = value_lists_df.filter("value_list IS NULL").drop("value_list")
        self._store.commit(
            self._store.write_all({"statements": script_df, "misfits": invalid_df})
        )

    def script(self, db_name: str) -> DataFrame:
        """Return one database's statements in execution order."""
        statements_df = self._store.read("statements").filter(col("db_name") == db_name)
        return statements_df.sort(SCRIPT_ORDER).select("statement")

    def inserts(self) -> DataFrame:
        batches_df = self._store.read("statements").filter("n_rows > 0")
        return batches_df.selectExpr(
            *TABLE_KEY, "step AS batch_no", "n_rows", "statement"
        )

    def misfits(self) -> DataFrame:
        return self._store.read("misfits")


def mysql_literal(cell: Column, is_boolean: Column) -> Column:
    escaped = regexp_replace(cell, r"""[\\'"]""", r"\\$0")
    for character, escape_sequence in ESCAPES.items():
        escaped = replace(escaped, lit(character), lit(escape_sequence))
    boolean_literal = when(is_boolean, lookup_label(cell, FLAG_DIGITS))
    return coalesce(boolean_literal, concat(lit("'"), escaped, lit("'")), lit("NULL"))


def _build_value_lists(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace `vals` with a SQL `value_list` for records whose cells align with their columns."""
    is_boolean = (columns.declared_type() == "boolean").alias("is_boolean")
    layout = columns.collect_in_column_order(
        struct("ordinal_position", is_boolean)
    ).alias("layout")
    matches_layout = columns.has_contiguous_positions("layout") & (
        size("vals") == size("layout")
    )
    literals = zip_with("vals", col("layout")["is_boolean"], mysql_literal)
    value_list = concat(lit("("), array_join(literals, ", "), lit(")"))
    return (
        with_table_metadata(records, catalog, layout, how="inner")
        .withColumn("value_list", when(matches_layout, value_list))
        .withColumn("vals", when(~matches_layout, col("vals")))
        .drop("layout")
    )


def _build_inserts(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build batched INSERTs. Batching sorts only record IDs, so large tables do not cause skew."""
    numbered_df = with_row_number(
        df.select(*TABLE_KEY, "record_id"), TABLE_KEY, ["record_id"], "place"
    )
    batch_numbers_df = numbered_df.selectExpr(
        "record_id", f"int((place - 1) div {ROWS_PER_INSERT} + 1) AS step"
    )
    sorted_value_lists = sort_array(collect_list(struct("record_id", "value_list")))[
        "value_list"
    ]
    batches_df = (
        df.join(batch_numbers_df, "record_id")
        .groupBy(*TABLE_KEY, "step")
        .agg(
            F.min("record_id").alias("record_id"),
            sorted_value_lists.alias("value_lists"),
        )
    )
    column_names = columns.collect_in_column_order(
        quote_identifier("column_name", Dialect.MYSQL)
    ).alias("names")
    statement = format_string(
        "INSERT IGNORE INTO %s (%s) VALUES %s",
        quote_identifier("table_name", Dialect.MYSQL),
        array_join("names", ", "),
        array_join("value_lists", ", "),
    )
    return with_table_metadata(
        batches_df, catalog, column_names, how="inner", keys_like=df
    ).select(
        *TABLE_KEY,
        lit(1).alias("section"),
        "step",
        size("value_lists").alias("n_rows"),
        statement.alias("statement"),
    )


def _build_non_insert_statements(catalog: DataFrame) -> DataFrame:
    """Build the header, table DDL and footer statements for each database."""

    def explode_statements(
        df: DataFrame, section: int, statement_array: Column, first_step: int = 0
    ) -> DataFrame:
        exploded_df = df.select(
            "*", posexplode(statement_array).alias("step", "statement")
        )
        return exploded_df.withColumns(
            {"section": lit(section), "step": col("step") + first_step}
        )

    tables_df = statements.build_mysql_ddl(catalog).selectExpr(
        *TABLE_KEY, "statement AS definition"
    )
    drop_statement = format_string(
        "DROP TABLE IF EXISTS %s", quote_identifier("table_name", Dialect.MYSQL)
    )
    ddl_df = explode_statements(
        tables_df, 1, array(drop_statement, "definition"), first_step=-1
    ).drop("definition")
    databases_df = catalog.select("db_name").distinct()
    header_df = explode_statements(
        databases_df, 0, lit([*HEADER_STATEMENTS, "SET NAMES utf8mb4"])
    )
    return union_all(
        [ddl_df, header_df, explode_statements(databases_df, 2, lit(FOOTER_STATEMENTS))]
    )
