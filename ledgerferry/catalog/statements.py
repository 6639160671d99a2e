"""The SQL that sets up the target databases: tables, key counters and foreign keys.

Statements are written for the engine that a database moves to, with every name quoted. Views
and system tables are not migrated and get none. Where `names_collide`, the target cannot tell two
names apart and will refuse the table until one is renamed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    arrays_overlap,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    flatten,
    format_string,
    get,
    greatest,
    lit,
    lower,
    md5,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from ledgerferry.catalog import columns, foreign_keys, translation
from ledgerferry.catalog.columns import TABLE_KEY
from ledgerferry.dialects import Dialect
from ledgerferry.functions.text import ascii_lower, quote_text, quote_identifier
from ledgerferry.operators.frames import last_per_key
from ledgerferry.operators.joins import join_lookup
from ledgerferry.sources.scratch import materialize

MYSQL_TABLE_OPTIONS = " ENGINE=InnoDB DEFAULT CHARSET=utf8mb4"
# The referential actions of SQL. Any other text in the catalog is kept out of statements.
REFERENTIAL_ACTIONS = ("CASCADE", "NO ACTION", "RESTRICT", "SET DEFAULT", "SET NULL")
# MySQL types that take no plain default and cannot be part of a key.
MYSQL_LARGE_TYPES = ("LONGBLOB", "LONGTEXT")


def build_mysql_ddl(catalog: DataFrame) -> DataFrame:
    """One CREATE TABLE for MySQL per PostgreSQL table."""
    definitions = translation.to_mysql(catalog.filter(columns.is_user_table()))
    # MySQL numbers only one column of a table, and that one must be a key.
    numbering = when(col("is_primary_key"), "AUTO_INCREMENT")
    return _build_create_table_statements(
        definitions, Dialect.MYSQL, numbering, MYSQL_TABLE_OPTIONS
    )


def build_pgsql_ddl(catalog: DataFrame) -> DataFrame:
    """One CREATE TABLE for PostgreSQL per MySQL table."""
    definitions = translation.to_pgsql(catalog.filter(columns.is_user_table()))
    numbering = when(col("is_generated"), "GENERATED BY DEFAULT AS IDENTITY")
    tables = _build_create_table_statements(definitions, Dialect.PGSQL, numbering, "")
    # Such a group holds only the spellings of one table name.
    same_name = Window.partitionBy("db_name", ascii_lower("table_name"))
    has_twin = count("*").over(same_name) > 1
    return tables.withColumn("names_collide", col("names_collide") | has_twin)


def build_sequence_resets(next_keys: DataFrame) -> DataFrame:
    """The statements that make numbering resume where `records.keys.next_keys` says."""
    # Only a table's last generated column keeps a counter when the table moves to MySQL.
    counters = last_per_key(next_keys, TABLE_KEY, "ordinal_position")
    resume_at = greatest("next_key", lit(1))
    table = _target_name(col("table_name"))
    in_mysql = format_string("ALTER TABLE %s AUTO_INCREMENT = %d", table, resume_at)
    in_pgsql = format_string(
        "SELECT setval(pg_get_serial_sequence(%s, %s), %d, false)",
        quote_text(table),
        quote_text(ascii_lower("column_name")),
        resume_at,
    )
    statement = when(_is_mysql_target(), in_mysql).otherwise(in_pgsql)
    return counters.select(
        *TABLE_KEY, "column_name", _target_engine(), statement.alias("statement")
    )


def build_foreign_key_statements(catalog: DataFrame) -> DataFrame:
    """Statements that drop each foreign key before a load and add it again afterwards.

    A key needs the same types on both sides and unique parent columns, which the new tables may
    lack. Its `prepare_statements` see to that, and can be run twice. A key that cannot be
    restored has a `problem` instead of an `add_statement`.
    """
    table = _target_name(col("table_name"))
    name = _target_name(col("constraint_name"))
    parent = _target_name(col("parent_table"))
    parent_columns = _target_names("parent_columns")
    kind = when(_is_mysql_target(), "FOREIGN KEY").otherwise("CONSTRAINT")
    template = "ALTER TABLE %s ADD CONSTRAINT %s FOREIGN KEY (%s) REFERENCES %s (%s)"
    add = format_string(
        template, table, name, _target_names("child_columns"), parent, parent_columns
    )
    actions = [
        when(col(rule).isin(*REFERENTIAL_ACTIONS), format_string(clause, rule))
        for rule, clause in (
            ("update_rule", "ON UPDATE %s"),
            ("delete_rule", "ON DELETE %s"),
        )
    ]

    is_primary_key = (size("pairs") == 1) & col("pairs")[0]["parent"]["is_primary_key"]
    unique = when(~is_primary_key, _add_unique_sql(parent, parent_columns))
    retypes = transform(
        F.filter("pairs", _has_type_mismatch),
        lambda pair: _alter_column_type_sql(table, pair),
    )
    preparations = array_compact(array_append(retypes, unique))
    is_restored = col("problem").isNull()
    return _validate_foreign_keys(catalog.filter(columns.is_user_table())).select(
        *TABLE_KEY,
        "constraint_name",
        _target_engine(),
        format_string("ALTER TABLE %s DROP %s %s", table, kind, name).alias(
            "drop_statement"
        ),
        when(is_restored, preparations).alias("prepare_statements"),
        when(is_restored, concat_ws(" ", add, *actions)).alias("add_statement"),
        "problem",
    )


def ddl_default() -> Column:
    """A translated default as a definition states it; null if the target would refuse it."""
    default = col("target_default")
    usable = col("default_problem").isNull() & (
        col("allows_null") | (default != "NULL")
    )
    # MySQL takes a default on its large types only in the form of an expression.
    is_large = col("target_type").isin(*MYSQL_LARGE_TYPES) & ~default.rlike(
        r"^(NULL$|\()"
    )
    return when(
        usable, when(is_large, format_string("(%s)", default)).otherwise(default)
    )


def _validate_foreign_keys(catalog: DataFrame) -> DataFrame:
    """Each key with the `pairs` of target columns that it joins, and its `problem` if any."""
    facts = (
        "target_column",
        "target_type",
        "is_generated",
        "is_primary_key",
        _column_constraints_sql(),
    )
    tables = materialize(
        translation.build_target_definitions(catalog)
        .groupBy(*TABLE_KEY)
        .agg(
            F.min("engine").alias("engine"),
            columns.collect_in_column_order(struct("column_name", *facts)).alias("own"),
        )
    )
    parents = tables.selectExpr(
        "db_name", "table_name AS parent_table", "own AS theirs"
    )
    parent_table = ["db_name", "parent_table"]

    def pair(child: Column, parent: Column) -> Column:
        def named(side: str, name: Column) -> Column:
            return get(F.filter(side, lambda column: column["column_name"] == name), 0)

        return struct(
            named("own", child).alias("child"), named("theirs", parent).alias("parent")
        )

    def with_parent(rows: DataFrame, lookup: DataFrame) -> DataFrame:
        return join_lookup(
            rows,
            lookup,
            parent_table,
            "left",
            spread_by="table_name",
            may_broadcast=False,
        )

    # Lists of columns compress so well that a large catalog's would pass for a small broadcast.
    keys = materialize(
        foreign_keys.list_foreign_keys(catalog).join(tables.hint("merge"), TABLE_KEY)
    )
    paired = materialize(
        with_parent(keys, parents)
        .withColumn("pairs", zip_with("child_columns", "parent_columns", pair))
        .drop("own", "theirs")
    )
    changed = flatten(
        collect_list(F.filter("pairs", _has_type_mismatch)["child"]["column_name"])
    )
    retyped = (
        paired.groupBy(*TABLE_KEY).agg(changed).toDF(*parent_table, "retyped_in_parent")
    )
    parent_types = col("pairs.parent.target_type")
    problem = (
        when(~col("restorable"), "missing_parent")
        .when(
            arrays_overlap(parent_types, lit(list(MYSQL_LARGE_TYPES))), "type_too_large"
        )
        .when(exists("pairs", _is_incompatible), "incompatible_types")
        .when(
            arrays_overlap("parent_columns", "retyped_in_parent"), "parent_changes_type"
        )
    )
    return with_parent(paired, retyped).withColumn("problem", problem)


def _has_type_mismatch(pair: Column) -> Column:
    return pair["child"]["target_type"] != pair["parent"]["target_type"]


def _is_incompatible(pair: Column) -> Column:
    """A column can take its parent's size of integer or text, unless it numbers itself."""
    child, parent = (
        regexp_replace(
            lower(pair[side]["target_type"]), r"^(big|small|var)|\(\d+\)$", ""
        )
        for side in ("child", "parent")
    )
    return _has_type_mismatch(pair) & (
        (child != parent) | pair["child"]["is_generated"]
    )


def _alter_column_type_sql(table: Column, pair: Column) -> Column:
    column = _target_name(pair["child"]["target_column"])
    wanted = pair["parent"]["target_type"]
    kept = pair["child"]["constraints"]
    in_mysql = format_string(
        "ALTER TABLE %s MODIFY %s %s %s", table, column, wanted, kept
    )
    in_pgsql = format_string(
        "ALTER TABLE %s ALTER COLUMN %s TYPE %s", table, column, wanted
    )
    return when(_is_mysql_target(), in_mysql).otherwise(in_pgsql)


def _add_unique_sql(table: Column, names: Column) -> Column:
    in_mysql = format_string("ALTER TABLE %s ADD UNIQUE (%s)", table, names)
    template = "CREATE UNIQUE INDEX IF NOT EXISTS unique_%s ON %s (%s)"
    in_pgsql = format_string(template, md5(concat(table, names)), table, names)
    return when(_is_mysql_target(), in_mysql).otherwise(in_pgsql)


def _column_constraints_sql() -> Column:
    """What follows a column's type in its definition."""
    nullability = when(col("allows_null"), "NULL").otherwise("NOT NULL")
    default = concat(lit("DEFAULT "), ddl_default())
    return concat_ws(" ", nullability, default).alias("constraints")


def _build_create_table_statements(
    definitions: DataFrame, dialect: Dialect, numbering: Column, options: str
) -> DataFrame:
    name = quote_identifier("target_column", dialect)
    column = concat_ws(" ", name, "target_type", _column_constraints_sql(), numbering)
    primary_key = when(col("is_primary_key"), format_string("PRIMARY KEY (%s)", name))
    statement = format_string(
        f"CREATE TABLE %s (%s){options}",
        quote_identifier(F.min("target_table"), dialect),
        concat_ws(", ", columns.collect_in_column_order(column), F.max(primary_key)),
    )
    # MySQL ignores case in column names, and PostgreSQL gets them lower-cased.
    n_names = size(collect_set(ascii_lower("target_column")))
    return definitions.groupBy(*TABLE_KEY).agg(
        count("*").cast("int").alias("n_columns"),
        count("default_problem").cast("int").alias("n_lost_defaults"),
        (n_names < count("*")).alias("names_collide"),
        statement.alias("statement"),
    )


def _is_mysql_target() -> Column:
    return columns.is_engine(Dialect.PGSQL)


def _target_engine() -> Column:
    return (
        when(_is_mysql_target(), Dialect.MYSQL)
        .otherwise(Dialect.PGSQL)
        .alias("target_engine")
    )


def _target_name(name: Column) -> Column:
    """A source name as the target spells it: PostgreSQL gets it in lower case."""
    in_pgsql = quote_identifier(ascii_lower(name), Dialect.PGSQL)
    return when(_is_mysql_target(), quote_identifier(name, Dialect.MYSQL)).otherwise(
        in_pgsql
    )


def _target_names(names: str) -> Column:
    return array_join(transform(names, _target_name), ", ")
