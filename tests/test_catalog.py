"""Tests for column default translation, table load order and DDL for the target engines."""

import re

import duckdb
import pytest
from pyspark.sql.functions import concat

from ledgerferry.catalog import foreign_keys, jobs, statements, translation
from ledgerferry.records.keys import next_target_keys
from ledgerferry.sources.store import load
from tests import plain_rules
from tests.helpers import (
    assert_rows_equal,
    make_catalog_row,
    make_df,
    group_rows,
    read_table,
    make_record,
    collect_rows,
)

SEQUENCE_DEFAULT = "nextval('s'::regclass)"


def place(row: dict) -> tuple:
    return (
        row["db_name"],
        row["table_name"],
        row["ordinal_position"],
        row["column_name"],
    )


def read_pgsql_defaults(data_dir: str) -> list[tuple[dict, str]]:
    return [
        (row, default)
        for row in read_table(data_dir, "catalog_columns")
        if row["engine"] == "pgsql"
        if (default := row["column_default"]) and "nextval" not in default
    ]


def test_defaults_to_mysql(spark, data_dir):
    expected = [
        (*place(row), plain_rules.mysql_default_clause(default))
        for row, default in read_pgsql_defaults(data_dir)
    ]
    assert_rows_equal(jobs.defaults_to_mysql(spark, data_dir), expected)


def test_defaults_to_pgsql(spark, data_dir, target):
    expected = [
        (*place(row), plain_rules.pgsql_default(row))
        for row in read_table(data_dir, "catalog_columns")
        if row["engine"] == "mysql"
    ]
    assert_rows_equal(jobs.defaults_to_pgsql(spark, data_dir, target), expected)
    staged_schema = load(spark, target, "staged_schema")
    assert staged_schema.filter(
        concat("target_table", "target_column").rlike("[A-Z]")
    ).isEmpty()


def test_untranslatable_defaults_are_reported_without_blocking_others(spark):
    cases = [
        ("tinyint", "-0.9", "0", None),
        ("tinyint", "-00.129e+2", "-12", None),
        ("tinyint", "1e40", "1" + "0" * 40, None),
        ("tinyint", "0." + "9" * 50, "0", None),
        ("tinyint", "1e99999999999", None, "no_counterpart"),
        ("tinyint", "b'1'", "'b''1'''", "invalid_for_type"),
        ("date", "curdate()", "'curdate()'", "invalid_for_type"),
        ("date", "2021-01-01", "'2021-01-01'", None),
        ("int", "nextval(s)", None, "sequence_dropped"),
    ]
    rows = [
        make_catalog_row("t", n, "c", case[0], column_default=case[1])
        for n, case in enumerate(cases)
    ]
    translated_df = translation.to_pgsql(make_df(spark, "catalog_columns", rows))
    compared_columns = [
        "data_type",
        "column_default",
        "target_default",
        "default_problem",
    ]
    assert_rows_equal(translated_df.select(compared_columns), cases)


def test_lost_defaults_include_every_default_without_a_mysql_clause(spark, data_dir):
    lost_defaults = jobs.lost_defaults(spark, data_dir).filter(
        "target_engine = 'mysql'"
    )
    expected = [
        (
            *place(row),
            default,
            "mysql",
            "not_a_base_table" if is_view else "no_counterpart",
        )
        for row, default in read_pgsql_defaults(data_dir)
        if (is_view := row["table_type"] == "VIEW")
        or not plain_rules.mysql_default_clause(default)
    ]
    assert_rows_equal(
        lost_defaults.filter("NOT contains(column_default, 'nextval')"), expected
    )


def test_lost_defaults_include_every_sequence_not_replaced_by_auto_increment(
    spark, sample_dir
):
    sequence_columns = (
        r for r in read_table(sample_dir, "catalog_columns") if "nextval" in str(r)
    )
    expected = []
    for rows in group_rows(sequence_columns, "db_name", "table_name").values():
        rows.sort(key=place)
        expected += map(place, rows[:-1] if rows[0]["engine"] == "pgsql" else rows)
    lost_defaults = jobs.lost_defaults(spark, sample_dir).filter(
        "default_problem = 'sequence_dropped'"
    )
    assert expected
    assert_rows_equal(lost_defaults.select(lost_defaults.columns[:4]), expected)


def test_load_order(spark, data_dir):
    tables = group_rows(
        read_table(data_dir, "catalog_columns"), "db_name", "table_name"
    )
    parents = {
        table: {(table[0], row["referenced_table_name"]) for row in rows}
        & tables.keys() - {table}
        for table, rows in tables.items()
    }
    waves = {}
    while ready := [t for t in tables if t not in waves and parents[t] <= waves.keys()]:
        waves |= dict.fromkeys(ready, max(waves.values(), default=-1) + 1)
    expected = [(*t, len(parents[t]), waves.get(t), t not in waves) for t in tables]
    assert_rows_equal(jobs.table_load_order(spark, data_dir), expected)


def test_load_order_handles_long_dependency_chain(spark):
    chain = [
        make_catalog_row(f"t{n}", 1, "fk", referenced_table_name=f"t{n - 1}")
        for n in range(3000)
    ]
    load_order = foreign_keys.compute_load_order(
        make_df(spark, "catalog_columns", chain)
    )
    assert_rows_equal(
        load_order.select("table_name", "wave"), [(f"t{n}", n) for n in range(3000)]
    )


def test_mysql_ddl(spark):
    catalog_rows = [
        make_catalog_row("a`b", 4, "rowid", "integer", column_default=SEQUENCE_DEFAULT),
        make_catalog_row(
            "a`b",
            1,
            "Name",
            "character varying",
            column_default="'l''an'::character varying",
        ),
        make_catalog_row(
            "a`b", 2, "revision", "integer", column_default=SEQUENCE_DEFAULT
        ),
        make_catalog_row(
            "a`b", 3, "tags", "jsonb", column_default="'{}'::jsonb", is_nullable="NO"
        ),
        make_catalog_row("a`b", 5, "token", "uuid", column_default="gen_random_uuid()"),
        make_catalog_row(
            "a`b",
            6,
            "price",
            "numeric",
            column_default="NULL::numeric",
            is_nullable="NO",
        ),
        make_catalog_row("a_view", 1, "x", table_type="VIEW"),
        make_catalog_row("pg_class", 1, "x", table_schema="pg_catalog"),
    ]
    catalog = make_df(
        spark, "catalog_columns", [row | {"engine": "pgsql"} for row in catalog_rows]
    )
    expected_ddl = (
        "CREATE TABLE `a``b` (`Name` VARCHAR(255) NULL DEFAULT 'l\\'an',"
        " `revision` BIGINT NOT NULL, `tags` LONGTEXT NOT NULL DEFAULT ('{}'),"
        " `rowid` BIGINT NOT NULL AUTO_INCREMENT, `token` VARCHAR(36) NULL,"
        " `price` DECIMAL(20,8) NOT NULL, PRIMARY KEY (`rowid`))"
        " ENGINE=InnoDB DEFAULT CHARSET=utf8mb4"
    )
    assert_rows_equal(
        statements.build_mysql_ddl(catalog),
        [("shop", "a`b", 6, 2, False, expected_ddl)],
    )


def test_pgsql_ddl_executes_in_duckdb(spark, sample_dir):
    definitions = collect_rows(jobs.create_table_statements_pgsql(spark, sample_dir))
    assert any("AS IDENTITY" in row["statement"] for row in definitions)
    for tables in group_rows(definitions, "db_name").values():
        with duckdb.connect() as connection:
            for (names_collide,), rows in sorted(
                group_rows(tables, "names_collide").items()
            ):
                # DuckDB shares PostgreSQL's grammar but has no identity columns.
                script = ";".join(row["statement"] for row in rows)
                script = script.replace(" GENERATED BY DEFAULT AS IDENTITY", "")
                if names_collide:
                    with pytest.raises(duckdb.CatalogException, match="already exists"):
                        connection.execute(script)
                else:
                    connection.execute(script)
                    n_columns = sum(row["n_columns"] for row in rows)
                    assert (
                        len(connection.sql("FROM information_schema.columns"))
                        == n_columns
                    )


def test_foreign_key_statements(spark):
    constraint = {
        "constraint_name": "Fk",
        "referenced_table_name": "P",
        "update_rule": "CASCADE",
    }
    mysql_rows = [
        make_catalog_row("P", 1, "Id", "bigint"),
        make_catalog_row("P", 2, "entity"),
        make_catalog_row(
            "C", 2, "entity", referenced_column_name="entity", **constraint
        ),
        make_catalog_row(
            "C",
            1,
            "fk",
            referenced_column_name="Id",
            delete_rule="; made up",
            **constraint,
        ),
    ]
    pgsql_rows = [
        make_catalog_row("P", 1, "id", "integer", column_default=SEQUENCE_DEFAULT),
        make_catalog_row("P", 2, "note", "text"),
        make_catalog_row(
            "D",
            1,
            "fk",
            "integer",
            referenced_column_name="id",
            column_default="0",
            **constraint,
        ),
        make_catalog_row(
            "E", 1, "fk", "integer", referenced_column_name="gone", **constraint
        ),
        make_catalog_row(
            "F", 1, "fk", "date", referenced_column_name="id", **constraint
        ),
        make_catalog_row(
            "G", 1, "fk", "text", referenced_column_name="note", **constraint
        ),
    ]
    catalog_rows = mysql_rows + [
        row | {"engine": "pgsql", "db_name": "other"} for row in pgsql_rows
    ]
    fk_statements = statements.build_foreign_key_statements(
        make_df(spark, "catalog_columns", catalog_rows)
    )
    to_pgsql, to_mysql, *rejected = fk_statements.orderBy("table_name").collect()

    alter_type, create_index = to_pgsql.prepare_statements
    assert to_pgsql.drop_statement == 'ALTER TABLE "c" DROP CONSTRAINT "fk"'
    assert alter_type == 'ALTER TABLE "c" ALTER COLUMN "fk" TYPE bigint'
    assert re.fullmatch(
        r'CREATE UNIQUE INDEX IF NOT EXISTS \w+ ON "p" \("id", "entity"\)', create_index
    )
    assert to_pgsql.add_statement == (
        'ALTER TABLE "c" ADD CONSTRAINT "fk" FOREIGN KEY ("fk", "entity")'
        ' REFERENCES "p" ("id", "entity") ON UPDATE CASCADE'
    )
    assert to_mysql.drop_statement == "ALTER TABLE `D` DROP FOREIGN KEY `Fk`"
    assert to_mysql.prepare_statements == [
        "ALTER TABLE `D` MODIFY `fk` BIGINT NULL DEFAULT 0"
    ]
    problems = ["missing_parent", "incompatible_types", "type_too_large"]
    assert [(row.problem, row.add_statement) for row in rejected] == [
        (p, None) for p in problems
    ]


def test_restored_foreign_keys_reference_unique_keys_with_matching_types(
    spark, sample_dir
):
    name_pattern = r"[`\"][^`\"]+[`\"]"
    column_types = {}
    unique_keys = set()
    for ddl_job in (jobs.create_table_statements, jobs.create_table_statements_pgsql):
        for row in ddl_job(spark, sample_dir).collect():
            table = row.db_name, re.search(name_pattern, row.statement)[0]
            column_types |= {
                (*table, c): t
                for c, t in re.findall(rf"({name_pattern}) (\w\S*)", row.statement)
            }
            unique_keys |= {
                (*table, key)
                for key in re.findall(rf"KEY \(({name_pattern})\)", row.statement)
            }

    fk_rows = (
        jobs.foreign_key_statements(spark, sample_dir)
        .dropna(subset="add_statement")
        .collect()
    )
    for db_name, statement in (
        (fk.db_name, s) for fk in fk_rows for s in fk.prepare_statements
    ):
        table = db_name, re.search(name_pattern, statement)[0]
        if "UNIQUE" in statement:
            unique_keys.add((*table, re.search(r"\((.*)\)", statement)[1]))
        else:
            type_change = re.search(
                rf"(?:MODIFY|COLUMN) ({name_pattern}) (?:TYPE )?(\S+)", statement
            )
            column_types[*table, type_change[1]] = type_change[2]
    assert {fk.target_engine for fk in fk_rows} == {"mysql", "pgsql"}
    for fk in fk_rows:
        pattern = rf"TABLE ({name_pattern}) .* KEY \((.*?)\) REFERENCES ({name_pattern}) \((.*?)\)"
        child, child_columns, parent, parent_columns = re.search(
            pattern, fk.add_statement
        ).groups()
        assert (fk.db_name, parent, parent_columns) in unique_keys
        for child_column, parent_column in zip(
            child_columns.split(", "), parent_columns.split(", "), strict=True
        ):
            assert (
                column_types[fk.db_name, child, child_column]
                == column_types[fk.db_name, parent, parent_column]
            )


def test_sequence_reset_statements(spark):
    catalog_rows = [
        make_catalog_row("llx_It's", 1, "Id", extra="auto_increment"),
        make_catalog_row(
            "audit_log", 1, "revision", engine="pgsql", column_default=SEQUENCE_DEFAULT
        ),
        make_catalog_row(
            "audit_log", 2, "rowid", engine="pgsql", column_default=SEQUENCE_DEFAULT
        ),
    ]
    rows = [
        make_record(1, "llx_It's", ["-7"]),
        make_record(2, "audit_log", ["3", "41"]),
    ]
    records = make_df(spark, "dump_rows", rows)
    catalog = make_df(spark, "catalog_columns", catalog_rows)
    resets = statements.build_sequence_resets(next_target_keys(records, catalog))
    assert_rows_equal(
        resets.select("statement"),
        [
            (
                """SELECT setval(pg_get_serial_sequence('"llx_it''s"', 'id'), 1, false)""",
            ),
            ("ALTER TABLE `audit_log` AUTO_INCREMENT = 42",),
        ],
    )
