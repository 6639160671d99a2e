"""Tests for round trips between typed tables and text records, and for load script generation."""

from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from ledgerferry.catalog.jobs import create_table_statements
from ledgerferry.errors import MigrationError, MissingTableError, VersionError
from ledgerferry.records import export, jobs
from ledgerferry.records.load_script import LoadScripts
from ledgerferry.records.typed_load import TypedTables
from ledgerferry.runtime import literal_frame
from ledgerferry.sources.folder import read_catalog, read_records
from ledgerferry.sources.jdbc import Database, embedded_url
from tests.helpers import (
    ERP_TABLES,
    assert_rows_equal,
    make_catalog_row,
    make_df,
    read_table,
    make_record,
)


def test_export_and_typed_load_round_trip_preserves_values(spark, data_dir, target):
    exported_df = jobs.export_database_records(spark, data_dir, target)
    assert exported_df.select("record_id").distinct().count() == exported_df.count()
    tables = TypedTables(spark)
    tables.load(exported_df, read_catalog(spark, target))
    for name in ERP_TABLES:
        assert_rows_equal(tables.table("erp", name), read_table(data_dir, name))
    assert jobs.validate_export_records(spark, target).isEmpty()
    assert create_table_statements(spark, target).count() == len(ERP_TABLES)


@pytest.mark.parametrize(
    ("engine", "spellings"),
    [
        ("pgsql", ["t", r"\x00ff", "2024-03-31 01:30:00+00"]),
        ("mysql", ["1", "0x00ff", "2024-03-31 01:30:00"]),
    ],
)
def test_cells_are_serialized_in_engine_text_format(
    spark, cluster_settings, target, engine, spellings
):
    schema = """a decimal(8,4), b decimal(24,10), c timestamp_ntz, d timestamp_ntz, e string,
        f array<int>, g boolean, h binary, i timestamp"""
    row = (
        Decimal("-0.5"),
        Decimal(0),
        datetime(1, 2, 3),
        datetime(1899, 12, 31, 1, 2, 3, 400),
    )
    row += "NULL", [1], True, b"\x00\xff", datetime(2024, 3, 31, 1, 30, tzinfo=UTC)
    source_tables = {"x_t": literal_frame(spark, [row, [None] * 9], schema)}
    export.export_database(spark, source_tables, target, "shop", engine, "x_")
    common_cells = [
        "-0.5000",
        "0.0000000000",
        "0001-02-03 00:00:00",
        "1899-12-31 01:02:03.0004",
        "NULL",
    ]
    expected = [([*common_cells, "[1]", *spellings],), ([None] * 9,)]
    assert_rows_equal(read_records(spark, target).select("vals"), expected)


def test_exports_catalog_for_empty_jdbc_table(spark, target):
    url = embedded_url(spark, target)
    Database(spark, url).execute(
        """CREATE TABLE "llx_t" ("id" INT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY,
        "code" VARCHAR(30) NOT NULL DEFAULT 'none', "day" DATE)"""
    )
    assert jobs.export_database_records(spark, url, target).isEmpty()
    compared_columns = (
        "column_name",
        "data_type",
        "character_maximum_length",
        "is_nullable",
        "column_default",
    )
    assert_rows_equal(
        read_catalog(spark, target).select("ordinal_position", *compared_columns),
        [
            (1, "id", "integer", None, "NO", "nextval('llx_t_id_seq'::regclass)"),
            (2, "code", "character varying", 30, "NO", "'none'"),
            (3, "day", "date", None, "YES", None),
        ],
    )


def test_export_is_atomic(spark, awkward_dir, target, monkeypatch):
    original_as_records = export.as_records
    with monkeypatch.context() as patch, pytest.raises(
        MigrationError, match="does not match"
    ):
        patch.setattr(
            export, "as_records", lambda *args: original_as_records(*args).limit(5)
        )
        jobs.export_database_records(spark, awkward_dir, target)
    assert not Path(target).exists()
    jobs.export_database_records(spark, awkward_dir, target)
    with pytest.raises(VersionError):
        jobs.export_database_records(spark, awkward_dir, target)


def test_schema_violations_quarantine_the_entire_record(spark):
    catalog_rows = [
        make_catalog_row("t", 1, "id", is_nullable="NO"),
        make_catalog_row("t", 2, "price", "DECIMAL"),
    ]
    catalog_rows += [
        make_catalog_row(
            "empty", 1, "at", "datetime", column_default="current_timestamp()"
        )
    ]
    max_values = [str(2**63 - 1), "9" * 20 + "." + "9" * 18]
    cases = [
        ("t", [str(2**63), "1"], "unfit_cell"),
        ("t", ["1", " 1"], "unfit_cell"),
        ("t", [None, "1"], "null_in_required_column"),
        ("t", ["1"], "missing_cells"),
        ("t", ["1", "1", None], "surplus_cells"),
        ("stray", ["1"], "unknown_table"),
    ]
    rows = [make_record(n, table, vals) for n, (table, vals, _) in enumerate(cases)]
    rows.append(make_record(-1, "t", max_values))
    tables = TypedTables(spark)
    tables.load(
        make_df(spark, "dump_rows", rows),
        make_df(spark, "catalog_columns", catalog_rows),
    )

    assert_rows_equal(
        tables.quarantined().select("table_name", "vals", "reason"), cases
    )
    assert_rows_equal(
        tables.table("shop", "t"), [{"id": 2**63 - 1, "price": Decimal(max_values[1])}]
    )
    assert tables.table("shop", "empty").dtypes == [("at", "timestamp_ntz")]
    column_metadata = tables.columns().select(
        "column_name", "nullable", "target_default"
    )
    assert_rows_equal(
        column_metadata,
        [("id", False, None), ("price", True, None), ("at", True, "now()")],
    )
    with pytest.raises(MissingTableError):
        tables.table("shop", "stray")


def test_load_script_orders_settings_then_ddl_then_inserts(spark):
    catalog_rows = [
        make_catalog_row("a", 1, "on", "boolean"),
        make_catalog_row("a", 2, "n`", "text"),
        make_catalog_row("b", 1, "x"),
    ]
    rows = [make_record(n, "a", ["f", None]) for n in range(500)]
    rows += [make_record(500, "a", ["t", "t'\"\\\n\0"]), make_record(501, "a", ["t"])]
    scripts = LoadScripts(spark)
    catalog = make_df(
        spark, "catalog_columns", [row | {"engine": "pgsql"} for row in catalog_rows]
    )
    scripts.write(make_df(spark, "dump_rows", rows[::-1]), catalog)

    script = [row.statement for row in scripts.script("shop").collect()]
    assert [statement.split(" (")[0] for statement in script[4:-2]] == [
        *[
            "DROP TABLE IF EXISTS `a`",
            "CREATE TABLE `a`",
            *["INSERT IGNORE INTO `a`"] * 2,
        ],
        *["DROP TABLE IF EXISTS `b`", "CREATE TABLE `b`"],
    ]
    assert (script[0], script[-1]) == (
        "SET FOREIGN_KEY_CHECKS = 0",
        "SET FOREIGN_KEY_CHECKS = 1",
    )
    assert (
        script[7]
        == r"""INSERT IGNORE INTO `a` (`on`, `n```) VALUES (1, 't\'\"\\\n\0')"""
    )
    assert_rows_equal(scripts.misfits().select("record_id", "vals"), [(501, ["t"])])
