"""End-to-end migration tests: reporting, storage, publishing and recovery after interruption."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import year

from ledgerferry.audit.jobs import verify_gate
from ledgerferry.errors import MigrationError
from ledgerferry.marts.publishing import stored_marts
from ledgerferry.plans import operations
from ledgerferry.plans.database_migration import DatabaseMigration, read_live_tables
from ledgerferry.plans.hosted_migration import HostedMigration
from ledgerferry.plans.production import Production
from ledgerferry.records.layout import staging_records
from ledgerferry.sources.folder import read_records
from ledgerferry.sources.jdbc import Database, embedded_url
from ledgerferry.sources.store import find_unreferenced_folders, open_store
from tests import plain_rules
from tests.helpers import (
    Stopped,
    assert_rows_equal,
    make_catalog_row,
    make_df,
    read_table,
    make_record,
    collect_rows,
    fail_next_commit,
)


def products(spark, *keys: int) -> dict:
    rows = [{"rowid": key, "ref": "p", "datec": datetime(1899, 1, 1)} for key in keys]
    return {"llx_product": make_df(spark, "llx_product", rows), "other": spark.range(1)}


def read_product_mart(spark, target):
    return stored_marts(spark, target)["v_bi_dim_produit"].read(spark)


def to_mysql_value(value):
    if isinstance(value, datetime):
        return value.replace(microsecond=0)
    return (
        plain_rules.round_to_eight_places(value)
        if isinstance(value, Decimal)
        else value
    )


def test_failed_verification_leaves_live_tables_and_marts_unchanged(spark, target):
    for keys, published in (((-5, -3), True), ((1, 1, 2), False)):
        migration = DatabaseMigration(spark, "pg2mysql", products(spark, *keys), target)
        migration.run()
        report_df = migration.report().select("table_name", "next_key", "published")
        assert_rows_equal(report_df, [("llx_product", max(keys) + 1, published)])
        assert_rows_equal(
            read_live_tables(spark, target)["llx_product"].select("rowid"),
            [(-5,), (-3,)],
        )
        mart_df = read_product_mart(spark, target)
        assert_rows_equal(
            mart_df.select("produit_id", year("date_creation")),
            [(-5, 1899), (-3, 1899)],
        )


def test_mart_failure_keeps_previous_tables_and_marts_live(spark, target):
    DatabaseMigration(spark, "pg2mysql", products(spark, 1), target).run()
    invalid_tables = {"llx_product": products(spark, 2, 3)["llx_product"].drop("label")}
    with pytest.raises(MigrationError, match="mart dim_produit failed"):
        DatabaseMigration(spark, "pg2mysql", invalid_tables, target).run()
    assert_rows_equal(
        read_live_tables(spark, target)["llx_product"].select("rowid"), [(1,)]
    )
    for mart_df in (read_product_mart(spark, target), spark.table("v_bi_dim_produit")):
        assert_rows_equal(mart_df.select("produit_id"), [(1,)])


def test_migration_resumes_after_interruption_at_every_step(spark, target, monkeypatch):
    def make_migration() -> DatabaseMigration:
        return DatabaseMigration(spark, "mysql2pg", products(spark, -2, -2), target)

    steps = DatabaseMigration.STEPS
    for step_index, step in enumerate(steps):
        fail_next_commit(monkeypatch, make_migration().staging)
        with pytest.raises(Stopped):
            make_migration().run(resume=True)
        assert bool(read_live_tables(spark, target)) == (
            step_index >= steps.index("publish")
        )
        for downstream_step in steps[step_index + 1 :]:
            with pytest.raises(MigrationError, match=f"{step} must succeed"):
                make_migration().run_step(downstream_step)
        make_migration().run_step(step)

    report_df = make_migration().report().select("staged_rows", "next_key", "published")
    assert_rows_equal(report_df, [(2, 1, True)])
    assert len(open_store(spark, target, "live").history()) == 1
    assert any(
        folder.endswith("_llx_product")
        for folder in find_unreferenced_folders(spark, target)
    )


def test_rerunning_copy_invalidates_verification(spark, target):
    migration = DatabaseMigration(spark, "mysql2pg", products(spark, 1), target)
    for step in ("back_up", "copy", "describe", "verify", "copy"):
        migration.run_step(step)
    with pytest.raises(MigrationError):
        migration.run_step("publish")


def test_source_rows_inserted_after_backup_block_publishing(spark, target):
    DatabaseMigration(spark, "mysql2pg", products(spark, 1), target).run_step("back_up")
    DatabaseMigration(spark, "mysql2pg", products(spark, 1, 2), target).run(resume=True)
    assert not read_live_tables(spark, target)


def test_rollback_restores_tables_and_marts(spark, target):
    for key in (1, 2):
        DatabaseMigration(spark, "mysql2pg", products(spark, key), target).run()
    operations.expose_catalog_views(spark, target, "erp")
    assert_rows_equal(spark.sql("SELECT produit_id FROM erp.v_bi_dim_produit"), [(2,)])
    assert (
        "current_date()" in spark.sql("SHOW CREATE TABLE erp.v_bi_dim_date").first()[0]
    )
    assert len(spark.table("erp.v_bi_dim_date").columns) == 15

    operations.roll_back(spark, target)
    operations.expose_catalog_views(spark, target, "erp")
    assert_rows_equal(
        spark.newSession().sql("SELECT rowid FROM erp.llx_product"), [(1,)]
    )
    assert_rows_equal(
        read_live_tables(spark, target)["llx_product"].select("rowid"), [(1,)]
    )
    assert_rows_equal(read_product_mart(spark, target).select("produit_id"), [(1,)])


def test_invalid_migration_inputs_are_rejected(spark, target):
    with pytest.raises(ValueError):
        DatabaseMigration(spark, "sideways", {}, target)
    with pytest.raises(MigrationError, match="no table"):
        DatabaseMigration(spark, "mysql2pg", products(spark, 1), target, "erp_").run()
    with pytest.raises(MigrationError, match="only in case"):
        case_colliding_tables = dict.fromkeys(["llx_a", "llx_A"], spark.range(1))
        DatabaseMigration(spark, "mysql2pg", case_colliding_tables, target).run()


def test_migrates_between_jdbc_databases(spark, target):
    source_url, target_url = (
        embedded_url(spark, target + name) for name in ("old", "new")
    )
    Database(spark, source_url).execute(
        """CREATE TABLE "llx_rate" ("rowid" INT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY,
        "active" BOOLEAN NOT NULL DEFAULT true, "rate" DECIMAL(12,9) DEFAULT 0.5)""",
        'INSERT INTO "llx_rate" VALUES (1, true, 0.123456789), (2, false, NULL)',
    )
    operations.migrate(spark, "pg2mysql", source_url, target)
    report_df = operations.load_database(spark, target, target_url)
    constraint_columns = ["rowid"], ["rowid", "active"], ["active", "rate"]
    assert_rows_equal(report_df, [("llx_rate", 2, 2, 1, *constraint_columns, 3)])
    database = Database(spark, target_url)
    database.execute('INSERT INTO "llx_rate" VALUES (DEFAULT, DEFAULT, DEFAULT)')
    migrated_rows = [(1, 1, Decimal("0.12345679")), (2, 0, None)]
    assert_rows_equal(database["llx_rate"], [*migrated_rows, (3, 1, Decimal("0.5"))])


def test_rejected_database_keeps_previous_release_while_others_publish(
    spark, target, monkeypatch
):
    serial_attrs = {"engine": "pgsql", "column_default": "nextval('s')"}
    catalog_rows = [
        make_catalog_row("llx_t", 1, "rowid", db_name=name, **serial_attrs)
        for name in "ab"
    ]

    def make_migration(**keys: str) -> HostedMigration:
        pairs = enumerate((name, key) for name in keys for key in keys[name])
        rows = [
            make_record(record_id, "llx_t", [key], db_name=name)
            for record_id, (name, key) in pairs
        ]
        catalog_df = make_df(spark, "catalog_columns", catalog_rows)
        return HostedMigration(make_df(spark, "dump_rows", rows), catalog_df, target)

    production = Production(spark, target)
    make_migration(a="1", b="1").run()
    fail_next_commit(monkeypatch, production.store)
    with pytest.raises(Stopped):
        make_migration(a="23", b="44").run()
    assert_rows_equal(
        production.read().select("db_name", "vals"), [("a", ["1"]), ("b", ["1"])]
    )

    make_migration(a="23", b="44").run(resume=True)
    live_df = production.read().select("db_name", "vals")
    assert_rows_equal(live_df, [("a", ["2"]), ("a", ["3"]), ("b", ["1"])])
    assert_rows_equal(
        production.read("next_keys").select("db_name", "next_key"), [("a", 4), ("b", 2)]
    )


def test_only_databases_with_stored_pass_verdict_are_published(
    spark, sample_dir, target
):
    passed_rows = collect_rows(
        verify_gate(spark, sample_dir, target).filter("verdict = 'pass'")
    )
    production = Production(spark, target)
    staged = production.store.write(
        "records", staging_records(read_records(spark, sample_dir))
    )
    production.switch_verified({"records": staged}, "staging")
    live_df = production.read().select("db_name").distinct()
    assert_rows_equal(live_df, [(row["db_name"],) for row in passed_rows])
