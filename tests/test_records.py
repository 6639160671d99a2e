"""Tests for record conversion against a pure Python reference, and for persisted job output."""

import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerferry.records import jobs
from ledgerferry.records.validation import fill_defaults
from ledgerferry.sources.store import load, open_store
from tests import plain_rules
from tests.helpers import (
    assert_rows_equal,
    make_catalog_row,
    read_records_with_catalog,
    make_df,
    read_table,
    make_record,
)


@pytest.mark.parametrize(
    ("engine", "job"),
    [("pgsql", jobs.convert_rows_to_mysql), ("mysql", jobs.convert_rows_to_pgsql)],
)
def test_conversion(spark, data_dir, target, engine, job):
    expected, expected_rejects = [], []
    for row, columns in read_records_with_catalog(data_dir, "source", engine):
        if not columns:
            continue
        record_key = row["record_id"], row["db_name"], row["table_name"]
        vals, n_zero_dates, row_rejects = [], 0, []
        for position, cell in enumerate(row["vals"], start=1):
            column_meta = columns.get(position)
            vals.append(plain_rules.convert_cell(cell, column_meta))
            if plain_rules.is_zero_date(cell, column_meta):
                n_zero_dates += 1
            elif cell is not None and vals[-1] is None:
                row_rejects.append(
                    (*record_key, position, column_meta["column_name"], cell)
                )
        counts = (
            [n_zero_dates, len(row_rejects)]
            if engine == "mysql"
            else [len(row_rejects)]
        )
        expected.append((*record_key, vals, *counts))
        expected_rejects += row_rejects

    assert expected_rejects
    assert_rows_equal(job(spark, data_dir, target), expected)
    store = open_store(spark, target, f"converted_from_{engine}")
    assert_rows_equal(store.read("rejected_cells"), expected_rejects)


def test_loss_report(spark, data_dir):
    totals = defaultdict(Counter)
    for row, columns in read_records_with_catalog(data_dir, "source", "pgsql"):
        for position, cell in enumerate(row["vals"], start=1):
            if cell is None or position not in columns:
                continue
            column_meta = columns[position]
            data_type = column_meta["data_type"].lower()
            counts = totals[
                row["db_name"], row["table_name"], position, column_meta["column_name"]
            ]
            counts["values"] += 1
            counts["flags"] += data_type != "boolean" and cell in ("t", "f")
            if data_type in ("character", "character varying"):
                counts["cut"] += len(cell) > plain_rules.get_max_text_length(
                    column_meta
                )
            if data_type.startswith("timestamp"):
                counts["fractions"] += any(map(int, re.findall(r"\.([0-9]+)", cell)))
            if data_type == "numeric" and plain_rules.matches_pattern(
                plain_rules.NUMBER, cell
            ):
                rounded = plain_rules.round_to_eight_places(Decimal(cell))
                counts[
                    "overflows" if rounded is None else "rounded"
                ] += rounded != Decimal(cell)
    loss_types = ["cut", "overflows", "rounded", "fractions", "flags"]
    expected = [
        (*key, counts["values"], *[counts[name] for name in loss_types])
        for key, counts in totals.items()
        if any(counts[name] for name in loss_types)
    ]
    assert_rows_equal(jobs.conversion_loss_report(spark, data_dir), expected)


def test_fill_defaults_applies_defaults_and_preserves_existing_values(spark):
    catalog_rows = [
        make_catalog_row(
            "t",
            1,
            "rowid",
            extra="auto_increment",
            column_default="0",
            is_nullable="NO",
        ),
        make_catalog_row("t", 2, "code", column_default="STD", is_nullable="NO"),
        make_catalog_row("t", 3, "note", column_default="none"),
        make_catalog_row("t", 4, "free"),
        make_catalog_row("t", 5, "seen", column_default="CURRENT_TIME"),
    ]
    rows = [
        make_record(1, "t", [None] * 3),
        make_record(2, "t", ["2", ""]),
        make_record(3, "t", [*"abcdef"]),
    ]
    records_df = make_df(spark, "dump_rows", rows)
    catalog_df = make_df(spark, "catalog_columns", catalog_rows)
    filled_df = fill_defaults(records_df, catalog_df)
    assert_rows_equal(
        filled_df.select("record_id", "vals"),
        [
            (1, [None, "STD", None, None, "12:00:00"]),
            (2, ["2", "", "none", None, "12:00:00"]),
            (3, [*"abcdef"]),
        ],
    )


def test_union_of_passed_and_quarantined_records_equals_source(
    spark, awkward_dir, target
):
    jobs.validate_export_records(spark, awkward_dir, target)
    store = open_store(spark, target, "validated")
    source_rows = [
        row
        for row in read_table(awkward_dir, "dump_rows")
        if row.pop("side") == "source"
    ]
    assert_rows_equal(
        store.read("passed").union(store.read("quarantined")), source_rows
    )
    assert store.read("passed").filter("expected_cells != found_cells").isEmpty()


def test_lenient_insert_overwrites_previous_load(
    spark, awkward_dir, sample_dir, target
):
    jobs.lenient_insert(spark, sample_dir, target)
    loaded_df = jobs.lenient_insert(spark, awkward_dir, target)
    assert load(spark, target, "loaded_records").count() == loaded_df.count()
