"""Tests for audits with no SQL equivalent: digests, graph traversals, collations and estimates."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import count

import pytest

from ledgerferry.audit import content, counts, integrity, jobs
from ledgerferry.records import layout
from ledgerferry.records.conversion import convert_records, rejected_cells
from ledgerferry.sources.folder import read_catalog, read_records
from ledgerferry.sources.store import load
from tests.helpers import (
    ERP_TABLES,
    assert_rows_equal,
    make_catalog_row,
    read_records_with_catalog,
    make_df,
    read_table,
    make_record,
    collect_rows,
)
from tests.plain_rules import convert_cell, is_zero_date, normalize_text


def test_digests_match_iff_tables_are_identical(spark, data_dir):
    tables = collect_rows(jobs.verify_content(spark, data_dir))
    assert {table["identical"] for table in tables} == {True, False}
    for table in tables:
        assert table["source_digest"] and table["staging_digest"]
        assert (table["source_digest"] == table["staging_digest"]) == table["identical"]


@pytest.mark.parametrize(
    ("source", "staging"),
    [
        ([["a", None]], [[None, "a"]]),
        ([["a"]], [["a", None]]),
        ([[None]], [["null"]]),
        ([["a,b"]], [["a", "b"]]),
        ([["a"], ["a"]], [["b"], ["b"]]),
    ],
)
def test_nearly_identical_tables_have_different_digests(spark, source, staging):
    vals_by_side = {"source": source, "staging": staging}
    rows = [
        make_record(0, "t", vals, side)
        for side in vals_by_side
        for vals in vals_by_side[side]
    ]
    [table] = collect_rows(content.compare_tables(make_df(spark, "dump_rows", rows)))
    assert not table["identical"] and table["source_digest"] != table["staging_digest"]


def test_converted_copy_differences(spark):
    catalog_rows = [
        make_catalog_row("t", 1, "rowid", "integer", column_default="nextval('s')"),
        make_catalog_row("t", 2, "active", "boolean"),
        make_catalog_row("t", 3, "price", "numeric"),
        make_catalog_row("t", 4, "note", "text"),
    ]
    catalog = make_df(
        spark, "catalog_columns", [row | {"engine": "pgsql"} for row in catalog_rows]
    )
    pairs = [
        (["1", "t", "1.5", "t"], ["1", "1", "1.50000000", "t"]),
        (["2", "f", None, "f"], ["2", "0", None, "0"]),
        (["3", "t", "NaN", None], ["3", "1", None, None]),
        (["4", "t"], ["5", "1"]),
        ([None, "t"], [None, "t"]),
    ]
    rows = [make_record(0, "t", source_vals) for source_vals, _ in pairs]
    rows += [make_record(0, "t", staging_vals, "staging") for _, staging_vals in pairs]
    differences = content.find_conversion_differences(
        make_df(spark, "dump_rows", rows), catalog
    )
    compared_columns = [
        "row_key",
        "difference",
        "column_name",
        "expected_value",
        "staging_value",
    ]
    assert_rows_equal(
        differences.select(compared_columns),
        [
            ("2", "changed_value", "note", "f", "0"),
            ("3", "lost_value", "price", "NaN", None),
            ("4", "missing_row", None, '["4","1"]', None),
            ("5", "extra_row", None, None, '["5","1"]'),
            (None, "missing_row", None, '[null,"1"]', None),
            (None, "extra_row", None, None, '[null,"t"]'),
        ],
    )


def test_correct_conversion_differs_only_in_tables_with_rejected_cells(
    spark, sample_dir
):
    catalog = read_catalog(spark, sample_dir)
    source_df = layout.source_records(read_records(spark, sample_dir))
    source_df = source_df.join(catalog, ["db_name", "table_name"], "left_semi")
    converted_df = convert_records(source_df, catalog)
    differences = content.find_conversion_differences(
        layout.union_sides(source_df, converted_df), catalog
    )
    assert differences.filter("difference = 'changed_value'").isEmpty()
    assert_rows_equal(
        differences.select("db_name", "table_name").distinct(),
        collect_rows(
            rejected_cells(converted_df).select("db_name", "table_name").distinct()
        ),
    )


def test_verify_converted_content_reports_exactly_the_corrupted_tables(spark, data_dir):
    def get_expected_cell(cell: str | None, catalog_row: dict | None) -> str | None:
        converted = convert_cell(cell, catalog_row)
        return (
            cell
            if converted is None and not is_zero_date(cell, catalog_row)
            else converted
        )

    expected_counts = Counter(
        (
            row["db_name"],
            row["table_name"],
            *(get_expected_cell(c, columns.get(n)) for n, c in cells),
        )
        for row, columns in read_records_with_catalog(data_dir, "source")
        for cells in [enumerate(row["vals"], start=1)]
    )
    rows = read_table(data_dir, "converted_rows")
    actual_counts = Counter(
        (row["db_name"], row["table_name"], *row["vals"]) for row in rows
    )
    corrupted_tables = {
        row[:2]
        for row in (expected_counts - actual_counts) + (actual_counts - expected_counts)
    }
    differences = jobs.verify_converted_content(spark, data_dir)
    assert_rows_equal(
        differences.select("db_name", "table_name").distinct(), corrupted_tables
    )


def test_table_missing_from_source_is_a_mismatch_only_in_strict_mode(spark):
    rows = [
        make_record(1, "t", []),
        make_record(2, "t", [], "staging"),
        make_record(3, "stray", [], "staging"),
    ]
    catalog = make_df(spark, "catalog_columns", [make_catalog_row("t", 1, "rowid")])
    row_counts = counts.count_rows_by_table(make_df(spark, "dump_rows", rows), catalog)
    expected_verdicts = {
        False: ("pass", ""),
        True: ("mismatch", "stray (source=0 staging=1)"),
    }
    for strict, expected in expected_verdicts.items():
        assert_rows_equal(
            counts.compute_verdicts(row_counts, strict).select(
                "verdict", "mismatch_list"
            ),
            [expected],
        )


def test_orphan_cascade(spark, data_dir):
    parent_keys = defaultdict(list)
    records_by_key = defaultdict(set)
    for row, columns in read_records_with_catalog(data_dir, "source"):
        record_ref = row["record_id"], row["db_name"], row["table_name"]
        for position, cell in enumerate(row["vals"], start=1):
            if cell is None or not (catalog_row := columns.get(position)):
                continue
            if catalog_row["column_name"] == "rowid":
                records_by_key[row["db_name"], row["table_name"], cell].add(record_ref)
            parent_table = catalog_row["referenced_table_name"]
            if (
                parent_table is not None
                and catalog_row["referenced_column_name"] == "rowid"
            ):
                parent_keys[record_ref].append((row["db_name"], parent_table, cell))
    depths = {}
    frontier = {
        child
        for child in parent_keys
        if not all(records_by_key[key] for key in parent_keys[child])
    }
    for depth in count():
        depths |= dict.fromkeys(frontier, depth)
        frontier = {
            c
            for c in parent_keys.keys() - depths
            if any(records_by_key[k] & frontier for k in parent_keys[c])
        }
        if not frontier:
            break
    assert max(depths.values()) > 0
    assert_rows_equal(
        jobs.orphan_cascade(spark, data_dir), [(*row, depths[row]) for row in depths]
    )


def test_find_transitive_orphans_handles_long_reference_chain(spark):
    self_reference = {"referenced_table_name": "t", "referenced_column_name": "rowid"}
    catalog_rows = [
        make_catalog_row("t", 1, "rowid"),
        make_catalog_row("t", 2, "fk_parent", **self_reference),
    ]
    chain = [make_record(n, "t", [str(n), str(n - 1)]) for n in range(5000)]
    cycle = [make_record(-1, "t", ["a", "b"]), make_record(-2, "t", ["b", "a"])]
    orphans = integrity.find_transitive_orphans(
        make_df(spark, "dump_rows", chain + cycle),
        make_df(spark, "catalog_columns", catalog_rows),
    )
    assert_rows_equal(
        orphans.select("record_id", "depth"), [(n, n) for n in range(5000)]
    )


def test_collation_collisions(spark, data_dir):
    groups = defaultdict(dict)
    for table, column in (("llx_product", "ref"), ("llx_societe", "nom")):
        for row in read_table(data_dir, table):
            if row[column] is not None:
                groups[table, normalize_text(row[column])][row["rowid"]] = row[column]
    expected = [
        (table, key, value, min(group), len(group), n_variants)
        for (table, _), group in groups.items()
        if (n_variants := len(set(group.values()))) > 1
        for key, value in group.items()
    ]
    assert expected
    assert_rows_equal(jobs.collation_collisions(spark, data_dir), expected)


def test_statistics(spark, data_dir, target):
    statistics = collect_rows(jobs.refresh_table_statistics(spark, data_dir, target))
    tables = {name: read_table(data_dir, name) for name in ERP_TABLES}
    assert len(statistics) == sum(len(rows[0]) for rows in tables.values())
    for row in statistics:
        values = [
            source_row[row["column_name"]] for source_row in tables[row["table_name"]]
        ]
        assert (row["n_rows"], row["null_count"]) == (len(values), values.count(None))
        assert row["distinct_estimate"] == pytest.approx(
            len(set(values) - {None}), rel=0.04
        )
    assert_rows_equal(load(spark, target, "statistics"), statistics)


def test_slice_bounds(spark, data_dir):
    slices = collect_rows(jobs.copy_slice_bounds(spark, data_dir).orderBy("slice_no"))
    for table in ERP_TABLES:
        keys = sorted(row["rowid"] for row in read_table(data_dir, table))
        table_slices = [row for row in slices if row["table_name"] == table]
        assert [row["slice_no"] for row in table_slices] == list(range(1, 17))
        n_covered = 0
        for row in table_slices:
            upper_bound = row["upper_rowid"]
            n_below = bisect_left(keys, upper_bound)
            n_at_or_below = bisect_right(keys, upper_bound)
            assert n_below < n_at_or_below
            assert (
                n_below / len(keys) - 0.01
                <= row["slice_no"] / 16
                <= n_at_or_below / len(keys) + 0.01
            )
            assert row["n_rows"] == n_at_or_below - n_covered
            n_covered = n_at_or_below
        assert n_covered == len(keys)
