"""Tests for the command-line interface."""

from datetime import date

import pytest

from ledgerferry.cli import build_parser, main
from tests.helpers import assert_rows_equal, read_table, write_table


def test_options_match_job_parameters():
    parse = build_parser().parse_args
    assert parse(["receivables_ageing", "in", "--as-of", "2024-06-30"]).as_of == date(
        2024, 6, 30
    )
    assert parse(["migrate", "pg2mysql", "in", "out", "--resume"]).resume
    assert parse(["roll_back", "out", "--version", "3"]).version == 3
    with pytest.raises(SystemExit):
        parse(["migrate", "sideways", "in", "out"])


def test_result_is_printed_or_written_to_parquet(spark, sample_dir, target, capsys):
    assert main(["stock_valuation", sample_dir]) == 0
    assert "entrepot_id" in capsys.readouterr().out
    options = ["--n-products", "1", "--output", target]
    assert main(["top_products_by_margin", sample_dir, *options]) == 0
    assert_rows_equal(
        spark.read.parquet(target).select("margin_rank").distinct(), [(1,)]
    )


def test_failed_migration_exits_nonzero_and_snapshot_can_be_restored(
    spark, tmp_path, target, capsys
):
    source_dir = str(tmp_path / "source")
    restored_dir = str(tmp_path / "restored")
    write_table(source_dir, "llx_product", [{"rowid": 1, "ref": "twice"}] * 2)
    assert main(["migrate", "pg2mysql", source_dir, target]) == 1
    assert "llx_product (1 of 2)" in capsys.readouterr().err
    assert main(["restore_snapshot", target, restored_dir]) == 0
    assert read_table(restored_dir, "llx_product") == read_table(
        source_dir, "llx_product"
    )
    assert main(["leftovers", target]) == 0
