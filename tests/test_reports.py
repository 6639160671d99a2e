"""Tests for approximate report accuracy and weekly aggregation across year boundaries."""

from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest

from ledgerferry.reports import jobs
from ledgerferry.reports.sales import weekly_sales
from ledgerferry.sources.erp import Erp
from tests.helpers import (
    assert_rows_equal,
    read_booked_sales,
    make_df,
    group_rows,
    collect_rows,
)


def test_active_clients(spark, data_dir):
    sales = read_booked_sales(data_dir)
    estimates = collect_rows(jobs.approx_active_clients(spark, data_dir))
    assert sorted(row["annee_mois"] for row in estimates) == sorted(
        {line["datef"].strftime("%Y-%m") for line in sales}
    )
    for row in estimates:
        year, month = map(int, row["annee_mois"].split("-"))
        for period, n_months in (("month", 1), ("12m", 12)):
            period_sales = [
                line
                for line in sales
                if 0
                <= (year - line["annee"]) * 12 + month - line["datef"].month
                < n_months
            ]
            for name, key in (("clients", "fk_soc"), ("products", "fk_product")):
                exact_count = len({line[key] for line in period_sales} - {None})
                assert row[f"{name}_{period}"] == pytest.approx(exact_count, rel=0.04)


def test_line_amount_quantiles(spark, data_dir):
    priced_lines = [
        line for line in read_booked_sales(data_dir) if line["total_ht"] is not None
    ]
    groups = group_rows(priced_lines, "entity", "annee")
    estimates = collect_rows(jobs.approx_line_amount_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        amounts = sorted(
            line["total_ht"] for line in groups[row["entity"], row["annee"]]
        )
        assert row["n_lines"] == len(amounts)
        assert (row["min_amount"], row["max_amount"]) == (amounts[0], amounts[-1])
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            lower_rank = bisect_left(amounts, row[name])
            upper_rank = bisect_right(amounts, row[name])
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(amounts) - 0.005
                <= quantile
                <= upper_rank / len(amounts) + 0.005
            )


def test_weekly_sales_groups_year_boundary_weeks_per_dialect(spark):
    invoice_dates = {
        1: datetime(2024, 1, 2),
        10: datetime(2024, 12, 30),
        100: datetime(2025, 1, 2),
    }
    booked_fields = {"kind": "sale", "fk_statut": 1}
    tables = {
        "llx_facture": [
            {"rowid": n, "datef": invoice_dates[n], **booked_fields}
            for n in invoice_dates
        ],
        "llx_facturedet": [
            {"rowid": n, "fk_facture": n, "total_ht": n} for n in invoice_dates
        ],
    }
    weekly_df = weekly_sales(
        Erp(spark, {name: make_df(spark, name, rows) for name, rows in tables.items()})
    )
    expected_pgsql = [("pgsql", 2024, 1, 1), ("pgsql", 2025, 1, 110)]
    expected_mysql = [
        ("mysql", 2024, 0, 1),
        ("mysql", 2024, 52, 10),
        ("mysql", 2025, 0, 100),
    ]
    assert_rows_equal(
        weekly_df.select("dialect", "annee", "semaine_annee", "revenue"),
        expected_pgsql + expected_mysql,
    )
