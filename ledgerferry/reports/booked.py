"""Booked invoice lines: lines of validated or paid invoices dated within a date range.

These DataFrames include every column a report may need; Spark prunes the unused ones.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from ledgerferry.functions import money
from ledgerferry.functions.dates import (
    CALENDAR_START_DATE,
    CALENDAR_END_DATE,
    in_date_range,
)
from ledgerferry.marts.facts import LINES_PER_TASK
from ledgerferry.marts.labels import INVOICE_BOOKED
from ledgerferry.operators.joins import join_lookup
from ledgerferry.sources.erp import Erp

# Default as-of date for point-in-time reports.
DEFAULT_AS_OF = date(2025, 12, 31)


def filter_booked(
    invoices: DataFrame,
    first: date = CALENDAR_START_DATE,
    last: date = CALENDAR_END_DATE,
) -> DataFrame:
    in_period = in_date_range(col("datef"), first, last)
    return invoices.filter(col("fk_statut").isin(*INVOICE_BOOKED) & in_period)


def booked_sales(
    erp: Erp, first: date = CALENDAR_START_DATE, last: date = CALENDAR_END_DATE
) -> DataFrame:
    return join_sales_lines(erp, filter_booked(erp.sales_invoices, first, last))


def booked_purchases(erp: Erp) -> DataFrame:
    lines = erp.purchase_lines.selectExpr(
        "rowid AS line_id",
        "fk_facture_fourn AS invoice_id",
        "fk_product",
        "qty",
        "pu_ht",
        "tva_tx",
        "total_ht",
        "total_ttc",
    )
    invoices = _invoice_headers(filter_booked(erp.purchase_invoices))
    return join_lookup(
        lines, invoices, "invoice_id", spread_by="line_id", rows_per_task=LINES_PER_TASK
    )


def join_sales_lines(erp: Erp, invoices: DataFrame) -> DataFrame:
    """Return the invoices' deduplicated sales lines with `margin` and invoice header columns."""
    lines = erp.sales_lines.select(
        col("rowid").alias("line_id"),
        col("fk_facture").alias("invoice_id"),
        "fk_product",
        "qty",
        "buy_price_ht",
        "tva_tx",
        "total_ht",
        "total_tva",
        "total_ttc",
        money.gross_margin("total_ht", "buy_price_ht", "qty").alias("margin"),
    )
    return join_lookup(
        lines,
        _invoice_headers(invoices),
        "invoice_id",
        spread_by="line_id",
        drop_copies=_deduplicate_lines,
        rows_per_task=LINES_PER_TASK,
    )


def revenue_and_margin(revenue_col: str = "total_ht") -> list[Column]:
    """Return the aggregate expressions for `revenue` and `margin`."""
    return [
        money.sum_or_zero(revenue_col).alias("revenue"),
        money.sum_or_zero("margin", money.AMOUNT_TIMES_QUANTITY_TYPE).alias("margin"),
    ]


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    # A sort buffers a task's rows once, whereas `dropDuplicates` stores them in two hash tables.
    # Spark also applies the rank filter before any shuffle, so duplicates do not cause skew.
    line_window = Window.partitionBy("invoice_id", "line_id").orderBy("line_id")
    ranked = lines.withColumn("_copy", row_number().over(line_window))
    return ranked.filter(col("_copy") == 1).drop("_copy")


def _invoice_headers(invoices: DataFrame) -> DataFrame:
    columns = ["fk_soc", "datef", "date_lim_reglement", "paye", "entity"]
    return invoices.select(
        col("rowid").alias("invoice_id"),
        *[name for name in columns if name in invoices.columns]
    )
