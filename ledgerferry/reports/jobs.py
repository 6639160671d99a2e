"""Jobs that compute a business report from the ERP tables in a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerferry.reports import clients, finance, inventory, sales, support
from ledgerferry.reports.booked import DEFAULT_AS_OF
from ledgerferry.sources.erp import Erp


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and margin per entity, with YTD revenue and year-over-year growth."""
    return sales.monthly_sales(Erp(spark, data_dir))


def sales_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly revenue and margin using the week numbers of each dialect's date dimension."""
    return sales.weekly_sales(Erp(spark, data_dir))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and margin by year, client country and product type, with subtotals."""
    return sales.rollup(Erp(spark, data_dir))


def top_products_by_margin(
    spark: SparkSession, data_dir: str, n_products: int = 10
) -> DataFrame:
    """Return the top products by gross margin per entity and year."""
    return sales.top_products(Erp(spark, data_dir), n_products)


def margin_at_purchase_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recost each sales line at the latest purchase price, since missing costs inflate margins."""
    return sales.margin_at_purchase_cost(Erp(spark, data_dir))


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active clients and products sold per month and trailing 12 months."""
    return sales.active_clients(Erp(spark, data_dir))


def approx_line_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of sales line amounts per entity and year."""
    return sales.line_amount_quantiles(Erp(spark, data_dir))


def client_abc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clients by revenue and assign each to class A, B or C."""
    return clients.abc_ranking(Erp(spark, data_dir))


def client_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per client with sales, quote and support metrics."""
    return clients.overview(Erp(spark, data_dir))


def quote_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote win rate and the won and open amounts per salesperson and year."""
    return clients.quote_conversion(Erp(spark, data_dir))


def receivables_ageing(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate unpaid sales invoices by entity, client and ageing bucket."""
    return finance.receivables_ageing(Erp(spark, data_dir), as_of)


def vat_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return VAT collected, paid and due per entity, quarter and rate."""
    return finance.vat_balance(Erp(spark, data_dir))


def supplier_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, share of annual spend and unpaid amount per year and supplier."""
    return finance.supplier_spend(Erp(spark, data_dir))


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock value and alert counts per active warehouse."""
    return inventory.valuation(Erp(spark, data_dir))


def stock_reorder_list(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return products to reorder, with order quantity and days of cover."""
    return inventory.reorder_list(Erp(spark, data_dir), as_of)


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose recorded stock differs from the sum of their warehouse entries."""
    return inventory.reconcile_stock(Erp(spark, data_dir))


def ticket_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket volume and resolution time per month and priority."""
    return support.service_levels(Erp(spark, data_dir))


def ticket_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opened, closed and backlog ticket counts per entity for every calendar day."""
    return support.daily_backlog(Erp(spark, data_dir))
