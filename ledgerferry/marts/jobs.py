"""Jobs that build and publish the reporting marts from the ERP tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerferry.dialects import DEFAULT_PREFIX, Dialect
from ledgerferry.marts.drift import dialect_drift
from ledgerferry.marts.incremental import SalesFact
from ledgerferry.marts.publishing import publish_mart, publish_marts
from ledgerferry.sources.erp import Erp


def install_marts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    dialect: Dialect = Dialect.PGSQL,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Publish all nine marts, run the smoke test, and return the status of each."""
    return publish_marts(Erp(spark, data_dir, prefix), dialect, target)


def mart_dim_client(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    dialect: Dialect = Dialect.PGSQL,
) -> DataFrame:
    """Publish clients and prospects with their country, status and type."""
    return publish_mart(Erp(spark, data_dir), "dim_client", dialect, target)


def mart_dim_fournisseur(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    dialect: Dialect = Dialect.PGSQL,
) -> DataFrame:
    """Publish suppliers with their country and status."""
    return publish_mart(Erp(spark, data_dir), "dim_fournisseur", dialect, target)


def mart_dim_produit(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    dialect: Dialect = Dialect.PGSQL,
) -> DataFrame:
    """Publish products and services with their prices and stock levels."""
    return publish_mart(Erp(spark, data_dir), "dim_produit", dialect, target)


def mart_fact_ventes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    dialect: Dialect = Dialect.PGSQL,
) -> DataFrame:
    """Publish sales lines with their invoice, gross margin and salesperson."""
    return publish_mart(Erp(spark, data_dir), "fact_ventes", dialect, target)


def mart_fact_achats(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    dialect: Dialect = Dialect.PGSQL,
) -> DataFrame:
    """Publish purchase lines with their invoice and VAT."""
    return publish_mart(Erp(spark, data_dir), "fact_achats", dialect, target)


def mart_quotes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    dialect: Dialect = Dialect.PGSQL,
) -> DataFrame:
    """Publish quotes, flagged as won, lost or open, with their salesperson."""
    return publish_mart(Erp(spark, data_dir), "quotes", dialect, target)


def mart_stock(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish quantity, alert state and value per product and active warehouse."""
    return publish_mart(Erp(spark, data_dir), "stock", Dialect.PGSQL, target)


def mart_tickets_pgsql(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish tickets with PostgreSQL semantics.

    Codes match exactly, unset dates become null, and durations count elapsed days.
    """
    return publish_mart(Erp(spark, data_dir), "tickets", Dialect.PGSQL, target)


def mart_tickets_mysql(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish tickets with MySQL semantics.

    Codes match by collation, unset dates are preserved, and durations count calendar days.
    """
    return publish_mart(Erp(spark, data_dir), "tickets", Dialect.MYSQL, target)


def mart_dialect_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reported values that differ between SQL dialects for the same input."""
    return dialect_drift(Erp(spark, data_dir))


def merge_sales_delivery(
    spark: SparkSession, data_dir: str, target: str | None = None, delivery_no: int = 1
) -> DataFrame:
    """Upsert the lines and invoices in the data directory into the sales fact table."""
    fact = SalesFact(spark, target)
    fact.merge(delivery_no, Erp(spark, data_dir))
    return fact.read()
