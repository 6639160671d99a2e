"""Logical view of an ERP database's business tables, independent of their physical layout."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerferry.dialects import DEFAULT_PREFIX
from ledgerferry.errors import MissingTableError
from ledgerferry.operators.frames import last_per_key
from ledgerferry.sources.folder import Source, open_tables

# Surrogate key column of every ERP table that has one.
KEY = "rowid"


def key_or_null(df: DataFrame) -> Column:
    """Return the surrogate key as bigint, or null if the table has none."""
    return (col(KEY) if KEY in df.columns else lit(None)).try_cast("bigint").alias(KEY)


class Erp:
    """Business tables from a data folder, a relational database or a published version.

    Two layouts are supported. The native ERP schema has separate tables for countries, users,
    warehouses and purchase invoices. Extracts may instead combine them into `lookup` and
    `facture`, with `kind` as the discriminator column.
    """

    def __init__(
        self, spark: SparkSession, source: Source, prefix: str = DEFAULT_PREFIX
    ):
        self.spark = spark
        self.prefix = prefix
        self._tables = open_tables(spark, source)

    def table(self, name: str) -> DataFrame:
        """Return a raw table by its unprefixed name."""
        try:
            return self._tables[self.prefix + name]
        except KeyError:
            raise MissingTableError(
                f"table {self.prefix}{name} does not exist"
            ) from None

    @property
    def third_parties(self) -> DataFrame:
        return self.table("societe")

    @property
    def clients(self) -> DataFrame:
        """Third parties that are a client (1), a prospect (2) or both (3)."""
        return self.third_parties.filter(col("client").isin(1, 2, 3))

    @property
    def suppliers(self) -> DataFrame:
        return self.third_parties.filter(col("fournisseur") == 1)

    @property
    def products(self) -> DataFrame:
        return self.table("product")

    @property
    def stock(self) -> DataFrame:
        return self.table("product_stock")

    @property
    def quotes(self) -> DataFrame:
        return self.table("propal")

    @property
    def sales_invoices(self) -> DataFrame:
        invoices = self.table("facture")
        return (
            invoices.filter(col("kind") == "sale")
            if "kind" in invoices.columns
            else invoices
        )

    @property
    def purchase_invoices(self) -> DataFrame:
        return self._own_or_folded(
            "facture_fourn", folded_into="facture", kind="purchase"
        )

    @property
    def sales_lines(self) -> DataFrame:
        """Raw sales lines, which may contain duplicates."""
        return self.table("facturedet")

    @property
    def purchase_lines(self) -> DataFrame:
        return self.table("facture_fourn_det")

    @property
    def tickets(self) -> DataFrame:
        """The latest record for each ticket, deduplicated across extracts."""
        tickets = self.table("ticket")
        if "read_at" not in tickets.columns:
            return tickets
        return last_per_key(tickets, [KEY], "read_at")

    @property
    def countries(self) -> DataFrame:
        return self._own_or_folded("c_country", folded_into="lookup", kind="country")

    @property
    def users(self) -> DataFrame:
        return self._own_or_folded("user", folded_into="lookup", kind="user")

    @property
    def warehouses(self) -> DataFrame:
        return self._own_or_folded("entrepot", folded_into="lookup", kind="warehouse")

    @property
    def active_warehouses(self) -> DataFrame:
        return self.warehouses.filter(col("statut") == 1)

    def _own_or_folded(self, name: str, folded_into: str, kind: str) -> DataFrame:
        if (
            self.prefix + name not in self._tables
            and self.prefix + folded_into in self._tables
        ):
            combined_table = self.table(folded_into)
            if "kind" in combined_table.columns:
                return combined_table.filter(col("kind") == kind)
        return self.table(name)
