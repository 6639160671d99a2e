"""Sales fact table maintained incrementally from numbered delivery batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from ledgerferry.errors import VersionError
from ledgerferry.functions import money
from ledgerferry.functions.dates import reported_day
from ledgerferry.marts.facts import LINES_PER_TASK
from ledgerferry.operators.frames import last_per_key
from ledgerferry.operators.joins import join_lookup
from ledgerferry.sources.erp import Erp
from ledgerferry.sources.merged import MergedTable
from ledgerferry.sources.scratch import materialize
from ledgerferry.sources.store import Version, open_store


class SalesFact:
    """Sales lines joined to their invoices, upserted one delivery at a time.

    Lines with a late-arriving invoice are stored but excluded from reads until it arrives.
    Redelivered lines and invoices replace their previous versions. Both tables are
    range-partitioned by invoice id, so a merge reads only the partitions a delivery references.
    Only affected lines are written, and they are committed atomically with the delivery number.
    """

    def __init__(self, spark: SparkSession, target: str | None = None):
        self._store = open_store(spark, target, "sales_fact")
        make_table = partial(MergedTable, self._store, ranged_by="facture_id")
        dedupe_invoices = partial(
            last_per_key, keys=["facture_id"], order="invoice_delivery_no"
        )
        self._invoices = make_table("invoices", dedupe_invoices)
        # A line that moved to another invoice may be restated under the old one; rank that lower.
        recency = struct("line_delivery_no", "delivery_no")
        dedupe_lines = partial(last_per_key, keys=["ligne_id"], order=recency)
        self._lines = make_table("lines", dedupe_lines)

    def read(self) -> DataFrame:
        """Return lines whose invoice has arrived. `delivery_no` identifies their last update."""
        return (
            self._lines.read()
            .dropna(subset="invoice_delivery_no")
            .select(
                "ligne_id",
                "facture_id",
                "client_id",
                "date_facture",
                "montant_ht",
                "marge_brute",
                "delivery_no",
            )
        )

    def merge(self, delivery_no: int, delivery: Erp) -> None:
        """Upsert the next delivery (numbered from 1), skipping it if already merged."""
        base_version = self._store.current()
        last_merged = base_version.notes.get("deliveries_merged", 0)
        if delivery_no <= last_merged:
            return
        if delivery_no > last_merged + 1:
            raise VersionError(
                f"delivery {last_merged + 1} must be merged before {delivery_no}"
            )

        new_invoices = delivery.sales_invoices.select(
            col("rowid").alias("facture_id"),
            col("fk_soc").alias("client_id"),
            reported_day(col("datef")).alias("date_facture"),
            lit(delivery_no).alias("invoice_delivery_no"),
        )
        margin = money.gross_margin("total_ht", "buy_price_ht", "qty")
        affected_lines = delivery.sales_lines.select(
            col("rowid").alias("ligne_id"),
            col("fk_facture").alias("facture_id"),
            col("total_ht").alias("montant_ht"),
            margin.cast(money.AMOUNT_TIMES_QUANTITY_TYPE).alias("marge_brute"),
            lit(delivery_no).alias("line_delivery_no"),
        )
        if last_merged:
            existing_lines = self._stored_lines_of(new_invoices, base_version)
            affected_lines = affected_lines.unionByName(
                materialize(existing_lines.select(*affected_lines.columns))
            )

        tables = self._invoices.write(base_version, new_invoices)
        invoices = self._invoices.read(
            Version(tables=tables), self._invoices.near(affected_lines)
        )
        updated_lines = join_lookup(
            affected_lines,
            invoices,
            "facture_id",
            "left",
            spread_by="ligne_id",
            drop_copies=lambda df: df.distinct(),
            rows_per_task=LINES_PER_TASK,
        )
        tables |= self._lines.write(
            base_version, updated_lines.withColumn("delivery_no", lit(delivery_no))
        )
        self._store.update(base_version, tables, deliveries_merged=delivery_no)

    def _stored_lines_of(self, invoices: DataFrame, base_version: Version) -> DataFrame:
        invoice_ranges = self._lines.near(invoices)
        return join_lookup(
            self._lines.read(base_version, invoice_ranges),
            invoices.select("facture_id"),
            "facture_id",
            "left_semi",
            spread_by="ligne_id",
            keys_like=base_version.table("lines").read(
                self._store.spark, invoice_ranges
            ),
        )
