"""Streaming jobs for ERP business data: ticket extracts and sales lines."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerferry.functions import money
from ledgerferry.functions.text import to_int_flag
from ledgerferry.marts import labels
from ledgerferry.marts.facts import user_name_lookup
from ledgerferry.operators.frames import last_per_key
from ledgerferry.operators.joins import join_lookup
from ledgerferry.reports.booked import filter_booked, revenue_and_margin
from ledgerferry.sources.erp import KEY, Erp
from ledgerferry.sources.merged import MergedTable
from ledgerferry.sources.store import Store, StoredTable, Version
from ledgerferry.streaming.sink import with_deduplication, stream_into


def current_tickets(
    extracts_df: DataFrame, erp: Erp, store: Store, interval: str | None = None
) -> DataFrame:
    """Upsert one full row per ticket from its latest extract, regardless of arrival order."""
    get_latest_per_ticket = partial(last_per_key, keys=["ticket_id"], order="read_at")
    tickets_table = MergedTable(store, "tickets", get_latest_per_ticket)
    assignees_df = user_name_lookup(erp, "fk_user_assign", "nom_assignee")

    def apply_batch(base: Version, batch_df: DataFrame) -> dict[str, StoredTable]:
        latest_df = last_per_key(batch_df, [KEY], "read_at")
        updates_df = join_lookup(
            latest_df, assignees_df, "fk_user_assign", "left", spread_by=KEY
        ).select(
            col(KEY).alias("ticket_id"),
            "read_at",
            "fk_statut",
            "date_close",
            col("fk_user_assign").alias("id_assignee"),
            "nom_assignee",
            to_int_flag(labels.has_status(labels.TICKET_RESOLVED)).alias("est_resolu"),
            to_int_flag(labels.is_open_ticket()).alias("est_ouvert"),
        )
        return tickets_table.write(base, updates_df)

    projected_df = extracts_df.select(
        KEY, "read_at", "fk_statut", "date_close", "fk_user_assign"
    )
    stream_into(projected_df, store, apply_batch, interval)
    return tickets_table.read()


def daily_sales(
    lines_df: DataFrame, erp: Erp, store: Store, interval: str | None = None
) -> DataFrame:
    """Incrementally aggregate revenue and margin by entity and invoice date, deduplicating lines.

    Only invoices present when the stream starts are joined. If invoices can arrive after their
    lines, use `marts.incremental.SalesFact`, which buffers unmatched lines.
    """
    invoices_df = filter_booked(erp.sales_invoices).selectExpr(
        "rowid AS fk_facture", "entity", "CAST(datef AS date) AS date_facture"
    )

    def sum_metrics(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("n_lines").alias("n_lines"), *revenue_and_margin("revenue")
        )

    daily_table = MergedTable(
        store, "days", lambda df: sum_metrics(df, "entity", "date_facture"), 1
    )

    def apply_batch(base: Version, batch_df: DataFrame) -> dict[str, StoredTable]:
        # Pre-aggregate by invoice so that a very large invoice does not skew the join.
        totals_df = sum_metrics(batch_df, "fk_facture")
        return daily_table.write(
            base, totals_df.join(invoices_df, "fk_facture").drop("fk_facture")
        )

    metrics_df = lines_df.select(
        KEY,
        "fk_facture",
        lit(1).alias("n_lines"),
        col("total_ht").alias("revenue"),
        money.gross_margin("total_ht", "buy_price_ht", "qty").alias("margin"),
    )
    stream_into(
        metrics_df, store, with_deduplication(store, [KEY], apply_batch), interval
    )
    return daily_table.read()
