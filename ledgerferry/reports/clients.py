"""Client reports: ABC ranking, client overview and quote conversion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, when, year

from ledgerferry.functions import money
from ledgerferry.functions.dates import in_date_range, reported_day
from ledgerferry.marts import labels
from ledgerferry.marts.facts import LINES_PER_TASK, user_name_lookup
from ledgerferry.operators.frames import union_all
from ledgerferry.operators.joins import shuffle_hash_join
from ledgerferry.operators.ordered import with_running_sum
from ledgerferry.reports.booked import (
    booked_sales,
    revenue_and_margin,
    join_sales_lines,
)
from ledgerferry.sources.erp import Erp
from ledgerferry.sources.scratch import materialize

# A client qualifies for a class if higher-ranked clients total less than this share of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def abc_ranking(erp: Erp) -> DataFrame:
    """Rank clients with positive revenue and classify them by cumulative revenue share."""
    revenues = materialize(
        booked_sales(erp)
        .groupBy(col("fk_soc").alias("client_id"))
        .agg(money.sum_or_zero("total_ht").alias("revenue"))
        .filter(col("client_id").isNotNull() & (col("revenue") > 0))
    )
    ranked = with_running_sum(
        revenues,
        group=[],
        order=[desc("revenue"), "client_id"],
        revenue_rank=lit(1),
        cumulative=col("revenue"),
    ).withColumn("overall", revenues.agg(F.sum("revenue")).scalar())
    preceding_revenue_x100 = (col("cumulative") - col("revenue")) * 100
    abc_class = (
        when(preceding_revenue_x100 < col("overall") * CLASS_A_PERCENT, "A")
        .when(preceding_revenue_x100 < col("overall") * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    client_names = erp.third_parties.selectExpr(
        "rowid AS client_id", "nom AS nom_client"
    )
    return ranked.join(client_names, "client_id", "left").select(
        "client_id",
        "nom_client",
        "revenue",
        "revenue_rank",
        money.safe_divide(col("cumulative"), col("overall")).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def overview(erp: Erp) -> DataFrame:
    """Return one row per client with sales, quote and support metrics.

    The facts are unioned and aggregated per client before the join, which avoids fan-out
    between fact tables and skew from high-volume clients.
    """
    invoices = erp.sales_invoices.filter(col("fk_statut").isin(*labels.INVOICE_BOOKED))
    open_amount = _amount_if_status(labels.QUOTE_OPEN).alias("open_amount")
    facts = [
        invoices.selectExpr("fk_soc", "rowid AS invoice_id", "datef"),
        join_sales_lines(erp, invoices).select("fk_soc", "total_ht", "margin"),
        erp.quotes.select("fk_soc", col("rowid").alias("quote_id"), open_amount),
        erp.tickets.select("fk_soc", labels.is_open_ticket().alias("ticket_is_open")),
    ]
    totals = (
        union_all(facts)
        .groupBy(col("fk_soc").alias("client_id"))
        .agg(
            count("invoice_id").alias("n_invoices"),
            reported_day(F.max("datef")).alias("last_invoice_date"),
            *revenue_and_margin(),
            count("quote_id").alias("n_quotes"),
            money.sum_or_zero("open_amount").alias("open_quote_amount"),
            count("ticket_is_open").alias("n_tickets"),
            count_if("ticket_is_open").alias("open_tickets"),
        )
    )
    metrics = [
        name
        for name in totals.columns
        if name not in ("client_id", "last_invoice_date")
    ]
    client_names = erp.clients.selectExpr("rowid AS client_id", "nom AS nom_client")
    return (
        shuffle_hash_join(
            totals, client_names, "client_id", "right", rows_per_task=LINES_PER_TASK
        )
        .select(*client_names.columns, *totals.drop("client_id").columns)
        .withColumns({name: money.zero_if_null(name) for name in metrics})
    )


def quote_conversion(erp: Erp) -> DataFrame:
    """Aggregate quotes by outcome per year and author, with the win rate of decided quotes."""
    return (
        erp.quotes.filter(in_date_range(col("datep")))
        .groupBy(year("datep").alias("annee"), col("fk_user_author").alias("author_id"))
        .agg(
            count("*").alias("n_quotes"),
            count_if(labels.has_status(labels.QUOTE_WON)).alias("n_won"),
            count_if(labels.has_status(labels.QUOTE_LOST)).alias("n_lost"),
            count_if(labels.has_status(labels.QUOTE_OPEN)).alias("n_open"),
            money.sum_or_zero(_amount_if_status(labels.QUOTE_WON)).alias("won_amount"),
            money.sum_or_zero(_amount_if_status(labels.QUOTE_OPEN)).alias(
                "open_amount"
            ),
        )
        .join(user_name_lookup(erp, "author_id", "nom_commercial"), "author_id", "left")
        .select(
            "annee",
            "author_id",
            "nom_commercial",
            "n_quotes",
            "n_won",
            "n_lost",
            "n_open",
            "won_amount",
            "open_amount",
            money.safe_divide(col("n_won"), col("n_won") + col("n_lost")).alias(
                "win_rate"
            ),
        )
    )


def _amount_if_status(statuses: tuple[int, ...]) -> Column:
    return when(labels.has_status(statuses), col("total_ht"))
