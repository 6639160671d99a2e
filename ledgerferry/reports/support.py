"""Support reports: ticket volume, resolution time and backlog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    median,
    posexplode,
    when,
)

from ledgerferry.dialects import Dialect
from ledgerferry.functions import dates
from ledgerferry.marts import labels
from ledgerferry.operators.frames import fill_periods
from ledgerferry.sources.erp import Erp


def has_resolution_time() -> Column:
    """Return a predicate for resolved tickets whose close time is at or after their creation."""
    return labels.has_status(labels.TICKET_RESOLVED) & (
        col("date_close") >= col("datec")
    )


def service_levels(erp: Erp, dialect: Dialect = Dialect.PGSQL) -> DataFrame:
    """Return ticket counts and resolution time per creation month and priority."""
    opened_at = col("datec")
    closed_at = col("date_close")
    resolution_days = when(
        has_resolution_time(), dates.days_between(opened_at, closed_at, dialect)
    )
    return (
        erp.tickets.filter(dates.in_date_range(opened_at))
        .groupBy(
            dates.year_month(opened_at).alias("mois_creation"),
            labels.ticket_priority(col("severity_code"), dialect).alias("priorite"),
        )
        .agg(
            count("*").alias("n_tickets"),
            count_if(labels.has_status(labels.TICKET_RESOLVED)).alias("n_resolved"),
            count_if(labels.is_open_ticket()).alias("n_open"),
            count(resolution_days).alias("n_timed"),
            avg(resolution_days).alias("mean_days"),
            # The exact median stores one counter per distinct duration, not one entry per ticket.
            median(resolution_days).alias("median_days"),
        )
    )


def daily_backlog(erp: Erp) -> DataFrame:
    """Return opened, closed and backlog ticket counts per entity for every calendar day."""
    opened_at = col("datec")
    closed_at = col("date_close")
    # Clamp the close time so that bad source dates cannot close a ticket before it opens.
    clamped_close = when(closed_at.isNotNull(), greatest(opened_at, closed_at))
    daily_counts = (
        erp.tickets.filter(dates.in_date_range(opened_at))
        .select(
            "entity",
            posexplode(array(opened_at, clamped_close)).alias("is_closing", "moment"),
        )
        .filter(dates.in_date_range(col("moment")))
        .groupBy("entity", col("moment").cast("date").alias("date_id"))
        .agg(
            count_if(col("is_closing") == 0).alias("n_opened"),
            count_if(col("is_closing") == 1).alias("n_closed"),
        )
    )
    cumulative_window = Window.partitionBy("entity").orderBy("date_id")
    return fill_periods(
        daily_counts, "entity", "date_id", dates.calendar_days()
    ).withColumn(
        "backlog", F.sum(col("n_opened") - col("n_closed")).over(cumulative_window)
    )
