"""Measure drift in the marts caused solely by switching between MySQL and PostgreSQL."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from ledgerferry.dialects import Dialect
from ledgerferry.functions.dates import days_between, reported_day
from ledgerferry.marts.labels import ticket_priority
from ledgerferry.operators.frames import union_all
from ledgerferry.sources.erp import Erp

Rendering = Callable[[Dialect], Column]


def dialect_drift(erp: Erp) -> DataFrame:
    """Count the rows whose values differ between the two dialects, per table and reported item."""
    ticket_items = {
        **_day_renderings("datec", "date_close"),
        "severity_code": partial(ticket_priority, col("severity_code")),
        "resolution_days": partial(days_between, col("datec"), col("date_close")),
    }
    comparisons = {
        "societe": (erp.third_parties, _day_renderings("datec")),
        "product": (erp.products, _day_renderings("datec")),
        "facture": (
            erp.table("facture"),
            _day_renderings("datef", "date_valid", "date_lim_reglement"),
        ),
        "propal": (erp.quotes, _day_renderings("datep", "fin_validite")),
        "ticket": (erp.tickets, ticket_items),
    }
    return union_all(
        _count_differing(erp.prefix + name, *args) for name, args in comparisons.items()
    )


def _day_renderings(*columns: str) -> dict[str, Rendering]:
    return {name: partial(reported_day, col(name)) for name in columns}


def _count_differing(
    table_name: str, df: DataFrame, items: Mapping[str, Rendering]
) -> DataFrame:
    mismatch_counts = [
        count_if(~render(Dialect.MYSQL).eqNullSafe(render(Dialect.PGSQL))).alias(item)
        for item, render in items.items()
    ]
    return (
        df.agg(count("*").alias("n_rows"), *mismatch_counts)
        .unpivot("n_rows", list(items), "item", "n_differing")
        .select(lit(table_name).alias("table_name"), "item", "n_rows", "n_differing")
    )
