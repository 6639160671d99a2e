"""Sales reports: revenue and margin by period, star schema dimension and product."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping_id,
    lag,
    lit,
    row_number,
    sequence,
    trunc,
    when,
    year,
)

from ledgerferry.dialects import Dialect
from ledgerferry.functions import money
from ledgerferry.functions.dates import calendar_months, year_month, year_of_week
from ledgerferry.marts import dimensions, labels
from ledgerferry.marts.facts import LINES_PER_TASK
from ledgerferry.operators import sketches
from ledgerferry.operators.frames import fill_periods, union_all
from ledgerferry.operators.joins import join_as_of, shuffle_hash_join, join_lookup
from ledgerferry.reports.booked import (
    booked_purchases,
    booked_sales,
    revenue_and_margin,
)
from ledgerferry.sources.erp import Erp

AMOUNT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_sales(erp: Erp) -> DataFrame:
    """Return gap-filled monthly sales per entity, with YTD revenue and year-over-year growth."""
    totals = (
        booked_sales(erp)
        .groupBy("entity", trunc(col("datef").cast("date"), "month").alias("month"))
        .agg(count_distinct("invoice_id").alias("n_invoices"), *revenue_and_margin())
    )
    entity_window = Window.partitionBy("entity").orderBy("month")
    ytd_window = Window.partitionBy("entity", year("month")).orderBy("month")
    prior = lag("revenue", 12).over(entity_window)
    return fill_periods(totals, "entity", "month", calendar_months()).select(
        "entity",
        year_month(col("month")).alias("annee_mois"),
        "n_invoices",
        "revenue",
        "margin",
        F.sum("revenue").over(ytd_window).alias("revenue_ytd"),
        prior.alias("revenue_prior_year"),
        when(prior > 0, money.safe_divide(col("revenue") - prior, prior)).alias(
            "growth"
        ),
    )


def weekly_sales(erp: Erp) -> DataFrame:
    """Return weekly sales using each dialect's week numbering. `annee` is the week-based year."""
    calendars = union_all(
        dimensions.dim_date(erp, dialect).withColumns(
            {"dialect": lit(dialect), "annee": year_of_week(col("date_id"), dialect)}
        )
        for dialect in Dialect
    )
    daily_totals = (
        booked_sales(erp)
        .groupBy("entity", col("datef").cast("date").alias("date_id"))
        .agg(count("*").alias("n_lines"), *revenue_and_margin())
    )
    weekend_revenue = when(col("type_jour") == "Weekend", col("revenue"))
    # Safe to broadcast: each calendar has a fixed length of 4,018 days.
    return (
        daily_totals.join(broadcast(calendars), "date_id")
        .groupBy("dialect", "entity", "annee", "semaine_annee")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            *revenue_and_margin("revenue"),
            money.sum_or_zero(weekend_revenue).alias("weekend_revenue"),
        )
    )


def rollup(erp: Erp) -> DataFrame:
    """Roll up sales by year, client country and product type; `level` 1 to 3 marks subtotals."""
    countries = dimensions.dim_client(erp).selectExpr(
        "client_id AS fk_soc", "code_pays"
    )
    products = dimensions.dim_produit(erp).selectExpr(
        "produit_id AS fk_product", "type_produit"
    )
    enriched = join_lookup(
        booked_sales(erp),
        products,
        "fk_product",
        "left",
        spread_by="line_id",
        keys_like=erp.sales_lines,
        rows_per_task=LINES_PER_TASK,
    )
    # Pre-aggregate by year, client and product type before joining the country lookup.
    per_client = enriched.groupBy(
        year("datef").alias("annee"), "fk_soc", "type_produit"
    ).agg(count("*").alias("n_lines"), *revenue_and_margin())
    rollup_cols = ["annee", "code_pays", "type_produit"]
    return (
        per_client.join(countries, "fk_soc", "left")
        .fillna(labels.UNKNOWN, ["code_pays", "type_produit"])
        .rollup(*rollup_cols)
        .agg(
            bit_count(grouping_id()).alias("level"),
            F.sum("n_lines").alias("n_lines"),
            count_distinct("fk_soc").alias("n_clients"),
            *revenue_and_margin("revenue"),
        )
        .select("level", *rollup_cols, "n_lines", "n_clients", "revenue", "margin")
    )


def top_products(erp: Erp, n_products: int = 10) -> DataFrame:
    """Return the top products by gross margin per entity and year."""
    totals = (
        booked_sales(erp)
        .groupBy(
            "entity",
            year("datef").alias("annee"),
            col("fk_product").alias("produit_id"),
        )
        .agg(
            money.sum_or_zero("qty", money.QUANTITY_TYPE).alias("quantity"),
            *revenue_and_margin(),
        )
    )
    products = erp.products.selectExpr("rowid AS produit_id", "ref AS reference")
    per_product = shuffle_hash_join(
        totals, products, "produit_id", rows_per_task=LINES_PER_TASK
    )
    # Spark applies the rank filter within each task first, so only candidates are shuffled.
    rank_window = Window.partitionBy("entity", "annee").orderBy(
        desc("margin"), "produit_id"
    )
    return per_product.select(
        "entity",
        "annee",
        row_number().over(rank_window).alias("margin_rank"),
        "produit_id",
        "reference",
        "quantity",
        "revenue",
        "margin",
        money.safe_divide(col("margin"), col("revenue")).alias("margin_rate"),
    ).filter(col("margin_rank") <= n_products)


def margin_at_purchase_cost(erp: Erp) -> DataFrame:
    """Recost each sales line at the product's latest purchase price as of the time of sale."""
    prices = (
        booked_purchases(erp)
        .filter((col("qty") > 0) & col("pu_ht").isNotNull())
        .selectExpr("fk_product", "datef", "line_id AS purchase_line_id", "pu_ht")
    )
    sales = booked_sales(erp).select(
        "line_id", "fk_product", "datef", "qty", "buy_price_ht", "total_ht"
    )
    unit_cost = money.zero_if_null(coalesce("pu_ht", "buy_price_ht"))
    booked_margin = money.gross_margin("total_ht", "buy_price_ht", "qty")
    recosted_margin = money.gross_margin("total_ht", unit_cost, "qty")
    n_lines = erp.sales_lines.count() + erp.purchase_lines.count()
    n_ranges = math.ceil(n_lines / LINES_PER_TASK) if n_lines > LINES_PER_TASK else None
    return join_as_of(
        sales, prices, "fk_product", "datef", "purchase_line_id", n_ranges
    ).select(
        col("line_id").alias("ligne_id"),
        col("fk_product").alias("produit_id"),
        "purchase_line_id",
        unit_cost.alias("unit_cost"),
        booked_margin.cast(money.AMOUNT_TIMES_QUANTITY_TYPE).alias("booked_margin"),
        recosted_margin.cast(money.AMOUNT_TIMES_QUANTITY_TYPE).alias("recosted_margin"),
    )


def active_clients(erp: Erp) -> DataFrame:
    """Estimate distinct clients and products per month and over the trailing 12 months.

    Distinct-count sketches are built once per month, then merged for the trailing counts.
    """
    monthly_sketches = (
        booked_sales(erp)
        .groupBy(trunc(col("datef").cast("date"), "month").alias("month"))
        .agg(
            sketches.distinct_sketch("fk_soc").alias("clients"),
            sketches.distinct_sketch("fk_product").alias("products"),
        )
    )
    is_same_month = col("months_later") == 0
    return (
        monthly_sketches.withColumn("months_later", explode(sequence(lit(0), lit(11))))
        .groupBy(year_month(add_months("month", "months_later")).alias("annee_mois"))
        .agg(
            bool_or(is_same_month).alias("has_sales"),
            sketches.merged_distinct_count(when(is_same_month, col("clients"))).alias(
                "clients_month"
            ),
            sketches.merged_distinct_count(when(is_same_month, col("products"))).alias(
                "products_month"
            ),
            sketches.merged_distinct_count("clients").alias("clients_12m"),
            sketches.merged_distinct_count("products").alias("products_12m"),
        )
        .filter("has_sales")
        .drop("has_sales")
    )


def line_amount_quantiles(erp: Erp) -> DataFrame:
    """Estimate line amount quantiles per entity and year. Each quantile is an observed value."""
    amount_type = "decimal(18,4)"
    scaled_amount = (col("total_ht").cast(amount_type) * 10_000).cast("bigint")
    summary = (
        booked_sales(erp)
        .dropna(subset="total_ht")
        .groupBy("entity", year("datef").alias("annee"))
        .agg(
            count("*").alias("n_lines"),
            F.min("total_ht").alias("min_amount"),
            F.max("total_ht").alias("max_amount"),
            sketches.integer_quantiles(scaled_amount, AMOUNT_QUANTILES.values()).alias(
                "units"
            ),
        )
    )
    quantiles = [
        (col("units")[index].cast("decimal(19,0)") / 10_000)
        .cast(amount_type)
        .alias(name)
        for index, name in enumerate(AMOUNT_QUANTILES)
    ]
    return summary.select(
        "entity", "annee", "n_lines", "min_amount", *quantiles, "max_amount"
    )
