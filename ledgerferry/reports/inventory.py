"""Inventory reports: stock valuation, reorder list and stock reconciliation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, greatest, lit, when

from ledgerferry.functions import money
from ledgerferry.marts import facts
from ledgerferry.operators.frames import union_all
from ledgerferry.operators.joins import join_lookup
from ledgerferry.reports.booked import DEFAULT_AS_OF, booked_sales
from ledgerferry.sources.erp import Erp

SALES_RATE_DAYS = 90


def valuation(erp: Erp) -> DataFrame:
    """Return stock value and alert counts per active warehouse, including empty warehouses."""
    totals = (
        facts.stock(erp)
        .groupBy("entrepot_id")
        .agg(
            count_distinct("produit_id").alias("n_products"),
            count_if(col("statut_stock") == "Rupture").alias("n_out_of_stock"),
            count_if(col("statut_stock") == "Alerte").alias("n_alert"),
            count_if(col("quantite_reelle").isNull()).alias("n_unknown"),
            F.sum("valeur_stock_vente").alias("sale_value"),
            F.sum("valeur_stock_cout").alias("cost_value"),
        )
    )
    return (
        erp.active_warehouses.selectExpr("rowid AS entrepot_id", "ref AS nom_entrepot")
        .join(totals, "entrepot_id", "left")
        .withColumns({name: money.zero_if_null(name) for name in totals.columns[1:]})
    )


def reorder_list(erp: Erp, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """List purchasable goods at or below alert level, with days of cover based on recent sales."""
    recent_sales = booked_sales(erp, as_of - timedelta(days=SALES_RATE_DAYS - 1), as_of)
    product_totals = (
        union_all([_stock_entries(erp), recent_sales.select("fk_product", "qty")])
        .groupBy(col("fk_product").alias("rowid"))
        .agg(F.sum("active_reel").alias("on_hand"), F.sum("qty").alias("sold"))
    )
    on_hand = money.zero_if_null("on_hand")
    sold = money.zero_if_null("sold")
    order_quantity = greatest(money.zero_if_null("desiredstock") - on_hand, lit(0))
    days_of_cover = money.safe_divide(greatest(on_hand, lit(0)) * SALES_RATE_DAYS, sold)
    return (
        erp.products.filter((col("fk_product_type") == 0) & (col("tobuy") == 1))
        .join(product_totals, "rowid", "left")
        .filter(on_hand <= greatest("seuil_stock_alerte", lit(0)))
        .select(
            col("rowid").alias("produit_id"),
            col("ref").alias("reference"),
            on_hand.cast(money.QUANTITY_TYPE).alias("on_hand"),
            sold.cast(money.QUANTITY_TYPE).alias("sold_90d"),
            order_quantity.cast(money.QUANTITY_TYPE).alias("order_quantity"),
            when(sold > 0, days_of_cover).alias("days_of_cover"),
        )
    )


def reconcile_stock(erp: Erp) -> DataFrame:
    """Return products whose recorded stock differs from the sum of their warehouse entries."""
    stock_totals = (
        _stock_entries(erp)
        .groupBy(col("fk_product").alias("rowid"))
        .agg(F.sum("reel").alias("everywhere"), F.sum("active_reel").alias("in_active"))
    )
    recorded_stock = money.zero_if_null("stock")
    warehouse_stock = money.zero_if_null("everywhere")
    return (
        erp.products.join(stock_totals, "rowid", "left")
        .filter(recorded_stock != warehouse_stock)
        .select(
            col("rowid").alias("produit_id"),
            recorded_stock.cast(money.QUANTITY_TYPE).alias("recorded_stock"),
            warehouse_stock.cast(money.QUANTITY_TYPE).alias("warehouse_stock"),
            money.zero_if_null("in_active")
            .cast(money.QUANTITY_TYPE)
            .alias("active_stock"),
            (recorded_stock - warehouse_stock)
            .cast(money.QUANTITY_TYPE)
            .alias("difference"),
        )
    )


def _stock_entries(erp: Erp) -> DataFrame:
    """Return each stock entry's quantity, copied to `active_reel` if its warehouse is active."""
    warehouses = erp.active_warehouses.selectExpr(
        "rowid AS fk_entrepot", "true AS is_active"
    )
    return join_lookup(
        erp.stock, warehouses, "fk_entrepot", "left", spread_by="rowid"
    ).select(
        "fk_product", "reel", when(col("is_active"), col("reel")).alias("active_reel")
    )
