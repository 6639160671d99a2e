"""Finance reports: receivables ageing, VAT balance and supplier spend."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    datediff,
    when,
    year,
)

from ledgerferry.functions import money
from ledgerferry.functions.dates import date_literal, reported_day, year_quarter
from ledgerferry.marts import labels
from ledgerferry.operators.frames import union_all
from ledgerferry.reports.booked import (
    DEFAULT_AS_OF,
    booked_purchases,
    booked_sales,
    join_sales_lines,
)
from ledgerferry.sources.erp import Erp
from ledgerferry.sources.scratch import materialize

# Maximum days overdue (inclusive) for each ageing bucket.
AGEING_BUCKETS = {"not_due": 0, "1_30": 30, "31_60": 60, "61_90": 90}


def receivables_ageing(erp: Erp, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Aggregate validated, unpaid sales invoices by entity, client and ageing bucket."""
    is_validated = col("fk_statut") == labels.INVOICE_VALIDATED
    unpaid = erp.sales_invoices.filter(is_validated & ~labels.is_paid())
    header_cols = ["entity", "fk_soc", "date_lim_reglement"]
    # Count invoices from their header rows, because some have no lines.
    invoices_and_lines = union_all(
        [
            unpaid.select(*header_cols, "rowid"),
            join_sales_lines(erp, unpaid).select(*header_cols, "total_ttc"),
        ]
    )
    days_overdue = datediff(
        date_literal(as_of), reported_day(col("date_lim_reglement"))
    )
    bucket = when(days_overdue.isNull(), "no_due_date")
    for name, max_days in AGEING_BUCKETS.items():
        bucket = bucket.when(days_overdue <= max_days, name)
    return invoices_and_lines.groupBy(
        "entity",
        col("fk_soc").alias("client_id"),
        bucket.otherwise("over_90").alias("bucket"),
    ).agg(
        count("rowid").alias("n_invoices"),
        money.sum_or_zero("total_ttc").alias("amount_due"),
        F.max(days_overdue).alias("max_days_overdue"),
    )


def vat_balance(erp: Erp) -> DataFrame:
    """Net VAT collected on sales against VAT paid on purchases, per entity, quarter and rate."""
    common_cols = ["entity", "datef", "tva_tx"]
    sales = booked_sales(erp).selectExpr(
        *common_cols, "total_ht AS sold", "total_tva AS collected"
    )
    purchases = booked_purchases(erp).select(
        *common_cols,
        col("total_ht").alias("bought"),
        money.vat_amount("total_ttc", "total_ht").alias("paid"),
    )
    return (
        union_all([sales, purchases])
        .groupBy(
            "entity",
            year_quarter(col("datef")).alias("annee_trimestre"),
            col("tva_tx").alias("taux_tva"),
        )
        .agg(
            money.sum_or_zero("sold").alias("sales_ht"),
            money.sum_or_zero("bought").alias("purchases_ht"),
            money.sum_or_zero("collected").alias("vat_collected"),
            money.sum_or_zero("paid").alias("vat_paid"),
        )
        .withColumn(
            "vat_due", (col("vat_collected") - col("vat_paid")).cast(money.AMOUNT_TYPE)
        )
    )


def supplier_spend(erp: Erp) -> DataFrame:
    """Return spend, share of annual spend and unpaid amount per year and supplier."""
    spend = materialize(
        booked_purchases(erp)
        .filter(col("fk_soc").isNotNull())
        .groupBy(year("datef").alias("annee"), col("fk_soc").alias("fournisseur_id"))
        .agg(
            count_distinct("invoice_id").alias("n_invoices"),
            count_distinct("fk_product").alias("n_products"),
            money.sum_or_zero("total_ht").alias("spend"),
            money.sum_or_zero(when(~labels.is_paid(), col("total_ttc"))).alias(
                "unpaid_ttc"
            ),
        )
    )
    # Safe to broadcast: one row per calendar year, so at most 11 rows.
    yearly_totals = broadcast(
        spend.groupBy("annee").agg(F.sum("spend").alias("spend_of_year"))
    )
    supplier_names = erp.suppliers.selectExpr(
        "rowid AS fournisseur_id", "nom AS nom_fournisseur"
    )
    return (
        spend.join(yearly_totals, "annee")
        .join(supplier_names, "fournisseur_id", "left")
        .select(
            "annee",
            "fournisseur_id",
            "nom_fournisseur",
            "n_invoices",
            "n_products",
            "spend",
            "unpaid_ttc",
            money.safe_divide(col("spend"), col("spend_of_year")).alias("spend_share"),
        )
    )
