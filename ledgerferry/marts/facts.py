"""Fact tables: sales lines, purchase lines, quotes, stock and support tickets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ledgerferry.dialects import Dialect
from ledgerferry.functions import money
from ledgerferry.functions.dates import days_between, reported_day, year_month
from ledgerferry.functions.text import to_int_flag, lookup_label
from ledgerferry.marts import labels
from ledgerferry.operators.joins import join_lookup
from ledgerferry.sources.erp import Erp

# Each invoice line uses about 1 kB in the task that joins, deduplicates and sorts it.
LINES_PER_TASK = 250_000


def fact_ventes(erp: Erp, dialect: Dialect = Dialect.PGSQL) -> DataFrame:
    """Return one row per sales invoice line, with its gross margin and salesperson."""
    lines = erp.sales_lines.selectExpr(
        "rowid AS ligne_id",
        "fk_facture AS facture_id",
        "fk_product AS produit_id",
        "qty AS quantite",
        "subprice AS prix_unitaire_ht",
        "tva_tx AS taux_tva",
        "total_ht AS montant_ht",
        "total_tva AS montant_tva",
        "total_ttc AS montant_ttc",
        "buy_price_ht AS prix_achat_ht",
    )
    invoices = erp.sales_invoices.select(
        col("rowid").alias("facture_id"),
        col("ref").alias("ref_facture"),
        col("fk_soc").alias("client_id"),
        reported_day(col("datef"), dialect).alias("date_facture"),
        reported_day(col("date_valid"), dialect).alias("date_validation"),
        reported_day(col("date_lim_reglement"), dialect).alias("date_echeance"),
        "fk_statut",
        "paye",
        "fk_user_author",
        col("entity").alias("entite"),
    )
    sales = join_lookup(
        lines,
        invoices,
        "facture_id",
        spread_by="ligne_id",
        drop_copies=lambda df: df.distinct(),
        rows_per_task=LINES_PER_TASK,
    )
    authors = user_name_lookup(erp, "fk_user_author", "nom_commercial")
    margin = money.gross_margin("montant_ht", "prix_achat_ht", "quantite")
    return join_lookup(
        sales,
        authors,
        "fk_user_author",
        "left",
        spread_by="ligne_id",
        keys_like=invoices,
    ).select(
        "ligne_id",
        "facture_id",
        "ref_facture",
        "client_id",
        "produit_id",
        "date_facture",
        "date_validation",
        "date_echeance",
        lookup_label(col("fk_statut"), labels.SALE_STATUSES, labels.OTHER).alias(
            "statut_facture"
        ),
        labels.payment_status().alias("statut_paiement"),
        "quantite",
        "prix_unitaire_ht",
        "taux_tva",
        "montant_ht",
        "montant_tva",
        "montant_ttc",
        "prix_achat_ht",
        margin.cast(money.AMOUNT_TIMES_QUANTITY_TYPE).alias("marge_brute"),
        "nom_commercial",
        "entite",
    )


def fact_achats(erp: Erp, dialect: Dialect = Dialect.PGSQL) -> DataFrame:
    """Return one row per supplier invoice line, with VAT derived from the gross and net totals."""
    lines = erp.purchase_lines.selectExpr(
        "rowid AS ligne_id",
        "fk_facture_fourn AS facture_id",
        "fk_product AS produit_id",
        "qty AS quantite",
        "pu_ht AS prix_unitaire_ht",
        "tva_tx AS taux_tva",
        "total_ht AS montant_ht",
        "total_ttc AS montant_ttc",
    )
    invoices = erp.purchase_invoices.selectExpr(
        "rowid AS facture_id", "ref", "fk_soc", "datef", "fk_statut", "paye", "entity"
    )
    status = lookup_label(col("fk_statut"), labels.PURCHASE_STATUSES, labels.OTHER)
    return join_lookup(
        lines,
        invoices,
        "facture_id",
        spread_by="ligne_id",
        rows_per_task=LINES_PER_TASK,
    ).select(
        "ligne_id",
        "facture_id",
        col("ref").alias("ref_facture"),
        col("fk_soc").alias("fournisseur_id"),
        "produit_id",
        reported_day(col("datef"), dialect).alias("date_facture"),
        status.alias("statut_facture"),
        labels.payment_status().alias("statut_paiement"),
        "quantite",
        "prix_unitaire_ht",
        "taux_tva",
        "montant_ht",
        money.vat_amount("montant_ttc", "montant_ht")
        .cast(money.AMOUNT_TYPE)
        .alias("montant_tva"),
        "montant_ttc",
        col("entity").alias("entite"),
    )


def quotes(erp: Erp, dialect: Dialect = Dialect.PGSQL) -> DataFrame:
    """Return one row per quote, flagged as won, lost or open."""
    authors = user_name_lookup(erp, "fk_user_author", "nom_commercial")
    return join_lookup(
        erp.quotes, authors, "fk_user_author", "left", spread_by="rowid"
    ).select(
        col("rowid").alias("propal_id"),
        col("ref").alias("ref_propal"),
        col("fk_soc").alias("client_id"),
        reported_day(col("datep"), dialect).alias("date_propal"),
        reported_day(col("fin_validite"), dialect).alias("date_expiration"),
        lookup_label(col("fk_statut"), labels.QUOTE_STATUSES, labels.OTHER).alias(
            "statut_propal"
        ),
        col("total_ht").alias("montant_ht"),
        col("total_ttc").alias("montant_ttc"),
        to_int_flag(labels.has_status(labels.QUOTE_WON)).alias("est_gagnee"),
        to_int_flag(labels.has_status(labels.QUOTE_LOST)).alias("est_perdue"),
        to_int_flag(labels.has_status(labels.QUOTE_OPEN)).alias("est_en_cours"),
        "nom_commercial",
        col("entity").alias("entite"),
    )


def stock(erp: Erp, dialect: Dialect = Dialect.PGSQL) -> DataFrame:
    """Return one row per stock entry of a known product in an active warehouse; ignores dialect."""
    entries = erp.stock.selectExpr(
        "rowid AS stock_id",
        "fk_product AS produit_id",
        "fk_entrepot AS entrepot_id",
        "reel AS quantite_reelle",
    )
    warehouses = erp.active_warehouses.selectExpr(
        "rowid AS entrepot_id", "ref AS nom_entrepot", "town AS ville_entrepot"
    )
    products = erp.products.select(
        col("rowid").alias("produit_id"),
        col("ref").alias("ref_produit"),
        col("label").alias("nom_produit"),
        "seuil_stock_alerte",
        money.zero_if_null("price").alias("price"),
        money.stock_unit_cost(col("pmp"), col("cost_price")).alias("cost"),
    )
    active_stock = join_lookup(entries, warehouses, "entrepot_id", spread_by="stock_id")
    quantity = col("quantite_reelle")
    status = when(quantity <= 0, "Rupture").when(
        quantity <= col("seuil_stock_alerte"), "Alerte"
    )
    sale_value = (quantity * col("price")).cast(money.AMOUNT_TIMES_QUANTITY_TYPE)
    cost_value = (quantity * col("cost")).cast(money.AVERAGE_COST_TIMES_QUANTITY_TYPE)
    enriched = join_lookup(
        active_stock, products, "produit_id", spread_by="stock_id", keys_like=entries
    )
    return enriched.select(
        "stock_id",
        "produit_id",
        "entrepot_id",
        "nom_entrepot",
        "ville_entrepot",
        "quantite_reelle",
        status.otherwise("OK").alias("statut_stock"),
        sale_value.alias("valeur_stock_vente"),
        cost_value.alias("valeur_stock_cout"),
        "ref_produit",
        "nom_produit",
    )


def tickets(erp: Erp, dialect: Dialect = Dialect.PGSQL) -> DataFrame:
    """Return one row per ticket. Priority, old dates and resolution time depend on the dialect."""
    clients = erp.third_parties.selectExpr("rowid AS fk_soc", "nom AS nom_client")
    assignees = user_name_lookup(erp, "fk_user_assign", "nom_assignee")
    enriched = erp.tickets
    raw_tickets = erp.table("ticket")
    for join_key, lookup in (("fk_soc", clients), ("fk_user_assign", assignees)):
        enriched = join_lookup(
            enriched, lookup, join_key, "left", spread_by="rowid", keys_like=raw_tickets
        )
    opened_at = col("datec")
    closed_at = col("date_close")
    return enriched.select(
        col("rowid").alias("ticket_id"),
        col("ref").alias("ref_ticket"),
        col("subject").alias("sujet"),
        col("type_code").alias("type_ticket"),
        labels.ticket_priority(col("severity_code"), dialect).alias("priorite"),
        lookup_label(col("fk_statut"), labels.TICKET_STATUSES, labels.OTHER).alias(
            "statut_ticket"
        ),
        to_int_flag(labels.has_status(labels.TICKET_RESOLVED)).alias("est_resolu"),
        to_int_flag(labels.is_open_ticket()).alias("est_ouvert"),
        col("fk_soc").alias("client_id"),
        "nom_client",
        col("fk_user_assign").alias("id_assignee"),
        "nom_assignee",
        reported_day(opened_at, dialect).alias("date_creation"),
        reported_day(closed_at, dialect).alias("date_cloture"),
        year_month(opened_at).alias("mois_creation"),
        days_between(opened_at, closed_at, dialect).alias("delai_resolution_jours"),
        col("entity").alias("entite"),
    )


def user_name_lookup(erp: Erp, key_col: str, name_col: str) -> DataFrame:
    """Return a lookup table with the user id in `key_col` and the last name in `name_col`."""
    return erp.users.select("rowid", "lastname").toDF(key_col, name_col)
