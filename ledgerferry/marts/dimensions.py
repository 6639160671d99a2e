"""Dimension tables: clients, suppliers, products and dates."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    dayofmonth,
    dayofweek,
    element_at,
    lit,
    month,
    quarter,
    when,
    year,
)

from ledgerferry.dialects import Dialect
from ledgerferry.functions import dates
from ledgerferry.functions.text import lookup_label
from ledgerferry.marts import labels
from ledgerferry.operators.joins import join_lookup
from ledgerferry.sources.erp import Erp

TODAY_FLAGS = {
    "est_aujourdhui": "date_id = {}",
    "est_annee_courante": "annee = year({})",
}


def dim_client(erp: Erp, dialect: Dialect = Dialect.PGSQL) -> DataFrame:
    """Return one row per client or prospect."""
    return _with_country(erp.clients, erp).select(
        col("rowid").alias("client_id"),
        col("nom").alias("nom_client"),
        col("name_alias").alias("alias_client"),
        "code_client",
        *_contact_and_status_columns(),
        lookup_label(col("client"), labels.CLIENT_TYPES).alias("type_client"),
        dates.reported_day(col("datec"), dialect).alias("date_creation"),
    )


def dim_fournisseur(erp: Erp, dialect: Dialect = Dialect.PGSQL) -> DataFrame:
    """Return one row per supplier, whether or not it is also a client."""
    return _with_country(erp.suppliers, erp).select(
        col("rowid").alias("fournisseur_id"),
        col("nom").alias("nom_fournisseur"),
        "code_fournisseur",
        col("code_compta_fournisseur").alias("code_compta"),
        *_contact_and_status_columns(),
        dates.reported_day(col("datec"), dialect).alias("date_creation"),
    )


def dim_produit(erp: Erp, dialect: Dialect = Dialect.PGSQL) -> DataFrame:
    """Return one row per product or service."""
    product_type = lookup_label(
        col("fk_product_type"), labels.PRODUCT_TYPES, labels.OTHER
    )
    return erp.products.select(
        col("rowid").alias("produit_id"),
        col("ref").alias("reference"),
        col("label").alias("nom_produit"),
        product_type.alias("type_produit"),
        col("price").alias("prix_ht"),
        "price_ttc",
        col("cost_price").alias("prix_revient"),
        "pmp",
        col("tva_tx").alias("taux_tva"),
        col("stock").alias("stock_actuel"),
        col("desiredstock").alias("stock_souhaite"),
        col("seuil_stock_alerte").alias("seuil_alerte"),
        labels.yes_no_label(col("tosell")).alias("en_vente"),
        labels.yes_no_label(col("tobuy")).alias("achetable"),
        col("accountancy_code_sell").alias("compte_vente"),
        col("accountancy_code_buy").alias("compte_achat"),
        dates.reported_day(col("datec"), dialect).alias("date_creation"),
    )


def dim_date(
    erp: Erp, dialect: Dialect = Dialect.PGSQL, today: date | None = None
) -> DataFrame:
    """Return one row per day from 2020 to 2030."""
    day = col("date_id")
    weekday = dayofweek(day)
    days = erp.spark.tvf.explode(dates.calendar_days()).toDF("date_id")
    calendar = days.select(
        day,
        day.cast("string").alias("date_iso"),
        year(day).alias("annee"),
        quarter(day).alias("trimestre"),
        month(day).alias("mois"),
        dayofmonth(day).alias("jour"),
        dates.year_quarter(day).alias("annee_trimestre"),
        dates.year_month(day).alias("annee_mois"),
        element_at(lit(labels.MONTHS), month(day)).alias("nom_mois"),
        element_at(lit(labels.WEEKDAYS), weekday).alias("jour_semaine"),
        weekday.alias("num_jour_semaine"),
        dates.week_of_year(day, dialect).alias("semaine_annee"),
        when(weekday.between(2, 6), "Semaine").otherwise("Weekend").alias("type_jour"),
    )
    return calendar.selectExpr("*", *today_flags(today))


def today_flags(today: date | None = None) -> list[str]:
    """Return SQL for the current-day and current-year flags. `today` defaults to the query date."""
    today_sql = "current_date()" if today is None else f"DATE '{today.isoformat()}'"
    return [
        f"int({predicate.format(today_sql)}) AS {name}"
        for name, predicate in TODAY_FLAGS.items()
    ]


def _with_country(third_parties: DataFrame, erp: Erp) -> DataFrame:
    countries = erp.countries.selectExpr(
        "rowid AS fk_pays", "label AS pays", "code AS code_pays"
    )
    return join_lookup(third_parties, countries, "fk_pays", "left", spread_by="rowid")


def _contact_and_status_columns() -> list[Column | str]:
    return [
        col("address").alias("adresse"),
        col("zip").alias("code_postal"),
        col("town").alias("ville"),
        "pays",
        "code_pays",
        col("phone").alias("telephone"),
        "email",
        "tva_intra",
        lookup_label(col("status"), labels.THIRD_PARTY_STATUSES, labels.UNKNOWN).alias(
            "statut"
        ),
    ]
