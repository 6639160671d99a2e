"""Mappings from ERP codes to the French labels used in reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from ledgerferry.dialects import Dialect
from ledgerferry.functions.text import is_true, lookup_label, latin_collation_key

OTHER = "Autre"
UNKNOWN = "Inconnu"

THIRD_PARTY_STATUSES = {0: "Fermé", 1: "Actif"}
CLIENT_TYPES = {1: "Client", 2: "Prospect", 3: "Client + Prospect"}
PRODUCT_TYPES = {0: "Produit", 1: "Service"}
PURCHASE_STATUSES = {0: "Brouillon", 1: "Validée", 2: "Payée"}
SALE_STATUSES = {0: "Brouillon", 1: "Validée", 2: "Payée", 3: "Abandonnée"}
QUOTE_STATUSES = {
    0: "Brouillon",
    1: "Validée",
    2: "Signée",
    3: "Refusée",
    4: "Facturée",
}
TICKET_STATUSES = {
    0: "Non lu",
    1: "Lu",
    3: "En cours",
    5: "Assigné",
    8: "Résolu",
    9: "Fermé",
}
TICKET_PRIORITIES = {
    "LOW": "Basse",
    "NORMAL": "Normale",
    "HIGH": "Haute",
    "BLOCKING": "Bloquante",
}

# Weekdays start on Sunday; months start in January.
WEEKDAYS = ["Dimanche", "Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi"]
MONTHS = [
    "Janvier",
    "Février",
    "Mars",
    "Avril",
    "Mai",
    "Juin",
    "Juillet",
    "Août",
    "Septembre",
    "Octobre",
    "Novembre",
    "Décembre",
]

# Status groups used in reports.
INVOICE_VALIDATED = 1
INVOICE_BOOKED = (1, 2)
QUOTE_OPEN = (1,)
QUOTE_WON = (2, 4)
QUOTE_LOST = (3,)
TICKET_RESOLVED = (8, 9)


def has_status(statuses: tuple[int, ...]) -> Column:
    return is_true(col("fk_statut").isin(*statuses))


def is_open_ticket() -> Column:
    """Return whether a ticket is open. A null status counts as neither open nor resolved."""
    return is_true(~col("fk_statut").isin(*TICKET_RESOLVED))


def is_paid() -> Column:
    return is_true(col("paye") == 1)


def payment_status() -> Column:
    return when(is_paid(), "Payée").otherwise("Non payée")


def yes_no_label(code: Column) -> Column:
    return when(code == 1, "Oui").otherwise("Non")


def ticket_priority(severity: Column, dialect: Dialect) -> Column:
    """Map a severity code to its priority label, passing unknown codes through unchanged.

    MySQL matching ignores case, accents and trailing spaces.
    """
    default_label = coalesce(severity, lit("Non définie"))
    if Dialect(dialect) is Dialect.PGSQL:
        return lookup_label(severity, TICKET_PRIORITIES, default_label)
    priorities = {code.lower(): label for code, label in TICKET_PRIORITIES.items()}
    return lookup_label(latin_collation_key(severity), priorities, default_label)
