"""Tests for mart contents, checked row by row against a pure-Python reference, and publishing."""

from datetime import date, datetime, timedelta
from decimal import Decimal, localcontext
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from ledgerferry.dialects import Dialect
from ledgerferry.errors import VersionError
from ledgerferry.marts import dimensions, jobs, labels
from ledgerferry.marts.incremental import SalesFact
from ledgerferry.marts.publishing import (
    MARTS,
    register_mart_views,
    publish_mart,
    publish_marts,
)
from ledgerferry.sources.erp import Erp
from ledgerferry.sources.folder import tables_with_prefix
from ledgerferry.sources.merged import KEYS_PER_RANGE
from tests.helpers import assert_rows_equal, make_df, read_table, collect_rows
from tests.plain_rules import DECIMAL_CONTEXT, normalize_text

# An invoice ID that falls in a different partition from the low IDs.
DISTANT_KEY = 3 * KEYS_PER_RANGE

both_dialects = pytest.mark.parametrize("dialect", list(Dialect))


@pytest.fixture(autouse=True)
def exact_arithmetic():
    with localcontext(DECIMAL_CONTEXT):
        yield


def read_rows_by_key(
    data_dir: str, table: str, kind: str | None = None
) -> dict[int, dict]:
    rows = sorted(
        read_table(data_dir, f"llx_{table}"), key=lambda row: row.get("read_at", 0)
    )
    return {row["rowid"]: row for row in rows if kind is None or row["kind"] == kind}


def project_columns(row: dict | None, *columns: str, **aliases: str) -> dict:
    """Select and optionally alias columns from a row; return all nulls if the row is missing."""
    column_mapping = {name: name for name in columns} | aliases
    return {
        name: row[source] if row else None for name, source in column_mapping.items()
    }


def day(timestamp: datetime | None, dialect: Dialect) -> date | None:
    is_valid = timestamp and (
        dialect is Dialect.MYSQL or timestamp > datetime(1900, 1, 1)
    )
    return timestamp.date() if is_valid else None


def expected_third_party(row: dict, countries: dict, dialect: Dialect) -> dict:
    return {
        **project_columns(
            row, "email", "tva_intra", adresse="address", code_postal="zip"
        ),
        **project_columns(row, ville="town", telephone="phone"),
        **project_columns(
            countries.get(row["fk_pays"]), pays="label", code_pays="code"
        ),
        "statut": {0: "Fermé", 1: "Actif"}.get(row["status"], "Inconnu"),
        "date_creation": day(row["datec"], dialect),
    }


def expected_invoice_line(line: dict, invoice: dict, dialect: Dialect) -> dict:
    return {
        **project_columns(
            line, ligne_id="rowid", produit_id="fk_product", quantite="qty"
        ),
        **project_columns(
            line, taux_tva="tva_tx", montant_ht="total_ht", montant_ttc="total_ttc"
        ),
        **project_columns(
            invoice, facture_id="rowid", ref_facture="ref", entite="entity"
        ),
        "date_facture": day(invoice["datef"], dialect),
        "statut_paiement": "Payée" if invoice["paye"] == 1 else "Non payée",
    }


@both_dialects
def test_client_dimension_matches_reference(spark, data_dir, dialect):
    countries = read_rows_by_key(data_dir, "lookup", "country")
    expected = [
        expected_third_party(row, countries, dialect)
        | project_columns(
            row,
            "code_client",
            client_id="rowid",
            nom_client="nom",
            alias_client="name_alias",
        )
        | {
            "type_client": ["Client", "Prospect", "Client + Prospect"][
                row["client"] - 1
            ]
        }
        for row in read_table(data_dir, "llx_societe")
        if row["client"] in (1, 2, 3)
    ]
    assert_rows_equal(jobs.mart_dim_client(spark, data_dir, dialect=dialect), expected)


@both_dialects
def test_supplier_dimension_matches_reference(spark, data_dir, dialect):
    countries = read_rows_by_key(data_dir, "lookup", "country")
    expected = [
        expected_third_party(row, countries, dialect)
        | project_columns(
            row, "code_fournisseur", fournisseur_id="rowid", nom_fournisseur="nom"
        )
        | project_columns(row, code_compta="code_compta_fournisseur")
        for row in read_table(data_dir, "llx_societe")
        if row["fournisseur"] == 1
    ]
    assert_rows_equal(
        jobs.mart_dim_fournisseur(spark, data_dir, dialect=dialect), expected
    )


@both_dialects
def test_product_dimension_matches_reference(spark, data_dir, dialect):
    expected = [
        {
            **project_columns(
                row,
                "price_ttc",
                "pmp",
                produit_id="rowid",
                reference="ref",
                prix_ht="price",
            ),
            **project_columns(
                row, nom_produit="label", prix_revient="cost_price", taux_tva="tva_tx"
            ),
            **project_columns(row, stock_actuel="stock", stock_souhaite="desiredstock"),
            **project_columns(
                row,
                seuil_alerte="seuil_stock_alerte",
                compte_vente="accountancy_code_sell",
            ),
            **project_columns(row, compte_achat="accountancy_code_buy"),
            "type_produit": {0: "Produit", 1: "Service"}.get(
                row["fk_product_type"], "Autre"
            ),
            "en_vente": "Oui" if row["tosell"] == 1 else "Non",
            "achetable": "Oui" if row["tobuy"] == 1 else "Non",
            "date_creation": day(row["datec"], dialect),
        }
        for row in read_table(data_dir, "llx_product")
    ]
    assert_rows_equal(jobs.mart_dim_produit(spark, data_dir, dialect=dialect), expected)


@both_dialects
def test_sales_fact_matches_reference(spark, data_dir, dialect):
    invoices = read_rows_by_key(data_dir, "facture", "sale")
    users = read_rows_by_key(data_dir, "lookup", "user")
    statuses = dict(enumerate(["Brouillon", "Validée", "Payée", "Abandonnée"]))
    expected = [
        {
            **expected_invoice_line(line, invoice, dialect),
            **project_columns(
                line, prix_unitaire_ht="subprice", montant_tva="total_tva"
            ),
            **project_columns(
                users.get(invoice["fk_user_author"]), nom_commercial="lastname"
            ),
            "client_id": invoice["fk_soc"],
            "date_validation": day(invoice["date_valid"], dialect),
            "date_echeance": day(invoice["date_lim_reglement"], dialect),
            "statut_facture": statuses.get(invoice["fk_statut"], "Autre"),
            "prix_achat_ht": (cost := line["buy_price_ht"]),
            "marge_brute": (line["total_ht"] or 0) - (cost or 0) * (line["qty"] or 0),
        }
        for line in read_rows_by_key(data_dir, "facturedet").values()
        if (invoice := invoices.get(line["fk_facture"]))
    ]
    assert_rows_equal(jobs.mart_fact_ventes(spark, data_dir, dialect=dialect), expected)


@both_dialects
def test_purchases_fact_matches_reference(spark, data_dir, dialect):
    invoices = read_rows_by_key(data_dir, "facture", "purchase")
    statuses = dict(enumerate(["Brouillon", "Validée", "Payée"]))
    expected = [
        {
            **expected_invoice_line(line, invoice, dialect),
            "prix_unitaire_ht": line["pu_ht"],
            "fournisseur_id": invoice["fk_soc"],
            "statut_facture": statuses.get(invoice["fk_statut"], "Autre"),
            "montant_tva": (line["total_ttc"] or 0) - (line["total_ht"] or 0),
        }
        for line in read_table(data_dir, "llx_facture_fourn_det")
        if (invoice := invoices.get(line["fk_facture_fourn"]))
    ]
    assert_rows_equal(jobs.mart_fact_achats(spark, data_dir, dialect=dialect), expected)


@both_dialects
def test_quotes_mart_matches_reference(spark, data_dir, dialect):
    users = read_rows_by_key(data_dir, "lookup", "user")
    statuses = dict(
        enumerate(["Brouillon", "Validée", "Signée", "Refusée", "Facturée"])
    )
    expected = [
        {
            **project_columns(
                row,
                propal_id="rowid",
                ref_propal="ref",
                client_id="fk_soc",
                entite="entity",
            ),
            **project_columns(row, montant_ht="total_ht", montant_ttc="total_ttc"),
            **project_columns(
                users.get(row["fk_user_author"]), nom_commercial="lastname"
            ),
            "date_propal": day(row["datep"], dialect),
            "date_expiration": day(row["fin_validite"], dialect),
            "statut_propal": statuses.get(row["fk_statut"], "Autre"),
            "est_gagnee": int(row["fk_statut"] in (2, 4)),
            "est_perdue": int(row["fk_statut"] == 3),
            "est_en_cours": int(row["fk_statut"] == 1),
        }
        for row in read_table(data_dir, "llx_propal")
    ]
    assert_rows_equal(jobs.mart_quotes(spark, data_dir, dialect=dialect), expected)


def test_stock_mart_matches_reference(spark, data_dir):
    def compute_stock_metrics(quantity: Decimal | None, product: dict) -> tuple:
        if quantity is None:
            return "OK", None, None
        status = "Alerte" if quantity <= (product["seuil_stock_alerte"] or 0) else "OK"
        price = product["price"] or 0
        cost = product["pmp"] or product["cost_price"] or 0
        return status if quantity > 0 else "Rupture", quantity * price, quantity * cost

    products = read_rows_by_key(data_dir, "product")
    warehouses = read_rows_by_key(data_dir, "lookup", "warehouse")
    expected = [
        (
            row["rowid"],
            product["rowid"],
            warehouse["rowid"],
            warehouse["ref"],
            warehouse["town"],
            row["reel"],
        )
        + compute_stock_metrics(row["reel"], product)
        + (product["ref"], product["label"])
        for row in read_table(data_dir, "llx_product_stock")
        if (product := products.get(row["fk_product"]))
        and (warehouse := warehouses.get(row["fk_entrepot"]))
        and warehouse["statut"] == 1
    ]
    assert_rows_equal(jobs.mart_stock(spark, data_dir), expected)


@both_dialects
def test_tickets_mart_matches_reference(spark, data_dir, dialect):
    def get_priority_label(code: str | None) -> str:
        if code is None:
            return "Non définie"
        priorities = {
            "LOW": "Basse",
            "NORMAL": "Normale",
            "HIGH": "Haute",
            "BLOCKING": "Bloquante",
        }
        return priorities.get(
            normalize_text(code).upper() if dialect is Dialect.MYSQL else code, code
        )

    def days_between(opened: datetime, closed: datetime) -> int:
        if dialect is Dialect.MYSQL:
            return (closed.date() - opened.date()).days
        return abs(closed - opened).days * (1 if closed > opened else -1)

    clients = read_rows_by_key(data_dir, "societe")
    users = read_rows_by_key(data_dir, "lookup", "user")
    expected = [
        {
            **project_columns(
                row,
                ticket_id="rowid",
                ref_ticket="ref",
                sujet="subject",
                entite="entity",
            ),
            **project_columns(row, type_ticket="type_code", client_id="fk_soc"),
            **project_columns(row, id_assignee="fk_user_assign"),
            **project_columns(clients.get(row["fk_soc"]), nom_client="nom"),
            **project_columns(
                users.get(row["fk_user_assign"]), nom_assignee="lastname"
            ),
            "priorite": get_priority_label(row["severity_code"]),
            "statut_ticket": labels.TICKET_STATUSES.get(row["fk_statut"], "Autre"),
            "est_resolu": int(row["fk_statut"] in (8, 9)),
            "est_ouvert": int(row["fk_statut"] not in (8, 9, None)),
            "date_creation": day(opened := row["datec"], dialect),
            "date_cloture": day(closed := row["date_close"], dialect),
            "mois_creation": opened and opened.strftime("%Y-%m"),
            "delai_resolution_jours": opened
            and closed
            and days_between(opened, closed),
        }
        for row in read_rows_by_key(data_dir, "ticket").values()
    ]
    job = (
        jobs.mart_tickets_mysql if dialect is Dialect.MYSQL else jobs.mart_tickets_pgsql
    )
    assert_rows_equal(job(spark, data_dir), expected)


@both_dialects
def test_date_dimension_matches_reference(spark, cluster_settings, dialect):
    today = date(2024, 2, 29)
    expected = [
        (
            *(d, d.isoformat(), d.year, quarter := (d.month + 2) // 3, d.month, d.day),
            *(f"{d.year}-T{quarter}", f"{d:%Y-%m}", labels.MONTHS[d.month - 1]),
            *(labels.WEEKDAYS[d.isoweekday() % 7], d.isoweekday() % 7 + 1),
            int(d.strftime("%U" if dialect is Dialect.MYSQL else "%V")),
            *(
                "Weekend" if d.isoweekday() > 5 else "Semaine",
                d == today,
                d.year == today.year,
            ),
        )
        for d in (date(2020, 1, 1) + timedelta(offset) for offset in range(4018))
    ]
    assert_rows_equal(dimensions.dim_date(Erp(spark, {}), dialect, today), expected)


def test_separate_tables_with_custom_prefix_produce_same_marts(spark, awkward_dir):
    combined_erp = Erp(spark, awkward_dir)
    source_tables = tables_with_prefix(spark, awkward_dir, "llx_")
    tables = {name.removeprefix("llx_"): df for name, df in source_tables.items()}
    del tables["lookup"]
    tables |= {
        "facture": combined_erp.sales_invoices,
        "facture_fourn": combined_erp.purchase_invoices,
    }
    tables |= {
        "c_country": combined_erp.countries,
        "user": combined_erp.users,
        "entrepot": combined_erp.warehouses,
    }
    tables |= {"ticket": combined_erp.tickets.drop("read_at")}
    separate_erp = Erp(
        spark, {f"x_{name}": df.drop("kind") for name, df in tables.items()}, "x_"
    )
    for build_mart in MARTS.values():
        assert_rows_equal(
            build_mart(separate_erp, Dialect.PGSQL),
            collect_rows(build_mart(combined_erp, Dialect.PGSQL)),
        )


def test_failed_marts_are_reported_without_blocking_others(spark, awkward_dir, target):
    tables = tables_with_prefix(spark, awkward_dir, "llx_")
    del tables["llx_propal"]
    tables["llx_ticket"] = tables["llx_ticket"].drop("subject")
    tables["llx_product_stock"] = tables["llx_product_stock"].withColumn(
        "reel", raise_error("fails while running").cast("int")
    )
    report = collect_rows(publish_marts(Erp(spark, tables), Dialect.MYSQL, target))
    failed = {row["mart"]: row for row in report if not row["ok"]}
    assert set(failed) == {"quotes", "stock", "tickets"}
    assert failed["quotes"]["error"] == "table llx_propal does not exist"
    assert all(
        row["n_rows"] is None and len(row["error"]) <= 100 for row in failed.values()
    )
    assert len(register_mart_views(spark.newSession(), target)) == 6


def test_republishing_replaces_mart_for_other_sessions(spark, target):
    for ref in ("old", "new"):
        erp = Erp(
            spark,
            {"llx_product": make_df(spark, "llx_product", [{"rowid": 1, "ref": ref}])},
        )
        publish_mart(erp, "dim_produit", Dialect.PGSQL, target)
    reader_session = spark.newSession()
    assert register_mart_views(reader_session, target) == ["v_bi_dim_produit"]
    assert_rows_equal(
        reader_session.sql("SELECT reference FROM v_bi_dim_produit"), [("new",)]
    )


def test_incremental_batches_are_upserted_into_sales_fact(spark, target):
    def merge_batch(
        batch_id: int, invoices: dict[int, int], lines: dict[int, tuple[int, int]]
    ) -> None:
        invoice_rows = [
            {"rowid": n, "kind": "sale", "fk_soc": client_id}
            for n, client_id in invoices.items()
        ]
        line_rows = [
            {"rowid": n, "fk_facture": invoice, "total_ht": Decimal(amount)}
            for n, (invoice, amount) in lines.items()
        ]
        tables = {"llx_facture": invoice_rows, "llx_facturedet": line_rows * 2}
        batch = Erp(
            spark, {name: make_df(spark, name, rows) for name, rows in tables.items()}
        )
        SalesFact(spark, target).merge(batch_id, batch)

    def read_fact():
        fact_df = SalesFact(spark, target).read()
        return fact_df.select("ligne_id", "client_id", "montant_ht", "delivery_no")

    merge_batch(
        1, invoices={1: 100, 3: 300}, lines={10: (1, 5), 20: (2, 7), 30: (3, 1)}
    )
    assert_rows_equal(read_fact(), [(10, 100, 5, 1), (30, 300, 1, 1)])

    for _ in range(2):
        merge_batch(2, invoices={2: 200}, lines={11: (1, 6)})
        assert_rows_equal(
            read_fact(),
            [(10, 100, 5, 1), (11, 100, 6, 2), (20, 200, 7, 2), (30, 300, 1, 1)],
        )

    with pytest.raises(VersionError):
        merge_batch(4, invoices={}, lines={})

    merge_batch(3, invoices={1: 101}, lines={11: (1, 8)})
    assert_rows_equal(
        read_fact(),
        [(10, 101, 5, 3), (11, 101, 8, 3), (20, 200, 7, 2), (30, 300, 1, 1)],
    )

    merge_batch(4, invoices={DISTANT_KEY: 400}, lines={11: (DISTANT_KEY, 9)})
    merge_batch(5, invoices={1: 102}, lines={})
    assert_rows_equal(
        read_fact(),
        [(10, 102, 5, 5), (11, 400, 9, 4), (20, 200, 7, 2), (30, 300, 1, 1)],
    )


def test_small_batch_reads_only_affected_partitions(spark, target):
    def merge_batch(batch_id: int, invoices: list[int], lines: dict[int, int]) -> None:
        tables = {
            "llx_facture": [{"rowid": n, "kind": "sale"} for n in invoices],
            "llx_facturedet": [
                {"rowid": n, "fk_facture": invoice} for n, invoice in lines.items()
            ],
        }
        batch = Erp(
            spark, {name: make_df(spark, name, rows) for name, rows in tables.items()}
        )
        SalesFact(spark, target).merge(batch_id, batch)

    merge_batch(1, invoices=[1, DISTANT_KEY], lines={10: 1, 11: DISTANT_KEY + 1})
    merge_batch(2, invoices=[2], lines={12: 2})
    # Corrupt the unaffected partition's files so that any attempt to read them fails.
    backups = {
        file: file.read_bytes()
        for file in Path(target).rglob("partition_no=0/*.parquet")
    }
    for file in backups:
        file.write_bytes(b"unreadable")
    merge_batch(3, invoices=[DISTANT_KEY + 1], lines={13: DISTANT_KEY})
    for file, content in backups.items():
        file.write_bytes(content)
    fact_df = SalesFact(spark, target).read().select("ligne_id", "delivery_no")
    assert len(backups) == 4
    assert_rows_equal(fact_df, [(10, 1), (11, 3), (12, 2), (13, 3)])
