"""Helpers for building test tables and comparing results with SQL or Python references."""

import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerferry.sources import schemas
from ledgerferry.sources.store import Store

MONEY = "decimal(18,4)"
QUANTITY = "decimal(12,3)"
RATE = "decimal(7,4)"
SCHEMAS = {
    "catalog_columns": schemas.CATALOG_COLUMNS_SCHEMA,
    "converted_rows": "record_id bigint, db_name string, table_name string, vals array<string>",
    "dump_rows": schemas.DUMP_ROWS_SCHEMA,
    "load_log": schemas.LOAD_LOG_SCHEMA,
    "llx_facture": """rowid bigint, kind string, ref string, fk_soc bigint, datef timestamp_ntz,
        date_valid timestamp_ntz, date_lim_reglement timestamp_ntz, fk_statut int, paye int,
        fk_user_author bigint, entity int, tms timestamp_ntz""",
    "llx_facture_fourn_det": f"""rowid bigint, fk_facture_fourn bigint, fk_product bigint,
        qty {QUANTITY}, pu_ht {MONEY}, tva_tx {RATE}, total_ht {MONEY}, total_ttc {MONEY}""",
    "llx_facturedet": schemas.SALES_LINES_SCHEMA,
    "llx_lookup": """rowid bigint, kind string, code string, label string, lastname string,
        ref string, town string, statut int""",
    "llx_product": f"""rowid bigint, ref string, label string, fk_product_type int, price {MONEY},
        price_ttc {MONEY}, cost_price {MONEY}, pmp decimal(24,10), tva_tx {RATE}, stock {QUANTITY},
        desiredstock {QUANTITY}, seuil_stock_alerte {QUANTITY}, tosell int, tobuy int,
        accountancy_code_sell string, accountancy_code_buy string, datec timestamp_ntz""",
    "llx_product_stock": f"rowid bigint, fk_product bigint, fk_entrepot bigint, reel {QUANTITY}",
    "llx_propal": f"""rowid bigint, ref string, fk_soc bigint, datep timestamp_ntz,
        fin_validite timestamp_ntz, fk_statut int, total_ht {MONEY}, total_ttc {MONEY},
        fk_user_author bigint, entity int""",
    "llx_societe": """rowid bigint, nom string, name_alias string, code_client string,
        code_fournisseur string, code_compta_fournisseur string, address string, zip string,
        town string, phone string, email string, tva_intra string, status int, client int,
        fournisseur int, fk_pays bigint, datec timestamp_ntz""",
    "llx_ticket": schemas.TICKET_EXTRACTS_SCHEMA,
}
ERP_TABLES = [name for name in SCHEMAS if name.startswith("llx_")]

# Disable automatic broadcast joins and partition coalescing, and use a time zone with DST.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Europe/Paris",
}
NOON = datetime(2025, 10, 1, 12)


class Stopped(Exception):
    pass


def fail_next_commit(monkeypatch, store: Store) -> None:
    """Make the next commit to the store fail after all its tables have been written."""
    original_update = Store.update

    def fail_once(self, *args, **kwargs):
        if str(self.folder) == str(store.folder):
            monkeypatch.undo()
            raise Stopped
        return original_update(self, *args, **kwargs)

    monkeypatch.setattr(Store, "update", fail_once)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling omitted columns with null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), StructType.fromDDL(SCHEMAS[name])
    )


def write_table(folder: Path, name: str, rows: list[dict]) -> None:
    """Append the rows to a table in a data folder as a new Parquet file."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[dict | tuple]
) -> None:
    """Assert that the rows match in any order, including duplicate counts.

    Expected dicts compare only the columns they name; tuples must list all columns in order.
    """
    table = result.toArrow() if isinstance(result, DataFrame) else result
    expected, actual = list(expected), table.to_pylist()
    columns = (
        list(expected[0])
        if expected and isinstance(expected[0], dict)
        else table.column_names
    )
    expected_values = [
        list(row.values()) if isinstance(row, dict) else row for row in expected
    ]
    actual_counts = Counter(
        _round_if_float([row[name] for name in columns]) for row in actual
    )
    expected_counts = Counter(map(_round_if_float, expected_values))
    missing = list(expected_counts - actual_counts)[:3]
    extra = list(actual_counts - expected_counts)[:3]
    assert not missing and not extra, f"missing: {missing}\nextra: {extra}"


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in keys)].append(row)
    return groups


def read_records_with_catalog(
    data_dir: str, side: str, engine: str | None = None
) -> list[tuple]:
    """Pair each record from `side` with its table's catalog rows, keyed by ordinal position."""
    catalog = read_table(data_dir, "catalog_columns")
    tables = group_rows(
        (c for c in catalog if engine in (None, c["engine"])), "db_name", "table_name"
    )
    return [
        (
            row,
            {
                c["ordinal_position"]: c
                for c in tables[row["db_name"], row["table_name"]]
            },
        )
        for row in read_table(data_dir, "dump_rows")
        if row["side"] == side
    ]


def read_booked_sales(data_dir: str) -> list[dict]:
    """Return the distinct lines of validated or paid sales invoices in the reporting years."""
    return run_sql(
        data_dir,
        """SELECT DISTINCT l.*, entity, fk_soc, datef, year(datef) AS annee
        FROM llx_facturedet l JOIN llx_facture i ON i.rowid = l.fk_facture
        WHERE kind = 'sale' AND fk_statut IN (1, 2) AND annee BETWEEN 2020 AND 2030""",
    )


def make_catalog_row(
    table: str, position: int, name: str, data_type: str = "int", **overrides
) -> dict:
    """Build a catalog row, defaulting to a nullable column in a MySQL base table."""
    return {
        "db_name": "shop",
        "table_name": table,
        "ordinal_position": position,
        "engine": "mysql",
        "table_schema": "public",
        "table_type": "BASE TABLE",
        "column_name": name,
        "data_type": data_type,
        "is_nullable": "YES",
        **overrides,
    }


def make_record(
    record_id: int, table: str, vals: list, side: str = "source", **overrides
) -> dict:
    return {
        "record_id": record_id,
        "db_name": "shop",
        "table_name": table,
        "side": side,
        "read_at": NOON,
        "vals": vals,
        **overrides,
    }


def _round_if_float(value):
    if isinstance(value, list | tuple):
        return tuple(map(_round_if_float, value))
    return float(f"{value:.9g}") if isinstance(value, float) else value
