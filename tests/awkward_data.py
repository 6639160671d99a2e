"""Small edge-case tables: nulls, duplicates, ties, hot keys, large IDs and adversarial strings.

All data is synthetic, including the passwords and the corrupted bytes.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tests.helpers import ERP_TABLES, SCHEMAS, make_catalog_row, group_rows

# IDs start above the range in which a double represents every integer exactly.
BASE_ID = 2**60
TEXTS = [
    *[
        "",
        " ",
        "t",
        "f",
        "NULL",
        "\\N",
        "007",
        "a,b",
        'say "hi"',
        "l'an",
        "a\tb\r\n",
        "\0",
        "🙂",
    ],
    *[
        "Café",
        "CAFE",
        "cafe ",
        " cafe",
        "Cafe\u0301",
        "cafe\t",
        "한",
        "\u1112\u1161\u11ab",
    ],
    "é" * 300,
]
SEVERITIES = [
    "LOW",
    "low",
    "LÔW ",
    " LOW",
    "LØW",
    "HI\u0301GH",
    "NORMAL",
    "Blocking",
    "Basse",
    "",
]
TIMESTAMPS = [
    datetime(1500, 2, 3, 4, 5, 6),
    datetime(1899, 12, 31, 23, 59, 59, 999999),
    datetime(1900, 1, 1),
    datetime(1900, 1, 1, 0, 0, 0, 1),
    datetime(2019, 12, 31, 23, 59, 59, 999999),
    datetime(2020, 1, 1),
    datetime(2024, 3, 30, 2, 45),
    # This time falls in the daylight saving gap in Europe/Paris.
    datetime(2024, 3, 31, 2, 30, 0, 500000),
    datetime(2024, 12, 31, 23),
    datetime(2025, 1, 1, 1),
    datetime(2025, 3, 5),
    datetime(2025, 10, 2, 23, 59),
    datetime(2025, 10, 3),
    datetime(2025, 12, 1),
    datetime(2025, 12, 31, 23, 59),
    datetime(2030, 12, 31, 12),
    datetime(2031, 1, 1),
]
CELLS = [
    *[
        "0",
        "-0",
        "007",
        "+1",
        " 1",
        "1\n",
        "1.",
        ".5",
        "1e5",
        "1E-5",
        "1e",
        "NaN",
        "٣",
        "-32768",
    ],
    *[
        "32768",
        "2147483648",
        "9223372036854775807",
        "-9223372036854775808",
        "9223372036854775808",
    ],
    *[
        "0.000000005",
        "-0.000000004",
        "1.500000000000",
        "999999999999.999999995",
        "0" * 50 + "1.5",
    ],
    *[
        "0." + "4" * 60,
        "9" * 60,
        "0000-00-00",
        "0000-00-00 00:00:00",
        "0000-01-01",
        "2023-02-29",
    ],
    *[
        "2024-02-29",
        "2024-2-9",
        "1582-10-10",
        "infinity",
        "2024-03-31 02:30:00",
        "t",
        "f",
        "true",
    ],
    *[
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00.",
    ],
    *[
        "2024-01-01 00:10:00.999+01",
        "2024-12-31 23:00:00-05:30",
        "2024-01-01 00:00:00.000-00:30",
    ],
    *[
        "0001-01-01 00:00:00+01",
        "9999-12-31 23:59:59-01",
        "0001-01-01 00:00:00",
        "x" * 17000,
    ],
    *TEXTS,
]
DEFAULTS = [
    *[
        "",
        " ",
        "NULL",
        "Null ",
        "0",
        "-0.9",
        " 12 ",
        "+5",
        "5.",
        ".5",
        "1e2",
        "12.9E-1",
        "1e",
        ".",
    ],
    *[
        "now()",
        " NOW() ",
        "CURRENT_TIMESTAMP",
        "current_timestamp(6)",
        "current_date",
        "TRUE",
    ],
    *[
        "Current_Time",
        "false",
        "0000-00-00",
        "0000-00-00 00:00:00",
        "curdate()",
        "l'an",
        "'",
    ],
    *[
        "'a::b'::text",
        "'l''an'::character varying",
        "'{}'::text[]",
        "NULL::numeric",
        "(0)::int2",
    ],
    *[
        "'c:\\\"x\"'::text",
        "'one\ntwo'",
        "-1.5::numeric",
        "1\n",
        "''",
        "NEXTVAL(x)",
        "$1",
    ],
]
TYPES = {
    "mysql": "INT tinyint smallint bigint decimal double date datetime timestamp varchar".split(),
    "pgsql": [
        *[
            "integer",
            "BOOLEAN",
            "numeric",
            "character",
            "character varying",
            "uuid",
            "date",
        ],
        *[
            "timestamp with time zone",
            "timestamp without time zone",
            "text",
            "interval",
        ],
    ],
    "other": ["int"],
}
DATABASES = [
    "a",
    "a_mig_1",
    "a_mig_old_",
    "a_migration",
    "A.(b)\\E",
    "é",
    "é_old_2",
    "b",
    "",
]
TABLES = [f"llx_{n}" for n in ("a", "A", "b", "c", "d", "e", "é", "b!")] + [
    "llxz",
    "llx",
    "tmp",
]
LINES = [
    *[
        "",
        "ERROR",
        " Error: row 12\r\0",
        "errors",
        "on_error",
        "éERRORé",
        "xkaboomx",
        "FATAL\v",
    ],
    *[
        'ERROR "a" and  "b 3" "c',
        "x://app:made-up@host:1@ :@ a:b",
        "/a/b.php/c.phpx /.php //.php",
    ],
    *[
        "Total import time ✓ 1,234",
        "Total import time 0 7",
        "Total import time ,",
        "é/x.php",
    ],
    *["Total import time " + "9" * 16, "Total import time✓ 5", "{db}.llx_a 0 5 4 1 MB"],
    *["  {db}.llx_b\t2\v9 7", "{db}. 0 1 1", "{db}.llx_a 0 5 6x", "x{db}.llx_c 0 1 2"],
    *["{db}.t 0 1", "{db}.llx_a 0 1 " + "1" * 16, "{db}.llx_c 0 80 80"],
]
FILES = [
    "/b/x_backup_{n}.sql.gz",
    "/b/conf.php.bak.{n}",
    "_backup_{n}.sql.gz",
    "/_backup_/x.sql.gz",
]
DETAILS = [
    b"",
    "é🙂".encode() * 60,
    b"\xe9chec",
    b"\xed\xa0\x80",
    b"\xf0\x9f\x99",
    b"\xc0\xafa",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    catalog = _catalog(rng)
    return {
        **{name: _generate_erp_table(rng, name) for name in ERP_TABLES},
        "catalog_columns": catalog,
        "dump_rows": _generate_records(rng, catalog),
        "load_log": _generate_load_log(rng),
    }


def generate_random_texts(fragments: list, n_texts: int = 5000) -> set:
    """Return short random concatenations of the fragments, which may be strings or bytes."""
    rng, empty = Random(7), fragments[0][:0]
    return {
        empty.join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(n_texts)
    }


def _value_or_none(rng: Random, value, probability: float = 0.85):
    return value if rng.random() < probability else None


def _generate_erp_table(rng: Random, name: str) -> list[dict]:
    sizes = {"llx_facturedet": 1500, "llx_facture_fourn_det": 400, "llx_facture": 150}
    kinds = (
        ["country", "user", "warehouse"]
        if name == "llx_lookup"
        else ["sale", "purchase"] * 4
    )
    schema = StructType.fromDDL(SCHEMAS[name])

    def generate_row(index: int, version: int = 0) -> dict:
        required_values = {
            "rowid": BASE_ID + index,
            "kind": rng.choice([*kinds, "Sale"]),
            "ref": rng.choice(TEXTS),
            "entity": rng.choice([1, 1, 7]),
            "tms": rng.choice(TIMESTAMPS),
            "read_at": datetime(2023 + version, 1, 1)
            + timedelta(microseconds=index % 2),
            "fk_facture": BASE_ID
            + rng.choice([3, rng.randrange(160), rng.randrange(160)]),
            "fk_facture_fourn": BASE_ID + rng.randrange(160),
            "fk_entrepot": BASE_ID + rng.randrange(30),
        }
        if name == "llx_product_stock":
            required_values["fk_product"] = BASE_ID + rng.randrange(90)
        return {
            f.name: required_values.get(
                f.name, _value_or_none(rng, _generate_value(rng, f))
            )
            for f in schema
        }

    rows = [generate_row(index) for index in range(1, sizes.get(name, 80))]
    if name == "llx_ticket":
        rows += [
            generate_row(index, version) for index in range(40) for version in (1, 2)
        ]
    if name in ("llx_ticket", "llx_facturedet"):
        rows += rng.choices(rows, k=30) + [rows[0]] * 200
    rng.shuffle(rows)
    return rows


def _generate_value(rng: Random, field: StructField):
    match field.dataType:
        case LongType():
            return BASE_ID + rng.choice([2, rng.randrange(30), rng.randrange(90)])
        case IntegerType():
            common_values = {
                "fk_statut": [1, 2, 1, 2, 8, 9],
                "fk_product_type": [0] * 6,
            }
            return rng.choice(
                [*common_values.get(field.name, [1] * 6) * 2, -1, 0, 2, 3, 4, 5]
            )
        case DecimalType(precision=precision, scale=scale):
            digits = rng.choice(
                [0, 1, scale + 1, scale + 1, scale + 3, scale + 3, precision - 1]
            )
            return Decimal(rng.randrange(-(10**digits) // 4, 10**digits)).scaleb(-scale)
        case TimestampNTZType():
            return rng.choice(TIMESTAMPS)
    return rng.choice(SEVERITIES if field.name == "severity_code" else TEXTS)


def _catalog(rng: Random) -> list[dict]:
    rows = []
    for index, db_name in enumerate(DATABASES):
        for table in rng.sample(TABLES, rng.choice([1, 2, 6, 11]) if index else 11):
            positions = [1, *sorted(rng.sample(range(2, 8), rng.randrange(3, 7)))]
            for position in positions:
                engine = rng.choice([("mysql", "pgsql")[index % 2]] * 12 + list(TYPES))
                rows.append(
                    _generate_catalog_row(rng, db_name, table, position, engine)
                )
    return rows


def _generate_catalog_row(
    rng: Random, db_name: str, table: str, position: int, engine: str
) -> dict:
    name = rng.choice(
        ["rowid"] * (30 if position == 1 else 1) + ["Name", "name", "é", "a`b", "x"]
    )
    row = make_catalog_row(
        table, position, name, rng.choice(TYPES[engine]), db_name=db_name, engine=engine
    )
    row["table_schema"] = rng.choice(["public"] * 9 + ["pg_toast"])
    row["table_type"] = (
        "VIEW" if table == "llx_e" or rng.random() < 0.05 else "BASE TABLE"
    )
    row["character_maximum_length"] = rng.choice([None, 0, 2, 300, 2**32])
    row["is_nullable"] = rng.choice(["YES", "NO", "NO", "yes"])
    row["column_default"] = _value_or_none(rng, rng.choice(DEFAULTS))
    row["extra"] = rng.choice([None, "", "", "", "", "AUTO_INCREMENT x"])
    if rng.random() < (0.7 if position == 1 else 0.05):
        if engine == "mysql":
            row["extra"] = "auto_increment"
        else:
            row["column_default"] = rng.choice(
                ["nextval('s'::regclass)"] * 3 + ["(nextval('s'))"]
            )
    if position > 1 and rng.random() < 0.25:
        row["constraint_name"] = rng.choice(["fk_1", "fk_1", "fk_2", None])
        row["referenced_table_name"] = rng.choice([*TABLES[:4], table, "gone"])
        row["referenced_column_name"] = rng.choice(["rowid"] * 5 + ["name", None])
        row["update_rule"], row["delete_rule"] = rng.choices(
            ["CASCADE", "SET NULL", None], k=2
        )
    return row


def _generate_records(rng: Random, catalog: list[dict]) -> list[dict]:
    def generate_cell(column: dict | None) -> str | None:
        is_key = column and (column["ordinal_position"] == 1 or "update_rule" in column)
        if is_key and rng.random() < 0.95:
            return _value_or_none(rng, str(rng.randrange(-2, 14)), 0.9)
        return _value_or_none(rng, rng.choice(CELLS))

    tables = {
        **group_rows(catalog, "db_name", "table_name"),
        ("a", "llx_x"): [],
        ("z", "llx_a"): [],
    }
    rows = []
    for index, ((db_name, table), columns) in enumerate(tables.items()):
        columns_by_position = {column["ordinal_position"]: column for column in columns}
        is_exact_copy = DATABASES.index(db_name) % 3 == 1 if columns else True
        for _ in range(rng.choice([0, 3, 25, 40]) if index else 500):
            width = max(len(columns) + rng.choice([0, 0, 0, 0, 1, 2, -1, -9]), 0)
            vals = [generate_cell(columns_by_position.get(i + 1)) for i in range(width)]
            staging_variants = [
                [vals],
                [vals],
                [],
                [vals, vals],
                [[*vals, None]],
                [[*vals[:-1], "other"]],
            ]
            copies = [("source", vals)] * (
                1 if is_exact_copy else rng.choice([1, 1, 1, 3, 0])
            )
            copies += [
                ("staging", v)
                for v in ([vals] if is_exact_copy else rng.choice(staging_variants))
            ]
            copies += [("Source", vals)] * (rng.random() < 0.05)
            for side, cells in copies:
                delay = timedelta(minutes=rng.choice([0, 3, 10, 13]))
                read_at = (
                    datetime(2024, 3, 31, 1, 57, microsecond=rng.randrange(2)) + delay
                )
                metadata = {"db_name": db_name, "table_name": table, "side": side}
                rows.append({**metadata, "read_at": read_at, "vals": cells})
    rng.shuffle(rows)
    return [{"record_id": BASE_ID + index, **row} for index, row in enumerate(rows)]


def _generate_load_log(rng: Random) -> list[dict]:
    rows = []
    for load_id in range(60):
        db_name = rng.choice(DATABASES)
        for line_no in range(1, rng.choice([2, 3, 5, 9]) if load_id else 300):
            delay = timedelta(seconds=rng.choice([0, 149.5, 299.5, 900]))
            rows.append(
                {
                    "load_id": load_id,
                    "line_no": line_no,
                    "db_name": db_name,
                    "logged_at": TIMESTAMPS[7] + delay,
                    "line": _value_or_none(
                        rng, rng.choice(LINES).replace("{db}", db_name), 0.95
                    ),
                    "detail": _value_or_none(rng, rng.choice(DETAILS), 0.2),
                    "exit_code": _value_or_none(rng, rng.choice([0, 0, 0, 0, 1]), 0.4),
                    "file_path": _value_or_none(
                        rng, rng.choice(FILES).format(n=rng.randrange(12)), 0.3
                    ),
                    "file_bytes": rng.choice([None, None, 9, 10]),
                }
            )
    return rows + rng.choices(rows, k=80)
