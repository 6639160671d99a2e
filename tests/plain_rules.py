"""Pure-Python reference implementation of the value rules, used to verify the Spark expressions."""

import re
import string
import unicodedata
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

ZERO_DATES = ("0000-00-00", "0000-00-00 00:00:00")
NUMBER = r"-?\d+(\.\d+)?"
DAY = r"\d{4}-\d\d-\d\d"
TIMESTAMP_PATTERN = rf"{DAY} ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
DECIMAL_CONTEXT = Context(prec=200, rounding=ROUND_HALF_UP)


def matches_pattern(pattern: str, text: str) -> bool:
    return re.fullmatch(pattern, text, re.ASCII | re.DOTALL) is not None


def normalize_text(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    return (
        "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
        .lower()
        .rstrip(" ")
    )


def round_to_eight_places(number: Decimal) -> Decimal | None:
    rounded = DECIMAL_CONTEXT.plus(DECIMAL_CONTEXT.quantize(number, Decimal("1e-8")))
    return rounded if abs(rounded) < 10**12 else None


def get_max_text_length(column: dict) -> int | None:
    declared_length = column["character_maximum_length"]
    length = 255 if declared_length is None else declared_length
    limits = {"uuid": 36, "inet": 45, "interval": 64}
    limits |= {"character": min(length, 255), "character varying": min(length, 16383)}
    return limits.get(column["data_type"].lower())


def convert_cell(cell: str | None, column: dict | None) -> str | None:
    if cell is None or column is None:
        return cell
    convert = {"pgsql": _cell_to_mysql, "mysql": _cell_to_pgsql}.get(column["engine"])
    try:
        return convert(cell, column) if convert else cell
    except (ValueError, OverflowError):
        return None


def is_zero_date(cell: str | None, column: dict | None) -> bool:
    if column is None or column["engine"] != "mysql":
        return False
    return (
        column["data_type"].lower() in ("date", "datetime", "timestamp")
        and cell in ZERO_DATES
    )


def mysql_default_clause(default: str) -> str | None:
    parts = default.split("'")
    parts[::2] = [re.sub(r"::[A-Za-z0-9_ ]+(\[])?", "", part) for part in parts[::2]]
    expression = "'".join(parts).strip(string.whitespace)
    keyword_map = {
        "true": "1",
        "false": "0",
        "null": "NULL",
        "current_date": "(CURRENT_DATE)",
    }
    keyword_map |= dict.fromkeys(["now()", "current_timestamp"], "CURRENT_TIMESTAMP")
    value = keyword_map.get(
        expression.lower(), expression if matches_pattern(NUMBER, expression) else None
    )
    if matches_pattern("'.*'", expression):
        text = expression[1:-1].replace("''", "'")
        value = "'" + "".join("\\" + c if c in "\\'\"" else c for c in text) + "'"
    return value and f"DEFAULT {value}"


def pgsql_default(column: dict) -> str | None:
    default = column["column_default"]
    data_type = column["data_type"].lower()
    if default is None or "auto_increment" in (column["extra"] or "").lower():
        return None
    normalized = default.lower().strip(string.whitespace)
    number = (
        Decimal(normalized)
        if matches_pattern(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", normalized)
        else None
    )
    numeric_types = (
        "bigint decimal double float int mediumint numeric real smallint year".split()
    )
    rules = [
        (normalized == "null" or default in ZERO_DATES, "NULL"),
        (number is not None and data_type == "tinyint", str(int(number or 0))),
        (number is not None and data_type in numeric_types, default),
        (matches_pattern(r"now\(\)|current_timestamp.*", normalized), "now()"),
        (matches_pattern("current_(date|time)", normalized), normalized.upper()),
        (not default.startswith("nextval("), "'" + default.replace("'", "''") + "'"),
    ]
    return next((text for applies, text in rules if applies), None)


def _cell_to_mysql(cell: str, column: dict) -> str | None:
    data_type = column["data_type"].lower()
    if data_type == "boolean":
        return str(["f", "t"].index(cell))
    if data_type == "numeric":
        number = round_to_eight_places(Decimal(_require_match(NUMBER, cell)))
        return None if number is None else f"{number:f}"
    if data_type == "date":
        return datetime.fromisoformat(_require_match(DAY, cell)).date().isoformat()
    if data_type.startswith("timestamp"):
        timestamp = datetime.fromisoformat(
            _require_match(rf"{TIMESTAMP_PATTERN}([+-]\d\d(:\d\d){{0,2}})?", cell)
        )
        timestamp = timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp
        return timestamp.replace(tzinfo=None).isoformat(" ", "seconds")
    return cell[: get_max_text_length(column)]


def _cell_to_pgsql(cell: str, column: dict) -> str:
    data_type = column["data_type"].lower()
    if n_bytes := {"tinyint": 2, "smallint": 2, "int": 4, "bigint": 8}.get(data_type):
        int(_require_match(r"-?\d+", cell)).to_bytes(n_bytes, signed=True)
    elif data_type in ("decimal", "double", "float"):
        _require_match(rf"{NUMBER}([eE][+-]?\d+)?", cell)
    elif data_type in ("date", "datetime", "timestamp"):
        datetime.fromisoformat(
            _require_match(DAY if data_type == "date" else TIMESTAMP_PATTERN, cell)
        )
    return cell


def _require_match(pattern: str, cell: str) -> str:
    if not matches_pattern(pattern, cell):
        raise ValueError(cell)
    return cell
