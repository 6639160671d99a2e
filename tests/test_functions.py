"""Compare column expressions with pure-Python equivalents on edge cases and random text."""

import re
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from ledgerferry.functions import cells, log_lines
from ledgerferry.functions.text import latin_collation_key, collation_key
from ledgerferry.plans.table_copy import to_mysql, to_pgsql
from ledgerferry.runtime import literal_frame
from tests import plain_rules
from tests.awkward_data import CELLS, TYPES, generate_random_texts
from tests.helpers import assert_rows_equal, collect_rows, settings


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_convert_cell_matches_reference_for_all_types(spark, ansi):
    cases = [
        {
            "engine": engine,
            "data_type": type_name.lower(),
            "character_maximum_length": length,
            "cell": cell,
        }
        for engine, type_names in TYPES.items()
        for type_name in type_names
        for length in (None, 2, 2**32)
        for cell in [*CELLS, None]
    ]
    schema = "engine string, data_type string, length bigint, cell string"
    df = literal_frame(spark, [tuple(case.values()) for case in cases], schema)
    conversion_spec = cells.build_conversion_spec(df.engine, df.data_type, df.length)
    with settings(
        spark, {"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": "CET"}
    ):
        assert_rows_equal(
            df.withColumn("converted", cells.convert_cell(df.cell, conversion_spec)),
            [
                (*case.values(), plain_rules.convert_cell(case["cell"], case))
                for case in cases
            ],
        )


def test_redaction_matches_reference_regexes(spark):
    lines = generate_random_texts(
        [":", "@", "/", ".php", "a", "-", " ", ".", "é", "\n"]
    )
    expected = [
        (
            line,
            re.sub(
                r"(?a)/[\w/.-]+\.php",
                "[fichier interne]",
                re.sub(":[^@]+@", ":***@", line),
            ),
        )
        for line in lines
    ]
    df = literal_frame(spark, zip(lines), "line string")
    assert_rows_equal(
        df.withColumn("redacted", log_lines.redact_line(df.line)), expected
    )


def test_redaction_handles_very_long_lines_without_truncation(spark):
    padding = "/" * 500_000 + " "
    df = literal_frame(
        spark, [(padding + "a:b@ /x.php " + ":" * 500_000,)], "line string"
    )
    expected = padding + "a:***@ [fichier interne] " + ":" * 500_000
    assert df.select(log_lines.redact_line(df.line)).first()[0] == expected


def test_collation_keys_match_reference_normalization(spark):
    texts = generate_random_texts(
        [*"aEé \tÔøßİ\u212a한", "\u0301", "\u1112\u1161\u11ab", "Ж", "🙂"]
    )
    df = literal_frame(spark, zip(texts), "text string")
    keys_df = df.withColumns(
        {"form": collation_key(df.text), "code": latin_collation_key(df.text)}
    )
    for row in collect_rows(keys_df):
        assert row["form"] == plain_rules.normalize_text(row["text"])
        if row["form"].isascii() or row["code"].isascii():
            assert row["code"] == row["form"]


def test_to_mysql_converts_typed_values(spark, cluster_settings):
    df = spark.sql(
        """SELECT true AS `a.b`, 't' AS text, -0.000000005 AS small, 999999999999.999999995 AS big,
        TIMESTAMP_NTZ '1899-12-31 23:59:59.9' AS old, TIMESTAMP '2024-10-27 02:30:00.5+01' AS zoned,
        array(1, NULL) AS list, INTERVAL '1 02:00:00' DAY TO SECOND AS span"""
    )
    timestamps = datetime(1899, 12, 31, 23, 59, 59), datetime(2024, 10, 27, 1, 30)
    expected = (
        1,
        "t",
        Decimal("-0.00000001"),
        None,
        *timestamps,
        "[1,null]",
        "1 02:00:00",
    )
    assert_rows_equal(to_mysql(df), [expected])
    assert to_mysql(df).dtypes[0] == ("a.b", "tinyint")


def test_to_pgsql_converts_typed_values(spark):
    df = spark.sql(
        "SELECT 2Y AS Tiny, true AS Flag, 0.1F AS Ratio, TIMESTAMP '2024-01-01' AS At"
    )
    converted_df = to_pgsql(df)
    assert converted_df.dtypes[:3] == [
        ("tiny", "smallint"),
        ("flag", "smallint"),
        ("ratio", "double"),
    ]
    assert collect_rows(converted_df) == [
        {"tiny": 2, "flag": 1, "ratio": 0.1, "at": datetime(2024, 1, 1, tzinfo=UTC)}
    ]
