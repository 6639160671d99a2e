"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from ledgerferry.runtime import literal_frame

WORDS = ["".join(parts) for parts in product("bdgklmnr", "aeiou", "stvz", "aéö")]
# Names of the operators' intermediate and output columns, plus `a.b`, which needs quoting
# (as does `a map`, added in `with_conflicting_columns`).
CONFLICTING_COLUMN_NAMES = """row identity node first found hits digest group size copies range id position
    lines removed site verdict score toxic weight findings n_lines shard slot a.b""".split()


def prose(seed: int, n_words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n_words))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, blank, short, long and duplicate texts, and null and duplicate IDs."""
    return [
        (7, None, "a"),
        (3, "", None),
        (-4, " \t\r\n\x0b\x0c", "a"),
        (5, "One", "b"),
        (2**62 + 1, "Two\tWORDS", "b"),
        (2**62, "É́ ΣΑΣ İ 漢字 😀 x y \x00 \x01 it's <|endoftext|>", "é"),
        (11, prose(1, 60_000), "a"),
        (12, "x" * 5_000, "Z"),
        (13, prose(2), "a"),
        (13, prose(2), "a"),
        (13, prose(3), "b"),
        (14, prose(2), None),
        (None, prose(4), "b"),
        (None, None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return literal_frame(
        spark, rows, "doc_id bigint, text string, source string"
    ).repartition(3)


def make_numbered_docs(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(
        spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return docs.select("*", *extra_columns, create_map(lit(1), lit(2)).alias("a map"))


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
