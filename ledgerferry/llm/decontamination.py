"""Detect benchmark contamination in documents with a single Aho-Corasick automaton.

Texts are tokenized into words: sequences of ASCII letters, digits and non-ASCII characters, with
A-Z lowercased. The automaton matches every word window (n-gram) of every question and answer in
one pass over each document. Matches are mapped back to offsets in the original text.
"""

import re
import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    sha2,
    size,
    struct,
)

from ledgerferry.llm.batches import broadcast_lazy_factory, text_udf, sanitize_text
from ledgerferry.llm.window_automaton import Window, WindowAutomaton
from ledgerferry.operators.frames import union_all
from ledgerferry.operators.joins import join_lookup
from ledgerferry.sources.scratch import materialize

WINDOW_WORDS = 10
# On each worker, the automaton uses under 10 bytes of memory per byte of benchmark text.
MAX_BENCHMARK_BYTES = 32_000_000

WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
SEPARATORS = bytes(code for code in range(128) if not WORD_PATTERN.match(chr(code)))
BYTE_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(SEPARATORS),
)

PASSAGES_SCHEMA = "array<struct<first_word: int, n_words: int, start: int, end: int>>"
HITS_SCHEMA = f"item_ids: array<string>, passages: {PASSAGES_SCHEMA}"

BenchmarkItems = list[tuple[str | None, bytes]]


def find_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `contaminated`, `item_ids` and `passages` per row.

    `n_hit` counts the words covered by a matching window. `item_ids` lists the matched benchmark
    items as sorted strings. `passages` are contiguous spans of matched words, where `start` and
    `end` are zero-based, end-exclusive code point offsets into the original text.

    `benchmark` must have `item_id` and the columns in `fields` (default: `text`). Each field
    produces windows of `window_words` words, or a single shorter window if it has fewer. Each
    broadcast holds at most `max_benchmark_bytes` of text, or a single oversized field. A larger
    benchmark requires one scan per batch and gives the same result.

    Null and empty texts have no words in either input. Items with a null ID still match but are
    omitted from `item_ids`, and rows sharing an ID count as one item. Duplicate documents each get
    an output row, and an empty benchmark flags nothing. Long texts are scanned in full, empty
    input returns no rows, and other columns are ignored regardless of name.
    """
    n_hit = aggregate(
        "found.passages",
        lit(0).cast("bigint"),
        lambda acc, passage: acc + passage["n_words"],
    )
    return _scan_documents(docs.select("doc_id", "text"), benchmark, **options).select(
        "row.doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        (size("found.passages") > 0).alias("contaminated"),
        "found.item_ids",
        "found.passages",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that `find_contamination` would flag with the same options."""
    scanned = _scan_documents(docs, benchmark, **options)
    return scanned.filter(size("found.passages") == 0).select("row.*")


def _scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Return each `row` with its matches in `found`. The final scan merges in all prior hits."""
    spark = docs.sparkSession
    keyed_docs = docs.select(
        struct("*").alias("row"), sha2(sanitize_text(), 256).alias("digest")
    )
    no_hits = lit(None).cast(f"struct<{HITS_SCHEMA}>")
    prior_hits = []
    batches = _iter_benchmark_batches(benchmark, fields, max_benchmark_bytes)
    items = next(batches)
    for next_items in batches:
        scanned = keyed_docs.select(
            "digest",
            _build_scan_column(spark, items, window_words, no_hits).alias("found"),
        )
        prior_hits.append(
            materialize(scanned.filter(size("found.passages") > 0).distinct())
        )
        items = next_items
    if not prior_hits:
        return keyed_docs.select(
            "row",
            _build_scan_column(spark, items, window_words, no_hits).alias("found"),
        )

    agg_exprs = [
        flatten(collect_list(f"found.{c}")).alias(c) for c in ("item_ids", "passages")
    ]
    merged = (
        union_all(prior_hits).groupBy("digest").agg(struct(*agg_exprs).alias("hits"))
    )
    keyed_docs = join_lookup(
        keyed_docs, materialize(merged), "digest", "left", spread_by="row.doc_id"
    )
    return keyed_docs.select(
        "row",
        _build_scan_column(spark, items, window_words, col("hits")).alias("found"),
    )


def _iter_benchmark_batches(
    benchmark: DataFrame, fields: Sequence[str], max_bytes: int
) -> Iterator[BenchmarkItems]:
    texts = array(*[sanitize_text(name).cast("binary") for name in fields])
    item_texts = benchmark.select(col("item_id").cast("string"), explode(texts))
    items, n_bytes = [], 0
    for item_id, text in item_texts.toLocalIterator():
        if items and n_bytes + len(text) > max_bytes:
            yield items
            items, n_bytes = [], 0
        if text:
            items.append((item_id, bytes(text)))
            n_bytes += len(text)
    yield items


def _build_scan_column(
    spark: SparkSession, items: BenchmarkItems, window_words: int, prior_hits: Column
) -> Column:
    get_index = broadcast_lazy_factory(spark, _index_items, items, window_words)

    def scan_batch(texts: pa.Array, batch_prior_hits: pa.Array) -> list[tuple]:
        pairs = zip(texts.to_pylist(), batch_prior_hits.to_pylist(), strict=True)
        return [_scan_text(*get_index(), text, hits) for text, hits in pairs]

    scan_udf = text_udf(scan_batch, f"struct<n_words: bigint, {HITS_SCHEMA}>")
    return scan_udf(sanitize_text("row.text").cast("binary"), prior_hits)


def _index_items(
    items: BenchmarkItems, window_words: int
) -> tuple[WindowAutomaton, BenchmarkItems]:
    return WindowAutomaton((_words(text) for _, text in items), window_words), items


def _words(text: bytes) -> list[bytes]:
    return text.translate(BYTE_NORMALIZATION_TABLE).split()


def _scan_text(
    automaton: WindowAutomaton,
    items: BenchmarkItems,
    text: bytes,
    prior_hits: dict | None,
) -> tuple:
    words = _words(text)
    windows, item_indices = automaton.find(words)
    item_ids = {items[index][0] for index in item_indices} - {None}
    if prior_hits:
        windows += [
            (passage["first_word"], passage["n_words"])
            for passage in prior_hits["passages"]
        ]
        item_ids.update(prior_hits["item_ids"])
    return (
        len(words),
        sorted(item_ids),
        _merge_windows_into_passages(text, windows) if windows else [],
    )


def _merge_windows_into_passages(
    text: bytes, windows: list[Window]
) -> list[tuple[int, int, int, int]]:
    """Merge overlapping or adjacent windows and map them to offsets in the original text."""
    intervals = []
    for start, n_words in sorted(windows):
        if intervals and start <= intervals[-1][1]:
            intervals[-1][1] = max(intervals[-1][1], start + n_words)
        else:
            intervals.append([start, start + n_words])
    spans = [word.span() for word in WORD_PATTERN.finditer(text.decode())]
    return [
        (start, stop - start, spans[start][0], spans[stop - 1][1])
        for start, stop in intervals
    ]
