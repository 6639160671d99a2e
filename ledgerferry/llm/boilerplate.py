"""Remove boilerplate lines shared by many sites, using only built-in Spark functions.

Lines are judged by distinct site count rather than total frequency. Sites are aggregated into a
HyperLogLog sketch per line hash, so even a hot key shuffles only one small sketch per task.
Exact counts are computed only when the estimate is too close to the threshold to be reliable.
"""

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerferry.operators.joins import join_lookup
from ledgerferry.sources.scratch import materialize

MIN_SITES = 5
SKETCH_BITS = 12
# Estimates within this many standard errors of the threshold are verified with an exact count.
STANDARD_ERROR_MULTIPLIER = 7
WHITESPACE_CHARS = " \t\r\x0b\x0c"


def find_boilerplate_lines(
    docs: DataFrame,
    site: str | Column = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return `line_hash`, `n_sites` and `is_exact` for lines on at least `min_sites` sites."""
    return _find_frequent_lines(
        materialize(_explode_lines(docs, site)), min_sites, sketch_bits
    )


def remove_boilerplate_lines(
    docs: DataFrame,
    site: str | Column = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove every occurrence of lines that appear on at least `min_sites` sites.

    Returns the input columns with `text` rewritten, plus `n_lines` and `n_removed`, overwriting
    any columns with those names. Text is split on line feeds, and lines are compared by a 64-bit
    hash of their trimmed content. Blank lines are always kept, and line order is preserved.

    Null text stays null, and both null and empty text have zero lines. Text becomes empty if all
    its lines are removed. Null sites count as a single site. Rows are never dropped or merged,
    regardless of ID, and empty input gives empty output. There is no limit on lines per text.
    """
    occurrences = materialize(_explode_lines(docs, site))
    boilerplate = materialize(
        _find_frequent_lines(occurrences, min_sites, sketch_bits).select("line_hash")
    )
    matches = join_lookup(
        occurrences, boilerplate, "line_hash", "left_semi", spread_by="identity"
    )
    removals = matches.groupBy("identity").agg(collect_set("line_no").alias("removed"))

    keyed_docs = docs.select(_document_key(), struct("*").alias("row"))
    split_docs = keyed_docs.join(materialize(removals), "identity", "left").select(
        "row",
        split("row.text", "\n").alias("lines"),
        coalesce("removed", array()).alias("removed"),
    )
    retained_indices = array_except(
        transform("lines", lambda _, index: index), "removed"
    )
    text = array_join(
        transform(retained_indices, lambda index: col("lines")[index]), "\n"
    )
    n_lines = when(col("row.text") != "", size("lines")).otherwise(0)
    updated_row = (
        col("row")
        .withField("text", text)
        .withField("n_lines", n_lines.cast("bigint"))
        .withField("n_removed", size("removed").cast("bigint"))
    )
    return split_docs.select(updated_row.alias("row")).select("row.*")


def _explode_lines(docs: DataFrame, site: str | Column) -> DataFrame:
    lines = posexplode(split("text", "\n")).alias("line_no", "line")
    trimmed_line = btrim("line", lit(WHITESPACE_CHARS))
    return (
        docs.select(_document_key(), xxhash64(site).alias("site"), "text")
        .select("identity", "site", lines)
        .filter(trimmed_line != "")
        .select(
            "identity", "site", "line_no", xxhash64(trimmed_line).alias("line_hash")
        )
    )


def _find_frequent_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    margin = 1 + min_sites * STANDARD_ERROR_MULTIPLIER * 1.04 / sqrt(2**sketch_bits)
    sketches = occurrences.groupBy("line_hash").agg(
        hll_sketch_agg("site", sketch_bits).alias("sites")
    )
    estimates = sketches.select(
        "line_hash", hll_sketch_estimate("sites").alias("n_sites")
    )
    candidates = materialize(estimates.filter(col("n_sites") >= min_sites - margin))

    is_above_margin = col("n_sites") > min_sites + margin
    borderline = candidates.filter(~is_above_margin).select("line_hash")
    exact_counts = (
        join_lookup(
            occurrences, borderline, "line_hash", "left_semi", spread_by="identity"
        )
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("n_sites"), lit(True).alias("is_exact"))
        .filter(col("n_sites") >= min_sites)
    )
    return exact_counts.unionByName(
        candidates.filter(is_above_margin).withColumn("is_exact", lit(False))
    )


def _document_key() -> Column:
    """Build the join key for line removals. `doc_id` distinguishes duplicate texts."""
    return struct("doc_id", xxhash64("text").alias("content")).alias("identity")
