"""Feature selection: find the words and stems that distinguish toxic from clean examples."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, desc

from ledgerferry.llm.batches import flat_map_words, text_slices
from ledgerferry.llm.block_max import SparseRows
from ledgerferry.llm.term_vectors import (
    WILDCARD_TERM,
    STEM_LENGTHS,
    count_ids,
    split_terms,
)

# Minimum G statistic for a term. Most hits are fractional, so this is rarely reached by chance.
MIN_SIGNIFICANCE = 8.0
MIN_ODDS_RATIO = 10.0
# A single occurrence is weak evidence, and long texts contain nearly every word. An example is a
# full hit only if the term reaches this count and per-word density; otherwise it is fractional.
WHOLE_HIT_USES, WHOLE_HIT_DENSITY = 2, 0.01
HIT_FIXED_POINT_SCALE = 1_000
COUNT_SLICE_BYTES = 2**20


def find_candidate_terms(
    examples: DataFrame, max_terms: int, share_seen: float
) -> pa.Array:
    """Return `WILDCARD_TERM` and the terms that may be significant in a training subset.

    `share_seen` is the fraction of examples used for training. The candidate limit allows for
    `max_terms` words plus all their stems.
    """
    totals = dict(examples.groupBy("toxic").count().collect())

    def count_term_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], COUNT_SLICE_BYTES):
                term_lists = flat_map_words(batch["text"][row_slice], split_terms)
                encoded = term_lists.values.dictionary_encode()
                counts = count_ids(
                    pa.ListArray.from_arrays(term_lists.offsets, encoded.indices)
                )
                hits = _count_hits_by_class(
                    counts,
                    np.asarray(batch["toxic"][row_slice]),
                    len(encoded.dictionary),
                )
                yield pa.record_batch(
                    [encoded.dictionary, *hits], ["term", "toxic", "clean"]
                )

    @arrow_udf("double")
    def compute_significance(toxic_hits: pa.Array, clean_hits: pa.Array) -> pa.Array:
        hits = toxic_hits.to_numpy(), clean_hits.to_numpy() * share_seen
        return pa.array(_g_statistic(*hits, totals.get(True, 0), totals.get(False, 0)))

    scored = (
        examples.mapInArrow(count_term_hits, "term string, toxic bigint, clean bigint")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter("toxic > 0")
        .select("term", compute_significance("toxic", "clean").alias("significance"))
    )
    top_k = scored.orderBy(desc("significance"), "term").take(
        max_terms * (1 + len(STEM_LENGTHS))
    )
    candidates = [
        term
        for term, score in top_k
        if score >= MIN_SIGNIFICANCE and term != WILDCARD_TERM
    ]
    return pa.array([WILDCARD_TERM, *candidates])


def select_terms(
    candidates: pa.Array,
    counts: SparseRows,
    is_toxic: np.ndarray,
    is_train: np.ndarray,
    max_terms: int,
) -> np.ndarray:
    """Return the sorted indices of the most significant candidates in the training examples.

    Among terms that match the same word, only the most significant is kept, so each word counts
    once. Ties go to the longest term, which matches the fewest unrelated words.
    """
    hits = _count_hits_by_class(
        counts.where(is_train[counts.rows]), is_toxic, len(candidates)
    )
    significance = _g_statistic(
        *hits, (is_train & is_toxic).sum(), (is_train & ~is_toxic).sum()
    )
    terms = candidates.to_pylist()
    significant = [
        idx for idx in range(1, len(terms)) if significance[idx] >= MIN_SIGNIFICANCE
    ]
    selected = {WILDCARD_TERM: 0}
    excluded_stems = set()
    for idx in sorted(
        significant, key=lambda idx: (-significance[idx], -len(terms[idx]))
    ):
        term = terms[idx]
        stems = {term[:n_letters] + WILDCARD_TERM for n_letters in STEM_LENGTHS}
        if (
            len(selected) < max_terms
            and term not in excluded_stems
            and selected.keys().isdisjoint(stems)
        ):
            selected[term] = idx
            excluded_stems |= stems
    return np.sort(list(selected.values()))


def _count_hits_by_class(
    counts: SparseRows, is_toxic: np.ndarray, n_terms: int
) -> list[np.ndarray]:
    """Count each term's hits in toxic and in clean examples.

    Hits are fixed-point integers, so the totals are deterministic regardless of summation order.
    """
    n_words = np.zeros(len(is_toxic), np.int64)
    np.maximum.at(n_words, counts.rows, counts.values)
    thresholds = np.maximum(n_words * WHOLE_HIT_DENSITY, WHOLE_HIT_USES)
    hits = np.floor(
        np.minimum(counts.values / thresholds[counts.rows], 1) * HIT_FIXED_POINT_SCALE
    )
    masks = is_toxic[counts.rows], ~is_toxic[counts.rows]
    return [
        np.bincount(counts.terms, hits * mask, n_terms).astype(np.int64)
        for mask in masks
    ]


def _g_statistic(
    toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int
) -> np.ndarray:
    """Compute each term's G statistic from the output of `_count_hits_by_class`.

    Terms whose odds ratio does not exceed `MIN_ODDS_RATIO` score 0.
    """

    def sum_x_log_x(*counts) -> np.ndarray:
        return sum(count * np.log(np.where(count > 0, count, 1)) for count in counts)

    toxic = toxic / HIT_FIXED_POINT_SCALE
    clean = clean / HIT_FIXED_POINT_SCALE
    hits, n = toxic + clean, n_toxic + n_clean
    cells = sum_x_log_x(toxic, clean, n_toxic - toxic, n_clean - clean, n)
    has_high_odds_ratio = toxic * (n_clean - clean) > MIN_ODDS_RATIO * clean * (
        n_toxic - toxic
    )
    return (
        2
        * (cells - sum_x_log_x(hits, n - hits, n_toxic, n_clean))
        * has_high_odds_ratio
    )
