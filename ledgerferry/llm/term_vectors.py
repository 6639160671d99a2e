"""Convert texts to sparse TF-IDF vectors over a bounded vocabulary."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, explode

from ledgerferry.llm.batches import (
    concat_lists,
    flat_map_words,
    text_udf,
    sanitize_text,
)
from ledgerferry.llm.block_max import SparseRows

# Word prefixes (stems) are also terms. They group inflected forms, including those in no example.
STEM_LENGTHS = range(3, 9)
# The empty stem, which matches every word. It is always the first term in a vocabulary.
WILDCARD_TERM = "*"


def split_terms(texts: pa.Array, beginnings: pa.Array | None = None) -> pa.ListArray:
    """Emit `WILDCARD_TERM`, the lowercased word and its stems for each alphanumeric word.

    `beginnings` is an optional allowlist of prefixes of the minimum stem length. Words that match
    none of them emit only `WILDCARD_TERM`.
    """
    split = pc.split_pattern_regex(
        pc.utf8_lower(texts.cast(pa.string())), r"[^\pL\pM\pN]+"
    )
    words = _filter_lists(split, split.values, pc.not_equal(split.values, ""))
    row_ids = [words.value_parent_indices()]
    terms = [pa.repeat(WILDCARD_TERM, len(words.values))]
    if beginnings is not None:
        words = _filter_lists(
            words, words.values, pc.is_in(_word_prefixes(words.values), beginnings)
        )
    row_ids.append(words.value_parent_indices())
    terms.append(words.values)
    for n_letters in STEM_LENGTHS:
        is_long_enough = pc.greater_equal(pc.utf8_length(words.values), n_letters)
        words = _filter_lists(words, words.values, is_long_enough)
        row_ids.append(words.value_parent_indices())
        terms.append(
            pc.binary_join_element_wise(
                _word_prefixes(words.values, n_letters), WILDCARD_TERM, ""
            )
        )
    row_ids = np.concatenate(row_ids)
    sort_order = np.argsort(row_ids, kind="stable")
    offsets = row_ids[sort_order].searchsorted(np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets, pa.concat_arrays(terms).take(sort_order))


def term_ids(texts: pa.Array, terms: pa.Array) -> pa.ListArray:
    """Map each text's term occurrences to indices in `terms`, dropping out-of-vocabulary terms."""

    def lookup_ids(words: pa.Array) -> pa.ListArray:
        term_lists = split_terms(words, _word_prefixes(terms))
        ids = pc.index_in(term_lists.values, terms)
        return _filter_lists(term_lists, ids, ids.is_valid())

    return flat_map_words(texts, lookup_ids)


def count_ids(ids: pa.ListArray) -> SparseRows:
    """Count the occurrences of each id in each list."""
    pairs = ids.value_parent_indices().to_numpy() << 32 | ids.values.to_numpy()
    pairs, counts = np.unique(pairs, return_counts=True)
    return SparseRows(*np.divmod(pairs, 1 << 32), counts)


def term_counts(terms: pa.Array) -> Column:
    """Return an array column with the `term` id and count `n` of each term in the row's text."""

    def count_terms(texts: pa.Array) -> pa.ListArray:
        counts = count_ids(term_ids(texts, terms))
        entries = pa.StructArray.from_arrays(
            [counts.terms, counts.values], ["term", "n"]
        )
        return pa.ListArray.from_arrays(
            counts.rows.searchsorted(range(len(texts) + 1)), entries
        )

    return text_udf(count_terms, "array<struct<term: int, n: int>>")(sanitize_text())


def inverse_document_frequencies(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each term over all documents."""
    # Append a sentinel id to every document, so that its count gives the corpus size.
    ids = array_append(term_counts(terms)["term"], len(terms))
    doc_terms = docs.select(explode(ids).alias("term"))
    frequencies = np.zeros(len(terms) + 1)
    for term, count in doc_terms.groupBy("term").count().collect():
        frequencies[term] = count
    return np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1


def project_to_terms(counts: SparseRows, selected_ids: np.ndarray) -> SparseRows:
    """Filter counts to the selected terms and reindex, dropping rows with only `WILDCARD_TERM`."""
    counts = counts.where(np.isin(counts.terms, selected_ids))
    counts = counts.where(np.isin(counts.rows, counts.rows[counts.terms > 0]))
    return counts._replace(terms=selected_ids.searchsorted(counts.terms))


def normalized_tfidf_vectors(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Return L2-normalized TF-IDF vectors using sublinear (logarithmic) term frequencies."""
    rows, terms, frequencies = counts
    weights = (1 + np.log(frequencies)) * idf[terms]
    return SparseRows(
        rows, terms, weights / np.sqrt(np.bincount(rows, weights**2))[rows]
    )


def _word_prefixes(words: pa.Array, n_letters: int = STEM_LENGTHS[0]) -> pa.Array:
    return pc.utf8_slice_codeunits(words, 0, n_letters)


def _filter_lists(
    lists: pa.ListArray, values: pa.Array, mask: pa.BooleanArray
) -> pa.ListArray:
    """Group `values` by the offsets of `lists`, keeping only those where `mask` is true."""
    offsets = np.append(0, np.cumsum(np.asarray(mask)))
    return concat_lists(lists, pa.ListArray.from_arrays(offsets, values.filter(mask)))
