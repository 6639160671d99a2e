"""Toxicity scoring with k-nearest neighbours over labelled examples, by exact TF-IDF cosine.

Toxicity depends on a few words, so neighbours over the full vocabulary would only share a topic.
The vocabulary is therefore limited to words and stems that are significantly more common in toxic
examples, plus one wildcard term that matches any word, so vectors also encode toxic term density.
Inverse document frequencies are computed over the whole corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerferry.llm.batches import broadcast_lazy_factory, text_udf, sanitize_text
from ledgerferry.llm.block_max import BlockMaxIndex, SparseRows
from ledgerferry.llm.labelled_examples import sample_examples
from ledgerferry.llm.telling_terms import find_candidate_terms, select_terms
from ledgerferry.llm.term_vectors import (
    count_ids,
    inverse_document_frequencies,
    project_to_terms,
    term_counts,
    term_ids,
    normalized_tfidf_vectors,
)

THRESHOLD = 0.3
# Smoothing weight of a virtual non-toxic neighbour, which limits the influence of distant examples.
ABSTAIN_VOTE = 0.5
N_FOLDS = 5
# Prior calibration coefficients for `_vote_features`, used as is when there is no training data.
PRIOR_COEFFICIENTS = (-4.0, 8.0, 0.0)
EMPTY_VOTE_FEATURES = (1.0, 0.0, 0.0)
# Approximate density of discriminative terms in a toxic text. Only used to centre the calibration.
BASELINE_TERM_DENSITY = 0.02
# Beyond roughly this many words, additional non-toxic text stops diluting a toxic passage.
PASSAGE_WORDS = 1_000

PREDICTION_SCHEMA = "score double, evidence array<struct<doc_id: bigint, toxic: boolean, cosine: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Labelled examples as L2-normalized TF-IDF vectors, with the calibration coefficients."""

    terms: pa.Array
    idf: np.ndarray
    vectors: SparseRows
    doc_ids: np.ndarray
    toxic: np.ndarray
    n_neighbours: int
    curve: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 2_000,
    n_neighbours: int = 15,
) -> ToxicityModel:
    """Fit a model on the documents listed in `labels` (`doc_id`, `toxic` as 0 or 1).

    Uses at most `max_examples` documents, sampled by hash, and at most `max_terms` terms. These
    limits bound the data collected and broadcast. Label rows containing nulls are ignored. Exact
    duplicates count as one example, toxic if any of them is; near-duplicates with the same label
    also count as one. The calibration is cross-fitted: each example is scored against the other
    folds, using terms selected from those folds.
    """
    examples = sample_examples(docs, labels, max_examples)
    candidates = find_candidate_terms(examples, max_terms, share_seen=1 - 1 / N_FOLDS)
    idf = inverse_document_frequencies(docs, candidates)
    doc_ids, toxic, counts = _collect_examples(examples, candidates)

    features = np.tile(EMPTY_VOTE_FEATURES, (len(toxic), 1))
    for fold in range(N_FOLDS):
        is_train = np.arange(len(toxic)) % N_FOLDS != fold
        selected = select_terms(candidates, counts, toxic, is_train, max_terms)
        projected = project_to_terms(counts, selected)
        train = projected.where(is_train[projected.rows])
        held_out = projected.where(~is_train[projected.rows])
        index = BlockMaxIndex(
            normalized_tfidf_vectors(train, idf[selected]), len(selected)
        )
        for row, nearest, cosines, density in _find_nearest_examples(
            index, held_out, idf[selected], n_neighbours
        ):
            features[row] = _vote_features(toxic[nearest], cosines, density)

    selected = select_terms(
        candidates, counts, toxic, np.ones(len(toxic), bool), max_terms
    )
    terms = candidates.take(selected)
    coefficients = _fit_calibration(features, toxic)
    vectors = normalized_tfidf_vectors(
        project_to_terms(counts, selected), idf[selected]
    )
    return ToxicityModel(
        terms, idf[selected], vectors, doc_ids, toxic, n_neighbours, coefficients
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, the toxicity probability `score` and supporting `evidence` for each row.

    The evidence lists the nearest examples by descending similarity, with ties broken by text hash.
    The score depends only on the full text, so duplicate rows get the same score. A text that is
    null, empty or has no discriminative terms gets no evidence, and its score is roughly the toxic
    rate among such examples (0.018 if the model has no examples). Empty input returns no rows, and
    other columns are ignored regardless of their names.
    """
    scored = docs.select("doc_id", _prediction_column(docs, model).alias("verdict"))
    return scored.select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, without a shuffle."""
    return docs.filter(_prediction_column(docs, model)["score"] < threshold)


def _prediction_column(docs: DataFrame, model: ToxicityModel) -> Column:
    terms = model.terms
    idf = model.idf
    n_neighbours = model.n_neighbours
    coefficients = model.curve
    get_indexed_examples = broadcast_lazy_factory(
        docs.sparkSession,
        lambda entries, *metadata: (
            BlockMaxIndex(SparseRows(*entries), len(terms)),
            *metadata,
        ),
        tuple(model.vectors),
        model.doc_ids,
        model.toxic,
    )

    def predict_batch(texts: pa.Array) -> list[tuple]:
        index, doc_ids, toxic = get_indexed_examples()
        predictions = [
            (_predict_probability(coefficients, EMPTY_VOTE_FEATURES), [])
        ] * len(texts)
        counts = project_to_terms(
            count_ids(term_ids(texts, terms)), np.arange(len(terms))
        )
        for row, nearest, cosines, density in _find_nearest_examples(
            index, counts, idf, n_neighbours
        ):
            score = _predict_probability(
                coefficients, _vote_features(toxic[nearest], cosines, density)
            )
            predictions[row] = score, list(
                zip(doc_ids[nearest], toxic[nearest], cosines, strict=True)
            )
        return predictions

    return text_udf(predict_batch, PREDICTION_SCHEMA)(sanitize_text())


def _collect_examples(
    examples: DataFrame, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, SparseRows]:
    """Collect the examples' ids, labels and term counts to the driver, sorted by text hash."""
    counts_col = term_counts(terms).alias("counts")
    table = (
        examples.select("hash", "doc_id", "toxic", counts_col).toArrow().sort_by("hash")
    )
    count_lists = table["counts"].combine_chunks()
    entries = count_lists.value_parent_indices(), *count_lists.flatten().flatten()
    counts = SparseRows(*map(np.asarray, entries))
    return table["doc_id"].to_numpy(), table["toxic"].to_numpy(), counts


def _find_nearest_examples(
    index: BlockMaxIndex, counts: SparseRows, idf: np.ndarray, k: int
) -> Iterator[tuple]:
    """Yield (row, nearest examples, cosine similarities, term density) for each row with a vector."""
    vectors = normalized_tfidf_vectors(counts, idf).by_row()
    frequencies = counts.by_row()
    for (row, terms, values), (_, _, (n_words, *hits)) in zip(
        vectors, frequencies, strict=True
    ):
        yield row, *index.nearest(terms, values, k), sum(hits) * (
            1 / n_words + 1 / PASSAGE_WORDS
        )


def _vote_features(
    toxic: np.ndarray, cosines: np.ndarray, density: float
) -> tuple[float, float, float]:
    """Return the intercept, weighted vote and a density interaction that discounts isolated terms."""
    weights = cosines**2
    vote = weights[toxic].sum() / (weights.sum() + ABSTAIN_VOTE)
    return 1.0, vote, vote * np.log(density / BASELINE_TERM_DENSITY)


def _predict_probability(
    coefficients: np.ndarray, features: np.ndarray | tuple
) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.dot(features, coefficients)))


def _fit_calibration(
    features: np.ndarray, toxic: np.ndarray, l2_penalty: float = 0.1
) -> np.ndarray:
    """Fit a logistic regression with damped Newton steps, L2-regularized towards the prior."""
    coefficients = np.array(PRIOR_COEFFICIENTS)
    for _ in range(100):
        fitted = _predict_probability(coefficients, features)
        gradient = features.T @ (fitted - toxic) + l2_penalty * (
            coefficients - PRIOR_COEFFICIENTS
        )
        hessian = (features.T * fitted * (1 - fitted)) @ features
        step = np.linalg.solve(
            hessian + l2_penalty * np.eye(len(coefficients)), gradient
        )
        coefficients -= step / max(1.0, np.abs(step).max())
    return coefficients
