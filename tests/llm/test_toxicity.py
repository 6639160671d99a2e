"""Tests for exact nearest-neighbour search and toxicity scoring on held-out documents."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerferry.llm.block_max import BlockMaxIndex, SparseRows
from ledgerferry.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from ledgerferry.runtime import literal_frame
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_numbered_docs,
    make_edge_case_rows,
    get_executed_plan,
    prose,
)

# Made-up insults.
INSULTS = ["quibbox", "wumphead", "fizzwit", "plonkus"]
N_DOCS, N_LABELLED = 900, 600


def is_toxic(number: int) -> bool:
    return number % 7 == 0


def text_of(number: int) -> str:
    rng = random.Random(number)
    insults = rng.choices(INSULTS, k=rng.randint(1, 4)) if is_toxic(number) else []
    return ", ".join([prose(number, rng.randint(5, 200)), *insults]).capitalize() + "!"


def make_labels_df(spark, rows):
    return literal_frame(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def corpus(spark):
    return make_numbered_docs(spark, map(text_of, range(N_DOCS)))


@pytest.fixture(scope="module")
def known(spark):
    return make_labels_df(
        spark, [(doc_id, int(is_toxic(doc_id))) for doc_id in range(N_LABELLED)]
    )


@pytest.fixture(scope="module")
def model(corpus, known):
    return fit_toxicity(corpus, known)


def get_model_terms(word: str, model) -> set[str]:
    stems = {word[:prefix_length] + "*" for prefix_length in range(3, 9)}
    return {word, *stems} & set(model.terms.to_pylist())


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows(*np.nonzero(matrix), matrix[matrix > 0])


@pytest.mark.parametrize("k", [1, 5, 700])
def test_index_matches_brute_force_search_including_ties(k):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 4, (600, 30)) * (rng.random((600, 30)) < 0.1) / 4
    index = BlockMaxIndex(to_sparse_rows(matrix[:500]), n_terms=30, block_rows=8)
    for row, terms, values in to_sparse_rows(matrix).by_row():
        dot_products = matrix[:500] @ matrix[row]
        expected_rows = [
            i for i in np.argsort(-dot_products, kind="stable")[:k] if dot_products[i]
        ]
        actual_rows, actual_products = index.nearest(terms, values, k)
        assert (actual_rows.tolist(), actual_products.tolist()) == (
            expected_rows,
            dot_products[expected_rows].tolist(),
        )


def test_index_skips_most_blocks():
    rng = np.random.default_rng(0)
    matrix = rng.random((6_400, 20)) ** 8
    index = BlockMaxIndex(
        to_sparse_rows(matrix / np.linalg.norm(matrix, axis=1)[:, None]), n_terms=20
    )
    index.nearest(np.array([3]), np.array([1.0]), k=10)
    assert index.n_blocks_read <= 5


def test_classifies_unlabelled_documents(corpus, model):
    scores = collect_by_doc_id(score_toxicity(corpus, model))
    assert all(
        (scores[n].score >= 0.3) == is_toxic(n) for n in range(N_LABELLED, N_DOCS)
    )
    assert set(collect_by_doc_id(drop_toxic(corpus, model))) == {
        n for n in range(N_DOCS) if not is_toxic(n)
    }


def test_evidence_lists_nearest_examples_by_tf_idf_cosine(corpus, model):
    def count_terms(text: str) -> Counter:
        words = re.findall(r"\w+", text.lower())
        term_counts = Counter(
            term for word in words for term in get_model_terms(word, model)
        )
        return term_counts and term_counts + Counter({"*": len(words)})

    def to_unit_vector(term_counts: Counter) -> dict:
        idf = {
            term: math.log((1 + N_DOCS) / (1 + doc_frequencies[term])) + 1
            for term in term_counts
        }
        weights = {
            term: (1 + math.log(n)) * idf[term] for term, n in term_counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    counts_by_doc = [count_terms(text_of(doc_id)) for doc_id in range(N_DOCS)]
    doc_frequencies = Counter(
        term for term_counts in counts_by_doc for term in term_counts
    )
    doc_frequencies["*"] = N_DOCS
    vectors = list(map(to_unit_vector, counts_by_doc))
    assert all(len(get_model_terms(insult, model)) == 1 for insult in INSULTS)
    for doc_id, row in collect_by_doc_id(score_toxicity(corpus, model)).items():
        cosines = [
            sum(
                weight * example.get(term, 0)
                for term, weight in vectors[doc_id].items()
            )
            for example in vectors[:N_LABELLED]
        ]
        top_cosines = sorted(filter(None, cosines), reverse=True)[:15]
        assert [example.cosine for example in row.evidence] == pytest.approx(
            top_cosines
        )
        assert [cosines[example.doc_id] for example in row.evidence] == pytest.approx(
            top_cosines
        )
        assert all(
            example.toxic == is_toxic(example.doc_id) for example in row.evidence
        )


def test_scores_are_calibrated_with_noisy_labels(spark, corpus):
    noisy_labels = [(n, int(is_toxic(n) or n % 10 == 1)) for n in range(N_DOCS)]
    scores = collect_by_doc_id(
        score_toxicity(
            corpus, fit_toxicity(corpus, make_labels_df(spark, noisy_labels))
        )
    )
    scores_without_insults = [
        row.score for doc_id, row in scores.items() if not is_toxic(doc_id)
    ]
    assert np.mean(scores_without_insults) == pytest.approx(0.1, abs=0.02)


def test_detects_insults_at_end_of_long_text_or_with_unseen_suffix(spark, model):
    texts = [prose(1, 100_000) + " “QUIBBOX”", "wumpheads", prose(1, 100_000)]
    scores = collect_by_doc_id(score_toxicity(make_numbered_docs(spark, texts), model))
    assert [scores[doc_id].score > 0.5 for doc_id in range(3)] == [True, True, False]


def test_toxic_near_duplicates_do_not_displace_informative_terms(spark, corpus, known):
    toxic_text = " ".join(f"rare{n}" for n in range(300)) + f" {INSULTS[0]}"
    near_duplicates = [
        (N_DOCS + n, toxic_text.replace(f"rare{n} ", "edited "), "web")
        for n in range(300)
    ]
    all_labels = known.union(
        make_labels_df(spark, [(doc_id, 1) for doc_id, _, _ in near_duplicates])
    )
    fitted_model = fit_toxicity(
        corpus.union(documents(spark, near_duplicates)), all_labels, max_terms=100
    )
    assert len(fitted_model.doc_ids) == N_LABELLED + 1
    assert all(get_model_terms(insult, fitted_model) for insult in INSULTS)


def test_learns_stem_of_insult_with_unique_suffixes(spark, known):
    def make_text(number: int) -> str:
        stem = "grumbol" if is_toxic(number) else "grumbe"
        return f"{prose(number)} {stem}{number}a {stem}{number}b"

    docs = make_numbered_docs(spark, map(make_text, range(N_DOCS)))
    fitted_model = fit_toxicity(docs, known)
    assert fitted_model.terms.to_pylist() == ["*", "grumbol*"]
    assert set(collect_by_doc_id(drop_toxic(docs, fitted_model))) == {
        n for n in range(N_DOCS) if not is_toxic(n)
    }


def test_fit_respects_max_examples_and_max_terms(corpus, known):
    fitted_model = fit_toxicity(corpus, known, max_examples=300, max_terms=3)
    assert (len(fitted_model.doc_ids), len(fitted_model.terms)) == (300, 3)


def test_edge_case_rows_get_baseline_score(odd_docs, model):
    scored_rows = score_toxicity(odd_docs, model).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert (
        len({row.score for row in scored_rows}) == 1 and 0 < scored_rows[0].score < 0.02
    )
    filtered_df = drop_toxic(odd_docs, model)
    assert filtered_df.columns == odd_docs.columns and filtered_df.count() == len(
        make_edge_case_rows()
    )
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1


def test_fit_handles_null_duplicate_and_conflicting_labels(spark, odd_docs):
    rows = [(None, 1), (5, None), (7, 0), (3, 0), (14, 0), (14, 1), (12, 0), (999, 1)]
    fitted_model = fit_toxicity(odd_docs, make_labels_df(spark, rows))
    assert dict(zip(fitted_model.doc_ids, fitted_model.toxic, strict=True)) == {
        3: False,
        12: False,
        14: True,
    }


def test_empty_labels_or_corpus_yield_no_toxic_documents(
    spark, odd_docs, no_docs, known
):
    scored_df = score_toxicity(
        odd_docs, fit_toxicity(odd_docs, make_labels_df(spark, []))
    )
    assert {round(row.score, 3) for row in scored_df.collect()} == {0.018}
    assert score_toxicity(no_docs, fit_toxicity(no_docs, known)).isEmpty()
