"""Tests for source mixing: weighted, capped targets and sampling documents to meet them."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ledgerferry.llm.mixing import (
    fit_budget,
    mix_sources,
    plan_mix,
    assign_cyclic_weights,
)
from ledgerferry.runtime import literal_frame
from tests.llm.corpora import documents, make_edge_case_rows, prose


def make_weights_df(spark, weights_by_source: dict):
    return literal_frame(
        spark, weights_by_source.items(), "source string, weight double"
    )


def cap_and_redistribute(sizes: dict, weights: dict) -> dict:
    """Cap each source's weighted target at three times its size and redistribute the excess."""
    targets, uncapped = {}, set(sizes)
    while uncapped:
        remaining = sum(sizes.values()) - sum(
            targets[source] for source in sizes.keys() - uncapped
        )
        targets |= {
            s: Fraction(remaining * weights[s], sum(weights[t] for t in uncapped))
            for s in uncapped
        }
        over_cap = {
            source for source in uncapped if targets[source] > 3 * sizes[source]
        }
        targets |= {source: 3 * sizes[source] for source in over_cap}
        uncapped = uncapped - over_cap if over_cap else set()
    return targets


def group_by_source(plan) -> dict[str | None, list]:
    groups = defaultdict(list)
    for row in plan.collect():
        groups[row.source].append(row)
    return groups


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    counts = {"B": 2, "a": 400, "b": 60, "c": 45, "é": 80, None: 40}
    sources = [source for source, n in counts.items() for _ in range(n)]
    return documents(
        spark, [(n, prose(n, rng.randint(1, 40)), s) for n, s in enumerate(sources)]
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 5), max_size=4), st.floats(0, 1)
)
def test_fit_budget_matches_brute_force_optimum(histogram, fraction):
    sizes = np.array(sorted(histogram, reverse=True), np.int64)
    counts = np.array([histogram[size] for size in sizes], np.int64)
    budget = int(fraction * (sizes @ counts))
    quotas = fit_budget(sizes, counts, budget, seed=0)
    candidates = product(*[range(count + 1) for count in counts])
    assert abs(sizes @ quotas - budget) == min(
        abs(sizes @ candidate - budget) for candidate in candidates
    )
    assert ((quotas >= 0) & (quotas <= counts)).all()


def test_large_budget_is_met_exactly_without_length_bias():
    sizes = np.arange(20_000, 0, -1)
    counts = 10**10 // sizes
    budget = int(sizes @ counts) // 3 + 1
    quotas = fit_budget(sizes, counts, budget, seed=0)
    assert sizes @ quotas == budget and np.allclose(quotas / counts, 1 / 3, atol=0.001)


def test_sources_meet_capped_targets(corpus):
    groups = group_by_source(plan_mix(corpus, assign_cyclic_weights(corpus, (5, 2, 1))))
    sizes = {source: sum(row.size for row in rows) for source, rows in groups.items()}
    targets = cap_and_redistribute(
        sizes, dict(zip(["B", "a", "b", "c", "é", None], cycle([5, 2, 1])))
    )
    assert [source for source in "Babc" if targets[source] == 3 * sizes[source]] == [
        "B",
        "c",
    ]
    for source, rows in groups.items():
        assert {row.source_size for row in rows} == {sizes[source]}
        assert all(row.target == pytest.approx(float(targets[source])) for row in rows)
        assert abs(sum(row.taken for row in rows) - targets[source]) <= 0.5
        epochs = targets[source] // sizes[source]
        assert {row.copies for row in rows} <= {epochs, min(epochs + 1, 3)}


def test_sampling_depends_only_on_seed(spark, corpus):
    def sample_docs(docs, seed: int) -> set:
        plan = plan_mix(
            docs, make_weights_df(spark, {"a": 1.0, "b": None}), share=0.1, seed=seed
        )
        return {(row.doc_id, row.source) for row in plan.collect() if row.copies}

    baseline = sample_docs(corpus, 0)
    assert {source for _, source in baseline} == {"a"}
    assert (
        baseline
        == sample_docs(corpus.repartition(5).withColumn("more", lit(1)), 0)
        != sample_docs(corpus, 1)
    )


def test_identical_rows_are_downsampled_to_target(spark):
    docs = documents(spark, [(1, "a b", "s")] * 1_000)
    assert mix_sources(docs, make_weights_df(spark, {"s": 1}), share=0.3).count() == 300


def test_mix_matches_plan_for_edge_case_rows(odd_docs):
    weights_df = assign_cyclic_weights(odd_docs, (5, 2, 1))
    plan = plan_mix(odd_docs, weights_df).collect()
    mixed_df = mix_sources(odd_docs, weights_df)
    sizes = [
        (i, source, len((text or "").encode().split()))
        for i, text, source in make_edge_case_rows()
    ]
    assert Counter(row[:3] for row in plan) == Counter(sizes)
    assert all(row.taken == row.copies * row.size and row.copies <= 3 for row in plan)
    assert mixed_df.columns == odd_docs.columns
    assert Counter((row.doc_id, row.source) for row in mixed_df.collect()) == Counter(
        row[:2] for row in plan for _ in range(row.copies)
    )


def test_handles_blank_texts_and_empty_input(spark, no_docs):
    blank_docs = documents(spark, [(1, None, "s"), (2, " ", None)])
    plan = plan_mix(blank_docs, assign_cyclic_weights(blank_docs, [1]))
    assert [(row.target, row.taken) for row in plan.collect()] == [(0, 0), (0, 0)]
    assert mix_sources(no_docs, assign_cyclic_weights(no_docs, [1])).isEmpty()
