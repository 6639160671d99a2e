"""Tests that SimHash fingerprints, near-duplicate pairs and groups match brute-force references."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from ledgerferry.llm.components import MEMBERSHIP_SCHEMA, merge_components
from ledgerferry.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_near_fingerprint_pairs,
)
from ledgerferry.llm.vantage_trees import ShardTree, find_near_pairs
from ledgerferry.runtime import literal_frame
from tests.llm.corpora import (
    collect_by_doc_id,
    make_numbered_docs,
    make_edge_case_rows,
    prose,
)


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_near_pairs(
    fingerprints: np.ndarray, radius: int
) -> set[tuple[int, int]]:
    pairs = combinations(sorted(fingerprints.tolist()), 2)
    return {
        (low, high)
        for low, high in pairs
        if ((low ^ high) % 2**64).bit_count() <= radius
    }


def reference_connected_components(nodes, edges) -> dict:
    adjacency, component_ids = defaultdict(set), {}
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return component_ids


def reference_duplicate_groups(fingerprints: dict[int, int]) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return reference_connected_components(fingerprints, edges)


@pytest.fixture(scope="module")
def prints() -> np.ndarray:
    """Return random fingerprints, a dense cluster, and chains built from successive bit flips."""
    rng = random.Random(0)
    values = [rng.getrandbits(64) for _ in range(700)] + list(range(256))
    for _ in range(900):
        flip_mask = sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 3))})
        values.append(rng.choice(values) ^ flip_mask)
    return np.unique(np.array(values, np.uint64)).view(np.int64)


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_vantage_tree_finds_each_near_pair_once(prints, radius):
    actual = np.sort(
        np.hstack(list(find_near_pairs(prints, radius))), axis=0
    ).T.tolist()
    assert sorted(map(tuple, actual)) == sorted(brute_force_near_pairs(prints, radius))


def test_sharded_search_finds_all_near_pairs(spark, prints):
    fingerprints_df = literal_frame(
        spark, zip([*prints.tolist(), 0, None]), "fingerprint bigint"
    )
    actual = find_near_fingerprint_pairs(fingerprints_df).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        brute_force_near_pairs(prints, 2)
    )
    assert {row.distance for row in actual} == {1, 2}


def test_large_dense_cluster_is_distributed_across_shards():
    bit_positions = np.random.default_rng(0).integers(0, 64, (60_000, 4))
    cluster = np.unique(np.bitwise_xor.reduce(1 << bit_positions, axis=1))
    tree = ShardTree.fit(cluster[::10], leaf_size=300, radius=2)
    shards = np.concatenate([shards for shards, _ in tree.route(cluster)])
    assert np.bincount(shards).max() < len(cluster) / 8


@pytest.mark.parametrize("shuffled", [False, True])
def test_merges_components_in_chain_and_star_graphs(spark, shuffled):
    chain = random.Random(0).sample(range(2_000), 2_000) if shuffled else range(2_000)
    edges = [*pairwise(chain), *[(5_000, -n) for n in range(1, 500)], (7_000, 7_001)]
    memberships = [(node, min(edge)) for edge in edges for node in edge]
    merged = merge_components(
        literal_frame(spark, memberships, MEMBERSHIP_SCHEMA)
    ).collect()
    assert sorted(merged) == sorted(
        reference_connected_components(dict(memberships), edges).items()
    )


def test_near_duplicate_groups_match_brute_force(spark):
    texts = (
        [prose(seed) for seed in range(400)] + [prose(0).upper()] * 3 + [prose(1)] * 150
    )
    for seed in range(3):
        words = prose(seed, 500).split()
        for step in range(100):
            words[5 * step] = "edited"
            texts.append(" ".join(words))
    random.Random(0).shuffle(texts)
    fingerprints = dict(enumerate(map(plain_simhash, texts)))
    expected = reference_duplicate_groups(fingerprints)

    rows = collect_by_doc_id(group_near_duplicates(make_numbered_docs(spark, texts)))
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in rows.items()
    } == fingerprints
    assert {doc_id: row.component_id for doc_id, row in rows.items()} == expected
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 4
        for doc_id, root in expected.items()
    )
    deduplicated_rows = drop_near_duplicates(make_numbered_docs(spark, texts)).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == sorted(
        set(expected.values())
    )


def test_edge_case_rows_are_grouped_by_text_only(odd_docs):
    fingerprints = [
        (doc_id, plain_simhash(text)) for doc_id, text, _ in make_edge_case_rows()
    ]
    min_doc_ids = {
        p: min((i for i, q in fingerprints if q == p and i), default=None)
        for _, p in fingerprints
    }
    rows = group_near_duplicates(odd_docs).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ) == (
        Counter(
            (doc_id, fingerprint, min_doc_ids[fingerprint])
            for doc_id, fingerprint in fingerprints
        )
    )
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    actual = Counter(
        (plain_simhash(row.text), row.doc_id) for row in deduplicated_df.collect()
    )
    assert actual == Counter(min_doc_ids.items())


def test_empty_input_produces_no_groups(no_docs):
    assert (
        group_near_duplicates(no_docs).isEmpty()
        and drop_near_duplicates(no_docs).isEmpty()
    )
