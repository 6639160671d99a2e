"""Tests for similarity digests: feature selection and scoring of shared content."""

import base64
import math
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from ledgerferry.llm import digests
from ledgerferry.llm.digests import (
    digest,
    fingerprint_documents,
    fit_rarity_ranks,
    digest_similarity,
)
from ledgerferry.runtime import literal_frame
from tests.llm.corpora import (
    collect_by_doc_id,
    make_numbered_docs,
    make_edge_case_rows,
    prose,
)

TEXTS = [
    prose(0, 2_500),
    "",
    "short",
    "x" * 300,
    prose(1, 13),
    "ab" * 32,
    prose(2, 40) * 3,
]


@pytest.fixture(scope="module")
def rarity(spark) -> np.ndarray:
    return fit_rarity_ranks(make_numbered_docs(spark, TEXTS))


def reference_entropy_classes(text: bytes) -> list[int]:
    """Return each 64-byte window's entropy deficit in thousandths of the 6 bits/byte maximum."""
    windows = (Counter(text[i : i + 64]).values() for i in range(len(text) - 63))
    return [
        sum(round(n * math.log2(n) / 384 * 999 * 2**16) for n in w) >> 16
        for w in windows
    ]


def reference_digest(text: bytes, rarity: np.ndarray) -> str:
    ranks = [rarity[entropy_class] for entropy_class in reference_entropy_classes(text)]
    windows = (
        range(max(i, 0), min(i + 64, len(ranks))) for i in range(-63, len(ranks))
    )
    popularity = Counter(
        min(window, key=ranks.__getitem__) for window in windows if window
    )
    features = [
        text[i : i + 64] for i in sorted(popularity) if popularity[i] >= 16
    ] or [text]
    bloom_filters = Counter()
    for feature_index, feature in enumerate(dict.fromkeys(features)):
        for hash_index in range(5):
            bit = (xxhash.xxh3_64_intdigest(feature) >> 11 * hash_index) % 2048
            bloom_filters[feature_index // 160] |= 1 << 2047 - bit
    return base64.b64encode(
        b"".join(bits.to_bytes(256) for bits in bloom_filters.values())
    ).decode()


def compute_similarities(spark, rarity, pairs) -> list[float]:
    pairs_df = literal_frame(spark, pairs, "a string, b string")
    digests_df = pairs_df.select(
        digest("a", rarity).alias("a"), digest("b", rarity).alias("b")
    )
    scores = digests_df.select(
        digest_similarity("a", "b"), digest_similarity("b", "a")
    ).collect()
    assert all(forward == reverse for forward, reverse in scores)
    return [forward for forward, _ in scores]


def test_entropy_classes_are_ranked_by_corpus_frequency(rarity):
    counts = Counter(
        class_id
        for text in TEXTS
        for class_id in reference_entropy_classes(text.encode())
    )
    assert np.argsort(rarity).tolist() == sorted(range(1_000), key=counts.__getitem__)


@pytest.mark.parametrize("tile_bytes", [2**17, 2**8])
def test_digests_match_reference(spark, rarity, monkeypatch, tile_bytes):
    monkeypatch.setattr(digests, "TILE_BYTES", tile_bytes)
    rows = collect_by_doc_id(
        fingerprint_documents(make_numbered_docs(spark, TEXTS).coalesce(1), rarity)
    )
    expected = [reference_digest(text.encode(), rarity) for text in TEXTS]
    assert [rows[doc_id].fingerprint for doc_id in range(len(TEXTS))] == expected
    assert len(base64.b64decode(expected[0])) > 256


@pytest.mark.parametrize("n_words", [600, 40_000])
def test_similarity_increases_with_text_overlap(spark, rarity, n_words):
    text_a = prose(5, n_words)
    text_b = prose(6, n_words)
    prefix_lengths = [int(fraction * len(text_a)) for fraction in (0, 0.3, 0.6, 0.9)]
    pairs = [(text_a, text_a[:length] + text_b[length:]) for length in prefix_lengths]
    disjoint, low, medium, high = compute_similarities(spark, rarity, pairs)
    assert disjoint < 0.02 and 0.1 < low < 0.4 < medium < 0.7 < high < 1


def test_detects_reordered_and_embedded_text(spark, rarity):
    passage, remainder = prose(7, 400), prose(8, 400)
    pairs = [
        (passage + remainder, remainder + passage),
        (passage, prose(9, 200) + passage + remainder),
    ]
    assert all(score > 0.85 for score in compute_similarities(spark, rarity, pairs))


def test_similarity_handles_short_empty_and_null_texts(spark, rarity):
    pairs = [
        ("", None),
        ("tiny", "tiny"),
        ("tiny", "tinz"),
        ("", "tiny"),
        (None, prose(1)),
    ]
    assert compute_similarities(spark, rarity, pairs) == [1, 1, 0, 0, 0]
    null_similarity = digest_similarity(
        lit(None).cast("string"), digest(lit("a"), rarity)
    )
    assert spark.range(1).select(null_similarity).first()[0] is None


def test_edge_case_digests_match_iff_texts_match(odd_docs, no_docs):
    rows = fingerprint_documents(odd_docs).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    text_counts = Counter(text or "" for _, text, _ in make_edge_case_rows())
    assert sorted(Counter(row.fingerprint for row in rows).values()) == sorted(
        text_counts.values()
    )
    assert fingerprint_documents(no_docs).isEmpty()
