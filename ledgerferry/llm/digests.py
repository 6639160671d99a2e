"""Similarity digests built from a text's statistically improbable features.

Each 64-byte window is assigned an entropy class, and classes are ranked by rarity in the corpus.
A window is selected as a feature if it is the rarest in enough of the sliding popularity windows
that contain it. Features are inserted in order into a chain of small Bloom filters. Two digests
are compared by how far the bit overlap of their filters exceeds that expected by chance.
"""

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

from ledgerferry.llm.batches import text_slices, text_udf

WINDOW_BYTES = 64
N_CLASSES = 1000
POPULARITY_WINDOW_SIZE = 64
MIN_POPULARITY_SCORE = 16

FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
# Overlap only counts once it exceeds the expected random overlap by this many standard deviations.
CHANCE_OVERLAP_STDDEVS = 3

# Process bytes in tiles of this size so the working arrays fit in the CPU cache.
TILE_BYTES = 2**17
# Entropy is summed in fixed point, so a window's class never depends on the preceding data.
ENTROPY_BITS = 16
# Sentinel class for windows that extend past the bounds of their text.
OUT_OF_BOUNDS_CLASS = N_CLASSES


def fit_rarity_ranks(docs: DataFrame) -> np.ndarray:
    """Rank entropy classes by frequency across all windows in the corpus, rarest first.

    Digests are only comparable if built with the same ranks, so store the ranks alongside them.
    """

    def count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_CLASSES, np.int64)
        for batch in batches:
            for row_slice in text_slices(batch["text"], TILE_BYTES):
                classes, _ = _classify_windows(batch["text"][row_slice].to_pylist())
                counts += np.bincount(classes, minlength=N_CLASSES)[:N_CLASSES]
        yield pa.record_batch({"class": np.arange(N_CLASSES), "n": counts})

    partial_counts_df = docs.select(_to_utf8_bytes("text").alias("text")).mapInArrow(
        count_classes, "class bigint, n bigint"
    )
    counts = dict(partial_counts_df.groupBy("class").sum("n").collect())
    classes_by_rarity = sorted(
        range(N_CLASSES), key=lambda class_id: counts.get(class_id, 0)
    )
    return np.argsort(classes_by_rarity)


def fingerprint_documents(
    docs: DataFrame, rarity_ranks: np.ndarray | None = None
) -> DataFrame:
    """Return each row's `doc_id` and the `digest` of its text as `fingerprint`.

    Duplicate rows and rows with a null id are included, and the filter chain grows with text
    length. Empty input returns no rows. Other columns are ignored regardless of their names.
    """
    rarity_ranks = fit_rarity_ranks(docs) if rarity_ranks is None else rarity_ranks
    return docs.select("doc_id", digest("text", rarity_ranks).alias("fingerprint"))


def digest(text: str | Column, rarity_ranks: np.ndarray) -> Column:
    """Compute the full text's Base64-encoded Bloom filter chain, about 4% of a long text's size.

    Identical texts produce identical digests. Rarity ties go to the earliest window, and features
    are deduplicated. If a text has no features (e.g. it is under 64 bytes), the whole text is used
    as a single feature. Null is treated as an empty string.
    """
    ranks = np.append(rarity_ranks, OUT_OF_BOUNDS_CLASS).astype(np.int32)

    def compute_digests(texts: pa.Array) -> list[bytes]:
        texts = texts.to_pylist()
        classes, starts = _classify_windows(texts)
        feature_offsets = _select_popular_windows(classes, ranks)
        offsets_by_text = np.split(
            feature_offsets, feature_offsets.searchsorted(starts[1:])
        )
        return [
            _build_bloom_filter_chain(
                [text[pos : pos + WINDOW_BYTES] for pos in (offsets - start).tolist()]
                or [text]
            )
            for text, start, offsets in zip(texts, starts, offsets_by_text, strict=True)
        ]

    return text_udf(compute_digests, "string", 4 * TILE_BYTES)(_to_utf8_bytes(text))


def digest_similarity(fingerprint: str | Column, other: str | Column) -> Column:
    """Score containment of the smaller digest in the larger, from 0 (chance) to 1 (complete).

    Each filter's best match in the other chain is weighted by the filter's set-bit count.
    Returns null if either digest is null.
    """

    @arrow_udf("double")
    def compare(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        pairs = zip(left_digests.to_pylist(), right_digests.to_pylist(), strict=True)
        return pa.array(
            [_compute_similarity(a, b) if a and b else None for a, b in pairs],
            pa.float64(),
        )

    return compare(fingerprint, other)


def _to_utf8_bytes(text: str | Column) -> Column:
    return coalesce(text, lit("")).cast("binary")


def _classify_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts and return the window class at each byte and each text's start offset."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    classes = np.full(len(data), OUT_OF_BOUNDS_CLASS, np.int16)
    for tile_start in range(0, len(data) - WINDOW_BYTES + 1, TILE_BYTES):
        tile = _entropy_classes(
            data[tile_start : tile_start + TILE_BYTES + WINDOW_BYTES - 1]
        )
        classes[tile_start : tile_start + len(tile)] = tile
    bounds = np.cumsum([0, *map(len, texts)])
    for end in bounds.tolist():
        classes[max(end - WINDOW_BYTES + 1, 0) : end] = OUT_OF_BOUNDS_CLASS
    return classes, bounds[:-1]


def _entropy_classes(data: np.ndarray) -> np.ndarray:
    """Return each window's entropy class, from 0 (all bytes distinct) to 999 (all identical).

    Entropy decreases linearly with the sum of `n log n` over the window's byte counts. Sliding by
    one byte changes two counts, which are computed for all offsets at once by comparing shifted
    copies of the data.
    """
    counts = np.arange(WINDOW_BYTES + 1)
    terms = counts * np.log2(np.maximum(counts, 1))
    terms = np.rint(terms / terms[-1] * ((N_CLASSES - 1) << ENTROPY_BITS)).astype(
        np.int32
    )
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, WINDOW_BYTES):
        is_match = (data[lag:] == data[:-lag]).view(np.uint8)
        matches_before[lag:] += is_match
        matches_after[:-lag] += is_match
    deltas = np.diff(terms).take(matches_before)
    deltas[WINDOW_BYTES:] -= np.diff(terms).take(matches_after[:-WINDOW_BYTES])
    return deltas.cumsum(dtype=np.int32)[WINDOW_BYTES - 1 :] >> ENTROPY_BITS


def _select_popular_windows(classes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the offsets of windows that meet `MIN_POPULARITY_SCORE`, in ascending order."""
    padding = POPULARITY_WINDOW_SIZE - 1
    rank_stride = 2 * TILE_BYTES
    selected_offsets = [np.empty(0, np.int64)]
    padded = np.pad(classes, padding, constant_values=OUT_OF_BOUNDS_CLASS)
    for tile_start in range(0, len(classes), TILE_BYTES):
        tile = padded[tile_start : tile_start + TILE_BYTES + 2 * padding]
        # Pack the offset into the key's low bits so the sliding minimum identifies the rarest window.
        min_keys = ranks.take(tile) * rank_stride + np.arange(len(tile), dtype=np.int32)
        for power in range(padding.bit_length()):
            min_keys = np.minimum(min_keys[: -(2**power)], min_keys[2**power :])
        run_starts = np.flatnonzero(np.append(True, min_keys[1:] != min_keys[:-1]))
        is_popular = np.diff(run_starts, append=len(min_keys)) >= MIN_POPULARITY_SCORE
        offsets = min_keys[run_starts[is_popular]] % rank_stride
        is_in_bounds = (
            (offsets >= padding)
            & (offsets < padding + TILE_BYTES)
            & (tile[offsets] != OUT_OF_BOUNDS_CLASS)
        )
        selected_offsets.append(
            offsets[is_in_bounds].astype(np.int64) + (tile_start - padding)
        )
    return np.concatenate(selected_offsets)


def _build_bloom_filter_chain(features: list[bytes]) -> bytes:
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, dict.fromkeys(features)), np.uint64
    )
    shifts = np.arange(BITS_PER_FEATURE, dtype=np.uint64) * (
        FILTER_BITS.bit_length() - 1
    )
    filter_indices = np.arange(len(hashes)) // FEATURES_PER_FILTER
    filters = np.zeros((filter_indices[-1] + 1, FILTER_BITS), bool)
    filters[filter_indices[:, None], (hashes[:, None] >> shifts) % FILTER_BITS] = True
    return base64.b64encode(np.packbits(filters))


def _compute_similarity(fingerprint: str, other: str) -> float:
    chains = [
        np.frombuffer(base64.b64decode(text), np.uint64)
        for text in sorted([fingerprint, other])
    ]
    chains.sort(key=lambda chain: np.bitwise_count(chain).sum())
    smaller, larger = (chain.reshape(-1, FILTER_BITS // 64) for chain in chains)
    smaller_bit_counts = _count_set_bits(smaller)
    larger_bit_counts = _count_set_bits(larger)
    best_scores = []
    for bloom, n_bits in zip(smaller, smaller_bit_counts, strict=True):
        max_overlap = np.minimum(n_bits, larger_bit_counts)
        expected_overlap = n_bits * larger_bit_counts / FILTER_BITS
        variance = (
            expected_overlap
            * (1 - n_bits / FILTER_BITS)
            * (1 - larger_bit_counts / FILTER_BITS)
        )
        cutoff = np.minimum(
            expected_overlap + CHANCE_OVERLAP_STDDEVS * np.sqrt(variance),
            max_overlap - 0.5,
        )
        best_scores.append(
            ((_count_set_bits(bloom & larger) - cutoff) / (max_overlap - cutoff)).max(
                initial=0.0
            )
        )
    return float(smaller_bit_counts @ best_scores / smaller_bit_counts.sum())


def _count_set_bits(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=1, dtype=np.float64)
