"""Sample a bounded set of labelled documents, removing exact and near duplicates."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, encode, min_by, posexplode, xxhash64

from ledgerferry.llm.batches import (
    hash_fraction,
    shingle_hashes,
    text_udf,
    sanitize_text,
)
from ledgerferry.sources.scratch import materialize

# MinHash LSH over word shingles: examples that match in any band are near duplicates.
SHINGLE_WORDS, N_BANDS, HASHES_PER_BAND = 5, 12, 3


def sample_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Return at most `max_examples` rows with `doc_id`, `text`, its `hash` and a `toxic` label."""
    return _drop_near_duplicate_examples(
        materialize(_sample_distinct_texts(docs, labels, max_examples))
    )


def _sample_distinct_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    matched = materialize(doc_labels.join(docs.select("doc_id").distinct(), "doc_id"))
    # Downsample first so the limit's final stage sees about twice the limit at any input size.
    id_hash = hash_fraction("doc_id")
    fraction = 2 * max_examples / max(matched.count(), 1)
    sampled = (
        matched.filter(id_hash < fraction)
        .orderBy(id_hash, "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return (
        texts.groupBy(sanitize_text().alias("text"))
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        .withColumn("hash", xxhash64("text"))
    )


def _drop_near_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near duplicates within each label using MinHash LSH.

    Many near duplicates of one toxic text would make all of its words look predictive.
    """
    multipliers = (
        np.random.default_rng(0).integers(2**63, size=N_BANDS * HASHES_PER_BAND) | 1
    )

    def hash_bands(text: bytes) -> np.ndarray:
        hashes = shingle_hashes(text, SHINGLE_WORDS).view(np.int64)
        signature = [
            (hashes * multiplier).min(initial=2**63 - 1) for multiplier in multipliers
        ]
        return np.bitwise_xor.reduce(np.reshape(signature, (N_BANDS, -1)), axis=1)

    lsh_udf = text_udf(
        lambda texts: list(map(hash_bands, texts.to_pylist())), "array<bigint>"
    )
    # Keep examples with the minimum hash in all their buckets: at most one row per sampled id.
    deduplicated = (
        examples.select(
            "*", posexplode(lsh_udf(encode("text", "UTF-8"))).alias("band", "key")
        )
        .groupBy("toxic", "band", "key")
        .agg(F.min("hash").alias("hash"), min_by("doc_id", "hash").alias("doc_id"))
        .groupBy("doc_id", "hash")
        .count()
        .filter(col("count") == N_BANDS)
        .groupBy("doc_id")
        .agg(F.min("hash").alias("hash"))
    )
    return examples.join(broadcast(materialize(deduplicated)), "hash", "left_semi")
