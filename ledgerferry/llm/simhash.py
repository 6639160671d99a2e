"""Near-duplicate detection using SimHash and exact search with vantage-point trees.

Fingerprints are deduplicated first, so any number of copies becomes a single point. The top levels
of a tree partition the distinct fingerprints into overlapping shards, and each task searches one
shard with a local tree. Only fingerprints and ids are shuffled until documents are dropped.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    struct,
    xxhash64,
)

from ledgerferry.llm.batches import (
    hash_fraction,
    broadcast_lazy_factory,
    shingle_hashes,
    text_udf,
)
from ledgerferry.llm.components import (
    MEMBERSHIP_SCHEMA,
    find_local_components,
    merge_components,
)
from ledgerferry.llm.vantage_trees import ShardTree, find_near_pairs
from ledgerferry.operators.joins import join_lookup
from ledgerferry.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHINGLE_BATCH_SIZE = 2**16
DOCUMENT_KEY_SCHEMA = "struct<lacks_id: boolean, doc_id: bigint, content: bigint>"

SHARD_SIZE = 1_000_000
# The sample only determines shard boundaries. It does not affect which pairs are found.
MAX_SAMPLE_SIZE = 100_000
MAX_SAMPLE_SHARE = 0.1
MIN_SAMPLE_PER_SHARD = 16


def simhash(text: str | Column = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column as a bigint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace and A-Z is lowercased. Repeated shingles count each time. A text with too few
    words forms one shingle; a null text or one without words hashes to 0.
    """

    def hash_text(text: bytes) -> int:
        hashes = shingle_hashes(text, shingle_words).astype(">u8")
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
        return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), signed=True)

    def hash_batch(texts: pa.Array) -> list[int]:
        return [hash_text(text) for text in texts.to_pylist()]

    return text_udf(hash_batch, "bigint")(coalesce(text, lit("")).cast("binary"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum id in its group).

    Groups are the connected components of fingerprints within Hamming distance `max_distance`.
    Null and empty texts have fingerprint 0 and are matched like any other. Matching uses only the
    text, so rows with the same id may be in different groups. A row with a null id gets its group's
    id, which is null if no member has one. Long texts are hashed in full, and tied bits are 0.
    Empty input returns no rows. Other columns are ignored regardless of their names.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("node"))
    )
    groups = materialize(
        _cluster_fingerprints(fingerprints, col("doc_id"), max_distance)
    )
    grouped = join_lookup(fingerprints, groups, "node", "left", spread_by="doc_id")
    component_id = coalesce("first", "doc_id").alias("component_id")
    return grouped.select("doc_id", col("node").alias("fingerprint"), component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` group, choosing the minimum `doc_id`."""
    doc_key = struct(isnull("doc_id"), "doc_id", xxhash64("text"))
    doc_key = doc_key.cast(DOCUMENT_KEY_SCHEMA).alias("identity")
    fingerprints = materialize(
        docs.select(doc_key, simhash("text", shingle_words).alias("node"))
    )
    groups = materialize(
        _cluster_fingerprints(fingerprints, col("identity"), max_distance)
    )
    grouped = join_lookup(fingerprints, groups, "node", spread_by="identity")
    duplicates = (
        grouped.filter("identity != first").select("identity", "first").distinct()
    )
    rows = docs.select(doc_key, struct("*").alias("row")).dropDuplicates(["identity"])
    # Avoid an anti join: Spark would push it below the aggregate and shuffle the texts twice.
    return (
        rows.join(duplicates, "identity", "left")
        .filter("first IS NULL")
        .select("row.*")
    )


def find_near_fingerprint_pairs(
    df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return pairs of distinct `fingerprint` values within Hamming distance `max_distance`.

    The output columns are `low`, `high` and `distance`.
    """

    def search_shard(shard: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in find_near_pairs(_collect_shard_nodes(shard), max_distance):
            if pairs.size:
                yield pa.record_batch(
                    {"low": pairs.min(axis=0), "high": pairs.max(axis=0)}
                )

    nodes = materialize(df.select(col("fingerprint").alias("node")).dropna().distinct())
    pairs = _shard_fingerprints(nodes, max_distance).applyInArrow(
        search_shard, "low bigint, high bigint"
    )
    return pairs.distinct().withColumn("distance", expr("bit_count(low ^ high)"))


def _cluster_fingerprints(
    fingerprints: DataFrame, doc_key: Column, max_distance: int
) -> DataFrame:
    """Map each fingerprint `node` in a multi-row group to the group's minimum key, `first`."""

    def cluster_shard(shard: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return find_local_components(
            find_near_pairs(_collect_shard_nodes(shard), max_distance)
        )

    nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.min(doc_key).alias("first"), count("*").alias("n_rows")
        )
    )
    roots = merge_components(
        _shard_fingerprints(nodes, max_distance).applyInArrow(
            cluster_shard, MEMBERSHIP_SCHEMA
        )
    )
    clustered = materialize(
        nodes.join(roots, "node", "left")
        .filter("root IS NOT NULL OR n_rows > 1")
        .select("node", "first", coalesce("root", "node").alias("root"))
    )
    min_keys = clustered.groupBy("root").agg(F.min("first").alias("first"))
    return join_lookup(
        clustered.drop("first"), min_keys, "root", spread_by="node"
    ).drop("root")


def _shard_fingerprints(nodes: DataFrame, max_distance: int) -> GroupedData:
    """Partition distinct fingerprints into enough task-sized shards to keep all cores busy."""
    spark = nodes.sparkSession
    nodes = nodes.select("node")
    n_nodes = max(nodes.count(), 1)
    sample_fraction = min(MAX_SAMPLE_SHARE, MAX_SAMPLE_SIZE / n_nodes)
    sample = nodes.filter(hash_fraction("node") < sample_fraction).toArrow()
    shard_size = min(SHARD_SIZE, n_nodes / (2 * spark.sparkContext.defaultParallelism))
    leaf_size = max(sample_fraction * shard_size, MIN_SAMPLE_PER_SHARD)
    fitted_tree = ShardTree.fit(sample["node"].to_numpy(), leaf_size, max_distance)
    get_tree = broadcast_lazy_factory(spark, ShardTree, *fitted_tree)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_ids, fingerprints in get_tree().route(batch["node"].to_numpy()):
                yield pa.record_batch({"shard": shard_ids, "node": fingerprints})

    return nodes.mapInArrow(route_to_shards, "shard bigint, node bigint").groupBy(
        "shard"
    )


def _collect_shard_nodes(shard: Iterator[pa.RecordBatch]) -> np.ndarray:
    return np.concatenate([batch["node"].to_numpy() for batch in shard])
