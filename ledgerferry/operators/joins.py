"""Skew-aware joins that avoid sending all rows of a hot key to one task."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    try_element_at,
    xxhash64,
)
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from ledgerferry.operators.frames import union_all
from ledgerferry.operators.ordered import with_running_max

# Keys are counted per hash bucket, so each task emits a bounded number of counts.
KEY_BUCKETS = 2**16
# Only the largest buckets are salted. Any other holds under 0.4% of the rows and is left to AQE.
MAX_SALTED_BUCKETS = 256


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | Column,
    keys_like: DataFrame | None = None,
    drop_copies: Callable[[DataFrame], DataFrame] | None = None,
    rows_per_task: int | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to `lookup_df`, whose keys must not be.

    If either side is under the session's broadcast threshold, Spark is left to broadcast it.
    Otherwise the join shuffles and hot keys are salted with a hash of `spread_by`, which is
    deterministic across task retries. Only the lookup rows of hot keys are replicated.

    Detecting hot keys takes one extra pass over the key columns. If `df` is expensive to compute,
    pass a plain table with a similar key distribution as `keys_like`. It only affects
    partitioning, never the join result.

    `drop_copies` deduplicates before the join, while rows are narrower, unless an unsalted join
    shuffle already co-locates the duplicates. Salting cannot distribute identical rows.

    Spark sizes shuffle partitions by compressed bytes, but narrow rows take many times that space
    once sorted and grouped. With `rows_per_task`, a shuffle join uses enough partitions to keep
    each near that many rows per side, and at least the session's shuffle partition count. Each
    task then builds a hash table from its lookup partition, so neither side is sorted.
    Deduplication needs its own shuffle if the lookup is broadcast or a key is hot, and uses the
    same target partition size. Duplicates must then match on the join keys and `spread_by`.
    Since deduplication shuffles `df` anyway, a lookup with more than `rows_per_task` rows is not
    broadcast in that case, however small its files are.

    Size estimates are based on compressed files and assume one element per array. If they are far
    too low, set `may_broadcast=False` so that neither side is collected to the driver.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined with {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    repartition_for_dedup = drop_copies is not None and rows_per_task is not None
    drop_copies = drop_copies or (lambda df: df)
    can_broadcast_lookup = may_broadcast and fits_broadcast(lookup_df)
    if (can_broadcast_lookup and not repartition_for_dedup) or (
        may_broadcast and fits_broadcast(df)
    ):
        return drop_copies(df).join(lookup_df, keys, how)

    # Equal values only have equal hashes if their data types match on both sides.
    key_hash = xxhash64(*[col(key).try_cast(df.schema[key].dataType) for key in keys])
    bucket = pmod(key_hash, lit(KEY_BUCKETS)).cast("int")
    bucket_counts, n_rows = _count_largest_buckets(
        df if keys_like is None else keys_like, bucket
    )
    n_lookup_rows = lookup_df.count() if rows_per_task else 0
    min_partitions = (
        math.ceil(max(n_rows, n_lookup_rows) / rows_per_task) if rows_per_task else 1
    )
    if can_broadcast_lookup and n_lookup_rows <= rows_per_task:
        if min_partitions <= 1:
            deduped_df = drop_copies(df)
        elif _hot_bucket_salt_counts(bucket_counts, n_rows, min_partitions):
            deduped_df = _deduplicate_balanced(
                df, drop_copies, [*keys, spread_by], min_partitions
            )
        else:
            deduped_df = drop_copies(df.repartition(min_partitions, *keys))
        return deduped_df.join(lookup_df, keys, how)

    n_partitions = _shuffle_partition_count(df, min_partitions)

    def shuffle_join(
        left: DataFrame, right: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if min_partitions > 1:
            left = left.repartition(n_partitions, *join_keys)
            right = right.repartition(n_partitions, *join_keys)
            if may_broadcast:
                right = right.hint("shuffle_hash")
        return left.join(
            right if may_broadcast else right.hint("merge"), join_keys, how
        )

    salt_counts = _hot_bucket_salt_counts(bucket_counts, n_rows, n_partitions)
    if not salt_counts:
        return drop_copies(shuffle_join(df, lookup_df, keys))

    if repartition_for_dedup and min_partitions > 1:
        deduped_df = _deduplicate_balanced(
            df, drop_copies, [*keys, spread_by], min_partitions
        )
    else:
        deduped_df = drop_copies(df)
    salt_count_map = map_from_arrays(
        lit(list(salt_counts)), lit(list(salt_counts.values()))
    )
    n_salts = coalesce(try_element_at(salt_count_map, bucket), lit(1))
    salted_df = deduped_df.withColumn("_salt", pmod(F.hash(spread_by), n_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return shuffle_join(salted_df, replicated_df, [*keys, "_salt"]).drop("_salt")


def shuffle_hash_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    how: str = "inner",
    *,
    rows_per_task: int,
) -> DataFrame:
    """Join `df` to `lookup_df` without sorting either side. Neither may have skewed keys.

    Each task builds a hash table from at most about `rows_per_task` lookup rows and probes it with
    `df`. This requires counting the lookup; if it fits in one partition, Spark plans the join.
    """
    min_partitions = math.ceil(lookup_df.count() / rows_per_task)
    if min_partitions <= 1:
        return df.join(lookup_df, on, how)
    # Repartition both sides, or Spark would reuse any smaller partition count `df` already has.
    n_partitions = _shuffle_partition_count(df, min_partitions)
    build_df = lookup_df.repartition(n_partitions, on).hint("shuffle_hash")
    return df.repartition(n_partitions, on).join(build_df, on, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`.

    Spark Connect shows no estimates, so there every join is prepared for a shuffle.
    """
    if not isinstance(df, ClassicDataFrame):
        return False
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _shuffle_partition_count(df: DataFrame, min_partitions: int) -> int:
    return max(
        min_partitions, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def _deduplicate_balanced(
    df: DataFrame,
    drop_copies: Callable[[DataFrame], DataFrame],
    dedup_keys: Sequence[str | Column],
    n_partitions: int,
) -> DataFrame:
    """Deduplicate in `n_partitions` balanced partitions. Duplicates must match on `dedup_keys`."""
    bucket = pmod(xxhash64(*dedup_keys), lit(KEY_BUCKETS)).cast("int")
    hot_buckets = list(
        _hot_bucket_salt_counts(*_count_largest_buckets(df, bucket), n_partitions)
    )
    if not hot_buckets:
        return drop_copies(df.repartition(n_partitions, *dedup_keys))
    # Hashing cannot distribute duplicates of one row, so partial aggregation reduces them first.
    is_hot = bucket.isin(hot_buckets)
    non_skewed_df = df.filter(~is_hot).repartition(n_partitions, *dedup_keys)
    return union_all([drop_copies(non_skewed_df), drop_copies(df.filter(is_hot))])


def _count_largest_buckets(df: DataFrame, bucket: Column) -> tuple[dict[int, int], int]:
    """Return the row counts of the largest buckets and the total row count."""
    counts_df = df.groupBy(bucket.alias("slot")).count()
    rollup_df = counts_df.rollup("slot").agg(F.sum("count").alias("count"))
    bucket_counts = dict(rollup_df.orderBy(desc("count")).take(MAX_SALTED_BUCKETS + 1))
    total_rows = bucket_counts.pop(None, 0)
    return bucket_counts, total_rows


def _hot_bucket_salt_counts(
    bucket_counts: dict[int, int], total_rows: int, n_partitions: int
) -> dict[int, int]:
    """Return the salt count for each bucket that would fill at least half a shuffle partition."""
    max_salts = min(4 * n_partitions, KEY_BUCKETS)
    salt_counts = {
        bucket: max_salts * count // total_rows
        for bucket, count in bucket_counts.items()
    }
    return {bucket: n for bucket, n in salt_counts.items() if n > 1}


def join_as_of(
    df: DataFrame,
    history_df: DataFrame,
    on: str,
    time: str,
    tie_break: str,
    n_ranges: int | None = None,
) -> DataFrame:
    """Join each row to the latest `history_df` row with the same key, at or before its `time`.

    The highest `tie_break` resolves equal times, and unmatched rows get nulls. Both sides are
    unioned into one timeline and the history is forward-filled, so no candidate pairs are built.
    `n_ranges` sets the number of range partitions; by default Spark sizes them by compressed bytes.
    """
    value_cols = [name for name in history_df.columns if name not in (on, time)]
    event_cols = [time, tie_break, *[name for name in value_cols if name != tie_break]]
    events_df = history_df.dropna(subset=[on, time]).select(
        on, time, struct(*event_cols).alias("_event")
    )
    # The hash lets a partition boundary fall between rows with the same key and time. It is null
    # for history rows, so they sort before input rows with the same time.
    timeline_df = union_all([df.withColumn("_spread", F.hash(*df.columns)), events_df])
    order = [time, asc_nulls_first("_spread")]
    filled_df = with_running_max(
        timeline_df, [on], order, n_ranges, _latest=col("_event")
    )
    return filled_df.filter(col("_event").isNull()).select(
        *df.columns, *[col("_latest")[name].alias(name) for name in value_cols]
    )
