"""Shard documents along a Hilbert curve over several metadata dimensions.

Rows that are close on the curve are close in every dimension. Each shard is a contiguous range of
the curve, so its bounding box is small and a filter on any dimension can skip most files.
"""

from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from ledgerferry.llm.batches import broadcast_lazy_factory
from ledgerferry.operators.ordered import with_running_sum
from ledgerferry.runtime import run_concurrently
from ledgerferry.sources.scratch import materialize

CELL_BITS = 6
MAX_DIMENSIONS = 5
SORT_KEY = ["curve_index", "tie_break"]
# Estimated per-row overhead in a task, excluding the text.
ROW_BYTES = 100


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    cell_bits: int = CELL_BITS,
) -> DataFrame:
    """Add `curve_index`, `shard` and `slot` columns, replacing any with the same names.

    Each dimension, of any orderable type, is bucketed into up to `2**cell_bits` quantile cells,
    with nulls in the first. Rows are sorted by Hilbert index, then by a hash of `doc_id` and text,
    and split into shards whose row counts differ by at most one. A large cell may span shards.
    `slot` is the zero-based row number within a shard. Every row gets its own slot, including
    duplicates and regardless of its text. With fewer rows than shards, some shards stay empty.
    Empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = docs.sparkSession
    cells = run_concurrently(
        spark, lambda name: _quantile_cell(docs, name, cell_bits), dimensions
    )
    keyed = docs.select(
        struct("*").alias("row"),
        hilbert_index(list(cells.values()), cell_bits).alias("curve_index"),
        xxhash64("doc_id", "text").alias("tie_break"),
    )
    numbered, n_rows = _sort_by_hilbert_index(keyed)
    sharded = numbered.withColumn(
        "shard", expr(f"position * {n_shards} div {max(n_rows, 1)}")
    )
    shard_start = expr(f"(shard * {n_rows} + {n_shards - 1}) div {n_shards}")
    row = (
        col("row")
        .withField("curve_index", col("curve_index"))
        .withField("shard", col("shard").cast("int"))
        .withField("slot", col("position") - shard_start)
    )
    return sharded.select(row.alias("row")).select("row.*")


def write_shards(
    docs: DataFrame,
    output_dir: str,
    dimensions: Sequence[str],
    n_shards: int,
    cell_bits: int = CELL_BITS,
) -> "Shards":
    """Write the result of `assign_shards` to a new directory, with a per-shard min/max index."""
    spark = docs.sparkSession
    sharded = assign_shards(docs, dimensions, n_shards, cell_bits)
    sorted_rows = sharded.sortWithinPartitions("shard", "slot")
    sorted_rows.write.partitionBy("shard").parquet(
        f"{output_dir}/rows", compression="zstd"
    )
    sharded.limit(0).write.parquet(f"{output_dir}/schema")

    def agg_bounds(agg_fn) -> Column:
        return struct(*[agg_fn(name).alias(name) for name in dimensions])

    written = spark.read.schema(sharded.schema).parquet(f"{output_dir}/rows")
    boxes = written.groupBy("shard").agg(
        count("*").alias("n_rows"),
        agg_bounds(F.min).alias("low"),
        agg_bounds(F.max).alias("high"),
    )
    boxes.write.parquet(f"{output_dir}/boxes")
    return Shards(spark, output_dir)


class Shards:
    """Reader for completed `write_shards` output: its `rows` and per-shard bounding `boxes`."""

    def __init__(self, spark: SparkSession, path: str):
        self.boxes = spark.read.parquet(f"{path}/boxes")
        schema = spark.read.parquet(f"{path}/schema").schema
        self.rows = spark.read.schema(schema).parquet(f"{path}/rows")

    def overlapping(self, ranges: Mapping[str, tuple]) -> list[int]:
        """Return the ids of shards whose bounding boxes overlap all the given inclusive ranges."""
        boxes = self.boxes
        for name, (low, high) in ranges.items():
            boxes = boxes.filter(
                (col("low")[name] <= high) & (col("high")[name] >= low)
            )
        return sorted(row.shard for row in boxes.select("shard").collect())

    def within(self, ranges: Mapping[str, tuple]) -> DataFrame:
        """Return the rows within the inclusive ranges. Partition pruning skips other shards."""
        rows = self.rows.filter(col("shard").isin(self.overlapping(ranges)))
        for name, (low, high) in ranges.items():
            rows = rows.filter(col(name).between(low, high))
        return rows


def hilbert_index(cells: Sequence[Column], cell_bits: int) -> Column:
    """Return the Hilbert curve index of the point with coordinates `cells`."""
    n = len(cells)
    if not 1 <= n <= MAX_DIMENSIONS or not 1 <= cell_bits <= 12:
        raise ValueError(
            f"a curve has 1 to {MAX_DIMENSIONS} dimensions of 1 to 12 bits"
        )
    ranks, next_states = (lit(table.ravel()) for table in _build_hilbert_tables(n))

    def descend_level(acc: Column, mask: Column) -> Column:
        bits = [
            (acc["point"][axis].bitwiseAND(mask) != 0).cast("int") for axis in range(n)
        ]
        table_idx = acc["state"] * 2**n + sum(
            bit * 2**axis for axis, bit in enumerate(bits)
        )
        index = acc["index"] * 2**n + ranks[table_idx]
        return acc.withField("index", index).withField("state", next_states[table_idx])

    initial = struct(array(*cells), lit(0), lit(0))
    initial = initial.cast("struct<point: array<int>, index: bigint, state: int>")
    masks = lit([2**level for level in reversed(range(cell_bits))])
    return aggregate(masks, initial, descend_level)["index"]


def _sort_by_hilbert_index(keyed: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with a zero-based `position`, and the row count. Texts are shuffled once.

    If length is a dimension, long texts cluster together and cause skew. The keys alone are
    therefore sorted first and split into ranges of about equal byte size, described by one
    boundary row per shuffle partition.
    """
    spark = keyed.sparkSession
    size = F.sum(coalesce(octet_length("row.text"), lit(0)) + ROW_BYTES).alias("size")
    keys = materialize(keyed.groupBy(*SORT_KEY).agg(count("*").alias("n"), size))
    n_rows, n_bytes = keys.agg(F.sum("n"), F.sum("size")).fillna(0).first()
    range_bytes = 1 + n_bytes // int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = (
        with_running_sum(keys, [], SORT_KEY, n_so_far=col("n"), size_so_far=col("size"))
        .groupBy(expr(f"(size_so_far - size) div {range_bytes}"))
        .agg(F.min(struct(*SORT_KEY, col("n_so_far") - col("n"))).alias("start"))
    )
    starts = np.array(sorted(row.start for row in ranges.collect()), np.int64).reshape(
        -1, 3
    )
    lookup = broadcast_lazy_factory(
        spark, lambda *c: (np.rec.fromarrays(c[:2]), c[2]), *starts.T
    )

    @arrow_udf("range int, first bigint")
    def find_range(*key: pa.Array) -> pa.Array:
        first_keys, first_positions = lookup()
        indices = first_keys.searchsorted(np.rec.fromarrays(key), side="right") - 1
        return pa.StructArray.from_arrays(
            [indices, first_positions[indices]], ["range", "first"]
        )

    range_window = Window.partitionBy("range").orderBy(*SORT_KEY)
    return (
        keyed.withColumn("place", find_range(*SORT_KEY))
        .select("row", *SORT_KEY, "place.*")
        .repartitionById(max(len(starts), 1), "range")
        .withColumn("position", col("first") + row_number().over(range_window) - 1)
    ), n_rows


def _build_hilbert_tables(n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Build the visit-rank and next-state lookup tables, indexed by cube orientation and corner.

    An orientation is the corner at which the curve enters and the axis along which it leaves.
    Corners are visited in Gray code order, reflected and rotated to match the orientation.
    """

    def rotated_gray_code(value: int, shift: int) -> int:
        code = (value ^ value >> 1) << shift
        return (code | code >> n_dims) % 2**n_dims

    ranks, next_states = np.zeros((2, 2**n_dims, n_dims, 2**n_dims), np.int32)
    for entry, axis, rank in product(range(2**n_dims), range(n_dims), range(2**n_dims)):
        corner = entry ^ rotated_gray_code(rank, axis + 1)
        prev_even_rank = max(rank - 1, 0) & ~1
        rotation = (
            ((prev_even_rank + 2) & -(prev_even_rank + 2)).bit_length() if rank else 1
        )
        subcube_entry = entry ^ rotated_gray_code(prev_even_rank, axis + 1)
        ranks[entry, axis, corner] = rank
        next_states[entry, axis, corner] = (
            subcube_entry * n_dims + (axis + rotation) % n_dims
        )
    return ranks, next_states


def _quantile_cell(docs: DataFrame, dimension: str, cell_bits: int) -> Column:
    """Map each value to a quantile cell based on its exact midrank among the non-null rows."""
    values = docs.select(col(dimension).alias("value")).dropna()
    counts = materialize(values.groupBy("value").agg(count("*").alias("n")))
    total = counts.agg(F.sum("n")).first()[0]
    if not total:
        return lit(0)
    ranked = with_running_sum(counts, [], ["value"], so_far=col("n"))
    cell = floor((col("so_far") - col("n") / 2) / total * 2**cell_bits).alias("cell")
    cell_ids, bounds = zip(
        *sorted(ranked.groupBy(cell).agg(F.min("value")).collect()), strict=True
    )
    bucket_idx = F.size(
        F.filter(lit(list(bounds)), lambda bound: bound <= col(dimension))
    )
    return lit([0, *cell_ids])[bucket_idx]
