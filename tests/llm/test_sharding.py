"""Tests for Hilbert curve indexing, balanced contiguous shards and bounding-box file pruning."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col

from ledgerferry.llm.sharding import assign_shards, hilbert_index, write_shards
from ledgerferry.runtime import literal_frame
from tests.llm.corpora import documents, make_edge_case_rows


def assert_balanced_contiguous_shards(rows: list, n_shards: int) -> None:
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    sizes = [sum(row.shard == shard for row in rows) for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert [row.slot for row in rows] == [
        slot for size in sizes for slot in range(size)
    ]
    assert all(a.curve_index <= b.curve_index for a, b in pairwise(rows))


@pytest.mark.parametrize(("n", "bits"), [(1, 3), (2, 4), (3, 3), (4, 2), (5, 2)])
def test_hilbert_curve_has_unit_steps_and_contiguous_subcubes(spark, n, bits):
    grid = literal_frame(
        spark, zip(product(range(2**bits), repeat=n)), "point array<int>"
    )
    index_col = hilbert_index([col("point")[axis] for axis in range(n)], bits)
    indices, points = zip(
        *sorted(grid.select(index_col, "point").collect()), strict=True
    )
    assert indices == tuple(range(2 ** (n * bits)))
    assert all(math.dist(*step) == 1 for step in pairwise(points))
    subcubes = {
        (index >> n, *(x >> 1 for x in point)) for index, point in enumerate(points)
    }
    assert len(subcubes) == len(points) >> n


def test_filter_on_any_dimension_prunes_most_shards(spark, target):
    rng = random.Random(0)
    rows = [
        (n, "t", f"s{rng.randrange(100):02}", rng.paretovariate(1))
        for n in range(3_000)
    ]
    docs = literal_frame(
        spark, rows, "doc_id bigint, text string, source string, score double"
    )
    shards = write_shards(docs, target, ["source", "score"], n_shards=32)
    assert_balanced_contiguous_shards(shards.rows.collect(), 32)

    source_filter = {"source": ("s10", "s19")}
    score_filter = {"score": (1.0, 1.1)}
    assert (
        len(shards.overlapping(source_filter)) <= 12
        and len(shards.overlapping(score_filter)) <= 12
    )
    assert len(shards.overlapping(source_filter | score_filter)) <= 4
    actual = [row[:4] for row in shards.within(source_filter | score_filter).collect()]
    assert sorted(actual) == [
        row for row in rows if "s10" <= row[2] <= "s19" and row[3] <= 1.1
    ]


def test_skewed_key_is_balanced_regardless_of_input_partitioning(spark):
    docs = documents(
        spark, [(n, "copy", "hot" if n % 10 else f"s{n}") for n in range(1_001)]
    )
    rows = assign_shards(docs, ["source", "text"], 24).collect()
    assert_balanced_contiguous_shards(rows, 24)
    assert set(rows) == set(
        assign_shards(docs.repartition(7), ["source", "text"], 24).collect()
    )


@pytest.mark.parametrize("n_shards", [4, 24])
def test_all_edge_case_rows_are_assigned_to_shards(odd_docs, target, n_shards):
    shards = write_shards(odd_docs, target, ["source", "doc_id", "position"], n_shards)
    rows = shards.rows.collect()
    assert Counter(row[:3] for row in rows) == Counter(make_edge_case_rows())
    assert {(row.position, row["a.b"]) for row in rows} == {("position", "a.b")}
    assert_balanced_contiguous_shards(rows, n_shards)


def test_empty_input_produces_no_shards(no_docs, target):
    shards = write_shards(no_docs, target, ["source"], 24)
    assert shards.rows.isEmpty() and shards.within({"source": ("a", "z")}).isEmpty()
