"""Tests that the generic operators match naive implementations and mitigate data skew."""

from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from ledgerferry.operators.joins import join_as_of, join_lookup
from ledgerferry.operators.ordered import with_row_number, with_running_sum
from ledgerferry.runtime import literal_frame
from tests.helpers import CLUSTER_LIKE_CONF, assert_rows_equal, collect_rows, settings

N_ROWS = 60_000


@pytest.fixture(autouse=True)
def sixteen_partitions(spark):
    with settings(spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "16"}):
        yield


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame where a third of the rows have key 7 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 5000 END AS key"
    return spark.range(N_ROWS).selectExpr("id", key_expr)


def max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(6000).selectExpr(
        "CAST(id % 3000 AS int) AS key", "id AS value"
    )
    salted_df = join_lookup(skewed, lookup_df, "key", how, spread_by="id")
    assert_rows_equal(salted_df, collect_rows(skewed.join(lookup_df, "key", how)))


def test_salted_join_reduces_skew_from_hot_and_null_keys(spark, skewed):
    lookup_df = spark.range(5000).toDF("key")
    assert max_partition_fraction(skewed.join(lookup_df, "key", "left")) > 0.33
    assert (
        max_partition_fraction(
            join_lookup(skewed, lookup_df, "key", "left", spread_by="id")
        )
        < 0.15
    )


def test_rows_are_deduplicated_before_salted_join(spark, skewed):
    def deduplicate(df: DataFrame) -> DataFrame:
        assert "value" not in df.columns
        return df.distinct()

    duplicated_df = skewed.withColumn(
        "id", when(col("key") == 7, 0).otherwise(col("id"))
    )
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
    joined_df = join_lookup(
        duplicated_df, lookup_df, "key", spread_by="id", drop_copies=deduplicate
    )
    assert_rows_equal(
        joined_df, collect_rows(duplicated_df.join(lookup_df, "key").distinct())
    )


@pytest.mark.parametrize("key", ["key", "id % 5000"])
def test_join_adds_partitions_to_limit_rows_per_task(spark, skewed, key):
    input_df = skewed.withColumn("key", expr(key))
    lookup_df = spark.range(5000).toDF("key")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        joined_df = join_lookup(
            input_df, lookup_df, "key", "left", spread_by="id", rows_per_task=1_000
        )
        assert max_partition_fraction(joined_df) * N_ROWS < 3_000
        assert_rows_equal(
            joined_df, collect_rows(input_df.join(lookup_df, "key", "left"))
        )


@pytest.mark.parametrize("key", ["key", "id % 5000"])
def test_deduplication_before_broadcast_join_limits_rows_per_task(spark, skewed, key):
    input_df = skewed.union(skewed).withColumn("key", expr(key))
    lookup_df = spark.range(200).selectExpr("id % 100 AS key")
    coalesce_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "10000",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    join_options = {"drop_copies": lambda df: df.distinct(), "rows_per_task": 2_000}
    with settings(spark, coalesce_conf):
        joined_df = join_lookup(
            input_df, lookup_df, "key", "left", spread_by="id", **join_options
        )
        assert max_partition_fraction(joined_df) * N_ROWS < 2_000
        assert_rows_equal(
            joined_df, collect_rows(input_df.distinct().join(lookup_df, "key", "left"))
        )


@pytest.mark.parametrize("threshold", ["-1", "10000"])
@pytest.mark.parametrize("row_id", ["id", "IF(key = 7, NULL, id)"])
def test_deduplication_partitions_stay_small_with_hot_key(
    spark, skewed, row_id, threshold
):
    deduplicated_dfs = []

    def deduplicate(df: DataFrame) -> DataFrame:
        deduplicated_dfs.append(df.distinct())
        return deduplicated_dfs[-1]

    input_df = skewed.union(skewed).withColumn("id", expr(row_id))
    lookup_df = spark.range(200).selectExpr("id % 100 AS key")
    coalesce_conf = {
        "spark.sql.autoBroadcastJoinThreshold": threshold,
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    join_options = {"drop_copies": deduplicate, "rows_per_task": 5_000}
    with settings(spark, coalesce_conf):
        joined_df = join_lookup(
            input_df, lookup_df, "key", "left", spread_by="id", **join_options
        )
        assert (
            max(max_partition_fraction(df) * df.count() for df in deduplicated_dfs)
            < 5_000
        )
        assert_rows_equal(
            joined_df, collect_rows(input_df.distinct().join(lookup_df, "key", "left"))
        )


def test_small_lookup_is_broadcast_without_shuffle(spark, skewed, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        join_lookup(
            skewed, spark.range(10).toDF("key"), "key", spread_by="id"
        ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("group", [["key"], []])
def test_running_sums_match_window_functions(skewed, group):
    value = when(col("id") % 7 > 2, col("id"))
    summed_df = with_running_sum(skewed, group, [desc("id")], total=value, place=lit(1))
    window = Window.partitionBy(*group).orderBy(desc("id"))
    expected_columns = {
        "total": F.sum(value).over(window),
        "place": row_number().over(window),
    }
    assert_rows_equal(summed_df, collect_rows(skewed.withColumns(expected_columns)))


def test_row_numbering_distributes_hot_key_across_partitions(skewed):
    numbered_df = with_row_number(skewed, ["key"], ["id"], "place").filter("place > 0")
    assert max_partition_fraction(numbered_df) < 0.2


def test_as_of_join_matches_latest_row_at_or_before_timestamp(spark):
    rng = Random(3)
    keys = [1, 1, 1, 2, 3, None]
    rows = [(n, rng.choice(keys), rng.randrange(40)) for n in range(600)]
    history = [
        (rng.choice(keys), rng.randrange(5, 40), n, rng.random()) for n in range(50)
    ]
    joined_df = join_as_of(
        literal_frame(spark, rows, "id int, key int, time int"),
        literal_frame(spark, history, "key int, time int, event int, price double"),
        on="key",
        time="time",
        tie_break="event",
    )
    expected = []
    for row_id, key, time in rows:
        candidates = [
            event for event in history if key and event[0] == key and event[1] <= time
        ]
        expected.append((row_id, key, time, *max(candidates, default=[None] * 4)[2:]))
    assert_rows_equal(joined_df, expected)


def test_as_of_join_preserves_requested_range_partitioning(spark, skewed):
    input_df = skewed.withColumn("time", col("id") % 1000)
    history_df = input_df.filter("id % 50 = 0").selectExpr("key", "time", "id AS event")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        joined_df = join_as_of(
            input_df, history_df, "key", "time", "event", n_ranges=40
        )
        assert max_partition_fraction(joined_df) * N_ROWS < 3_000
        assert_rows_equal(
            joined_df,
            collect_rows(join_as_of(input_df, history_df, "key", "time", "event")),
        )
