"""Mixing sources to target weights, with each source's budget met by a subset sum.

A source is first repeated as often as fits its target. For the rest, its documents are counted by
exact length, a bounded knapsack says how many to take of each length, and a seeded order says
which. Only lengths are shuffled until the plan is applied.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgerferry.functions.text import sql_name
from ledgerferry.operators.joins import join_lookup
from ledgerferry.operators.ordered import with_row_number, with_running_sum
from ledgerferry.sources.scratch import materialize

# What the knapsack is left to fill. The rest of a budget is taken from all lengths in proportion.
KNAPSACK_TOKENS = 2**16


def word_count(text: str | Column = "text") -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0))


def repeating_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """`source` and `weight`: the sources by code point, null last, take the pattern in turns."""
    sources = docs.select("source").distinct()
    ranked = with_row_number(sources, [], [asc_nulls_last("source")], "rank")
    turn = ((col("rank") - 1) % len(pattern)).cast("int")
    return ranked.select("source", lit(list(pattern))[turn].alias("weight"))


def plan_mix(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Per row: `doc_id`, `source`, `size`, `source_size`, `target`, `copies` and `taken`.

    `weights` has `source` and `weight`; a source without a positive weight is left out of the
    mix. Targets split `share` (1 by default) of the corpus's size by weight. They stop at
    `max_epochs` (3) times their source, and the excess goes to the other sources by weight.
    `size` is the expression for a row's tokens, by default its words. `seed` picks the documents.

    A source's `taken` tokens add up to its rounded target if the knapsack finds documents that
    do, and else to the nearest sum. A null source is a source of its own. Null and empty texts
    have size 0 and are only repeated with their whole source. Documents are never cut. Repeated
    rows count separately and may differ by one copy. Among equal sizes, a hash of seed and id
    decides. An empty table gives no rows. Other columns only tell rows apart, whatever their names.
    """
    planned = _plan(docs, weights, **options)
    rows = planned.withColumn("repeat", explode(sequence(lit(1), "n_rows")))
    copies = col("epochs") + (col("repeat") <= col("n_picked")).cast("bigint")
    return rows.select(
        "identity.doc_id",
        "group.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The rows of the mix, each as often as `plan_mix` says with the same options."""
    copies = col("epochs") * col("n_rows") + col("n_picked")
    plan = _plan(docs, weights, **options).select("identity", copies.alias("copies"))
    rows = docs.select(_identity(docs), struct("*").alias("row")).dropDuplicates(
        ["identity"]
    )
    taken = rows.join(plan.filter("copies > 0"), "identity")
    return taken.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """How many to take of each positive size, listed in descending order, to meet the budget."""
    quotas = np.zeros_like(counts)
    total = int(sizes @ counts)
    bulk, owed = max(budget - KNAPSACK_TOKENS, 0), 0
    # What rounding leaves of one length's share passes to the next, so none is favoured.
    for place, (size, count) in enumerate(
        zip(sizes.tolist(), counts.tolist(), strict=True)
    ):
        owed += bulk * size * count
        quotas[place] = quota = min(count, owed // (size * total))
        owed -= quota * size * total
    return quotas + _bounded_knapsack(
        sizes, counts - quotas, budget - int(sizes @ quotas), seed
    )


def _bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """The counts whose sizes add up nearest to the budget; of two such sums, the lower."""
    # Bundles of 1, 2, 4, ... documents can make up any count, and each is used once at most.
    bundles = [
        (place, min(2**power, count + 1 - 2**power))
        for place, count in enumerate(np.minimum(counts, 2 * budget // sizes).tolist())
        for power in range(count.bit_length())
    ]
    reachable = np.zeros(2 * budget + 1, bool)
    last_bundle = np.zeros(2 * budget + 1, np.int32)
    reachable[0] = True
    for bundle in np.random.default_rng(seed).permutation(len(bundles)):
        if reachable[budget]:
            break
        place, n_docs = bundles[bundle]
        tokens = n_docs * sizes[place]
        new_sums = tokens + np.flatnonzero(reachable[:-tokens] & ~reachable[tokens:])
        reachable[new_sums], last_bundle[new_sums] = True, bundle

    sums = np.flatnonzero(reachable)
    taken = np.zeros_like(counts)
    left = sums[np.abs(sums - budget).argmin()]
    while left:
        place, n_docs = bundles[last_bundle[left]]
        taken[place] += n_docs
        left -= n_docs * sizes[place]
    return taken


def _plan(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Per distinct row: its `n_rows`, their `epochs`, and `n_picked` of them for one copy more."""
    size = greatest(word_count() if size is None else size, lit(0)).cast("bigint")
    measured = docs.select(_group(), size.alias("size"), _identity(docs))
    distinct = materialize(
        measured.groupBy(*measured.columns).agg(F.count("*").alias("n_rows"))
    )
    lengths = distinct.groupBy("group", "size").agg(F.sum("n_rows").alias("n_docs"))
    quotas = materialize(
        _quotas(lengths, _targets(distinct, weights, share, max_epochs), seed)
    )

    order = [xxhash64(lit(seed), "identity.doc_id"), "identity"]
    ranked = with_running_sum(distinct, ["group", "size"], order, rank=col("n_rows"))
    places_left = col("quota") - col("rank") + col("n_rows")
    return join_lookup(
        ranked, quotas, ["group", "size"], spread_by="identity", keys_like=distinct
    ).withColumn("n_picked", greatest(least(places_left, "n_rows"), lit(0)))


def _targets(
    distinct: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Each source's `target`: a common level times its weight, but no more than its cap."""
    weight = greatest(F.max("weight").cast("double"), lit(0.0)).alias("weight")
    sources = materialize(
        distinct.groupBy("group")
        .agg(F.sum(col("size") * col("n_rows")).alias("source_size"))
        .join(weights.groupBy(_group()).agg(weight), "group", "left")
        .fillna({"weight": 0.0})
        .withColumn("cap", when(col("weight") > 0, max_epochs * col("source_size")))
    )
    surplus = sources.agg(share * F.sum("source_size") - F.sum("cap")).first()[0]
    # Suppose that just the sources up to this one stay below their caps. Every such guess gives a
    # level that is too low, except the right one.
    guesses = with_running_sum(
        sources.filter("weight > 0"),
        [],
        [desc(col("cap") / col("weight")), "group"],
        free_caps=col("cap"),
        free_weight=col("weight"),
    )
    level = guesses.agg(
        F.max((col("free_caps") + surplus) / col("free_weight"))
    ).first()[0]
    target = least("cap", col("weight") * (level or 0.0))
    return sources.select("group", "source_size", target.alias("target"))


def _quotas(lengths: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """One task per source sees its distinct lengths: fewer than the root of twice its tokens."""

    def solve(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by([("size", "descending")])
        sizes = histogram["size"].to_numpy()
        counts = histogram["n_docs"].to_numpy()
        quotas, filled = np.zeros_like(counts), sizes > 0
        budget = histogram["budget"][0].as_py()
        quotas[filled] = fit_budget(sizes[filled], counts[filled], budget, seed % 2**64)
        return histogram.append_column("quota", pa.array(quotas))

    tokens = "CAST(round(target) AS bigint)"
    epoch = "greatest(source_size, 1)"
    budgets = targets.selectExpr(
        "*", f"{tokens} div {epoch} epochs", f"{tokens} % {epoch} budget"
    )
    histograms = (
        lengths.join(budgets, "group").selectExpr("group.source", "*").drop("group")
    )
    schema = f"{histograms.schema.toNullable().toDDL()}, quota bigint"
    solved = histograms.groupBy("source").applyInArrow(solve, schema)
    return solved.select(_group(), "size", "source_size", "target", "epochs", "quota")


def _group() -> Column:
    """The source inside a struct, where a null joins like any other value."""
    return struct("source").alias("group")


def _identity(docs: DataFrame) -> Column:
    """What tells rows apart even when their ids are missing or repeated."""
    cells = [col(sql_name(name)) for name in docs.columns]
    content = xxhash64(
        *[part for cell in cells for part in (cell.isNull(), cell.cast("string"))]
    )
    # With the type that it has once stored, a join on it can reuse an aggregate's shuffle.
    stored_type = "struct<doc_id: bigint, content: bigint>"
    return struct("doc_id", content).cast(stored_type).alias("identity")
