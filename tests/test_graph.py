"""Tests for graph level computation, transitive orphan detection and table load order."""

from collections import defaultdict
from itertools import count
from random import Random

import pytest

from ledgerferry.audit.integrity import find_transitive_orphans
from ledgerferry.catalog.foreign_keys import compute_load_order
from ledgerferry.operators import graph
from ledgerferry.runtime import literal_frame
from tests.helpers import assert_rows_equal, make_catalog_row, make_df, make_record

DEPTH = 600


def reference_node_levels(edges: list[tuple], quantifier) -> dict[tuple, int]:
    parents, levels = defaultdict(set), {}
    for name, parent, child in edges:
        parents[name, child].add(parent and (name, parent))
    for level in count():
        visited = {None, *levels}
        ready = [
            n
            for n in parents.keys() - visited
            if quantifier(p in visited for p in parents[n])
        ]
        if not ready:
            return levels
        levels |= dict.fromkeys(ready, level)


def make_edge_case_graphs() -> dict[str, list[str]]:
    """Map each node to two parents: a chain with alternating parent order, a hot key and cycles."""
    parents = {"root": ["nowhere"] * 2, "chain 0": ["root"] * 2}
    for n in range(1, DEPTH):
        parents[f"side {n}"] = [f"side {n}"] * 2
        parents[f"chain {n}"] = [f"chain {n - 1}", f"side {n}"][:: (-1) ** n]
    parents |= {f"leaf {n}": ["chain 7", "side 1"] for n in range(2_000)}
    parents |= {f"circle {n}": [f"circle {(n - 1) % 101}"] * 2 for n in range(101)}
    parents |= {f"entered {n}": [f"entered {(n - 1) % 101}"] * 2 for n in range(101)}
    return parents | {
        "entered 0": ["entered 100", "chain 3"],
        "below": ["circle 0", "chain 9"],
    }


@pytest.fixture
def few_steps(monkeypatch) -> None:
    monkeypatch.setattr(graph, "count", lambda: range(30))


@pytest.mark.parametrize(
    ("walk", "needs"), [(graph.shortest_levels, any), (graph.longest_levels, all)]
)
def test_levels_match_level_order_traversal(spark, cluster_settings, walk, needs):
    rng, edges = Random(1), []
    for name in map(str, range(150)):
        nodes = [f"n{n}" for n in range(rng.randint(1, 14))]
        pairs = [rng.choices(nodes, k=2) for _ in range(rng.randint(0, 2 * len(nodes)))]
        edges += [(name, *(sorted(pair) if int(name) % 2 else pair)) for pair in pairs]
        edges += [
            (name, None, node)
            for node in nodes
            if rng.random() < (0.2, 0.9)[needs is all]
        ]
    edges_df = literal_frame(
        spark, edges * 2, "graph string, parent string, child string"
    )
    assert_rows_equal(
        walk(edges_df),
        [(*node, n) for node, n in reference_node_levels(edges, needs).items()],
    )


def test_orphan_detection_converges_quickly_on_edge_case_graphs(spark, few_steps):
    self_reference = {"referenced_table_name": "t", "referenced_column_name": "rowid"}
    catalog_rows = [
        make_catalog_row("t", 1, "rowid"),
        *[make_catalog_row("t", n, f"fk{n}", **self_reference) for n in (2, 3)],
    ]
    parents = make_edge_case_graphs()
    rows = [make_record(n, "t", [key, *parents[key]]) for n, key in enumerate(parents)]
    edges = [("t", parent, key) for key in parents for parent in parents[key]]
    depths = reference_node_levels([*edges, ("t", None, "root")], any)
    catalog_df = make_df(spark, "catalog_columns", catalog_rows)
    orphans_df = find_transitive_orphans(make_df(spark, "dump_rows", rows), catalog_df)
    expected = [
        (n, depths["t", key]) for n, key in enumerate(parents) if ("t", key) in depths
    ]
    assert_rows_equal(orphans_df.select("record_id", "depth"), expected)
    assert max(depths.values()) == DEPTH


def test_load_order_converges_quickly_on_edge_case_graphs(spark, few_steps):
    parents = make_edge_case_graphs()
    catalog_rows = [
        make_catalog_row(table, position, "fk", referenced_table_name=parent)
        for table in parents
        for position, parent in enumerate(parents[table], start=1)
    ]
    edges = [
        ("shop", p if p in parents and p != t else None, t)
        for t in parents
        for p in parents[t]
    ]
    waves = reference_node_levels(edges, all)
    load_order_df = compute_load_order(make_df(spark, "catalog_columns", catalog_rows))
    assert_rows_equal(
        load_order_df.select("table_name", "wave"),
        [(t, waves.get(("shop", t))) for t in parents],
    )
    assert max(waves.values()) == DEPTH and ("shop", "below") not in waves
