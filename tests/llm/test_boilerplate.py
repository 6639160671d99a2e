"""Tests for boilerplate removal by distinct site count, with exact counts near the threshold."""

import random
from collections import Counter, defaultdict

from pyspark.sql.functions import lit, parse_url

from ledgerferry.llm.boilerplate import remove_boilerplate_lines, find_boilerplate_lines
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    with_conflicting_columns,
)


def reference_remove_boilerplate(rows: list[tuple], min_sites: int) -> Counter:
    sites_by_line = defaultdict(set)
    cleaned = Counter()
    for _, text, site in rows:
        for line in (text or "").encode().split(b"\n"):
            sites_by_line[line.strip()].add(site)
    boilerplate = {
        line
        for line, sites in sites_by_line.items()
        if line and len(sites) >= min_sites
    }
    for doc_id, text, _ in rows:
        lines = text.split("\n") if text else []
        content_lines = [
            line for line in lines if line.encode().strip() not in boilerplate
        ]
        cleaned[
            doc_id,
            text and "\n".join(content_lines),
            len(lines),
            len(lines) - len(content_lines),
        ] += 1
    return cleaned


def count_result_rows(result) -> Counter:
    return Counter(
        map(tuple, result.select("doc_id", "text", "n_lines", "n_removed").collect())
    )


def test_removes_lines_by_distinct_site_count_not_frequency(spark):
    rows = [(n, "own footer\nown footer", "a") for n in range(50)]
    rows += [(50, "story\n\n Share this\r\n", "a"), (51, "Share this", "b")]
    rows += [(52, "\nShare this", None)]
    cleaned = count_result_rows(
        remove_boilerplate_lines(documents(spark, rows), min_sites=3)
    )
    assert (0, "own footer\nown footer", 2, 0) in cleaned
    assert {(50, "story\n\n", 4, 1), (51, "", 1, 1), (52, "", 2, 1)} < set(cleaned)


def test_removal_matches_reference_on_edge_cases(spark):
    rng = random.Random(0)
    lines = ["", " ", *(f"line {n}" for n in range(400))]
    rows = [
        (n % 250, "\n".join(rng.choices(lines, k=6)), rng.choice([None, *"aaaabcdefg"]))
        for n in range(300)
    ]
    rows += [*rows[:20], *make_edge_case_rows(), (None, "\n".join(lines * 100), "h")]
    result = remove_boilerplate_lines(with_conflicting_columns(documents(spark, rows)))
    assert count_result_rows(result) == reference_remove_boilerplate(rows, min_sites=5)
    assert result.select("lines", "`a.b`").distinct().collect() == [("lines", "a.b")]
    assert "Python" not in get_executed_plan(
        result
    ) and "Arrow" not in get_executed_plan(result)


def test_low_precision_sketch_falls_back_to_exact_counts_near_threshold(spark):
    site_counts = [10, *range(990, 1_011), 4_000]
    rows = [
        (n, "\n".join(f"on {k}" for k in site_counts if n < k), f"s{n}")
        for n in range(4_000)
    ]
    boilerplate = find_boilerplate_lines(
        documents(spark, rows), min_sites=1_000, sketch_bits=8
    ).collect()
    assert sorted(row.n_sites for row in boilerplate if row.is_exact) == list(
        range(1_000, 1_011)
    )
    [estimate] = [row.n_sites for row in boilerplate if not row.is_exact]
    assert 3_000 < estimate < 5_000


def test_site_accepts_column_expression(spark):
    urls = ["https://a.example/1", "https://a.example/2", "https://b.example/1"]
    docs = documents(spark, [(n, "line", url) for n, url in enumerate(urls)])
    host = parse_url("source", lit("HOST"))
    assert [
        row.n_sites for row in find_boilerplate_lines(docs, host, min_sites=2).collect()
    ] == [2]


def test_empty_input_returns_no_rows(no_docs):
    assert remove_boilerplate_lines(no_docs).isEmpty()
