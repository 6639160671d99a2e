"""Tests that the automaton agrees with brute-force window matching and reports correct offsets."""

import random
import re
from collections import Counter

import pytest

from ledgerferry.llm.decontamination import drop_contaminated, find_contamination
from ledgerferry.llm.window_automaton import WindowAutomaton
from ledgerferry.runtime import literal_frame
from tests.llm.corpora import (
    collect_by_doc_id,
    make_numbered_docs,
    make_edge_case_rows,
    get_executed_plan,
    prose,
)


def make_benchmark_df(spark, items):
    return literal_frame(spark, items, "item_id bigint, text string")


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination(text: str | None, items: list, width: int = 10) -> tuple:
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        size = min(width, len(item_words))
        windows = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + size]) in windows:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        bool(hit_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
    )


def summarize_contamination(row) -> tuple:
    return row.n_words, row.n_hit, row.contaminated, tuple(row.item_ids)


@pytest.mark.parametrize("max_bytes", [10**6, 60])
def test_contamination_matches_brute_force_reference(spark, max_bytes):
    rng = random.Random(0)

    def generate_text(n_words: int) -> str:
        words = rng.choices(["a", "A", "ab", "b", "É", "é", "7"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(item_id, generate_text(rng.randint(2, 8))) for item_id in range(5, 16)]
    texts = [generate_text(rng.randint(0, 60)) for _ in range(200)] * 2
    result = find_contamination(
        make_numbered_docs(spark, texts),
        make_benchmark_df(spark, items),
        window_words=4,
        max_benchmark_bytes=max_bytes,
    )
    expected = {
        doc_id: reference_contamination(text, items, 4)
        for doc_id, text in enumerate(texts)
    }
    assert {
        doc_id: summarize_contamination(row)
        for doc_id, row in collect_by_doc_id(result).items()
    } == expected
    assert {summary[2] for summary in expected.values()} == {True, False}


@pytest.mark.parametrize("width", [1, 2, 3, 7, 10, 13])
def test_automaton_matches_exact_windows_and_rejects_modified_ones(width):
    texts = [
        [b"%d.%d" % (size, i) for i in range(size)] for size in range(3 * width + 2)
    ]
    automaton = WindowAutomaton(texts, width)
    for text_index, words in enumerate(texts[1:], 1):
        size = min(width, len(words))
        for start in range(len(words) - size + 1):
            window = words[start : start + size]
            assert automaton.find(window) == ([(0, size)], {text_index})
            assert automaton.find([b"x", *window, b"y"]) == ([(1, size)], {text_index})
            assert automaton.find([*window[:-1], b"x"]) == ([], set())


def test_symbol_collisions_do_not_cause_false_matches():
    words = [b"%d" % number for number in range(1_000)]
    assert WindowAutomaton([[b"500"]], window_words=10).find(words) == ([(500, 1)], {0})


def test_passage_offsets_refer_to_original_text(spark):
    schema = "item_id string, question string, answer string"
    benchmark = literal_frame(spark, [("q1", "Où est la gare?", "à gauche")], schema)
    text = "😀 Alors… où   EST\nla -- Gare?! Hm: à gauche. Pas à gaucher."
    [row] = find_contamination(
        make_numbered_docs(spark, [text]), benchmark, fields=benchmark.columns[1:]
    ).collect()
    passages = [text[span.start : span.end] for span in row.passages]
    assert passages == ["où   EST\nla -- Gare", "à gauche"]
    assert (row.n_hit, row.item_ids) == (6, ["q1"])


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_docs):
    suffix = " ".join(prose(1, 60_000).split()[-12:])
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "two words"),
        (4, prose(2)),
        (4, prose(2)),
    ]
    items += [(10, suffix), (9, suffix)]
    actual = find_contamination(odd_docs, make_benchmark_df(spark, items)).collect()
    expected = [
        (doc_id, reference_contamination(text, items))
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert Counter(
        (row.doc_id, summarize_contamination(row)) for row in actual
    ) == Counter(expected)

    clean_docs = drop_contaminated(odd_docs, make_benchmark_df(spark, items))
    assert (
        clean_docs.columns == odd_docs.columns
        and get_executed_plan(clean_docs).count("ArrowEvalPython") == 1
    )
    expected_ids = Counter(doc_id for doc_id, summary in expected if not summary[2])
    assert Counter(row.doc_id for row in clean_docs.collect()) == expected_ids


def test_empty_tables(spark, odd_docs, no_docs):
    assert drop_contaminated(odd_docs, make_benchmark_df(spark, [])).count() == len(
        make_edge_case_rows()
    )
    assert find_contamination(no_docs, make_benchmark_df(spark, [(1, "a b")])).isEmpty()
