"""End-to-end tests for the LLM jobs and the corpus pipeline on full data directories."""

import hashlib
import html
import re
import struct
import zlib
from collections import Counter
from importlib.resources import files
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerferry.cli import discover_jobs, main
from ledgerferry.llm import jobs
from ledgerferry.llm.recipe import load_vocabulary
from ledgerferry.llm.token_files import TokenFiles
from ledgerferry.sources.folder import TableFolder
from ledgerferry.sources.scratch import materialize
from tests.helpers import assert_rows_equal, read_table, run_sql, settings
from tests.llm.corpora import collect_by_doc_id
from tests.llm.test_boilerplate import reference_remove_boilerplate
from tests.llm.test_decontamination import reference_contamination
from tests.llm.test_sharding import assert_balanced_contiguous_shards
from tests.llm.test_simhash import reference_duplicate_groups, plain_simhash
from tests.llm.test_token_files import reference_token_ids


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return dict(
        sorted(
            (row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")
        )
    )


@pytest.fixture(scope="module")
def prints(texts) -> dict[int, int]:
    return {doc_id: plain_simhash(text) for doc_id, text in texts.items()}


@pytest.fixture(scope="module")
def overlaps(sample_dir, texts) -> dict[int, tuple]:
    benchmark_items = [
        (row["item_id"], row["text"]) for row in read_table(sample_dir, "benchmark")
    ]
    return {
        doc_id: reference_contamination(text, benchmark_items)
        for doc_id, text in texts.items()
    }


def compute_token_checksums(doc_ids: list[int], texts: dict[int, str]) -> list[tuple]:
    encoded = reference_token_ids(
        load_vocabulary(), [texts[doc_id] for doc_id in doc_ids]
    )
    offsets = accumulate(map(len, encoded), initial=0)
    return [
        (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, ids, offset in zip(doc_ids, encoded, offsets, strict=False)
    ]


def test_token_files_contain_all_documents(spark, sample_dir, texts):
    assert_rows_equal(
        jobs.encode_token_files(spark, sample_dir),
        compute_token_checksums(list(texts), texts),
    )


def test_toxicity_scores_predict_held_out_labels(spark, sample_dir, texts):
    scores = collect_by_doc_id(jobs.toxicity_scores(spark, sample_dir))
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 4 == 2}
    assert {doc_id for doc_id in texts if scores[doc_id].held_out} == held_out
    confusion = Counter(
        (label["toxic"], scores[label["doc_id"]].predicted)
        for label in read_table(sample_dir, "labels")
        if label["doc_id"] in held_out
    )
    assert (
        confusion[1, 1] > 4 * confusion[1, 0]
        and confusion[0, 1] < 0.02 * confusion[0, 0]
    )


def test_contamination_matches_brute_force(spark, sample_dir, overlaps):
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            flagged,
        )
        for doc_id, (n_words, n_matched, flagged, ids) in overlaps.items()
    ]
    assert_rows_equal(
        jobs.benchmark_contamination(spark, sample_dir).drop("passages"), expected
    )


@pytest.mark.parametrize(
    "job", [jobs.benchmark_contamination, jobs.documents_without_boilerplate]
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    query = (
        files("ledgerferry.llm")
        .joinpath(f"{job.__name__}.sql")
        .read_text(encoding="utf-8")
    )
    assert_rows_equal(job(spark, sample_dir), run_sql(sample_dir, query))


def test_pii_is_pseudonymized_with_configured_key(spark, sample_dir, texts):
    rows = collect_by_doc_id(jobs.pseudonymized_documents(spark, sample_dir))
    pii_pattern = r"\w+\.\d+@[\w.]+|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+"
    matches = [
        (doc_id, value)
        for doc_id in texts
        for value in re.findall(pii_pattern, texts[doc_id])
    ]
    assert matches and not [
        value for doc_id, value in matches if value in rows[doc_id].text
    ]
    assert all(
        (row.text == texts[doc_id]) == (row.n_replaced == 0)
        for doc_id, row in rows.items()
    )

    session = spark.newSession()
    session.conf.set(jobs.PSEUDONYM_SECRET_CONF_KEY, "a key made up for the test")
    [(doc_id, _), *_] = matches
    assert (
        collect_by_doc_id(jobs.pseudonymized_documents(session, sample_dir))[
            doc_id
        ].text
        != rows[doc_id].text
    )


def test_page_texts_match_article_content(spark, sample_dir):
    expected = []
    for page in read_table(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(jobs.page_texts(spark, sample_dir), expected)


def test_source_mix_meets_targets_within_tolerance(spark, sample_dir, texts):
    plan = jobs.source_mix(spark, sample_dir)
    assert_rows_equal(
        plan.select("doc_id", "size"), [(i, len(t.split())) for i, t in texts.items()]
    )
    totals = (
        plan.groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect()
    )
    assert all(row.taken == pytest.approx(row.target, rel=0.001) for row in totals)


def test_near_duplicate_groups_match_brute_force(spark, sample_dir, prints):
    expected = [
        (i, f"{prints[i]:016x}", group_id)
        for i, group_id in reference_duplicate_groups(prints).items()
    ]
    assert_rows_equal(jobs.near_duplicate_groups(spark, sample_dir), expected)


def test_boilerplate_removal_matches_reference(spark, sample_dir):
    rows = [
        (r["doc_id"], r["text"], r["source"])
        for r in read_table(sample_dir, "documents")
    ]
    expected = reference_remove_boilerplate(rows, min_sites=5).elements()
    assert_rows_equal(jobs.documents_without_boilerplate(spark, sample_dir), expected)


def test_shards_contain_all_documents(spark, sample_dir, texts):
    rows = jobs.document_shards(spark, sample_dir).collect()
    assert sorted(row[:3] for row in rows) == [
        (i, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for i, text in texts.items()
    ]
    assert_balanced_contiguous_shards(rows, 24)


def test_exact_duplicates_have_same_fingerprint(spark, sample_dir, texts):
    rows = collect_by_doc_id(jobs.document_fingerprints(spark, sample_dir))
    pairs = {(text, rows[doc_id].fingerprint) for doc_id, text in texts.items()}
    assert len(pairs) == len(set(texts.values()))


def test_jobs_run_from_cli(spark, sample_dir, texts, target):
    assert (
        main(
            ["encode_token_files", sample_dir, "--target", target], discover_jobs(jobs)
        )
        == 0
    )
    assert TokenFiles(spark, target).checksums().count() == len(texts)


def test_each_pipeline_stage_produces_expected_output(
    spark, sample_dir, texts, prints, overlaps, target
):
    docs, ids_by_stage = TableFolder(spark, sample_dir)["documents"], []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, sample_dir))
        assert result.dtypes == docs.dtypes
        docs = result
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    non_toxic, deduplicated, decontaminated, mixed = ids_by_stage

    scores = collect_by_doc_id(jobs.toxicity_scores(spark, sample_dir))
    assert non_toxic == [doc_id for doc_id in texts if not scores[doc_id].predicted]
    assert deduplicated == sorted(
        set(reference_duplicate_groups({i: prints[i] for i in non_toxic}).values())
    )
    assert decontaminated == [
        doc_id for doc_id in deduplicated if not overlaps[doc_id][2]
    ]
    assert (
        len(texts)
        > len(non_toxic)
        > len(deduplicated)
        > len(decontaminated)
        > len(set(mixed))
    )
    assert set(mixed) < set(decontaminated) and 1 < max(Counter(mixed).values()) <= 3

    session = spark.newSession()
    session.conf.set(corpus_pipeline.TOKEN_OUTPUT_DIR_CONF_KEY, target)
    assert_rows_equal(
        corpus_pipeline.run(session, sample_dir), compute_token_checksums(mixed, texts)
    )
    assert TokenFiles(spark, target).documents().count() == len(mixed)


@pytest.mark.parametrize("given", ["odd_docs", "no_docs"])
def test_all_stages_handle_edge_case_and_empty_input(spark, sample_dir, request, given):
    docs = request.getfixturevalue(given)
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        results = [
            stage(spark, docs, sample_dir) for _, stage in corpus_pipeline.STAGES
        ]
        assert all(
            bool(result.collect()) == (given == "odd_docs") for result in results
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
