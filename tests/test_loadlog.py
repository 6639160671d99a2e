"""Tests for load verdicts and server message decoding against a pure-Python reference."""

import re

from ledgerferry.loadlog import jobs, messages
from ledgerferry.loadlog.files import read_log_files
from ledgerferry.plans.operations import ingest_load_logs
from ledgerferry.sources.store import load
from tests.awkward_data import generate_random_texts
from tests.helpers import assert_rows_equal, make_df, group_rows, read_table, settings


def extract_numbers(lines: list[dict], pattern: str) -> list[int]:
    """Return the number captured by the pattern in each matching line."""
    matches = (
        re.search(
            pattern.replace("DB", re.escape(row["db_name"])),
            row["line"] or "",
            re.ASCII,
        )
        for row in lines
    )
    numbers = [match[1].replace(",", "") for match in matches if match]
    return [int(number) if 0 < len(number) <= 15 else 0 for number in numbers]


def test_load_verdicts_and_stored_reports_match_reference(spark, data_dir, target):
    expected = []
    for (load_id,), log_rows in group_rows(
        read_table(data_dir, "load_log"), "load_id"
    ).items():
        lines = [
            duplicates[0]
            for _, duplicates in sorted(group_rows(log_rows, "line_no").items())
        ]
        exit_code = [
            None,
            *(row["exit_code"] for row in lines if row["exit_code"] is not None),
        ][-1]
        total = sum(extract_numbers(lines, r"Total import time\s[\s✓]*([\d,]+)")[:1])
        total = total or sum(extract_numbers(lines, r"DB\.llx_\S+\s+0\s+\d+\s+(\d+)"))
        errors = [
            row["line"].strip(" \t\n\r\v\0")
            for row in lines
            if re.search(r"(?ai)kaboom|\b(error|fatal)\b", row["line"] or "")
        ]
        conditions = {
            "unfinished": exit_code is None,
            "failed": exit_code,
            "empty": not total,
        }
        verdict = next(
            filter(conditions.get, conditions), "warnings" if errors else "ok"
        )
        reported_errors = errors[: 15 if verdict == "empty" else 10]
        expected.append(
            (load_id, exit_code, total, len(errors), verdict, reported_errors)
        )

    assert_rows_equal(
        jobs.load_verdict(spark, data_dir, target), [row[:-1] for row in expected]
    )
    assert_rows_equal(load(spark, target, "load_reports"), expected)


def test_invalid_utf8_is_replaced_per_unicode_standard(spark):
    # Synthetic, deliberately malformed input built from the boundary values of UTF-8 byte ranges.
    boundary_bytes = bytes.fromhex(
        "00 41 80 8f 90 9f a0 bd bf c0 c2 df e0 e1 ed ef f0 f1 f4 f5 ff"
    )
    details = [
        *generate_random_texts([bytes([byte]) for byte in boundary_bytes]),
        "🙂".encode() * 150,
    ]
    log = [
        {"load_id": 1, "line_no": n, "detail": raw}
        for n, raw in enumerate([*details, None])
    ]
    expected = [
        (
            1,
            n,
            len(raw),
            (text := raw.decode(errors="replace")).encode() == raw,
            text,
            text[:100],
        )
        for n, raw in enumerate(details)
    ]
    assert_rows_equal(
        messages.decode_error_details(make_df(spark, "load_log", log * 2)), expected
    )


def test_log_ingestion_numbers_lines_across_splits_and_feeds_reports(
    spark, tmp_path, target
):
    # Synthetic logs; one deliberately contains the byte 0xFF, which is invalid UTF-8.
    long_log = [f"line {n % 7}" for n in range(3_000)]
    logs = {
        "7.log": "\n".join(long_log).encode(),
        "8.log": b"\xef\xbb\xbf first \r\n\nERROR \xff\n",
        "9.log": b"",
        "notes.txt": b"no load's log\n",
        "loads.jsonl": b'{"load_id": 8, "db_name": "shop", "exit_code": 1}\n',
    }
    (log_dir := tmp_path / "2025").mkdir()
    for name, content in logs.items():
        (log_dir / name).write_bytes(content)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = ingest_load_logs(spark, str(log_dir), target)

    expected = [(7, n, None, line, None) for n, line in enumerate(long_log, start=1)]
    expected += [(8, 1, "shop", "\ufeff first \r", None), (8, 2, "shop", "", None)]
    expected += [(8, 3, "shop", "ERROR \ufffd", 1)]
    assert_rows_equal(
        lines_df.select("load_id", "line_no", "db_name", "line", "exit_code"), expected
    )
    verdicts_df = jobs.load_verdict(spark, target).select("load_id", "verdict")
    assert_rows_equal(verdicts_df, [(7, "unfinished"), (8, "failed")])
    assert_rows_equal(
        jobs.load_error_lines(spark, target).select("load_id", "line_no"), [(8, 3)]
    )


def test_small_log_files_are_compacted_into_few_intermediate_files(spark, tmp_path):
    # The logs are synthetic.
    n_cores = spark.sparkContext.defaultParallelism
    load_ids = range(160 * n_cores)
    for load_id in load_ids:
        (tmp_path / f"{load_id}.log").write_text(f"{load_id}.1\n{load_id}.2\n")
    lines_df = read_log_files(spark, str(tmp_path))
    assert len(lines_df.inputFiles()) <= 2 * n_cores
    expected = [(load_id, n, f"{load_id}.{n}") for load_id in load_ids for n in (1, 2)]
    assert_rows_equal(lines_df.select("load_id", "line_no", "line"), expected)
