"""Tests that token files round-trip the exact IDs produced by tokenizing each full text."""

import struct
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from ledgerferry.llm import tokenization
from ledgerferry.llm.recipe import load_vocabulary
from ledgerferry.llm.token_files import BitPlaneLayout, TokenFiles, write_token_files
from ledgerferry.llm.tokenization import TextEncoder, Vocabulary
from tests import helpers
from tests.llm.corpora import make_numbered_docs, make_edge_case_rows, prose


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder(load_vocabulary().definition, end_id=1, by_word=True)


def reference_token_ids(
    vocabulary: Vocabulary, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**24 - 1)), st.sampled_from([1, 8]), st.integers(1, 20))
def test_bit_planes_round_trip(ids, plane_bits, ids_per_block):
    layout = BitPlaneLayout(3, plane_bits, ids_per_block)
    blocks = layout.pack(np.array(ids, np.int32))
    assert [len(block) for block in blocks] == [24 // plane_bits] * -(
        -len(ids) // ids_per_block
    )
    assert layout.unpack(blocks, len(ids)).tolist() == ids


def test_each_plane_stores_one_byte_or_bit_per_id():
    ids = np.array([0x0201, 0x0402, 0x0603])
    [byte_planes], [bit_planes] = BitPlaneLayout(2, 8, 8).pack(ids), BitPlaneLayout(
        2, 1, 8
    ).pack(ids)
    assert list(map(zstandard.decompress, byte_planes)) == [
        b"\x01\x02\x03",
        b"\x02\x04\x06",
    ]
    assert [zstandard.decompress(plane)[0] >> 5 for plane in bit_planes[:3]] == [
        0b101,
        0b011,
        0,
    ]


def test_unpack_raises_on_corrupt_plane():
    layout = BitPlaneLayout(1, 8, 64)
    [[plane]] = layout.pack(np.arange(64))
    with pytest.raises(zstandard.ZstdError):
        layout.unpack([[plane[:20] + b"\xff" + plane[21:]]], 64)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text(st.characters(codec="utf-8") | st.sampled_from(" \n'sA.\x01́")))
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    texts = pa.array(texts, pa.string())
    expected = [[*ids, 1] for ids in encoder.encode_each(texts).to_pylist()]
    assert encoder.encode(texts).to_pylist() == expected


def test_full_word_cache_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenization, "MAX_CACHE_BYTES", 2_000)
    texts = [prose(seed) for seed in range(6)]
    encoded = [encoder.encode(pa.array([text]))[0].as_py() for text in texts]
    assert encoded == reference_token_ids(load_vocabulary(), texts)


def test_word_lookup_does_not_build_hash_table_of_entire_cache(encoder, monkeypatch):
    table_sizes, original_index_in = [], pc.index_in

    def spy_index_in(values: pa.Array, value_set: pa.Array) -> pa.Array:
        table_sizes.append(len(value_set))
        return original_index_in(values, value_set)

    encoder.encode(pa.array([" ".join(f"word{n}" for n in range(1_000))]))
    monkeypatch.setattr(pc, "index_in", spy_index_in)
    texts = ["word999 word1000 word3 word999"]
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        load_vocabulary(), texts
    )
    assert table_sizes == [3]


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        Vocabulary.load("byte_bpe_50k.json", end_id=50256, by_word=True).id_bytes()


@pytest.mark.parametrize(
    ("name", "end_id", "by_word", "plane_bits"),
    [("word_bpe_49k.json", 1, True, 8), ("byte_bpe_50k.json", 70_000, False, 1)],
)
def test_edge_case_rows_round_trip_in_doc_id_order(
    odd_docs, target, name, end_id, by_word, plane_bits
):
    vocabulary = Vocabulary.load(name, end_id, by_word)
    files = write_token_files(odd_docs, target, vocabulary, plane_bits, block_ids=1_000)
    rows = files.documents().orderBy("start").collect()

    doc_ids, texts, _ = zip(*make_edge_case_rows(), strict=True)
    expected = Counter(
        zip(doc_ids, map(tuple, reference_token_ids(vocabulary, texts)), strict=True)
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in rows) == expected
    assert [row.doc_id for row in rows] == [*sorted(filter(None, doc_ids)), None, None]
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.ids) for row in rows[:-1]),
    ]
    assert {
        (row.start, row.n_tokens, row.ids_crc32) for row in files.checksums().collect()
    } == {
        (
            row.start,
            len(row.ids),
            zlib.crc32(struct.pack(f"<{len(row.ids)}I", *row.ids)),
        )
        for row in rows
    }


def test_index_supports_arbitrary_token_range_reads(spark, target):
    texts = [prose(seed) for seed in range(80)]
    write_token_files(
        make_numbered_docs(spark, texts), target, load_vocabulary(), block_ids=100
    )
    files = TokenFiles(spark, target)
    stream = sum(reference_token_ids(load_vocabulary(), texts), [])

    index = files.index.orderBy("start").collect()
    assert len(index) > 10 and len({chunk.segment for chunk in index}) == 3
    assert [0, *accumulate(c.n_ids for c in index)] == [
        *(c.start for c in index),
        len(stream),
    ]
    for start, stop in [
        (0, 1),
        (250, 310),
        (777, 6_001),
        (len(stream) - 5, 10**9),
        (40, 40),
    ]:
        rows = files.id_range(start, stop).orderBy("start").collect()
        assert [token_id for row in rows for token_id in row.ids] == stream[start:stop]


def test_small_index_and_checksums_coalesce_to_one_file_each(spark, target):
    docs = make_numbered_docs(
        spark, [" ".join(map(prose, range(n, 1_500, 30))) for n in range(30)]
    )
    coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    }
    with helpers.settings(spark, coalesce_conf):
        files = write_token_files(docs, target, load_vocabulary())
        files.checksums().write.parquet(f"{target}/checksums")
    n_files = Counter(file.parent.name for file in Path(target).glob("*/*.parquet"))
    assert n_files == {"chunks": 3, "index": 1, "checksums": 1}


def test_empty_input_writes_empty_output_and_rejects_overwrite(no_docs, target):
    assert write_token_files(no_docs, target, load_vocabulary()).checksums().isEmpty()
    with pytest.raises(AnalysisException):
        write_token_files(no_docs, target, load_vocabulary())
