"""Store token ids as bit or byte planes compressed with zstandard.

    <path>/chunks/       one Parquet row per chunk: consecutive whole documents, as blocks of planes
    <path>/index/        one row per chunk: its offset in the corpus and summary statistics
    <path>/layout.json   the block size and plane width; written last as the commit marker

Spark range-partitions and sorts the documents, and each task packs one partition (a segment).
Global segment offsets are stored only in the index, so the ids themselves are written once.
"""

import json
import zlib
from collections.abc import Callable, Iterator
from dataclasses import asdict, astuple, dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    broadcast,
    col,
    greatest,
    least,
    lit,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerferry.llm.batches import (
    slice_by_size,
    broadcast_lazy_factory,
    text_slices,
    sanitize_text,
)
from ledgerferry.llm.tokenization import ID_LIST_TYPE, TextEncoder, Vocabulary
from ledgerferry.sources.paths import SharedPath

CHUNK_SCHEMA = """segment int, offset bigint, n_ids bigint, stored_bytes bigint,
    doc_ids array<bigint>, doc_lengths array<int>, blocks array<array<binary>>"""
BLOCKS_PER_CHUNK = 8
ENCODE_SLICE_BYTES = 2**23
# Chunks are few, large and already compressed, so Parquet is only used as a container.
CHUNK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**24),
    "parquet.page.size.row.check.min": "1",
}

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class BitPlaneLayout:
    """Block layout: `block_ids` ids of `id_bytes` bytes each, split into `plane_bits`-bit planes."""

    id_bytes: int
    plane_bits: int
    block_ids: int

    def __post_init__(self):
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError(
                "planes are 1 or 8 bits wide, and a block holds at least one id"
            )

    def pack(self, ids: np.ndarray) -> list[list[bytes]]:
        """Compress ids into blocks of one checksummed frame per plane, least significant first.

        The last block may be partial.
        """
        compressor = zstandard.ZstdCompressor(write_checksum=True)
        byte_planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T[: self.id_bytes]
        blocks = []
        for start in range(0, len(ids), self.block_ids):
            planes = byte_planes[:, start : start + self.block_ids]
            if self.plane_bits == 1:
                planes = np.packbits(
                    np.unpackbits(planes, axis=0, bitorder="little"), axis=1
                )
            blocks.append([compressor.compress(plane.tobytes()) for plane in planes])
        return blocks

    def unpack(self, blocks: list[list[bytes]], n_ids: int) -> np.ndarray:
        """Decompress the first `n_ids` ids from consecutive blocks."""
        decompressor = zstandard.ZstdDecompressor()
        ids = np.zeros((n_ids, 4), np.uint8)
        for start, frames in zip(range(0, n_ids, self.block_ids), blocks, strict=False):
            planes = np.array(
                [np.frombuffer(decompressor.decompress(f), np.uint8) for f in frames]
            )
            if self.plane_bits == 1:
                planes = np.packbits(
                    np.unpackbits(planes, axis=1), axis=0, bitorder="little"
                )
            block = ids[start : start + self.block_ids]
            for byte_idx, plane in enumerate(planes):
                block[:, byte_idx] = plane[: len(block)]
        return ids.view("<i4").ravel()


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    plane_bits: int = 8,
    block_ids: int = 2**16,
) -> "TokenFiles":
    """Tokenize each text in full and write the ids to a new directory in ascending `doc_id` order.

    A null or empty text produces only the end-of-document id, and a long text spans as many blocks
    as needed. Every row is written: duplicate ids are ordered by a hash of the text, and null ids
    sort last. Empty input produces a directory with no chunks. Other columns are ignored regardless
    of their names.
    """
    spark = docs.sparkSession
    layout = BitPlaneLayout(vocabulary.id_bytes(), plane_bits, block_ids)
    get_encoder = broadcast_lazy_factory(spark, TextEncoder, *astuple(vocabulary))
    chunk_schema = to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))

    def pack_segment(batches: Batches) -> Batches:
        location = {"segment": TaskContext.get().partitionId(), "offset": 0}
        for batch in batches:
            for chunk in _chunks(batch, get_encoder(), layout):
                yield pa.RecordBatch.from_pylist([location | chunk], chunk_schema)
                location["offset"] += chunk["n_ids"]

    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    segments = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    chunks = segments.mapInArrow(pack_segment, CHUNK_SCHEMA)
    chunks.write.options(**CHUNK_FILE_OPTIONS).parquet(f"{output_dir}/chunks")
    _compact(_build_chunk_index(_read_chunks(spark, output_dir))).write.parquet(
        f"{output_dir}/index"
    )
    SharedPath(spark, f"{output_dir}/layout.json").create_text(
        json.dumps(asdict(layout))
    )
    return TokenFiles(spark, output_dir)


class TokenFiles:
    """Reader for completed `write_token_files` output. Reading a corrupt plane raises an error."""

    def __init__(self, spark: SparkSession, path: str):
        layout_json = SharedPath(spark, f"{path}/layout.json").read_text()
        self.layout = BitPlaneLayout(**json.loads(layout_json))
        self.index = spark.read.parquet(f"{path}/index")
        # Safe to broadcast: one row per writer task, so its size is bounded by the partition count.
        segments = self.index.groupBy("segment").agg(
            F.min("start").alias("segment_start")
        )
        self._chunks = (
            _read_chunks(spark, path)
            .join(broadcast(segments), "segment")
            .withColumn("start", col("segment_start") + col("offset"))
        )

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`."""
        return self._per_document("ids", "array<int>", lambda ids: ids)

    def checksums(self) -> DataFrame:
        """Like `documents`, but replace `ids` with `ids_crc32`, computed on little-endian int32s."""
        return _compact(self._per_document("ids_crc32", "bigint", zlib.crc32))

    def id_range(self, start: int, stop: int) -> DataFrame:
        """Return the ids at offsets `[start, stop)` as one row of `start` and `ids` per chunk.

        The index narrows the scan to the chunks in range, and only blocks in range are unpacked.
        """
        layout = self.layout

        def unpack_range(batches: Batches) -> Batches:
            for chunk in _iter_rows(batches):
                offset = max(start - chunk["start"], 0)
                block_idx, block_offset = divmod(offset, layout.block_ids)
                n_ids = (
                    min(stop - chunk["start"], chunk["n_ids"]) - offset + block_offset
                )
                ids = layout.unpack(chunk["blocks"][block_idx:], n_ids)[block_offset:]
                columns = {
                    "start": [chunk["start"] + offset],
                    "ids": pa.array([ids], ID_LIST_TYPE),
                }
                yield pa.record_batch(columns)

        chunk_stop = col("start") + col("n_ids")
        overlaps = greatest("start", lit(start)) < least(chunk_stop, lit(stop))
        bound_exprs = [
            agg_fn(name) for name in ("segment", "offset") for agg_fn in (F.min, F.max)
        ]
        bounds = self.index.filter(overlaps).agg(*bound_exprs).first()
        in_bounds = col("segment").between(*bounds[:2]) & col("offset").between(
            *bounds[2:]
        )
        chunks = self._chunks.filter(in_bounds & overlaps).select(
            "start", "n_ids", "blocks"
        )
        return chunks.mapInArrow(unpack_range, "start bigint, ids array<int>")

    def _per_document(
        self, column_name: str, data_type: str, transform: Callable
    ) -> DataFrame:
        schema = (
            f"doc_id bigint, start bigint, n_tokens bigint, {column_name} {data_type}"
        )
        layout = self.layout
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def unpack_documents(batches: Batches) -> Batches:
            for chunk in _iter_rows(batches):
                lengths = np.array(chunk["doc_lengths"])
                starts = np.cumsum(lengths) - lengths
                documents = np.split(
                    layout.unpack(chunk["blocks"], chunk["n_ids"]), starts[1:]
                )
                columns = [chunk["doc_ids"], chunk["start"] + starts, lengths]
                yield pa.record_batch(
                    [*columns, list(map(transform, documents))], arrow_schema
                )

        return self._chunks.mapInArrow(unpack_documents, schema)


def _chunks(
    batch: pa.RecordBatch, encoder: TextEncoder, layout: BitPlaneLayout
) -> Iterator[dict]:
    for row_slice in text_slices(batch["text"], ENCODE_SLICE_BYTES):
        doc_ids = batch["doc_id"][row_slice]
        id_lists = encoder.encode(batch["text"][row_slice])
        pa.default_memory_pool().release_unused()
        lengths = id_lists.value_lengths()
        for chunk_slice in slice_by_size(lengths, BLOCKS_PER_CHUNK * layout.block_ids):
            ids = id_lists[chunk_slice].flatten().to_numpy()
            blocks = layout.pack(ids)
            yield {
                "n_ids": len(ids),
                "stored_bytes": sum(len(plane) for block in blocks for plane in block),
                "doc_ids": doc_ids[chunk_slice].to_pylist(),
                "doc_lengths": lengths[chunk_slice].to_numpy(),
                "blocks": blocks,
            }


def _build_chunk_index(chunks: DataFrame) -> DataFrame:
    # The unpartitioned window and the broadcast only handle one row per segment.
    sizes = chunks.groupBy("segment").agg(F.sum("n_ids").alias("size"))
    running_total = F.sum("size").over(Window.orderBy("segment"))
    segments = sizes.select(
        "segment", (running_total - col("size")).alias("segment_start")
    )
    return chunks.join(broadcast(segments), "segment").select(
        "segment",
        "offset",
        (col("segment_start") + col("offset")).alias("start"),
        "n_ids",
        "stored_bytes",
        size("doc_ids").alias("n_docs"),
        array_min("doc_ids").alias("first_doc_id"),
        array_max("doc_ids").alias("last_doc_id"),
    )


def _compact(summaries: DataFrame) -> DataFrame:
    """Rebalance summaries by their own size, not per input file, as they are tiny next to chunks."""
    return summaries.hint("rebalance", "start")


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHUNK_SCHEMA).parquet(f"{path}/chunks")


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for row_idx in range(batch.num_rows):
            yield from batch.slice(row_idx, 1).to_pylist()
