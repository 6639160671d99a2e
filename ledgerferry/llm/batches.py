"""Shared helpers for size-bounded batching, tokenization, hashing and per-worker state."""

from collections.abc import Callable, Iterator
from itertools import islice, pairwise, repeat
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

T = TypeVar("T")

SLICE_BYTES = 2**22
HASH_SEED = 42


def sanitize_text(text: str | Column = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def hash_fraction(value: str | Column) -> Column:
    """Hash a value to a pseudorandom number in [0, 1) that is stable across task retries."""
    return pmod(xxhash64(value), lit(2**52)) / 2**52


def slice_by_size(sizes: pa.Array | np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size, excluding the last item, is below `limit`."""
    sizes = np.asarray(sizes, np.int64)
    _, starts = np.unique((np.cumsum(sizes) - sizes) // limit, return_index=True)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Group whole texts into slices of about `limit` bytes to bound a task's memory usage."""
    return slice_by_size(pc.binary_length(texts), limit)


def text_udf(
    func: Callable[..., pa.Array | list],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to each slice of the texts and any extra columns."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(*[column[row_slice] for column in columns]), arrow_type)
            for row_slice in text_slices(columns[0], slice_bytes)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(apply_in_slices, return_type)


def concat_lists(groups: pa.ListArray, lists: pa.ListArray) -> pa.ListArray:
    """Concatenate `lists` by group, given one list per flattened element of `groups`."""
    return pa.ListArray.from_arrays(lists.offsets.take(groups.offsets), lists.values)


def flat_map_words(
    texts: pa.Array, func: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Flat-map `func` over each text's words in order, processing each distinct word once."""
    words = pc.ascii_split_whitespace(texts)
    encoded = words.values.dictionary_encode()
    return concat_lists(words, func(encoded.dictionary).take(encoded.indices))


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Hash ASCII-lowercased word shingles with XXH64. Text with too few words is one shingle."""
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted, strict=False))
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )


def broadcast_lazy_factory(
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Broadcast plain-data `args` and return a getter that caches `factory(*args)` per worker."""
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create
