"""Text processing in Python workers: size-bounded Arrow chunks and dictionary-encoded words."""

import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starflow.llm.columns import sanitized_text

Built = TypeVar("Built")

# Target chunk size, which bounds a task's memory use. A text is never split across chunks.
CHUNK_BYTES = 2**22

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_CONF = {
    BATCH_BYTES_SETTING: CHUNK_BYTES,
    "spark.sql.parquet.columnarReaderBatchSize": 64,
}


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_cols: Column | str,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of the ``text`` column and the matching rows of ``extra_cols``."""

    def process_batch(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(texts, limit)
        return pa.concat_arrays(
            [func(texts[c], *(col[c] for col in columns)) for c in chunks]
        )

    return F.arrow_udf(process_batch, return_type)(sanitized_text(), *extra_cols)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily shrink Parquet reader batches and limit Arrow batches to about one chunk.

    Spark's defaults suit narrow rows: they read 4,096 texts into one on-heap array and send batches
    of up to 64 MB, each held in Arrow vectors, in transit and in the worker. The settings are
    session-wide, so they also apply to other threads, but do not affect results.
    """
    original_conf = {name: spark.conf.get(name) for name in _SMALL_BATCH_CONF}
    for name, value in _SMALL_BATCH_CONF.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Return a getter that calls ``factory`` once per Python worker across a query's tasks."""
    # A worker keeps its copy of a broadcast value for as long as its tasks use it.
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Built:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def iter_text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``limit``; oversized items get their own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        stop = int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right"))
        yield slice(start, start := max(stop, start + 1))


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets: each text's start, followed by the total size."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to Arrow-style offsets: each item's start, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - sizes_to_offsets(sizes)[:-1])[range_ids],
    )


def struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` consists of ``ids[offsets[i] : offsets[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def keep(self, vocab_mask: pa.BooleanArray) -> "Words":
        """Drop all occurrences of the words whose ``vocab_mask`` entry is false."""
        drop_indices = np.flatnonzero(
            ~vocab_mask.to_numpy(zero_copy_only=False)[self.ids]
        )
        offsets = self.offsets - np.searchsorted(drop_indices, self.offsets)
        return Words(self.vocabulary, np.delete(self.ids, drop_indices), offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split_words(texts: pa.Array, alphabet: str = string.ascii_lowercase) -> Words:
    """Lowercase A-Z and split on ASCII characters that are not in ``alphabet``."""
    lowercase_bytes = bytes(range(256)).lower()
    translation_table = bytes(
        byte if byte > 127 or chr(byte) in alphabet else 32 for byte in lowercase_bytes
    )
    data, offsets = to_buffers(texts)
    tokens = pc.ascii_split_whitespace(
        from_buffers(data.tobytes().translate(translation_table), offsets)
    )
    encoded = tokens.flatten().dictionary_encode()
    words = Words(
        encoded.dictionary, encoded.indices.to_numpy(), tokens.offsets.to_numpy()
    )
    return words.keep(pc.not_equal(words.vocabulary, ""))
