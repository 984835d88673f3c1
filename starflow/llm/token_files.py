"""Read and write a corpus as one stream of token ids, stored in patched frame-of-reference blocks.

The stream is split into ordered shards, one per task, and each shard into segments of whole
documents. Parquet is only a container format, with one row per segment, so that complete files are
committed on any file system that Spark supports, even when tasks are retried:

    shard, offset     the shard number, and the segment's token offset within the shard
    doc_ids, lengths  the segment's document ids, and the token count of each document
    blocks            the token ids, encoded as described in ``patched_blocks``
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.llm import batches, patched_blocks
from starflow.llm.columns import sanitized_text
from starflow.llm.tokenizing import text_encoder

_SEGMENT_SCHEMA = "shard int, offset bigint, doc_ids array<bigint>, lengths array<bigint>, blocks binary"
_SEGMENT_BYTES = 2**18

# The blocks are already compressed. Keep row groups small, as readers load a whole one into memory.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**21),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    documents: DataFrame, path: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the tokens in ``doc_id`` order.

    ``path`` must not exist yet. ``tokenizer_file`` is a ``tokenizers`` definition on the machine
    that submits the job. A null or empty text produces only ``end_id``. Null ids sort last, and rows
    with duplicate ids are all written, ordered by a hash of their text. No other column is read.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    load_encoder = batches.cache_per_worker(
        documents.sparkSession, partial(text_encoder, definition)
    )
    end_bytes = np.uint32(end_id).tobytes()

    def encode_shard(
        sorted_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        offset = 0
        for chunk in _split_batches(sorted_batches, "text", 2 * batches.CHUNK_BYTES):
            encoded = pc.binary_join_element_wise(
                load_encoder()(chunk["text"]), end_bytes, b""
            )
            for rows in _split_batches(
                [chunk.append_column("ids", encoded)], "ids", _SEGMENT_BYTES
            ):
                data, byte_offsets = batches.to_buffers(rows["ids"])
                token_ids = data.view(np.uint32)
                segment = {
                    "shard": rows["shard"][:1],
                    "offset": [offset],
                    "doc_ids": batches.list_array([0, len(rows)], rows["doc_id"]),
                    "lengths": [np.diff(byte_offsets) // token_ids.itemsize],
                    "blocks": [patched_blocks.pack(token_ids)],
                }
                yield pa.record_batch(segment)
                offset += len(token_ids)
        # Workers are reused across tasks, and Arrow's pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    # Duplicate rows produce the same tokens, and sorting by input partition lets them span shards.
    sort_keys = F.col("doc_id").asc_nulls_last(), "digest", "part"
    # Range partitioning also runs upstream steps for sampling, so sanitize texts after the shuffle.
    texts_df = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
    segments_df = (
        texts_df.withColumns(
            {"digest": F.xxhash64("text"), "part": F.spark_partition_id()}
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            F.spark_partition_id().alias("shard"),
            "doc_id",
            sanitized_text().alias("text"),
        )
        .mapInArrow(encode_shard, _SEGMENT_SCHEMA)
    )
    with batches.small_batches(documents.sparkSession):
        segments_df.write.options(**_PARQUET_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return doc_id, start, n_tokens and ids for every document in the files.

    ``start`` is the document's global token offset, and ``ids`` holds its tokens as little-endian
    unsigned 32-bit integers. Only one total per shard is collected, and nothing else is shuffled.
    """
    segments_df = spark.read.schema(_SEGMENT_SCHEMA).parquet(path)
    token_count = F.sum(
        F.expr("aggregate(lengths, 0L, (total, length) -> total + length)")
    )
    shard_sizes = sorted(segments_df.groupBy("shard").agg(token_count).collect())
    starts = accumulate((size for _, size in shard_sizes), initial=0)
    shard_starts = {shard: start for (shard, _), start in zip(shard_sizes, starts)}

    def decode_segments(
        segment_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segment in (
            row for batch in segment_batches for row in batch.to_struct_array()
        ):
            lengths = segment["lengths"].values
            offsets = batches.sizes_to_offsets(lengths.to_numpy())
            segment_start = (
                shard_starts[segment["shard"].as_py()] + segment["offset"].as_py()
            )
            token_ids = patched_blocks.unpack(segment["blocks"].as_py())
            documents = {
                "doc_id": segment["doc_ids"].values,
                "start": segment_start + offsets[:-1],
                "n_tokens": lengths,
                "ids": [
                    token_ids[start:end].tobytes()
                    for start, end in zip(offsets, offsets[1:])
                ],
            }
            yield pa.record_batch(documents)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return segments_df.mapInArrow(decode_segments, schema)


def _split_batches(
    record_batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in record_batches
        for chunk in batches.iter_text_chunks(batch[column], max_bytes)
    )
