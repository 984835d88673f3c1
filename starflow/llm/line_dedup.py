"""Deduplicate lines across documents by sorting line hashes instead of the text.

Lines are range-partitioned and sorted by hash, document and position. This avoids skew: even a line
found in a third of all documents is spread over many tasks. Each task streams its partition once.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm.batches import as_bytes, map_texts
from starflow.llm.columns import document_key, nest_with_key, unnest
from starflow.operators.joins import lookup_join
from starflow.runtime.scratch import materialize


def drop_repeated_lines(documents: DataFrame, min_length: int = 10) -> DataFrame:
    """Drop duplicate lines from ``text`` and add ``n_lines`` (original count) and ``n_dropped``.

    Comparison ignores leading and trailing ASCII whitespace and ASCII case. Lines of at least
    ``min_length`` code points are kept only in the document with the smallest ``doc_id`` containing
    them, including any repeats within that document. Rows with the same id count as one document,
    but all are returned. Null ids sort last. Null or empty text counts as one empty line and is
    returned as an empty string.
    """
    bitmaps_df = build_keep_bitmaps(documents, min_length).select("*", "key.*")
    joined_df = nest_with_key(documents, document_key()).join(
        bitmaps_df, ["id", "digest"]
    )
    deduped_text = map_texts(_apply_keep_bitmaps, "string", "keep").alias("text")
    deduped_df = joined_df.withColumn("text", F.col("row.text")).withColumn(
        "text", deduped_text
    )
    return unnest(deduped_df, F.struct("text", "n_lines", "n_dropped"))


def build_keep_bitmaps(documents: DataFrame, min_length: int = 10) -> DataFrame:
    """Return ``key``, ``n_lines``, ``n_dropped`` and ``keep`` for each distinct ``document_key``.

    ``keep`` is a zlib-compressed bitmap with one bit per line, most significant bit first.
    """
    hashes = map_texts(partial(_hash_lines, min_length=min_length), "array<binary>")
    hashed_df = materialize(
        documents.select(document_key().alias("key"), hashes.alias("hashes"))
    )
    lines_df = hashed_df.select(
        "key.*", F.posexplode("hashes").alias("position", "hash")
    )
    duplicates_df = _find_duplicate_lines(lines_df.filter("hash IS NOT NULL"))
    return (
        hashed_df.select("key", F.size("hashes").cast("bigint").alias("n_lines"))
        .unionByName(duplicates_df, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.max("n_lines").alias("n_lines"),
            F.collect_set("position").alias("dropped"),
        )
        .select(
            "key",
            "n_lines",
            F.size("dropped").cast("bigint").alias("n_dropped"),
            F.arrow_udf(_encode_bitmaps, "binary")("n_lines", "dropped").alias("keep"),
        )
    )


def _find_duplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Return ``key`` and ``position`` for each line whose hash also occurs with a smaller id."""
    sort_cols = ["hash", "id", "position", "digest"]
    # Lines from duplicate rows tie on every sort column, so salt with the input partition id to let
    # them spread across range partitions.
    salted_df = lines_df.select(*sort_cols, F.spark_partition_id().alias("part"))
    sorted_df = (
        salted_df.repartitionByRange(*sort_cols, "part")
        .drop("part")
        .sortWithinPartitions(*sort_cols)
    )
    candidates_df = materialize(
        sorted_df.mapInArrow(
            _scan_range_partition, "hash binary, id bigint, position int, digest bigint"
        )
    )
    boundary_df = candidates_df.filter("hash IS NOT NULL")
    min_ids_df = boundary_df.groupBy("hash").agg(F.min("id").alias("owner"))
    boundary_duplicates_df = (
        lookup_join(boundary_df, min_ids_df, ["hash"])
        .filter("id > owner")
        .drop("owner")
    )
    duplicates_df = candidates_df.filter("hash IS NULL").unionByName(
        boundary_duplicates_df
    )
    return duplicates_df.select(F.struct("id", "digest").alias("key"), "position")


def _scan_range_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield lines already seen in an earlier document, marking them with a null hash.

    The partition's first and last hashes may also occur in adjacent partitions. Their first
    occurrences are emitted with the hash intact so the caller can resolve them across partitions.
    """
    first_hash = carryover_row = None
    for batch in filter(len, batches):
        if carryover_row is None:
            first_hash = batch["hash"][0]
        else:
            batch = pa.concat_batches([carryover_row, batch])
        hashes = batch["hash"]
        ids = batch["id"].to_numpy()
        hash_changed = pc.not_equal(hashes[1:], hashes[:-1]).to_numpy(
            zero_copy_only=False
        )
        run_starts = np.flatnonzero(np.concatenate(([True], hash_changed)))
        is_duplicate = ids != np.repeat(
            ids[run_starts], np.diff(run_starts, append=len(ids))
        )
        carryover_row = batch.slice(run_starts[-1], 1)
        marked_batch = batch.set_column(
            0, "hash", pc.if_else(is_duplicate, None, hashes)
        )
        yield marked_batch.filter(pc.or_(is_duplicate, pc.equal(hashes, first_hash)))
    if carryover_row is not None:
        yield carryover_row


def _hash_lines(texts: pa.Array, min_length: int) -> pa.Array:
    """Return a 128-bit hash per line, or null for lines too short to deduplicate."""

    def hash_line(line: bytes) -> bytes | None:
        stripped = line.strip()
        return (
            xxhash.xxh3_128_digest(stripped)
            if len(stripped.decode()) >= min_length
            else None
        )

    hashes = [
        list(map(hash_line, text.lower().split(b"\n"))) for text in as_bytes(texts)
    ]
    return pa.array(hashes, pa.list_(pa.binary()))


def _encode_bitmaps(line_counts: pa.Array, dropped: pa.Array) -> pa.Array:
    def encode_bitmap(line_count: int, dropped_positions: list[int]) -> bytes:
        keep_mask = np.ones(line_count, bool)
        keep_mask[dropped_positions] = False
        return zlib.compress(np.packbits(keep_mask).tobytes())

    return pa.array(
        map(encode_bitmap, line_counts.to_pylist(), dropped.to_pylist()), pa.binary()
    )


def _apply_keep_bitmaps(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def apply_bitmap(text: bytes, bitmap: bytes) -> bytes:
        keep_mask = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
        return b"\n".join(compress(text.split(b"\n"), keep_mask.tolist()))

    return pa.array(
        map(apply_bitmap, as_bytes(texts), bitmaps.to_pylist()), pa.string()
    )
