"""Detect benchmark contamination in a corpus, using an FM-index over each shard.

A shard is a few megabytes of whole documents as a task reads them, so the corpus is not shuffled
and a passage shared by every document causes no skew. The benchmark is sent to the workers in
size-limited blocks.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.llm import batches
from starflow.llm.columns import (
    WORD_PATTERN,
    nest_with_key,
    unnest,
    sanitized_text,
    with_fields,
)
from starflow.llm.fm_index import FmIndex
from starflow.operators.frames import union_all
from starflow.operators.joins import lookup_join
from starflow.operators.numbering import running_totals
from starflow.runtime.scratch import materialize

BLOCK_BYTES = 2**24

_ALPHABET = string.ascii_lowercase + string.digits
_HIT_COLUMN_TYPES = {
    "hit_spans": "array<struct<start: bigint, end: bigint>>",
    "item_ids": "array<string>",
}
_FINDINGS_SCHEMA = ", ".join(
    ["n_words bigint", *map(" ".join, _HIT_COLUMN_TYPES.items())]
)


class _BenchmarkNgrams(NamedTuple):
    """Benchmark n-grams to search for, each with its end offset in ``words``, size and item id."""

    words: batches.Words
    ends: np.ndarray
    sizes: np.ndarray
    item_ids: np.ndarray


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    one_in: int = 20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_spans``, ``item_ids``, ``n_hit`` and ``contaminated``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. An n-gram is
    ``window_words`` consecutive words of a benchmark ``text``, or all of them if it has fewer. Each
    word inside an n-gram match is a hit, and ``hit_spans`` are their merged ranges. A document is
    contaminated if it has hits and they make up at least ``1 / one_in`` of its words. ``item_ids``
    are the distinct ``item_id`` values of the matched n-grams, sorted as strings.

    A null or empty text has no words, in either input. An item with a null id produces hits but is
    not listed. Duplicate rows get identical results, and no other column is read. A benchmark
    larger than ``block_bytes`` takes one pass over the corpus for each block of that size. Only the
    hits are materialized between passes, never the texts.
    """

    def search_block(
        df: DataFrame, items: pa.Table, *prior_hits: Column | str
    ) -> DataFrame:
        load_windows = batches.cache_per_worker(
            df.sparkSession, partial(_build_benchmark_ngrams, items, window_words)
        )
        findings = batches.map_texts(
            partial(_search_shard, load_windows), _FINDINGS_SCHEMA, *prior_hits
        )
        return with_fields(df, findings)

    def materialize_hits(items: pa.Table) -> DataFrame:
        hits_df = search_block(
            documents.select("text"), items, *_empty_hit_columns()
        ).filter("size(hit_spans) > 0")
        return materialize(hits_df.select(_text_digest(), *_HIT_COLUMN_TYPES))

    blocks = _iter_benchmark_blocks(benchmark, block_bytes)
    deferred_block = next(blocks)
    if block_hits := list(map(materialize_hits, blocks)):
        findings_df = search_block(
            _with_hits(documents, union_all(block_hits)),
            deferred_block,
            *_HIT_COLUMN_TYPES,
        )
    else:
        findings_df = search_block(documents, deferred_block, *_empty_hit_columns())
    n_hit = F.expr(
        "aggregate(hit_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    contaminated = (n_hit > 0) & (one_in * n_hit >= F.col("n_words"))
    return with_fields(
        findings_df, F.struct(n_hit.alias("n_hit"), contaminated.alias("contaminated"))
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, and return the rest unchanged."""
    nested_df = documents.select(F.struct("*").alias("row"), "text")
    findings_df = find_contamination(nested_df, benchmark, **options)
    return findings_df.filter("NOT contaminated").select("row.*")


def remove_hit_spans(findings_df: DataFrame) -> DataFrame:
    """Remove each of ``hit_spans`` from ``text``, from its first word to its last."""

    def remove_spans(text: bytes, spans: list[dict]) -> bytes:
        word_bounds = (
            [word.span() for word in re.finditer(WORD_PATTERN.encode(), text.lower())]
            if spans
            else []
        )
        starts = [0, *(word_bounds[span["end"] - 1][1] for span in spans)]
        ends = [*(word_bounds[span["start"]][0] for span in spans), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    def remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_spans, batches.as_bytes(texts), spans.to_pylist()), pa.string()
        )

    cleaned_text = batches.map_texts(remove_spans_batch, "string", "hit_spans")
    return findings_df.withColumn("text", F.when(F.isnotnull("text"), cleaned_text))


def _empty_hit_columns() -> list[Column]:
    return [F.array().cast(data_type) for data_type in _HIT_COLUMN_TYPES.values()]


def _text_digest() -> Column:
    return F.sha2(sanitized_text(), 256).alias("digest")


def _with_hits(documents: DataFrame, hits_df: DataFrame) -> DataFrame:
    """Join earlier blocks' hits on the text digest. Duplicate texts add only one list per block."""
    aggregations = (
        F.flatten(F.collect_set(name)).alias(name) for name in _HIT_COLUMN_TYPES
    )
    hits_by_digest = materialize(hits_df.groupBy("digest").agg(*aggregations))
    joined_df = lookup_join(
        nest_with_key(documents, F.struct(_text_digest())), hits_by_digest, ["digest"]
    )
    hit_columns = (
        F.coalesce(name, empty).alias(name)
        for name, empty in zip(_HIT_COLUMN_TYPES, _empty_hit_columns())
    )
    return unnest(joined_df, F.struct(*hit_columns))


def _iter_benchmark_blocks(benchmark: DataFrame, limit: int) -> Iterator[pa.Table]:
    """Yield one or more blocks of items. None exceeds ``limit`` bytes by more than its first item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitized_text().alias("text")
    )
    item_bytes = F.octet_length(F.concat_ws("", "item_id", "text")) + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= limit:
        yield items.toArrow()
        return
    offsets_df = running_totals(
        items, ["item_id", F.xxhash64("text")], {"end": item_bytes}
    )
    for start in range(0, total_bytes, limit):
        if len(
            block := offsets_df.filter(
                F.col("end").between(start + 1, start + limit)
            ).toArrow()
        ):
            yield block


def _build_benchmark_ngrams(items: pa.Table, window_words: int) -> _BenchmarkNgrams:
    words = batches.split_words(items["text"].combine_chunks(), _ALPHABET)
    word_counts = np.diff(words.offsets)
    sizes = np.minimum(word_counts, window_words)
    ngram_counts = np.where(sizes > 0, word_counts - sizes + 1, 0)
    item_indices, ends = batches.expand_ranges(words.offsets[:-1] + sizes, ngram_counts)
    item_ids = np.array(items["item_id"].to_pylist(), object)
    return _BenchmarkNgrams(words, ends, sizes[item_indices], item_ids[item_indices])


def _search_shard(
    load_windows: Callable[[], _BenchmarkNgrams],
    texts: pa.Array,
    spans: pa.Array,
    item_ids: pa.Array,
) -> pa.Array:
    """Search a shard for one benchmark block, and merge the hits with those of earlier blocks."""
    ngrams = load_windows()
    words = batches.split_words(texts, _ALPHABET)
    # A unique sentinel ends each document, so matches and suffix comparisons never cross documents.
    sentinels = np.arange(len(texts))
    index = FmIndex(np.insert(words.ids + len(texts), words.offsets[1:], sentinels))
    doc_offsets = words.offsets + np.arange(len(texts) + 1)

    vocab_symbols = pc.add(
        pc.index_in(ngrams.words.vocabulary, words.vocabulary), len(texts)
    )
    symbols = vocab_symbols.fill_null(-1).to_numpy()[ngrams.words.ids]
    first_rows, counts = index.search(symbols, ngrams.ends, ngrams.sizes)

    # Deduplicate n-grams by row range and size, so each phrase is located once for all its items.
    items_by_phrase = defaultdict(set)
    for ngram_index in np.flatnonzero(counts):
        phrase_key = (
            first_rows[ngram_index],
            counts[ngram_index],
            ngrams.sizes[ngram_index],
        )
        items_by_phrase[phrase_key].add(ngrams.item_ids[ngram_index])
    first_rows, counts, sizes = (
        np.array(list(items_by_phrase), np.int64).reshape(-1, 3).T
    )
    phrase_indices, rows = batches.expand_ranges(first_rows, counts)
    starts = index.locate(rows)

    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    return batches.struct_array(
        n_words=np.diff(words.offsets).astype(np.int64),
        hit_spans=_merge_spans(
            spans, starts, starts + sizes[phrase_indices], doc_offsets
        ),
        item_ids=_merge_items(
            item_ids,
            doc_indices,
            phrase_indices,
            list(map(frozenset, items_by_phrase.values())),
        ),
    )


def _merge_spans(
    prior_spans: pa.Array, starts: np.ndarray, ends: np.ndarray, doc_offsets: np.ndarray
) -> pa.Array:
    """Merge shard-relative ranges with ``prior_spans`` into maximal document-relative spans."""
    shifts = np.repeat(doc_offsets[:-1], prior_spans.value_lengths().to_numpy())

    def count_endpoints(positions: np.ndarray, field: str) -> np.ndarray:
        prior_positions = prior_spans.flatten().field(field).to_numpy() + shifts
        return np.bincount(
            np.concatenate((positions, prior_positions)), minlength=doc_offsets[-1]
        )

    is_hit = (
        np.cumsum(count_endpoints(starts, "start") - count_endpoints(ends, "end")) > 0
    )
    starts, ends = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
    shifts = doc_offsets[np.searchsorted(doc_offsets, starts, "right") - 1]
    merged = batches.struct_array(start=starts - shifts, end=ends - shifts)
    return batches.list_array(np.searchsorted(starts, doc_offsets), merged)


def _merge_items(
    prior_item_ids: pa.Array,
    doc_indices: np.ndarray,
    phrase_indices: np.ndarray,
    items_by_phrase: list[frozenset],
) -> pa.Array:
    id_sets_by_doc = [{frozenset(item_ids)} for item_ids in prior_item_ids.to_pylist()]
    for doc_index, phrase_index in zip(doc_indices.tolist(), phrase_indices.tolist()):
        id_sets_by_doc[doc_index].add(items_by_phrase[phrase_index])
    merged = [sorted(set().union(*id_sets) - {None}) for id_sets in id_sets_by_doc]
    return pa.array(merged, pa.list_(pa.string()))
