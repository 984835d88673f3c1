"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

A cumulative sum of expected copy counts assigns each document an interval, shifted by one random
offset per source. The document is emitted once for each integer in its interval. The sums are
computed across range partitions, so a source can span any number of tasks, and neither documents
nor sources are collected to the driver or into a single partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.llm.columns import document_key, sanitized_text
from starflow.llm.decisions import apply_copy_counts
from starflow.operators.frames import get_max_value
from starflow.operators.joins import lookup_join
from starflow.operators.numbering import number_rows, running_totals
from starflow.runtime.scratch import materialize

# Non-negative integer weights: either a mapping by source (unlisted sources default to 0), or a
# sequence assigned round-robin to the sources in code point order, nulls last.
Weights = Mapping[str | None, int] | Sequence[int]

# Expected copy counts use fixed-point arithmetic so totals do not depend on summation order.
_FRACTION_BITS = 24


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``documents`` unchanged, repeated by its copy count from ``plan_mix``."""
    plan_df = plan_mix(documents, weights, budget, max_epochs, seed)
    return apply_copy_counts(
        documents, _row_key(), plan_df.selectExpr("key", "copies", "1 AS twins")
    )


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return key, doc_id, source, size, source_size, target and copies for each input row.

    ``size`` is the word count, splitting on ASCII whitespace. ``copies`` is
    ``target / source_size``, rounded up or down. Documents are sorted by size with a hash as the
    tie-breaker, so a source's sampled word count differs from its target by at most the size of its
    largest document. The result depends on ``seed`` but not on the partitioning.

    Null or empty text has size 0, and a source of size 0 gets no copies. A null ``source`` or
    ``doc_id`` is treated as a regular value. Duplicate rows are sampled individually.
    """
    word_count = F.regexp_count(sanitized_text(), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "bigint"
    )
    doc_sizes_df = materialize(
        documents.select(
            _row_key().alias("key"), "doc_id", "source", word_count.alias("size")
        )
    )
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
    sources_df = materialize(
        compute_source_targets(doc_sizes_df, weights, budget, max_epochs).withColumn(
            "expected", F.round(epochs * 2**_FRACTION_BITS).cast("bigint")
        )
    )
    # Duplicate rows are interchangeable, so salt with the input partition id to let them spread
    # across range partitions.
    salted_df = doc_sizes_df.withColumn("part", F.spark_partition_id())
    intervals_df = running_totals(
        lookup_join(salted_df, sources_df, ["source"], null_safe=True),
        ["source", "size", F.xxhash64(F.lit(seed), "key"), "part"],
        {"end": F.col("expected")},
    )
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(2**_FRACTION_BITS))
    shifts_df = intervals_df.groupBy("source").agg(
        (offset - F.expr("min(end - expected)")).alias("shift")
    )
    end = F.col("end") + F.col("shift")
    start = end - F.col("expected")
    copies = F.shiftright(end, _FRACTION_BITS) - F.shiftright(start, _FRACTION_BITS)
    return lookup_join(
        intervals_df, materialize(shifts_df), ["source"], null_safe=True
    ).select(
        "key",
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def compute_source_targets(
    doc_sizes_df: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Return source, source_size and target, allocating ``budget`` times the total size by weight.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed
    by water-filling. Sources reach their cap in order of size-to-weight ratio. For each source,
    assuming all earlier sources are capped gives a candidate allocation per unit of weight for the
    rest. The largest candidate is the correct allocation.
    """
    source_sizes_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    sources_df = running_totals(
        _with_weights(source_sizes_df, weights),
        [F.try_divide("source_size", "weight").asc_nulls_last(), "source"],
        {"size_so_far": F.col("source_size"), "weight_so_far": F.col("weight")},
    )
    total_size, total_weight = sources_df.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    remaining_words = budget * (total_size or 0) - max_epochs * F.expr(
        "size_so_far - source_size"
    )
    remaining_weight = (total_weight or 0) - F.expr("weight_so_far - weight")
    words_per_weight = get_max_value(
        sources_df.withColumn("level", F.try_divide(remaining_words, remaining_weight)),
        "level",
    )
    target = F.least(
        max_epochs * F.col("source_size"), (words_per_weight or 0.0) * F.col("weight")
    )
    return sources_df.select(
        "source", "source_size", target.cast("double").alias("target")
    )


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(isinstance(value, int) and value >= 0 for value in values):
        raise ValueError(
            f"Weights must be whole numbers from 0, and at least one: {weights}"
        )
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), w) for name, w in weights.items()
        )
        return sources_df.withColumn("weight", F.coalesce(*cases, F.lit(0)))
    numbered_df = number_rows(
        sources_df, [F.col("source").asc_nulls_last()], "place", after=-1
    )
    return numbered_df.withColumn(
        "weight", F.lit(values)[(F.col("place") % len(values)).cast("int")]
    )


def _row_key() -> Column:
    return document_key().withField("origin", F.xxhash64("source"))
