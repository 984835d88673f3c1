"""An exact edit-distance self-join that avoids all-pairs comparison within a block.

Based on Pass-Join (Li, Deng, Wang and Feng, VLDB 2011). If two strings are at most k edits apart
and the shorter is split into k + 1 segments, one segment occurs unchanged, at nearly the same
position, in the longer. Only strings that share a segment bucket therefore need to be compared.

Company names share long suffixes, which makes some buckets very large. Removing a shared segment
from two similar strings leaves them just as similar, so an oversized bucket is split again on the
remaining text until every bucket is small on at least one side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.operators.frames import union_all
from starflow.operators.joins import lookup_join, tiled_join
from starflow.runtime.scratch import checkpoint, materialize

# A bucket with more entries than this on both sides is split again before the join.
BUCKET_SPLIT_THRESHOLD = 24


def find_similar_pairs(
    texts: DataFrame, max_edits: int, split_threshold: int = BUCKET_SPLIT_THRESHOLD
) -> DataFrame:
    """Return id_a < id_b and edit_distance for same-block pairs at most ``max_edits`` apart.

    ``texts`` must be materialized, with a unique ``id``, a ``block`` and a ``text``, all non-null.
    """
    # Each string gets one index entry to be segmented, and one probe entry for each possible length
    # of a shorter match. ``surplus`` is how much longer the string is than that match.
    entries = texts.selectExpr(
        "*", f"explode(sequence(-1, {max_edits})) AS role"
    ).selectExpr(
        "id",
        "role < 0 AS is_cut",
        "greatest(role, 0) AS surplus",
        "xxhash64(block, length(text) - greatest(role, 0)) AS bucket",
        "text AS rest",
    )
    final_entries = []
    while True:
        entries = materialize(_explode_segments(entries, max_edits))
        buckets = materialize(
            entries.groupBy("bucket")
            .agg(
                F.expr("least(count_if(is_cut), count_if(NOT is_cut)) AS smaller_side"),
                F.expr(f"min(length(rest)) > {max_edits} AS can_be_cut"),
            )
            .filter("smaller_side > 0")
            .selectExpr(
                "bucket",
                f"can_be_cut AND smaller_side > {split_threshold} AS is_crowded",
            )
        )
        flagged = lookup_join(entries, buckets, ["bucket"], "inner")
        final_entries.append(
            flagged.filter("NOT is_crowded").select("bucket", "is_cut", "id")
        )
        if buckets.filter("is_crowded").isEmpty():
            return _verify_candidates(
                materialize(union_all(final_entries)), texts, max_edits
            )
        entries = flagged.filter("is_crowded").distinct()


def _explode_segments(entries: DataFrame, max_edits: int) -> DataFrame:
    """Explode each entry into one row per segment and position, with that segment removed."""
    num_segments = max_edits + 1
    # At least one unchanged segment has no more edits on either side than segments on that side.
    segment_shifts = ", ".join(
        f"({segment}, {shift})"
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
    )
    return (
        entries.selectExpr("*", "length(rest) - surplus AS cut_length")
        .selectExpr("*", f"inline(array({segment_shifts})) AS (piece, shift)")
        .filter(f"IF(is_cut, shift = 0, abs(surplus - shift) <= {max_edits} - piece)")
        .selectExpr(
            "*",
            f"INT(cut_length * piece DIV {num_segments}) + shift AS start",
            f"INT(cut_length * (piece + 1) DIV {num_segments}) + shift AS stop",
        )
        .filter("cut_length >= 0 AND start >= 0 AND stop <= cut_length + surplus")
        .selectExpr(
            "id",
            "is_cut",
            "surplus",
            "xxhash64(bucket, piece, substr(rest, start + 1, stop - start)) AS bucket",
            "left(rest, start) || substr(rest, stop + 1) AS rest",
        )
    )


def _verify_candidates(
    entries: DataFrame, texts: DataFrame, max_edits: int
) -> DataFrame:
    index_entries = entries.filter("is_cut").selectExpr("bucket", "id AS one")
    probe_entries = entries.filter("NOT is_cut").selectExpr("bucket", "id AS other")
    pairs = checkpoint(
        tiled_join(index_entries, probe_entries, ["bucket"])
        .filter("one != other")
        .selectExpr("least(one, other) AS id_a", "greatest(one, other) AS id_b")
        .distinct()
    )
    for side in "ab":
        suffixed_texts = texts.selectExpr(
            *(f"{c} AS {c}_{side}" for c in ("id", "block", "text"))
        )
        pairs = lookup_join(pairs, suffixed_texts, [f"id_{side}"])
    distance = F.levenshtein("text_a", "text_b", max_edits).alias("edit_distance")
    scored_pairs = pairs.filter("block_a = block_b").select("id_a", "id_b", distance)
    return scored_pairs.filter("edit_distance >= 0")
