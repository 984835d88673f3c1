"""Filter and replicate wide document rows using copy counts computed on compact keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.llm.columns import nest_with_key
from starflow.operators.joins import lookup_join
from starflow.operators.numbering import number_rows_by_group
from starflow.runtime.scratch import materialize


def apply_copy_counts(
    documents_df: DataFrame, key: Column, decisions_df: DataFrame
) -> DataFrame:
    """Emit each row of ``documents_df``, unchanged, as many times as ``decisions_df`` specifies.

    Decisions are summed by their ``key`` struct to get ``twins``, the number of input rows with the
    key, and ``copies``, the total number to emit. Copies are split evenly across those rows, with
    any remainder going to the rows that sort first by their non-text columns. Keys with no decision
    are dropped.

    Texts are shuffled only to join with the decisions, and not at all if those can be broadcast.
    Only rows with duplicate keys are numbered, in range partitions, to handle arbitrary key skew.
    """
    totals_df = decisions_df.groupBy("key").agg(
        *(F.sum(c).alias(c) for c in ("copies", "twins"))
    )
    counts_df = materialize(totals_df.select("key.*", "copies", "twins"))
    keyed_df = nest_with_key(documents_df, key)
    selected_keys_df = counts_df.filter("copies > 0")
    join_keys = decisions_df.schema["key"].dataType.names
    if counts_df.filter("twins > 1").isEmpty():
        selected_df = keyed_df.join(selected_keys_df, join_keys)
    else:
        joined_df = lookup_join(keyed_df, selected_keys_df, join_keys, "inner")
        selected_df = joined_df.filter("twins = 1").unionByName(
            _distribute_copies(joined_df.filter("twins > 1"), join_keys)
        )
    return selected_df.selectExpr(
        "row", "explode(array_repeat(0, int(copies)))"
    ).select("row.*")


def _distribute_copies(duplicates_df: DataFrame, key_cols: list[str]) -> DataFrame:
    # Range partitioning cannot split equal values, so use the partition id as a tiebreaker.
    sort_cols = {
        "others": F.to_json(F.col("row").dropFields("text")),
        "part": F.spark_partition_id(),
    }
    numbered_df = number_rows_by_group(
        duplicates_df.withColumns(sort_cols), key_cols, list(sort_cols), "twin"
    )
    copies_per_row = F.expr("(copies + twins - twin) div twins")
    return numbered_df.withColumn("copies", copies_per_row).select(
        duplicates_df.columns
    )
