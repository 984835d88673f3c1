"""Exact medians computed from value counts, without collecting a group's values in one task.

The median is found in two steps: first the bucket that contains it, then the value within that
bucket. Bucket boundaries are square numbers, so for 32-bit values each step processes at most a
few hundred thousand rows per key, and usually a few dozen.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def medians(
    counts: DataFrame, key: str, value_col: str, weight_col: str, output_col: str
) -> DataFrame:
    """Return the median of ``value_col`` per key, using ``weight_col`` as each row's frequency.

    For an even number of values it is the mean of the middle two. ``counts`` is read twice.
    """
    bucketed = counts.select(
        key,
        F.col(value_col).cast("double").alias("value"),
        F.col(weight_col).alias("weight"),
        F.floor(F.signum(value_col) * F.sqrt(F.abs(value_col))).alias("range"),
    )
    bucket_window = Window.partitionBy(key).orderBy("range")
    median_buckets = (
        bucketed.groupBy(key, "range")
        .agg(F.sum("weight").alias("size"))
        .withColumn("before", F.sum("size").over(bucket_window) - F.col("size"))
        .withColumn("total", F.sum("size").over(Window.partitionBy(key)))
        .filter("total BETWEEN 2 * before AND 2 * (before + size)")
    )
    value_window = Window.partitionBy(key, "range").orderBy("value")
    lower_median = F.expr("min(value) FILTER (WHERE 2 * so_far >= total)")
    upper_median = F.expr("min(value) FILTER (WHERE 2 * so_far > total)")
    return (
        bucketed.join(median_buckets, [key, "range"])
        .withColumn("so_far", F.col("before") + F.sum("weight").over(value_window))
        .groupBy(key)
        .agg(((lower_median + upper_median) / 2).alias(output_col))
    )
