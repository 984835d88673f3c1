"""Size-based planning helpers that use Spark's plan statistics and the session configuration."""

import re

from pyspark.sql import DataFrame


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def shuffle_partitions(df: DataFrame) -> int:
    return _get_sql_conf(df).numShufflePartitions()


def fits_broadcast(df: DataFrame) -> bool:
    return _estimated_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def needs_shuffle(df: DataFrame) -> bool:
    """Return whether the physical plan of ``df`` contains a shuffle exchange."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.search(r"\bExchange \w*[pP]artition", plan) is not None
