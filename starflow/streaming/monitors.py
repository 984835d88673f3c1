"""Running totals and alerts over streams of raw rows, backed by Spark's state store.

Each monitor is a single streaming aggregation. Partial aggregation before the shuffle avoids skew.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.cells import null_if_missing
from starflow.plans.cleaning import clean_rows, loadable_rows, with_drop_reason
from starflow.runtime.scratch import checkpoint
from starflow.streaming.runner import StreamJob
from starflow.streaming.tables import UpdateTable


def _maintain_aggregate_table(
    table: UpdateTable,
    aggregation: DataFrame,
    job: StreamJob,
    transform_batch: Callable[
        [DataFrame, int], DataFrame
    ] = lambda batch_df, _: batch_df,
) -> DataFrame:
    """Upsert the groups updated by each micro-batch into ``table`` and return its contents."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State only advances if the batch is fully consumed, even when its output already exists.
        table.write(transform_batch(checkpoint(batch_df), batch_id), batch_id)

    job.run(aggregation, process_batch, mode="update")
    return table.read()


def track_daily_units(raw_df: DataFrame, job: StreamJob) -> DataFrame:
    """Track sales, units and returns by sales date and distributor, deduplicated by business key."""
    keys = ("salesdate", "distributor")
    measures = ("sale_count", "units", "returned_units")
    schema = "salesdate date, distributor string, " + ", ".join(
        f"{m} bigint" for m in measures
    )
    table = UpdateTable(raw_df.sparkSession, f"{job.folder}/daily_units", schema, keys)
    # dropDuplicates would shuffle every duplicate of a key to one task. Instead, a key is new when
    # its earliest and latest batch timestamps match. A replayed batch keeps its timestamp.
    keyed_sales_df = (
        loadable_rows(clean_rows(raw_df))
        .withColumn("seen", F.current_timestamp())
        .groupBy("chave_negocio", *keys, "qty")
        .agg((F.min("seen") == F.max("seen")).alias("is_new"))
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in measures]
        new_sales_df = batch_df.filter("is_new").selectExpr(
            *keys,
            "1 AS sale_count",
            "qty AS units",
            "greatest(-qty, 0) AS returned_units",
        )
        increments_df = new_sales_df.groupBy(*keys).agg(*sums)
        previous_df = table.read(before=batch_id).join(
            increments_df, list(keys), "left_semi"
        )
        return increments_df.unionByName(previous_df).groupBy(*keys).agg(*sums)

    return _maintain_aggregate_table(table, keyed_sales_df, job, update_totals)


def track_new_resellers(
    raw_df: DataFrame, dimension_df: DataFrame, job: StreamJob
) -> DataFrame:
    """Track resellers missing from ``dimension_df``, with attributes from their first clean row."""
    schema = (
        "cnpj_revenda string, first_delivered_on date, distributor string,"
        " tier2_partnername string, row_count bigint"
    )
    table = UpdateTable(
        raw_df.sparkSession, f"{job.folder}/new_resellers", schema, ("cnpj_revenda",)
    )
    first_row = F.min(F.struct("arrival", "distributor", "tier2_partnername"))
    resellers_df = (
        clean_rows(raw_df)
        .filter("cnpj_revenda IS NOT NULL")
        .groupBy("cnpj_revenda")
        .agg(
            first_row["arrival"]["delivered_on"].alias("first_delivered_on"),
            first_row["distributor"].alias("distributor"),
            first_row["tier2_partnername"].alias("tier2_partnername"),
            F.count("*").alias("row_count"),
        )
    )
    return _maintain_aggregate_table(
        table,
        resellers_df,
        job,
        lambda df, _: df.join(dimension_df, "cnpj_revenda", "left_anti"),
    )


def track_rejects(
    raw_df: DataFrame, job: StreamJob, min_rows: int = 20, max_drop_rate: float = 0.2
) -> DataFrame:
    """Track dropped rows and alerts per distributor in 28-day windows that start every Monday."""
    schema = (
        "window_start date, distributor string, row_count bigint, dropped_rows bigint,"
        " bad_dates bigint, dropped_share double, is_alert boolean"
    )
    keys = ("window_start", "distributor")
    table = UpdateTable(raw_df.sparkSession, f"{job.folder}/rejects", schema, keys)
    # Windows are offset from the epoch, a Thursday. timestamp_ntz keeps them on day boundaries.
    window = F.window(
        F.col("delivered_on").cast("timestamp_ntz"), "28 days", "7 days", "4 days"
    )
    windowed_df = (
        with_drop_reason(raw_df)
        .groupBy(
            window.alias("window"), null_if_missing("distributor").alias("distributor")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count("reason").alias("dropped_rows"),
            F.count_if(F.col("reason") == "date").alias("bad_dates"),
        )
        .selectExpr("DATE(window.start) AS window_start", "* EXCEPT (window)")
        .withColumn("dropped_share", F.col("dropped_rows") / F.col("row_count"))
        .withColumn(
            "is_alert",
            (F.col("row_count") >= min_rows) & (F.col("dropped_share") > max_drop_rate),
        )
    )
    return _maintain_aggregate_table(table, windowed_df, job)
