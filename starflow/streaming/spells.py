"""Sessionize each reseller's purchases.

Without a watermark, Spark's session windows have to re-emit all sessions after every batch.
Instead, the session table serves as the state: each batch merges its sales dates into the existing
sessions and writes only the resellers present in that batch.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.plans.cleaning import clean_rows
from starflow.runtime.scratch import checkpoint
from starflow.streaming.runner import StreamJob
from starflow.streaming.tables import UpdateTable

_SCHEMA = "cnpj_revenda string, spell_start date, spell_end date, row_count bigint"


def merge_sessions(sessions_df: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each reseller's sessions that overlap or are at most ``max_gap_days`` apart."""
    # Skew is bounded: a reseller has about one row per calendar day, regardless of sales volume.
    window = Window.partitionBy("cnpj_revenda").orderBy("spell_start", "spell_end")
    prior_end = F.max("spell_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "starts_anew", F.datediff("spell_start", prior_end) > max_gap_days
        )
        .withColumn("spell_no", F.count_if("starts_anew").over(window))
        .groupBy("cnpj_revenda", "spell_no")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("row_count").alias("row_count"),
        )
        .drop("spell_no")
    )


def track_purchase_sessions(
    raw_df: DataFrame, job: StreamJob, max_gap_days: int = 14
) -> DataFrame:
    """Track all purchase sessions, including open ones. A late sale may merge two sessions."""
    table = UpdateTable(
        raw_df.sparkSession, f"{job.folder}/spells", _SCHEMA, ("cnpj_revenda",)
    )

    def process_batch(df: DataFrame, batch_id: int) -> None:
        daily_df = checkpoint(
            df.groupBy(*df.columns).agg(F.count("*").alias("row_count"))
        )
        existing_df = table.read(before=batch_id).join(
            daily_df, "cnpj_revenda", "left_semi"
        )
        table.write(
            merge_sessions(daily_df.unionByName(existing_df), max_gap_days), batch_id
        )

    sales_df = clean_rows(raw_df).filter("cnpj_revenda IS NOT NULL AND qty > 0")
    job.run(
        sales_df.selectExpr(
            "cnpj_revenda", "salesdate AS spell_start", "salesdate AS spell_end"
        ),
        process_batch,
    )
    return table.read()
