"""Exactly-once ingestion of landing files into a raw table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow import rules
from starflow.plans.extract import parse_records, describe_files
from starflow.runtime.scratch import materialize
from starflow.sources.landing import (
    FILE_KEY,
    file_id,
    parse_landing_records,
    stream_landing,
)
from starflow.streaming.runner import StreamJob
from starflow.streaming.tables import AppendTable

_FILE_KEY_SCHEMA = "delivered_on date, feed string, file string"
_SALES_SCHEMA = ", ".join(f"{name} string" for name in rules.SALES_COLUMNS)
_RAW_SCHEMA = f"{_FILE_KEY_SCHEMA}, file_id bigint, record_no bigint, {_SALES_SCHEMA}"


@dataclass(frozen=True)
class IngestResult:
    """The raw table and the status of each file: 'ingested' or 'rejected'."""

    rows: DataFrame
    files: DataFrame

    def summary(self) -> DataFrame:
        """Return each file's numeric ID (if any), status and counts from the raw table."""
        counts_df = self.rows.groupBy(*FILE_KEY).agg(
            F.count("*").alias("records"),
            F.count_distinct("pn").alias("products"),
            F.count_if(F.isnull("qty")).alias("missing_quantities"),
        )
        summary_df = self.files.join(counts_df, list(FILE_KEY), "left").fillna(0)
        return summary_df.withColumn("file", file_id()).withColumnRenamed(
            "file", "file_id"
        )


def ingest_landing(
    spark: SparkSession, landing_dir: str, job: StreamJob
) -> IngestResult:
    """Ingest the files in a landing folder, rejecting any file that has a malformed record."""
    raw_table = AppendTable(spark, f"{job.folder}/raw_rows", _RAW_SCHEMA)
    status_table = AppendTable(
        spark, f"{job.folder}/files", f"{_FILE_KEY_SCHEMA}, status string"
    )

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        records_df = parse_landing_records(lines_df).filter(
            F.col("feed").isin(*rules.FEEDS)
        )
        status = F.expr("IF(malformed_records = 0, 'ingested', 'rejected')")
        files_df = materialize(describe_files(records_df).withColumn("status", status))
        valid_files_df = files_df.filter("status = 'ingested'")
        raw_table.write(
            parse_records(records_df, valid_files_df).drop("arrival"), batch_id
        )
        status_table.write(files_df.select(*FILE_KEY, "status"), batch_id)

    job.run(stream_landing(spark, landing_dir), process_batch)
    return IngestResult(raw_table.read(), status_table.read())
