"""Parquet tables partitioned by micro-batch, so that writes are idempotent on replay."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starflow.operators.frames import empty_frame
from starflow.runtime import files


@dataclass(frozen=True)
class AppendTable:
    """An append-only table. A micro-batch becomes visible once its commit marker exists."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        marker_path = f"{self.path}/_batches/{batch_id}"
        if not files.exists(self.spark, marker_path):
            df.write.mode("overwrite").parquet(self._folder(batch_id))
            files.write_text_atomically(self.spark, marker_path, "")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID lower than ``before``."""
        return self._scan(self._batch_ids(before)).drop("batch_id")

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._scan([batch_id]).drop("batch_id")

    def _batch_ids(self, before: int | None) -> list[int]:
        names = files.list_names(self.spark, f"{self.path}/_batches")
        ids = sorted(int(name) for name in names if name.isdigit())
        return [batch_id for batch_id in ids if before is None or batch_id < before]

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def _scan(self, batch_ids: list[int]) -> DataFrame:
        schema = f"{self.schema}, batch_id bigint"
        if not batch_ids:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids))


@dataclass(frozen=True)
class UpdateTable(AppendTable):
    """A merge-on-read table where a batch's rows replace all earlier rows with the same ``keys``.

    Each batch writes only its changes. Every ``rewrite_every`` batches, the table is compacted into
    a full snapshot, so a reader never has to merge more than that many partitions.
    """

    keys: tuple[str, ...]
    rewrite_every: int = 16

    def write(self, df: DataFrame, batch_id: int) -> None:
        prior_batch_count = len(self._batch_ids(batch_id))
        if prior_batch_count and prior_batch_count % self.rewrite_every == 0:
            existing_df = self.read(batch_id).withColumn("batch_id", F.lit(-1))
            df = self._latest(
                existing_df.unionByName(df.withColumn("batch_id", F.lit(batch_id)))
            )
        super().write(df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        ids = self._batch_ids(before)
        active_ids = ids[(len(ids) - 1) // self.rewrite_every * self.rewrite_every :]
        versions_df = self._scan(active_ids)
        return (
            self._latest(versions_df)
            if len(active_ids) > 1
            else versions_df.drop("batch_id")
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        latest_batch_id = F.max("batch_id").over(Window.partitionBy(*self.keys))
        annotated_df = versions_df.withColumn("newest", latest_batch_id)
        return annotated_df.filter("batch_id = newest").drop("batch_id", "newest")
