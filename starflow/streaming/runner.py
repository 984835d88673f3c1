"""Run streaming queries with a ``foreachBatch`` handler."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starflow.runtime.scratch import scratch_scope

# Without a watermark, state is unbounded, so store it on disk rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's trigger and the root folder for its checkpoint and tables.

    Without an ``interval`` such as "5 minutes", the job processes the available data and stops.
    """

    folder: str
    interval: str | None = None

    def run(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call ``handler(df, batch_id)`` for each micro-batch. Interrupted batches are replayed."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _start_lock, _apply_default_settings(
            stream_df.sparkSession, STATE_SETTINGS
        ):
            query = (
                stream_df.writeStream.outputMode(mode)
                .foreachBatch(scratch_scope()(handler))
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
