"""Load a stream of raw rows into the warehouse, with one commit per micro-batch.

Rows for a sale can arrive out of order, even within one delivery. Each row is therefore compared
with the full arrival key of the existing fact's source row, and older rows are ignored.
"""

import hashlib

from pyspark.sql import DataFrame

from starflow.plans.cleaning import clean_rows
from starflow.plans.load import quarantine_and_prepare_batch, write_batch
from starflow.sinks.warehouse import Snapshot, Warehouse
from starflow.streaming.runner import StreamJob


def load_micro_batch(clean_df: DataFrame, warehouse: Warehouse, load_id: str) -> None:
    """Idempotently load cleaned rows, which may be older than rows already loaded."""
    if warehouse.snapshot().load_id == load_id:
        return
    with warehouse.begin(load_id) as draft:
        write_batch(
            quarantine_and_prepare_batch(clean_df, warehouse.quarantine_path(load_id)),
            draft,
            by_row=True,
        )
        draft.commit()


def load_stream(raw_df: DataFrame, warehouse: Warehouse, job: StreamJob) -> Snapshot:
    """Clean, quarantine and load streamed raw rows; return the latest snapshot after the run."""
    job_id = hashlib.sha256(job.folder.encode()).hexdigest()[:8]

    def process_batch(clean_df: DataFrame, batch_id: int) -> None:
        load_micro_batch(clean_df, warehouse, f"stream-{job_id}-{batch_id}")

    job.run(clean_rows(raw_df), process_batch)
    return warehouse.snapshot()
