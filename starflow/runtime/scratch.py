"""Persist intermediate results to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from starflow.runtime import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Parquet v2 pages delta-encode ascending IDs and strings.
_COMPRESSION_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_setup_lock = threading.Lock()
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_SETTING} to a folder that all nodes share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="starflow-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory, for use when no output path is given."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. Best for data that is always read in full.

    Only Spark's ContextCleaner deletes checkpoints, so within a ``scratch_scope`` this
    materializes a Parquet table instead.
    """
    if _scope.get() is not None:
        return materialize(df)
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, dense: bool = False) -> DataFrame:
    """Materialize ``df`` as a Parquet table that is deleted when the application or scope exits.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics for
    join planning. ``dense`` enables stronger compression, worthwhile for tables with a row per sale.
    """
    return _write_and_read_back(
        df,
        _create_temp_folder(df.sparkSession),
        **(_COMPRESSION_OPTIONS if dense else {}),
    )


def materialize_partitions(
    df: DataFrame, partition_column: str
) -> dict[str, DataFrame]:
    """Materialize one table per ``partition_column`` value, each with its own size statistics."""
    spark = df.sparkSession
    temp_dir = _create_temp_folder(df.sparkSession)
    df.write.mode("append").partitionBy(partition_column).parquet(temp_dir.path)
    reader = spark.read.schema(df.drop(partition_column).schema)
    return {
        entry.removeprefix(f"{partition_column}="): reader.parquet(
            f"{temp_dir.path}/{entry}"
        )
        for entry in files.list_names(spark, temp_dir.path)
        if entry.startswith(f"{partition_column}=")
    }


class IterationCheckpoint:
    """Checkpoint for loop state. Saving an iteration's result deletes the previous one."""

    def __init__(self, df: DataFrame):
        self._context, self._folder = copy_context(), None
        self.replace(df)

    def replace(self, df: DataFrame) -> None:
        # Create the table in the scope where the loop started, so it outlives per-iteration scopes.
        previous_dir, self._folder = self._folder, self._context.run(
            _create_temp_folder, df.sparkSession
        )
        self.rows = _write_and_read_back(df, self._folder)
        if previous_dir:
            previous_dir.remove()


def _create_temp_folder(spark: SparkSession) -> files.TemporaryFolder:
    temp_dir = files.TemporaryFolder(spark, get_checkpoint_dir(spark))
    if (scope := _scope.get()) is not None:
        scope.callback(temp_dir.remove)
    return temp_dir


def _write_and_read_back(
    df: DataFrame, temp_dir: files.TemporaryFolder, **options: str
) -> DataFrame:
    df.write.mode("append").options(**options).parquet(temp_dir.path)
    return df.sparkSession.read.schema(df.schema).parquet(temp_dir.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created within the block when it exits.

    Long-running applications should wrap each unit of work in this so tables do not accumulate.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield
