import time
from types import SimpleNamespace

import pytest

from starflow.runtime import files
from starflow.runtime.parallel import run_parallel
from starflow.runtime.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING)
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(f"{checkpoint_dir}/" in path for path in paths)


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    before_df = materialize(spark.range(1))
    with scratch_scope():
        (scoped_df,) = run_parallel(spark, lambda: materialize(spark.range(1)))
    after_df = materialize(spark.range(1))
    still_exists = [
        files.exists(spark, df.inputFiles()[0])
        for df in (before_df, scoped_df, after_df)
    ]
    assert still_exists == [True, False, True]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_parallel_completes_remaining_tasks_after_failure(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_parallel(
            spark, lambda: 1 / 0, lambda: time.sleep(0.2) or finished.append(True)
        )
    assert finished


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    path = f"{tmp_path}/version.json"
    files.write_text_atomically(spark, path, "primeira versão")
    with pytest.raises(FileExistsError):
        files.write_text_atomically(spark, path, "another")
    assert files.read_text(spark, path) == "primeira versão"
    assert files.list_names(spark, str(tmp_path)) == ["version.json"]
