"""Test that streams stay correct despite increasingly backdated input files and mid-run crashes."""

import os
import random
import shutil
import time

import pytest
from pyspark.errors import StreamingQueryException

from starflow.jobs import streams
from starflow.sinks.warehouse import Draft, Warehouse
from starflow.sources.landing import restore_landing
from starflow.sources.tables import read_input
from starflow.streaming.ingest import ingest_landing
from starflow.streaming.runner import STATE_SETTINGS, StreamJob
from starflow.streaming.tables import AppendTable, UpdateTable
from tests.odd_data import make_edge_case_tables
from tests.support import (
    assert_matches_arrow_table,
    make_df,
    collect_sorted_rows,
    list_scratch_tables,
    sql_result,
    write_data_folder,
)

FEEDS = ("feed_mon", "feed_mob")


def write_feed_increments(data_dir, num_increments=3):
    """Write the edge-case tables with feed rows split into increments, yielding after each."""
    tables = make_edge_case_tables()
    for feed in FEEDS:
        random.Random(3).shuffle(tables[feed])
    for n in range(num_increments):
        increment = {feed: tables[feed][n::num_increments] for feed in FEEDS}
        write_data_folder(
            data_dir, {**tables, **increment} if n == 0 else increment, f"part-{n}"
        )
        backdate_files(data_dir.glob(f"*/part-{n}.parquet"), days=200 * n)
        yield n, data_dir


def backdate_files(paths, days):
    """Backdate modification times to mimic moved or synced files, which keep their original mtime."""
    for path in paths:
        os.utime(path, (time.time(), time.time() - days * 86_400))


def crash_after(monkeypatch, target, method_name, run):
    """Crash ``run`` immediately after a write, before the stream checkpoints the batch as complete."""
    original = getattr(target, method_name)

    def write_and_crash(*args):
        original(*args)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="by the test"
    ):
        patch.setattr(target, method_name, write_and_crash)
        run()


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_daily_units,
        streams.stream_new_resellers,
        streams.stream_reject_monitor,
        streams.stream_cross_feed_duplicates,
        streams.stream_reseller_buying_spells,
    ],
    ids=lambda job: job.__name__,
)
def test_incremental_runs_match_reference_sql_after_crash(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    def run():
        return job(spark, f"{tmp_path}/data", f"{tmp_path}/output")

    initial_scratch_tables = list_scratch_tables(spark)
    for n, _ in write_feed_increments(tmp_path / "data"):
        if n == 1:
            crash_after(monkeypatch, AppendTable, "write", run)
        else:
            result_df = run()
    assert list_scratch_tables(spark) <= initial_scratch_tables
    assert_matches_arrow_table(result_df, sql_result(odd_dir, job.__name__))
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_streaming_warehouse_load_matches_batch_load(
    spark, odd_dir, tmp_path, monkeypatch
):
    def run():
        return streams.stream_load_warehouse(
            spark, f"{tmp_path}/data", f"{tmp_path}/output"
        )

    for n, _ in write_feed_increments(tmp_path / "data"):
        if n == 1:
            crash_after(monkeypatch, Draft, "commit", run)
        else:
            facts_df = run()

    values_df = facts_df.drop("fato_id", "is_new")
    query = f"SELECT {', '.join(values_df.columns)} FROM result"
    assert_matches_arrow_table(
        values_df, sql_result(odd_dir, "load_incremental_warehouse", query)
    )

    warehouse = Warehouse(spark, f"{tmp_path}/output/load/warehouse")
    assert warehouse.snapshot().version == 4
    members = sql_result(odd_dir, "loaded_members").to_pylist()
    assert facts_df.filter("is_new").count() == sum(
        m["is_new"] for m in members if m["table_name"] == "fsellout"
    )
    for table in warehouse.snapshot().star():
        initial, intermediate, final = (
            dict(
                warehouse.snapshot(version)
                .read(table.name)
                .select(table.columns[:2])
                .collect()
            )
            for version in (1, 2, 4)
        )
        assert initial.items() <= intermediate.items() <= final.items()
        assert min(final.keys() - initial.keys()) > max(initial)
        expected = sorted(
            m["natural_key"] for m in members if m["table_name"] == table.name
        )
        assert sorted(map(str, final.values())) == expected


def test_landing_files_are_ingested_exactly_once(spark, odd_dir, tmp_path, monkeypatch):
    def run():
        return ingest_landing(
            spark, f"{tmp_path}/landing", StreamJob(f"{tmp_path}/job")
        )

    restore_landing(read_input(spark, odd_dir, "feed_lines"), f"{tmp_path}/all")
    partition_dirs = sorted((tmp_path / "all").glob("*/*/file_id=*"))
    random.Random(4).shuffle(partition_dirs)
    for n in range(3):
        for partition_dir in partition_dirs[n::3]:
            backdate_files(partition_dir.iterdir(), days=200 * n)
            shutil.copytree(
                partition_dir,
                tmp_path / "landing" / partition_dir.relative_to(tmp_path / "all"),
            )
        if n == 1:
            crash_after(monkeypatch, AppendTable, "write", run)
        else:
            ingested = run()
    assert_matches_arrow_table(
        ingested.summary(), sql_result(odd_dir, "stream_ingest_feed_files")
    )


def test_upsert_table_limits_read_amplification_and_ignores_replayed_batches(
    spark, tmp_path
):
    schema = "name string, total int"
    table = UpdateTable(spark, str(tmp_path), schema, ("name",), rewrite_every=2)
    batches = [[("a", 1), ("a", 2), (None, 1)], [(None, 2)], [("a", 3)], [], [("b", 1)]]
    expected_states = [
        [(None, 1), ("a", 1), ("a", 2)],
        [(None, 2), ("a", 1), ("a", 2)],
        [(None, 2), ("a", 3)],
        [(None, 2), ("a", 3)],
        [(None, 2), ("a", 3), ("b", 1)],
    ]
    for batch_id, (rows, expected) in enumerate(zip(batches, expected_states)):
        table.write(make_df(spark, rows, schema), batch_id)
        table.write(make_df(spark, [("replayed", 0)], schema), batch_id)
        assert collect_sorted_rows(table.read()) == expected
        assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) <= 2
    assert collect_sorted_rows(table.read(before=2)) == expected_states[1]
