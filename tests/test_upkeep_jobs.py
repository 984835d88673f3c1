"""Test load rollback and compaction on the edge-case tables against the reference load SQL."""

from starflow.jobs.loading import compact_warehouse, roll_back_load
from starflow.model import FACTS
from tests.odd_data import DELIVERIES, make_edge_case_tables
from tests.support import collect_sorted_rows, sql_result, write_data_folder


def test_rollback_reports_rows_with_and_without_last_delivery(spark, odd_dir, tmp_path):
    tables = make_edge_case_tables()
    for feed in ("feed_mon", "feed_mob"):
        tables[feed] = [
            row for row in tables[feed] if row["delivered_on"] < DELIVERIES[-1]
        ]
    data_dirs = {
        "loaded_row": odd_dir,
        "restored_row": write_data_folder(tmp_path, tables),
    }

    rows = roll_back_load(spark, odd_dir).collect()
    for state_column, data_dir in data_dirs.items():
        expected_keys = collect_sorted_rows(
            sql_result(data_dir, "loaded_members", "SELECT table_name, id FROM result")
        )
        assert (
            sorted((row.table_name, row.row_key) for row in rows if row[state_column])
            == expected_keys
        )
        facts = collect_sorted_rows(
            sql_result(data_dir, "load_incremental_warehouse").select(FACTS.columns)
        )
        serialized_facts = {
            "|".join("<null>" if v is None else str(v) for v in fact) for fact in facts
        }
        assert {row[state_column] for row in rows if row.table_name == FACTS.name} - {
            None
        } == serialized_facts
    outcomes = {
        (r.undo_action, r.restored_row is None, r.restored_row == r.loaded_row)
        for r in rows
    }
    assert outcomes == {
        ("removed", True, False),
        ("reverted", False, False),
        ("kept", False, True),
    }
