"""Test the weekly run, which loads all deliveries in one batch, against a row-by-row replay."""

import shutil
from collections import Counter
from datetime import date
from functools import partial
from itertools import groupby

import pytest

from starflow.jobs.deliveries import (
    etl_files_to_warehouse,
    etl_run_log,
    restore_from_backups,
)
from starflow.model import DIMENSIONS, FACT_DIMENSIONS, FACTS, TABLES
from starflow.plans.restore import restore_backups
from starflow.plans.weekly_run import run_landing
from starflow.rules import HEADER_COLUMNS
from starflow.sinks.warehouse import Warehouse
from starflow.sources.tables import read_star
from tests.odd_data import csv_line
from tests.support import (
    VALID_FEED_ROW,
    collect_sorted_rows,
    sql_result,
    collect_star_rows,
    write_data_folder,
)
from tests.test_golden_run import MOB, MON


def extract_dimension_members(row):
    """Return the five (dimension, values) pairs for a clean row, excluding surrogate keys."""
    sales_date = row["salesdate"]
    partner = [row[f"tier2_partner{suffix}"] for suffix in ("name", "state", "city")]
    distributor = (row["distributor"], row["tier1_code"])
    members = [
        (
            sales_date,
            sales_date.day,
            sales_date.month,
            sales_date.year,
            row["fiscal_week"],
        ),
        (row["salestype"], None),
        (row["pn"], row["product_type"], row["lfd_flag"]),
        (row["cnpj_revenda"], *distributor, *partner, "Venda/Revenda Raiz"),
        distributor,
    ]
    return zip(DIMENSIONS, members)


def build_fact_row(row, foreign_keys):
    return (
        row["chave_negocio"],
        *foreign_keys,
        0,
        0,
        0,
        0,
        row["qty"],
        row["invoice_number"],
        row["projeto"],
    )


def satisfies_constraints(table, values):
    limits = [field.limit for field in table.fields[1:]]
    too_long = any(
        limit and len(value or "") > limit for value, limit in zip(values, limits)
    )
    return values[0] is not None and not too_long


def is_valid_delivery(rows):
    members = {
        (t, values[0]): values
        for row in reversed(rows)
        for t, values in extract_dimension_members(row)
    }
    return all(
        satisfies_constraints(table, values) for (table, _), values in members.items()
    ) and all(
        satisfies_constraints(FACTS, build_fact_row(row, (1, 1, 1)))
        and -(2**31) <= row["qty"] < 2**31
        for row in rows
    )


def next_surrogate_key(rows_by_key):
    return max((row[0] for row in rows_by_key.values()), default=0) + 1


def upsert_row(tables, row):
    for table, values in extract_dimension_members(row):
        if values[0] not in tables[table]:
            tables[table][values[0]] = (next_surrogate_key(tables[table]), *values)
    facts, key = tables[FACTS], row["chave_negocio"]
    foreign_keys = [
        tables[table][row[table.natural_key]][0] for table in FACT_DIMENSIONS
    ]
    facts[key] = (
        facts[key][0] if key in facts else next_surrogate_key(facts),
        *build_fact_row(row, foreign_keys),
    )


def clean_deliveries(data_dir, scratch_dir):
    """Return the ordered clean rows of each readable delivery, using only the reference SQL."""
    order_by = "delivered_on, feed = 'MOB', file_id, record_no"
    row_id_query = (
        f"SELECT *, row_number() OVER (ORDER BY {order_by}) AS row_id FROM result"
    )
    raw_rows = sql_result(data_dir, "extract_feed_files", row_id_query).to_pylist()
    feed_dir = write_data_folder(scratch_dir, {"feed_mon": raw_rows})
    clean_rows = sql_result(
        feed_dir, "clean_rows", "FROM result ORDER BY row_id"
    ).to_pylist()
    return {
        day: list(rows)
        for day, rows in groupby(clean_rows, lambda row: row["delivered_on"])
    }


def replay_deliveries(spark, data_dir, deliveries):
    tables = {
        t: {r[1]: r for r in collect_sorted_rows(df)}
        for t, df in read_star(spark, data_dir).items()
    }
    run_log = []
    for day, _, _, record_count, _, _, status in collect_sorted_rows(
        sql_result(data_dir, "check_feed_files")
    ):
        rows = deliveries.get(day, [])
        if status != "ok":
            run_log.append((day, status, 0, 0, 0, 0))
        elif not is_valid_delivery(rows):
            run_log.append((day, "refused", record_count, len(rows), 0, 0))
        else:
            business_keys = {row["chave_negocio"] for row in rows}
            insert_count = len(business_keys - tables[FACTS].keys())
            run_log.append(
                (
                    day,
                    "loaded",
                    record_count,
                    len(rows),
                    insert_count,
                    len(business_keys) - insert_count,
                )
            )
            for row in rows:
                upsert_row(tables, row)
    return {table.name: sorted(tables[table].values()) for table in TABLES}, run_log


@pytest.fixture
def deliver(tmp_path):
    def write_feed_file(day, feed, text):
        feed_dir = tmp_path / "landing" / f"2025-10-{day}" / feed
        feed_dir.mkdir(parents=True, exist_ok=True)
        (feed_dir / "1.csv").write_text(text, encoding="utf-8")

    return write_feed_file


@pytest.fixture
def run(spark, tmp_path):
    return partial(
        run_landing,
        spark,
        *(f"{tmp_path}/{name}" for name in ("landing", "star", "backups")),
    )


def test_repaired_delivery_inserts_new_keys_without_overwriting_newer_rows(
    deliver, run
):
    def make_csv(*row_overrides):
        rows = ({**VALID_FEED_ROW, **overrides} for overrides in row_overrides)
        records = (
            [row.get(column) for column in HEADER_COLUMNS.values()] for row in rows
        )
        return "\n".join(map(csv_line, [HEADER_COLUMNS, *records]))

    deliver("06", "MON", make_csv({"projeto": "OLD"}, {"pn": "P2", "projeto": "ONLY"}))
    deliver("13", "MON", make_csv({"projeto": "NEW"}))
    deliver("13", "MOB", make_csv())
    run()
    deliver("06", "MOB", make_csv())
    retry_run = run()
    facts_df = retry_run.snapshot.read(FACTS.name).select("fato_id", "projeto")
    assert retry_run.failures == {} and collect_sorted_rows(facts_df) == [
        (1, "NEW"),
        (2, "ONLY"),
    ]


def test_backup_restore_matches_row_by_row_load(wide_spark, odd_dir, tmp_path):
    deliveries = clean_deliveries(odd_dir, tmp_path / "as_feed")
    # Append the same rows in the backup's tie-breaking order; this adds no dimension members.
    sort_columns = ("projeto", "salestype", "pn", "invoice_number")
    for rows in deliveries.values():
        rows += sorted(
            rows, key=lambda row: [(row[c] is not None, row[c]) for c in sort_columns]
        )
    expected, run_log = replay_deliveries(wide_spark, odd_dir, deliveries)
    existing_keys = set(
        collect_sorted_rows(
            read_star(wide_spark, odd_dir)[FACTS].select(FACTS.columns[:2])
        )
    )

    restore_from_backups(wide_spark, odd_dir, str(tmp_path))
    warehouse = Warehouse(wide_spark, f"{tmp_path}/warehouse")
    restored = collect_star_rows(warehouse.snapshot().star())
    facts = restored[FACTS.name]
    assert all(restored[table.name] == expected[table.name] for table in DIMENSIONS)
    assert Counter(fact[1:] for fact in facts) == Counter(
        f[1:] for f in expected[FACTS.name]
    )
    assert [fact[0] for fact in facts] == [fact[0] for fact in expected[FACTS.name]]
    assert existing_keys < {fact[:2] for fact in facts}

    partial_backup = tmp_path / "backups" / "Dproduto" / "delivered_on=2026-01-05"
    shutil.copytree(partial_backup.with_name("delivered_on=2025-04-14"), partial_backup)
    rerun_snapshot, skipped = restore_backups(f"{tmp_path}/backups", warehouse)
    assert collect_star_rows(rerun_snapshot.star()) == restored
    assert "fsellout.* absent" in skipped.pop(date(2026, 1, 5))
    assert list(skipped) == [day for day, status, *_ in run_log if status == "refused"]


def test_failed_deliveries_are_reported_and_retried(deliver, run):
    deliver("06", "MON", MON)
    deliver("13", "MON", MON)
    deliver("13", "MOB", MOB.replace(";MG;", ";Minas Gerais;"))
    first_run = run()
    assert first_run.failures == {
        date(2025, 10, 6): "missing_feed: 1 MON and 0 MOB files",
        date(2025, 10, 13): "refused: drevenda.estado too_long",
    }
    assert all(df.isEmpty() for df in first_run.snapshot.star().values())

    deliver("06", "MOB", MOB)
    retry_run = run()
    assert list(retry_run.failures) == [date(2025, 10, 13)]
    assert retry_run.snapshot.read(FACTS.name).count() == 6
