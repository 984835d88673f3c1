import pytest

from starflow.cli import main
from starflow.jobs.catalog import JOBS
from starflow.model import FACTS
from starflow.plans.star import facts_with_natural_keys
from starflow.sinks.warehouse import Warehouse
from tests.support import assert_matches_arrow_table, sql_result


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize("command", ["load", "backfill", "stream"])
def test_all_load_commands_produce_same_facts(spark, odd_dir, tmp_path, command):
    warehouse_arg = f"--warehouse={tmp_path}/warehouse"
    feed_args = [f"--{feed}={odd_dir}/feed_{feed}.parquet" for feed in ("mon", "mob")]
    options = {
        "load": [f"--backups={tmp_path}/backups", "--load-id=week-40"],
        "backfill": ["--per-commit=5"],
        "stream": [f"--state={tmp_path}/state"],
    }
    assert main(["import", f"--data={odd_dir}", warehouse_arg]) == 0
    assert main([command, *feed_args, warehouse_arg, *options[command]]) == 0

    facts_df = facts_with_natural_keys(
        Warehouse(spark, f"{tmp_path}/warehouse").snapshot().star()
    )
    assert_matches_arrow_table(
        facts_df, sql_result(odd_dir, "load_incremental_warehouse")
    )


def test_warehouse_report_and_maintenance_commands(spark, odd_dir, tmp_path, capsys):
    warehouse_dir = f"{tmp_path}/warehouse"
    job_name = "project_summary"
    main(["import", f"--data={odd_dir}", f"--warehouse={warehouse_dir}"])
    assert (
        main(
            ["job", job_name, f"--data={warehouse_dir}", f"--output={tmp_path}/reports"]
        )
        == 0
    )
    assert_matches_arrow_table(
        spark.read.parquet(f"{tmp_path}/reports/{job_name}"),
        sql_result(odd_dir, job_name),
    )

    main(["roll-back", f"--warehouse={warehouse_dir}", "--version=0"])
    assert Warehouse(spark, warehouse_dir).snapshot().read(FACTS.name).isEmpty()
    main(["unused", f"--warehouse={warehouse_dir}", "--keep=1"])
    assert f"{warehouse_dir}/drevenda/00000001-import-" in capsys.readouterr().out


def test_invalid_feed_schema_fails_and_lists_missing_columns(
    spark, odd_dir, tmp_path, capsys
):
    feed_args = [f"--{feed}={odd_dir}/dim_produto.parquet" for feed in ("mon", "mob")]
    assert main(["backfill", *feed_args, f"--warehouse={tmp_path}"]) == 1
    assert "invoice_number, qty, salestype" in capsys.readouterr().err
