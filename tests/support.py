"""Helpers for building test inputs and comparing results. All names and tax IDs are synthetic."""

import uuid
from contextlib import contextmanager, suppress
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from starflow.jobs.sql import build_statement
from starflow.model import FACTS, TABLES
from starflow.sources.feeds import FEED_SCHEMA, union_feeds

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
}

SCHEMAS = {
    **{table.name: table.schema for table in TABLES},
    "feed_mon": FEED_SCHEMA,
    "feed_mob": FEED_SCHEMA.replace("lfd string", "canal string, obs string"),
    "feed_lines": (
        "line_id bigint, delivered_on date, feed string, file_id bigint, line_text string"
    ),
    "fsellout_staging": FACTS.schema.replace("fato", "staged").replace(
        "qty int", "qty bigint"
    ),
    "customer_master": "id_cf_raiz bigint, cnpj_raiz string, nome_cliente string",
    "sku_master": "entry_id bigint, pn string, id_skus bigint",
}

VALID_FEED_ROW = {
    "delivered_on": date(2025, 10, 6),
    "tier1_partnercode": "11.111.111/0001-11",
    "distributor": "ALFA",
    "tier2_partnercode": "22.222.222/0001-22",
    "salesdate": "02/10/2025",
    "invoice_number": "1001",
    "pn": "P1",
    "qty": "10",
    "salestype": "Sellout",
    "product_type": "MON",
    "tier2_partnerstate": "SP",
    "tier2_partnercity": "Campinas",
    "branch": "Loja A",
    "fiscal_week": "W40",
}


def arrow_table(rows, schema):
    """Build an Arrow table from tuples in schema order or from dicts. Missing columns are null."""
    fields = [field.split() for field in schema.split(", ")]
    names = [name for name, _ in fields]
    records = [row if isinstance(row, dict) else dict(zip(names, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema([(n, _ARROW_TYPES[t]) for n, t in fields])
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema))


def feed_lines(*overrides):
    """Build one feed row per override dict, using valid defaults and ascending row IDs."""
    return [
        {**VALID_FEED_ROW, "row_id": n, **override}
        for n, override in enumerate(overrides, 1)
    ]


def make_raw_df(spark, *overrides):
    return union_feeds({"MON": make_df(spark, feed_lines(*overrides), FEED_SCHEMA)})


def write_data_folder(data_dir, tables, part="part-0"):
    """Write one Parquet part file per table. Tables omitted from ``tables`` get a zero-row file."""
    for name, schema in SCHEMAS.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(tables.get(name, []), schema), table_dir / f"{part}.parquet"
        )
    return str(data_dir)


def sql_result(data_dir, name, query="FROM result"):
    """Run ``query`` in DuckDB on the named SQL statement's result and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{source}'")
        return connection.sql(
            f"WITH result AS ({build_statement(name)}) {query}"
        ).to_arrow_table()


def collect_sorted_rows(table):
    """Collect a DataFrame or Arrow table as tuples, sorted by its non-floating-point columns."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    sort_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def collect_star_rows(star):
    return {table.name: collect_sorted_rows(df) for table, df in star.items()}


def assert_matches_arrow_table(actual, expected):
    """Assert a DataFrame matches an Arrow table's columns, types and rows, with float tolerance."""
    actual = actual.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def collect_stage_metrics(spark, action):
    """Run ``action`` and return its Spark stage metrics."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured by a test")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage.stageId(): stage for job in jobs for stage in _get_job_stages(store, job)
    }
    return list(stages.values())


def _get_job_stages(store, job):
    """Return a job's stages, asserting that every executed stage has metrics.

    Long-running sessions evict skipped stages from the status store. These did no work, so they
    are the only stages allowed to be missing.
    """
    stages = []
    for stage_id in job.stageIds:
        with suppress(Py4JJavaError):
            stages.append(store.lastStageAttempt(stage_id))
    job_data = store.job(job.jobId)
    num_executed = (
        job_data.numCompletedStages()
        + job_data.numFailedStages()
        + job_data.numActiveStages()
    )
    num_recorded = sum(
        stage.status().name() not in ("SKIPPED", "PENDING") for stage in stages
    )
    assert (
        num_recorded >= num_executed
    ), f"Job {job.jobId} ran {num_executed} stages, but only {num_recorded} have metrics"
    return stages


def count_shuffled_rows(spark, action):
    """Run ``action`` and return the total shuffle write records across its stages."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def count_input_rows(spark, action):
    """Run ``action`` and return the total input records across its stages."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def list_scratch_tables(spark):
    """Return the intermediate tables and checkpoints in the session's checkpoint directory."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    return {*checkpoint_dir.glob("tmp-*"), *checkpoint_dir.glob("*/rdd-*")}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark, name, value):
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
