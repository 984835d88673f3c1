from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import BENCHMARK_SCHEMA, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS
from tests.support import arrow_table

_TABLES = ("documents", "benchmark", "labels", "embeddings")


@pytest.fixture(scope="session")
def tables(data_dir):
    """The input tables, with edge-case rows appended to the documents and the benchmark."""
    inputs = {
        name: pq.read_table(Path(data_dir, f"{name}.parquet")) for name in _TABLES
    }
    edge_case_items = [
        (1000, None),
        (1001, "?!"),
        (None, "x y z"),
        (1002, "12 34"),
        (9, "34, 46"),
    ]
    extras = {
        "documents": arrow_table(
            [(n and n * 10, *row) for n, *row in EDGE_CASE_ROWS], DOCUMENTS_SCHEMA
        ),
        "benchmark": arrow_table(edge_case_items, BENCHMARK_SCHEMA),
    }
    return inputs | {
        name: pa.concat_tables([inputs[name], rows]) for name, rows in extras.items()
    }


@pytest.fixture(scope="session")
def corpus(tables):
    return tables["documents"].to_pylist()


def _write_tables(folder, tables):
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def corpus_dir(tables, tmp_path_factory):
    return _write_tables(tmp_path_factory.mktemp("corpus"), tables)


@pytest.fixture(scope="session")
def empty_corpus_dir(tables, tmp_path_factory):
    return _write_tables(
        tmp_path_factory.mktemp("no-corpus"), {n: t[:0] for n, t in tables.items()}
    )
