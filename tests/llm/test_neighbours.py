import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starflow.llm.jobs import neighbour_report
from starflow.llm.neighbours import build_index, nearest_neighbours
from tests.support import collect_sorted_rows


def vectors(spark, rows):
    ids, embeddings = zip(*rows)
    columns = {"vec_id": ids, "embedding": pa.array(embeddings, pa.list_(pa.float64()))}
    conflicting = dict.fromkeys(
        ["shard", "block", "dimensions", "score"], ["extra"] * len(ids)
    )
    return spark.createDataFrame(pa.table(columns | conflicting))


def recall(neighbours_df, matrix, query_ids):
    """Return recall@5, asserting five neighbours per query, nearest first, with exact cosines."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = 0
    rows = np.array(collect_sorted_rows(neighbours_df)).reshape(len(query_ids), 5, 4)
    for query_id, nearest in zip(query_ids, rows):
        cosines = unit_vectors @ unit_vectors[query_id]
        cosines[query_id] = -2
        assert nearest[:, :2].tolist() == [[query_id, rank] for rank in range(1, 6)]
        assert nearest[:, 3] == pytest.approx(
            -np.sort(-cosines[nearest[:, 2].astype(int)]), 1e-12
        )
        hits += len(set(nearest[:, 2]) & set(np.argsort(-cosines)[:5]))
    return hits / 5 / len(query_ids)


def test_report_recall_against_brute_force(spark, large_data_dir):
    table = pq.read_table(Path(large_data_dir, "embeddings.parquet")).sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    report_df = neighbour_report(spark, large_data_dir)
    assert [dtype for _, dtype in report_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert recall(report_df, matrix, range(0, len(matrix), 50)) >= 0.9


def test_recall_on_full_shard_of_random_vectors_depends_on_search_effort(
    spark, tmp_path
):
    matrix = np.random.default_rng(6).standard_normal((2**15, 64))
    pq.write_table(
        pa.table({"vec_id": range(2**15), "embedding": list(matrix)}), tmp_path / "all"
    )
    df = spark.read.parquet(f"{tmp_path}/all")
    index = build_index(df)
    queries = df.filter("vec_id < 100")
    assert recall(nearest_neighbours(index, queries), matrix, range(100)) >= 0.9
    assert (
        0.2
        < recall(nearest_neighbours(index, queries, effort=2000), matrix, range(100))
        < 0.9
    )


def test_handles_edge_case_vectors_and_ties_across_shards_and_blocks(wide_spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *((n, [2.0 ** (n % 3), 0.0]) for n in range(100, 160)),
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        *[(10, [3.0, 4.0])] * 2,
        (10, [-1.0, 0.0]),
        (20, [1e300, 0.0, 0.0]),
        (21, [-1e-300, 0.0, 0.0]),
        (30, [1.0]),
    ]
    df = vectors(wide_spark, rows)
    index = build_index(df, trees=2, leaf_size=2, shard_rows=20)
    neighbours_df = nearest_neighbours(
        index, df.filter("vec_id <= 101"), k=2, block_rows=5
    )
    assert collect_sorted_rows(neighbours_df) == [
        (10, 1, 100, 0.6),
        (10, 2, 101, 0.6),
        (20, 1, 21, -1.0),
        (21, 1, 20, -1.0),
        (100, 1, 101, 1.0),
        (100, 2, 102, 1.0),
        (101, 1, 100, 1.0),
        (101, 2, 102, 1.0),
    ]
