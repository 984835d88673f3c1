import math
import random
import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from starflow.llm.jobs import source_mix_report
from starflow.llm.mixing import mix_sources, plan_mix
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text, split_tokens
from tests.support import get_physical_plan, collect_sorted_rows


def expected_mixing_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle((5, 2, 1))))
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(plan, texts_and_sources):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for text, source in texts_and_sources:
        sizes[source] += len(split_tokens(text))
    for row in plan:
        rows_by_source[row.source].append(row)
    assert len(plan) == len(texts_and_sources)
    for source, target in expected_mixing_targets(sizes).items():
        rows, epochs = rows_by_source[source], target / max(sizes[source], 1)
        assert {row.source_size for row in rows} == {sizes[source]}
        assert sum(row["size"] for row in rows) == sizes[source]
        assert all(row.target == pytest.approx(target) for row in rows)
        assert {row.copies for row in rows} <= {math.floor(epochs), math.ceil(epochs)}
        assert abs(sum(row.copies for row in rows) - epochs * len(rows)) < 1.001
        sampled_tokens = sum(row["size"] * row.copies for row in rows)
        assert abs(sampled_tokens - target) <= max(row["size"] for row in rows)


@pytest.fixture(scope="module")
def skewed():
    """Rows with one dominant source and several small ones that successively hit the epoch cap."""
    rng = random.Random(5)
    sources = ["hot"] * 400 + [
        f"s{n}" for n in range(12) for _ in range(n * n // 2 + 1)
    ]
    rows = [
        (n, generate_text(n, int(2 ** rng.uniform(0, 8))), "en", s)
        for n, s in enumerate(sources)
    ]
    return rows + EDGE_CASE_ROWS


def test_meets_targets_regardless_of_partitioning(spark, wide_spark, skewed):
    plans = [
        plan_mix(make_documents(s, skewed), (5, 2, 1)).drop("key")
        for s in (spark, wide_spark)
    ]
    assert_meets_targets(
        plans[1].collect(), [(text, source) for _, text, _, source in skewed]
    )
    assert collect_sorted_rows(plans[0]) == collect_sorted_rows(plans[1])


def test_mix_replicates_whole_rows_according_to_plan(spark, skewed):
    df = make_documents(spark, skewed)
    weights = {"hot": 4, "a": 1, None: 1, "s11": 2}
    planned_copies = Counter()
    for row in plan_mix(df, weights, seed=7).collect():
        planned_copies[row.doc_id, row.source] += row.copies
    mixed = mix_sources(df, weights, seed=7).collect()
    assert Counter((row.doc_id, row.source) for row in mixed) == +planned_copies
    assert planned_copies[906, "a"] == 6 and set(mixed) <= set(df.collect())
    assert {row.source for row in mixed} == {"hot", "a", "s11"}


def test_rejects_fractional_weights(spark):
    with pytest.raises(ValueError, match="whole numbers"):
        plan_mix(make_documents(spark, EDGE_CASE_ROWS), {"a": 0.5})


def test_report_covers_all_documents_without_python_udfs(spark, corpus, corpus_dir):
    report_df = source_mix_report(spark, corpus_dir)
    rows = report_df.collect()
    assert_meets_targets(
        rows, [(document["text"], document["source"]) for document in corpus]
    )
    assert all(row.taken == row["size"] * row.copies for row in rows)
    assert not re.search("Python|Arrow|SinglePartition", get_physical_plan(report_df))
