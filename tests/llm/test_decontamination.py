import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starflow.llm import decontamination
from starflow.llm.decontamination import (
    remove_hit_spans,
    drop_contaminated,
    find_contamination,
)
from starflow.llm.fm_index import FmIndex
from starflow.llm.jobs import CONTAMINATION_REPORT_SQL, contamination_report
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    run_sql,
    capture_materialized_tables,
    split_words,
)
from tests.support import assert_matches_arrow_table, make_df, get_physical_plan


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 2, 70_000]), max_size=200),
    st.lists(
        st.lists(st.sampled_from([1, 2, 3, 70_000, -1]), min_size=1, max_size=6),
        min_size=1,
    ),
)
def test_fm_index_locates_exact_occurrences(text, phrases):
    index = FmIndex(np.array([*text, 0]))
    sizes = np.array(list(map(len, phrases)))
    rows, counts = index.search(np.concatenate(phrases), sizes.cumsum(), sizes)
    for phrase, row, count in zip(phrases, rows, counts):
        expected = [n for n in range(len(text)) if text[n : n + len(phrase)] == phrase]
        assert sorted(index.locate(np.arange(row, row + count))) == expected


def brute_force(text, items, ngram_size):
    words = split_words(text)
    hits = set()
    matched_ids = set()
    for item_id, item in ((item_id, split_words(item)) for item_id, item in items):
        size = min(ngram_size, len(item))
        ngrams = {tuple(item[n : n + size]) for n in range(len(item) - size + 1)} - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hits.update(range(start, start + size))
                matched_ids.add(item_id)
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hits.__contains__)
        if is_hit
    ]
    spans = [(run[0], run[-1] + 1) for run in runs]
    is_contaminated = bool(hits) and 20 * len(hits) >= len(words)
    return (
        len(words),
        spans,
        sorted(map(str, matched_ids - {None})),
        len(hits),
        is_contaminated,
    )


@pytest.mark.parametrize("block_bytes", [2**20, 150], ids=["one block", "three blocks"])
def test_repetitive_texts_match_brute_force(spark, block_bytes, monkeypatch):
    rng = random.Random(8)
    materialized = capture_materialized_tables(monkeypatch, decontamination)

    def make_text(num_words):
        return "".join(
            rng.choice("aAbéÉ7") + rng.choice([" ", ", ", "_"])
            for _ in range(num_words)
        )

    items = [(n, make_text(size)) for n, size in enumerate([3, 4, 5, 6, 20, 40], 7)]
    items += [(1, None), (2, "--"), (None, make_text(8)), (3, items[4][1]), items[1]]
    rows = [
        *enumerate(make_text(rng.randrange(120)) for _ in range(150)),
        *EDGE_CASE_ROWS,
    ]
    benchmark_df = make_df(spark, items, BENCHMARK_SCHEMA)
    df = find_contamination(
        make_documents(spark, rows), benchmark_df, 5, block_bytes=block_bytes
    )
    results = df.select(
        "text", "n_words", "hit_spans", "item_ids", "n_hit", "contaminated"
    )
    assert len(results := results.collect()) == len(rows)
    for row in results:
        assert row[1:] == brute_force(row.text, items, 5)
    assert not any("text" in table.columns for table in materialized)


def test_threshold_is_five_percent_and_matches_do_not_span_documents(spark):
    item = generate_text(9, 13, "de")
    texts = [
        f"{generate_text(1, 247)} {item}",
        f"{generate_text(1, 248)} {item}",
        *item.split(" ", 1),
        None,
    ]
    df = (
        make_documents(spark, list(enumerate(texts)))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    clean_df = drop_contaminated(df, make_df(spark, [(1, item)], BENCHMARK_SCHEMA))
    assert clean_df.collect() == df.filter("doc_id > 0").collect()


def test_removes_hit_spans_at_both_ends_of_long_text(spark):
    long_text = generate_text(1, 700_000)
    df = make_documents(
        spark, [(1, f"Zwei, É-drei! 😀 {long_text} (zwei É drei)."), (2, None)]
    )
    hits_df = find_contamination(
        df, make_df(spark, [(1, "zwei É drei")], BENCHMARK_SCHEMA)
    )
    texts = dict(remove_hit_spans(hits_df).select("doc_id", "text").collect())
    assert texts == {1: f"! 😀 {long_text} ().", 2: None}


def test_report_matches_reference_sql_without_shuffle(spark, tables, corpus_dir):
    report_df = contamination_report(spark, corpus_dir)
    assert_matches_arrow_table(report_df, run_sql(CONTAMINATION_REPORT_SQL, **tables))
    plan = get_physical_plan(report_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
