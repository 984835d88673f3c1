from collections import Counter

import pytest

import corpus_pipeline
from starflow.llm import jobs
from starflow.runtime.parallel import map_parallel
from starflow.runtime.scratch import materialize
from tests.llm.corpus import make_documents, run_sql
from tests.llm.test_simhash import expected_rows
from tests.support import get_physical_plan

REPORTS = [job for name, job in vars(jobs).items() if name.endswith("_report")]


def test_each_stage_processes_previous_stage_output(spark, corpus, tables, corpus_dir):
    df = input_df = make_documents(spark, corpus)
    results = [input_df.collect()]
    for _, stage in corpus_pipeline.STAGES:
        assert df.columns == input_df.columns
        df = materialize(stage(spark, df, corpus_dir))
        results.append(df.collect())
    raw, identified, deduped, clean, mixed, written = results

    with_letters = Counter(row for row in raw if any(map(str.isalpha, row.text or "")))
    assert (
        Counter(identified) <= with_letters
        and len(identified) > 0.99 * with_letters.total()
    )

    groups = list(expected_rows((row.doc_id, row.text) for row in identified))
    assert {row.doc_id for row in deduped} == {
        canonical_id for _, _, canonical_id in groups
    }
    assert len({row.text for row in deduped}) == len(deduped) < len(identified)

    report_rows = run_sql(jobs.CONTAMINATION_REPORT_SQL, **tables).to_pylist()
    contaminated_ids = {row["doc_id"] for row in report_rows if row["contaminated"]}
    assert set(clean) == {row for row in deduped if row.doc_id not in contaminated_ids}
    assert len(clean) < len(deduped)

    assert set(mixed) < set(clean) and set(Counter(mixed).values()) == {1, 2, 3}
    assert Counter(row.doc_id for row in written) == Counter(
        row.doc_id for row in mixed
    )
    assert Counter(corpus_pipeline.run(spark, corpus_dir).collect()) == Counter(written)


@pytest.mark.parametrize("stage", [corpus_pipeline.deduplicate, corpus_pipeline.mix])
def test_texts_are_not_reshuffled_after_decision_join(wide_spark, corpus_dir, stage):
    df = wide_spark.read.parquet(f"{corpus_dir}/documents.parquet")
    after_join, _ = get_physical_plan(stage(wide_spark, df, corpus_dir)).split(
        "Join", 1
    )
    assert "Exchange" not in after_join


@pytest.mark.parametrize(
    "runs", [REPORTS, [corpus_pipeline.run]], ids=["reports", "pipeline"]
)
def test_empty_input_produces_empty_results(spark, empty_corpus_dir, runs):
    results = map_parallel(
        spark, runs, lambda run: run(spark, empty_corpus_dir).collect()
    )
    assert results == dict.fromkeys(runs, [])
