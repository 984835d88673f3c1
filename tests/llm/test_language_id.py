import zlib
from itertools import product

import numpy as np
import pytest

from starflow.llm.crf import ForwardBackward
from starflow.llm.jobs import fit_language_model_on_train_split, language_report
from starflow.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_text,
    make_documents,
    generate_text,
)

LABELLED = [
    (n, generate_text(n, 80, lang), lang)
    for n, lang in enumerate(["en", "en", "de", "ru"] * 30)
]


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def model(wide_spark):
    return fit_language_model(make_documents(wide_spark, LABELLED + EDGE_CASE_ROWS))


@pytest.mark.parametrize("stickiness", [0, 30])
def test_forward_backward_matches_path_enumeration(stickiness):
    rng = np.random.default_rng(7)
    sizes = [1, 8, 2, 1, 7, 5]
    scores = rng.standard_normal((sum(sizes), 3))
    transitions = rng.standard_normal((3, 3)) + stickiness * np.eye(3)
    starts = np.cumsum([0, *sizes[:-1]])
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    for start, size in zip(starts, sizes):
        paths = np.array(list(product(range(3), repeat=size)))
        positions = start + np.arange(size)
        steps = paths[:, :-1], paths[:, 1:]
        weights = np.exp(
            scores[positions, paths].sum(axis=1) + transitions[steps].sum(axis=1)
        )
        np.add.at(marginals, (positions, paths), weights[:, None] / weights.sum())
        np.add.at(transition_counts, steps, weights[:, None] / weights.sum())

    actual = ForwardBackward(
        scores.T, transitions, np.isin(np.arange(len(scores)), starts)
    )
    assert actual.marginals().T == pytest.approx(marginals, abs=1e-9)
    assert actual.expected_transitions() == pytest.approx(transition_counts, abs=1e-9)


def test_detects_language_spans_in_code_switched_text(spark, model):
    parts = [("de", 12), ("en", 700_000), ("ru", 5), ("de", 20)]
    text = ", ".join(
        generate_text(500 + n, size, lang) for n, (lang, size) in enumerate(parts)
    )
    row = (
        identify_languages(make_documents(spark, [(1, text)]), model)
        .drop("text")
        .first()
    )
    assert [span.lang for span in row.lang_spans] == [lang for lang, _ in parts]
    ends = np.cumsum([size for _, size in parts])
    assert [span.end for span in row.lang_spans] == pytest.approx(ends, abs=1)
    assert row.lang_pred == "en" and 0.99 < row.score < 1
    assert (np.diag(model.transitions) > model.transitions.mean()).all()


def test_rejects_texts_without_letters_or_majority_language(spark, model):
    mixed_text = " ".join(generate_text(600, 30, lang) for lang in ("en", "de", "ru"))
    df = make_documents(spark, [(1, mixed_text), *EDGE_CASE_ROWS])
    rows = identify_languages(df, model).collect()
    undetermined = [row for row in rows if row.lang_pred == "und"]
    assert sorted(row.doc_id for row in undetermined) == [901, 902, 903, 904]
    assert all(row.score == 0 and row.lang_spans == [] for row in undetermined)

    filtered_df = filter_by_language_score(df.filter("NOT doc_id <=> 905"), model)
    assert filtered_df.columns == df.columns
    assert sorted(row.text for row in filtered_df.collect()) == sorted(
        row[1] for row in EDGE_CASE_ROWS[5:]
    )


@pytest.mark.parametrize("lang, predicted", [(None, "und"), ("xx", "xx")])
def test_model_handles_zero_or_one_language(spark, lang, predicted):
    df = make_documents(spark, [(1, "some words", lang), (2, "42", "yy")])
    labelled_df = identify_languages(df, fit_language_model(df))
    assert collect_by_text(labelled_df, "lang_pred") == {
        "some words": predicted,
        "42": "und",
    }


def test_held_out_documents_do_not_leak_into_training(spark):
    changed = [
        (n, "other words", "xx") if is_held_out(n) else (n, *row)
        for n, *row in LABELLED
    ]
    baseline, refit = (
        fit_language_model_on_train_split(make_documents(spark, rows))
        for rows in (LABELLED, changed[::-1])
    )
    assert (
        baseline.languages == refit.languages
        and (baseline.weights == refit.weights).all()
    )


def test_held_out_accuracy(spark, corpus, corpus_dir):
    labels = {document["doc_id"]: document["lang"] for document in corpus}
    rows = language_report(spark, corpus_dir).collect()
    assert len(rows) == len(corpus)
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1 for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
