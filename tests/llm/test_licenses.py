import random
import re
from collections import Counter

from starflow.llm.jobs import license_report
from starflow.llm.license_rules import CONTEXT_WORDS, RULES, Rule
from starflow.llm.licenses import BASE_PHRASES, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_text,
    make_documents,
    generate_text,
    split_words,
)
from tests.support import get_physical_plan

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "the GNU General Public License, version 3": ["gpl-3.0"],
    "GNU Lesser General Public License": ["lgpl"],
    "GNU Affero General Public License v3.0 or later": ["agpl-3.0"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0+"],
    "CC BY-NC-SA 4.0, and the MIT License. All rights reserved": [
        "cc-by-nc-sa",
        "mit",
        "proprietary",
    ],
    "https://creativecommons.org/licenses/by-nc/4.0/": ["cc-by-nc"],
    "This is not released under the MIT license": [],
    "Er kommt mit der Bahn; permit license plates": [],
}


def brute_force(text, rules):
    """Match every rule at every word without prefiltering, then resolve overlaps pairwise."""
    words, best_matches = split_words(text), []
    for pos in range(len(words)):
        marked = " ".join(["", *words[:pos], "@" + words[pos], *words[pos + 1 :], ""])
        matches = []
        for order, rule in enumerate(rules):
            if match := re.search(f" (?:{rule.pattern}) ", marked):
                start, size = (
                    marked.count(" ", 0, match.start()),
                    match[0].count(" ") - 1,
                )
                matches.append(
                    ((rule.priority, size, -order), rule.label, start, start + size)
                )
        best_matches += [max(matches)] if matches else []
    return [
        (label, start, end, rank[0])
        for rank, label, start, end in best_matches
        if label
        and not any(
            (other_start < end and start < other_end and other_rank[0] > rank[0])
            or (other_start <= start and end <= other_end and other_rank > rank)
            for other_rank, _, other_start, other_end in best_matches
        )
    ]


def shortest_matching_text(pattern):
    """Build a text matching ``pattern`` by omitting optional parts and taking first alternatives."""
    pattern = re.sub(
        r"\(\?:\\w\+ \)\{(\d+)[\d,]*\}", lambda match: "x " * int(match[1]), pattern
    )
    while "(" in pattern:
        group = r"\(\?:([^()|]*)[^()]*\)(\??)"
        pattern = re.sub(group, lambda match: "" if match[2] else match[1], pattern)
    return re.sub(r"\[(.)[^]]*\]", r"\1", re.sub(r".\?", "", pattern))


def test_assigns_most_specific_label_to_notices(spark):
    actual = collect_by_text(
        scan_licenses(make_documents(spark, list(enumerate(NOTICES)))), "detections"
    )
    assert {text: [d.label for d in actual[text]] for text in NOTICES} == NOTICES


def test_every_rule_matches_its_minimal_example_without_suppression(spark):
    assert len(RULES) > 200
    examples = [shortest_matching_text(rule.pattern) for rule in RULES]
    for rule, example in zip(RULES, examples):
        before, after = f" {example} ".split(f" @{rule.keyword} ")
        assert max(len(before.split()), len(after.split())) <= CONTEXT_WORDS
    texts = [example.replace("@", "") for example in examples]
    actual = collect_by_text(
        scan_licenses(make_documents(spark, list(enumerate(texts)))), "detections"
    )
    for rule, text in zip(RULES, texts):
        assert [d.label for d in actual[text]] == [rule.label] * bool(rule.label), text


def test_overlapping_notices_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        shortest_matching_text(rule.pattern).replace("@", "") for rule in RULES
    ]
    fragments += [
        "not under the",
        "gnu",
        "license",
        "version 3",
        "2.0",
        "or later",
        "sa",
    ] * 20
    texts = [" ".join(rng.choices(fragments, k=6)).title() for _ in range(60)]
    actual = collect_by_text(
        scan_licenses(make_documents(spark, list(enumerate(texts)))), "detections"
    )
    for text in texts:
        assert list(map(tuple, actual[text])) == brute_force(text, RULES)


def test_resolves_overlaps_by_priority_containment_and_rule_order(spark):
    rules = [
        Rule("inner", "@b c", 50),
        Rule("outer", "@a b c", 50),
        Rule("same span", "a b @c", 50),
        Rule("partly over", "c @d", 50),
        Rule("stronger", "d @e", 60),
    ]
    df = scan_licenses(make_documents(spark, [(1, "a b c d"), (2, "a b c d e")]), rules)
    labels = {
        text: [d.label for d in ds]
        for text, ds in collect_by_text(df, "detections").items()
    }
    assert labels == {
        "a b c d": ["outer", "partly over"],
        "a b c d e": ["outer", "stronger"],
    }


def test_scans_entire_long_text_and_preserves_edge_case_rows(spark):
    long_text = generate_text(1, 100_000) + " MIT License." * 3000
    rows = (
        scan_licenses(make_documents(spark, [(1, long_text), *EDGE_CASE_ROWS]))
        .drop("text")
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and {row["a.b"] for row in rows} == {
        "extra"
    }
    (matched,) = (row for row in rows if row.mentions)
    starts = list(range(100_000, 106_000, 2))
    assert (
        [m.start for m in matched.mentions]
        == [d.start for d in matched.detections]
        == starts
    )


def test_report_counts_all_base_phrases_without_shuffle_or_python_udfs(
    spark, corpus, corpus_dir
):
    def build_expected_row(document):
        words = split_words(document["text"])
        mentions = [
            (start, label)
            for phrase, label in BASE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [start for start, _ in mentions]
        labels = {label for _, label in mentions}
        bounds = min(starts, default=None), max(starts, default=None)
        return (
            document["doc_id"],
            len(words),
            len(mentions),
            *bounds,
            ",".join(sorted(labels)),
        )

    report_df = license_report(spark, corpus_dir)
    rows = report_df.collect()
    assert Counter(row[:6] for row in rows) == Counter(map(build_expected_row, corpus))
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (row.score > 0) == (row.labels != "") and row.score <= 1
    assert any(row.labels != row.base_labels for row in rows)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(report_df))
