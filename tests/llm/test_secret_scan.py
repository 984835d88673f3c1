"""All keys, tokens and passwords here are synthetic test data, not real credentials."""

import hashlib
import random
import re
import string
from collections import Counter

from starflow.llm.jobs import secret_report
from starflow.llm.secret_scan import NOVEL, mask_secrets, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_text,
    make_documents,
    generate_text,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def find_pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def novel_values(spark, texts):
    spans_by_text = collect_by_text(
        scan_secrets(make_documents(spark, list(enumerate(texts)))), "secrets"
    )
    return [
        [text[s.start : s.end] for s in spans_by_text[text] if s.kind == NOVEL]
        for text in texts
    ]


def test_pattern_spans_match_brute_force(spark):
    rng = random.Random(3)
    fragments = "token Passwd API_KEY toKen ſecret = : ' \" AKIA Q7Q7Q7Q 0a1b2c3d 😀 é . x".split()
    texts = [
        "".join(rng.choices([*fragments, " ", "\n", "token="], k=60))
        for _ in range(1500)
    ]
    texts += [
        generate_text(1, 700_000) + " AKIA" + "Q7" * 7 + " " + "0a" * 8,
        "token=token=0a1b2c",
    ]
    rows = scan_secrets(
        make_documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    ).collect()
    assert len(rows) == len(texts) + len(EDGE_CASE_ROWS)
    for row in rows:
        assert [s[:3] for s in row.secrets if s.kind != NOVEL] == find_pattern_spans(
            row.text
        )
    assert {span.kind for row in rows for span in row.secrets} >= set(SECRET_PATTERNS)


def test_flags_random_values_in_sensitive_contexts_as_novel(spark):
    rng = random.Random(4)
    templates = [
        'client.setCredentials("{}")',
        "Authorization: Bearer {}",
        "SIGNING_KEY => '{0}' # the same again: {0}",
        "postgres://admin:{}@db.invalid/x",
        "my passphrase is {}.",
    ]
    alphabet = string.ascii_letters + string.digits
    values = ["".join(rng.choices(alphabet, k=size)) for size in range(14, 214, 2)]
    texts = [
        templates[n % len(templates)].format(value) for n, value in enumerate(values)
    ]
    assert novel_values(spark, texts) == [[value] for value in values]


def test_ignores_identifiers_placeholders_and_non_sensitive_contexts(spark):
    texts = [
        "password = getPasswordFromEnv()",
        "api_key: YOUR_API_KEY_GOES_HERE",
        "auth = self.config.access_token",
        "secret = 'xxxxxxxxxxxxxxxxxxxxXXXX'",
        "the key responsibilities are",
        "build Zq8vT3mLp0Xw7RkD passed",
    ]
    assert novel_values(spark, texts) == [[]] * len(texts)


def test_surrounding_code_suppresses_false_positive_on_unusual_identifier(spark):
    usage = "token = flurbleGrommitQuux"
    with_context = f"class flurbleGrommit(GrommitQuux): pass\n{usage}"
    assert novel_values(spark, [usage, with_context]) == [["flurbleGrommitQuux"], []]


def test_masking_merges_overlapping_spans(spark):
    rows = [
        (1, "😀 password=0a1b2c3d4e5f60718293 é 0a1b2c3d4e5f6071"),
        (2, None),
        (3, "plain"),
    ]
    masked_df = mask_secrets(scan_secrets(make_documents(spark, rows))).select(
        "doc_id", "text"
    )
    assert dict(masked_df.collect()) == {
        1: "😀 [SECRET] é [SECRET]",
        2: None,
        3: "plain",
    }


def test_secret_report_counts_and_hashes_pattern_spans(spark, corpus, corpus_dir):
    def build_expected_row(document):
        spans = find_pattern_spans(document["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS)
        return (
            document["doc_id"],
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    def drop_novel_spans(row):
        return *row[:5], ",".join(
            s for s in row.spans.split(",") if not s.startswith(NOVEL)
        )

    rows = secret_report(spark, corpus_dir).collect()
    assert Counter(map(drop_novel_spans, rows)) == Counter(
        map(build_expected_row, corpus)
    )
    assert any(NOVEL in row.spans for row in rows)
