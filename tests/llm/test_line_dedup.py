import random
import zlib
from collections import Counter

from starflow.llm.jobs import REPEATED_LINE_REPORT_SQL, repeated_line_report
from starflow.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, lower_ascii, run_sql
from tests.support import assert_matches_arrow_table, setting


def brute_force(rows):
    def normalize(line):
        return lower_ascii(line).strip(" \t\n\x0b\x0c\r")

    ranked = [
        (float("inf") if row[0] is None else row[0], row[0], row[1] or "")
        for row in rows
    ]
    min_ranks = {}
    for rank, _, text in sorted(ranked, key=lambda row: -row[0]):
        min_ranks.update(dict.fromkeys(map(normalize, text.split("\n")), rank))
    for rank, doc_id, text in ranked:
        lines = text.split("\n")
        retained = [
            line
            for line in lines
            if len(normalize(line)) < 10 or min_ranks[normalize(line)] == rank
        ]
        yield doc_id, "\n".join(retained), len(lines), len(lines) - len(
            retained
        ), "extra"


def test_skewed_line_across_partitions_and_batches_matches_brute_force(wide_spark):
    rng = random.Random(2)
    lines = ["a very common line"] * 40 + [
        " A very COMMON line\r",
        "",
        "short",
        "é" * 9,
        "é" * 10,
    ]
    lines += [
        "É" * 10,
        " a very common line",
        *(f"rare line number {n}" for n in range(9)),
    ]
    rows = [
        (rng.randrange(200), "\n".join(rng.choices(lines, k=8))) for _ in range(300)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (None, "rare line number 1"),
        (5000, "a very common line\nx\n" * 20_000),
    ]
    with setting(wide_spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "97"):
        deduped_df = drop_repeated_lines(make_documents(wide_spark, rows))
        actual = deduped_df.select(
            "doc_id", "text", "n_lines", "n_dropped", "keep"
        ).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force(rows))


def test_bitmap_has_one_bit_per_line_and_is_compressed(spark):
    rows = [(1, "a shared line"), (2, "x\n" * 4000 + "a shared line\nx")]
    bitmap = (
        build_keep_bitmaps(make_documents(spark, rows))
        .filter("key.id = 2")
        .first()
        .keep
    )
    assert zlib.decompress(bitmap) == b"\xff" * 500 + b"\x40" and len(bitmap) < 30


def test_report_matches_reference_sql(spark, tables, corpus_dir):
    expected = run_sql(REPEATED_LINE_REPORT_SQL, **tables)
    assert_matches_arrow_table(repeated_line_report(spark, corpus_dir), expected)
