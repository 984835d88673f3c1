"""Test delimited file parsing against Python's CSV reader. All input text is synthetic."""

import csv
import gzip
import io
import random
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starflow.plans.extract import parse_records, describe_files, extract
from starflow.sources.delimited import count_cells, split_cells
from starflow.sources.landing import file_id, read_landing, restore_landing
from starflow.sources.tables import read_input
from tests.odd_data import csv_line
from tests.support import (
    SCHEMAS,
    make_df,
    collect_sorted_rows,
    setting,
    count_shuffled_rows,
)

ALPHABET = 'a;;""\n\r\\ é😀'


def write_input_file(landing_dir, text, name="2025-01-06/MON/1.csv"):
    path = landing_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
    )
    return str(landing_dir)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(ALPHABET, max_size=6), min_size=1, max_size=5), min_size=20
    )
)
def test_quoted_cells_round_trip(spark, records):
    lines_df = make_df(spark, [(csv_line(cells),) for cells in records], "line string")
    assert [
        cells for (cells,) in lines_df.select(split_cells(F.col("line"))).collect()
    ] == records


def test_long_cell_is_not_truncated(spark):
    cells = ['"a;' * 100_000, *"b" * 20_000]
    lines_df = make_df(spark, [(csv_line(cells),)], "line string")
    assert lines_df.select(split_cells(F.col("line"))).first()[0] == cells


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_reassembles_records_spanning_input_splits(spark, tmp_path, ending):
    rng = random.Random(5)
    records = [
        ["".join(rng.choices(ALPHABET, k=rng.randrange(9))) for _ in "abc"]
        for _ in range(300)
    ]
    records[100][1] = "a line in a cell that is longer than several splits\n" * 40
    text = ending.join(csv_line(cells) + rng.choice(["", ending]) for cells in records)
    assert [
        cells for cells in csv.reader(io.StringIO(text, ""), delimiter=";") if cells
    ] == records

    with setting(spark, "spark.sql.files.maxPartitionBytes", "256"):
        records_df = read_landing(spark, write_input_file(tmp_path, text)).filter(
            "text != ''"
        )
    assert collect_sorted_rows(
        records_df.select("record_no", split_cells(F.col("text")))
    ) == list(enumerate(records))


def test_only_leading_quote_starts_quoted_cell(wide_spark, tmp_path):
    def quote_if_needed(text):
        must_quote = text.startswith('"') or set(text) & set(";\r\n")
        return '"' + text.replace('"', '""') + '"' if must_quote else text

    rng = random.Random(6)
    cells = [
        '24" LED',
        '27"',
        'a""b',
        "x",
        "",
        '"',
        '";"',
        'y\n24" LED\n";\n',
        "\n",
        '"\n\n"',
    ]
    records = [rng.choices(cells[: rng.choice([5, 5, 10])], k=3) for _ in range(400)]
    text = "\n".join(";".join(map(quote_if_needed, record)) for record in records)
    assert list(csv.reader(io.StringIO(text, ""), delimiter=";")) == records

    with setting(wide_spark, "spark.sql.files.maxPartitionBytes", "100"):
        records_df = read_landing(wide_spark, write_input_file(tmp_path, text)).filter(
            "text != ''"
        )
    parsed_df = records_df.select(
        "record_no", split_cells(F.col("text")), count_cells(F.col("text"))
    )
    assert collect_sorted_rows(parsed_df) == [
        (n, record, 3) for n, record in enumerate(records)
    ]


def test_file_without_multiline_cells_is_not_shuffled(spark, tmp_path):
    records = ["PN;QTY", *(f'{n}" LED;"a;b"' for n in range(5000))]

    def read_and_verify():
        records_df = read_landing(
            spark, write_input_file(tmp_path, "\n\n".join(records))
        ).filter("text != ''")
        assert collect_sorted_rows(records_df.select("record_no", "text")) == list(
            enumerate(records)
        )

    with setting(spark, "spark.sql.files.maxPartitionBytes", "20000"):
        assert 0 < count_shuffled_rows(spark, read_and_verify) < 50


def test_files_are_keyed_by_name_and_ordered_by_number_then_name(spark, tmp_path):
    names = [
        "01.csv",
        "1.csv",
        "2.csv",
        "10.csv",
        *(f"W40 ({n}).csv" for n in "1234"),
        "W40!.csv",
    ]
    for n, name in enumerate(names):
        text = f"PN;QTY\n{name};1" if n % 2 else f"QTY;PN\n1;{name}"
        write_input_file(tmp_path, text, f"2025-01-06/MON/{name}")
    records_df = read_landing(spark, str(tmp_path))
    raw_df = parse_records(records_df, describe_files(records_df)).orderBy("arrival")
    assert [(row.pn, row.record_no) for row in raw_df.collect()] == [
        (name, 1) for name in names
    ]


@pytest.mark.parametrize(
    "body, malformed",
    [
        ('1;24" LED\n2;x\n3;y', 0),
        ('1;"24" LED\n2;x', 1),
        ('1;"cut off\n', 1),
        ("1;2;\n1;2;3\n1", 2),
        ('"1;2;3";\n', 0),
    ],
)
def test_invalid_quoting_and_extra_cells_count_as_malformed(
    spark, tmp_path, body, malformed
):
    files_df = describe_files(
        read_landing(spark, write_input_file(tmp_path, f"PN;QTY\n{body}"))
    )
    assert files_df.first().malformed_records == malformed


def test_read_landing_ignores_invalid_paths_and_skipped_deliveries(spark, tmp_path):
    valid_paths = [
        "2025-01-06/MON/7.csv",
        "2025-01-06/MOB/week 1.csv.gz",
        "2025-01-13/MON/1.csv",
    ]
    invalid_paths = [
        "readme.txt",
        "2025-13-45/MON/1.csv",
        "2025-01-06/MON/_uploading.csv",
    ]
    for path in valid_paths + invalid_paths:
        write_input_file(tmp_path, f"PN\n{path}\n", path)

    records_df = read_landing(spark, str(tmp_path), skip=[date(2025, 1, 13)]).filter(
        "record_no = 1"
    )
    assert collect_sorted_rows(
        records_df.select("feed", file_id().eqNullSafe(7), "text")
    ) == [
        ("MOB", False, valid_paths[1]),
        ("MON", True, valid_paths[0]),
    ]


def test_missing_landing_dir_returns_empty_dataframes_with_schema(spark, tmp_path):
    raw_df, checks_df = extract(read_landing(spark, f"{tmp_path}/absent"))
    assert raw_df.isEmpty() and checks_df.isEmpty()
    assert [dtype for _, dtype in raw_df.dtypes].count("string") == 22


def test_restored_part_files_preserve_line_order(wide_spark, odd_dir, tmp_path):
    archive_df = read_input(wide_spark, odd_dir, "feed_lines")
    single_file_df = archive_df.filter("delivered_on = '2025-04-14' AND feed = 'MON'")
    restore_landing(single_file_df, f"{tmp_path}/landing")

    part_files = sorted(tmp_path.rglob("part-*"))
    lines = [
        text
        for _, text in collect_sorted_rows(
            single_file_df.select("line_id", "line_text")
        )
    ]
    assert len(part_files) > 1
    assert b"".join(part.read_bytes() for part in part_files).decode() == "\n".join(
        [*lines, ""]
    )


def test_record_bom_is_preserved_at_start_of_part_file(wide_spark, tmp_path):
    texts = ["PN", *(f"\ufeff{n}" for n in range(30))]
    lines = [(n, date(2025, 1, 6), "MON", 1, text) for n, text in enumerate(texts)]
    restore_landing(
        make_df(wide_spark, lines, SCHEMAS["feed_lines"]), f"{tmp_path}/landing"
    )
    records_df = read_landing(wide_spark, f"{tmp_path}/landing").filter("text != ''")
    assert collect_sorted_rows(records_df.select("record_no", "text")) == list(
        enumerate(texts)
    )
