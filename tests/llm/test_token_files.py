import os
import string
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from starflow.llm import batches, tokenizing
from starflow.llm.jobs import TOKENIZER_FILE, token_report
from starflow.llm.patched_blocks import pack, unpack
from starflow.llm.token_files import read_token_files, write_token_files
from starflow.llm.tokenizing import text_encoder
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text

EDGE_CASE_STRINGS = [
    "The",
    "it's",
    "'LL",
    "été",
    "ÉTÉ",
    "é",
    "́",
    "ß",
    "İ",
    "ΑΣ",
    "中",
    "😀",
    "12",
]
EDGE_CASE_STRINGS += [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    *" \n\t\x0b\x1c\x00\x85  .,!?'-",
]


def tokenizer_file(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return text_encoder(Path(tokenizer_file()).read_text(encoding="utf-8"))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 9) | st.integers(0, 2**32 - 1) | st.just(2**32 - 1), max_size=60
    ),
    st.integers(1, 12),
    st.sampled_from([0, 50, 90, 100]),
    st.tuples(st.integers(0, 500), st.integers(0, 800)),
)
def test_packing_round_trips_full_arrays_and_slices(
    values, repeats, percentile, bounds
):
    values = np.array(values * repeats, np.uint32)
    packed = pack(values, percentile)
    assert unpack(packed).tolist() == values.tolist()
    assert unpack(packed, *bounds).tolist() == values[slice(*bounds)].tolist()


def test_large_offset_and_outliers_do_not_increase_bit_width():
    values = 3_000_000 + np.arange(12_800) % 16
    values[::50] += 60_000
    assert len(pack(values)) * 8 / len(values) < 5.5
    assert len(pack(values, percentile=100)) * 8 / len(values) > 16


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3), max_size=12).map(
        "".join
    )
)
def test_per_word_encoding_matches_full_text_encoding(encode, plain_ids, text):
    texts = [text, "", text.upper()]
    actual = [
        np.frombuffer(ids, np.uint32).tolist()
        for ids in encode(pa.array(texts)).to_pylist()
    ]
    assert actual == list(map(plain_ids, texts))


def test_encodes_all_latin1_letter_and_punctuation_pairs(encode, plain_ids):
    letters = filter(str.isalpha, map(chr, range(256)))
    texts = [
        f"{letter}{punct} a{letter}{punct}'{punct}"
        for letter in letters
        for punct in string.punctuation
    ]
    actual = [
        np.frombuffer(ids, np.uint32).tolist()
        for ids in encode(pa.array(texts)).to_pylist()
    ]
    assert actual == list(map(plain_ids, texts))


@pytest.mark.parametrize("cache_bytes", [0, 600, 2**20])
def test_token_ids_are_independent_of_cache_state(plain_ids, monkeypatch, cache_bytes):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", cache_bytes)
    monkeypatch.setattr(tokenizing, "_CACHE_PIECES", 2)
    encode = text_encoder(Path(tokenizer_file()).read_text(encoding="utf-8"))
    for text in (generate_text(seed % 6, 12) for seed in range(12)):
        actual = np.frombuffer(encode(pa.array([text]))[0].as_py(), np.uint32)
        assert actual.tolist() == plain_ids(text)


def test_small_batches_limits_batch_size_and_restores_session_config(spark):
    def get_batch_sizes(input_batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in input_batches)

    original_setting = spark.conf.get(batches.BATCH_BYTES_SETTING)
    texts_df = spark.range(300, numPartitions=1).selectExpr(
        "repeat('a', 100000) AS text"
    )
    with batches.small_batches(spark):
        batch_sizes = [
            row.size
            for row in texts_df.mapInArrow(get_batch_sizes, "size bigint").collect()
        ]
    assert max(batch_sizes) < 1.1 * batches.CHUNK_BYTES
    assert spark.conf.get(batches.BATCH_BYTES_SETTING) == original_setting


def test_whitespace_preserving_tokenizer_encodes_unsplit_text():
    path = tokenizer_file("byte_bpe_50k.json")
    text = "Two  words,\nand More"
    encoded = text_encoder(Path(path).read_text(encoding="utf-8"))(pa.array([text]))[
        0
    ].as_py()
    assert (
        np.frombuffer(encoded, np.uint32).tolist()
        == Tokenizer.from_file(path).encode(text).ids
    )


def assert_one_stream(rows):
    rows = sorted(rows, key=lambda row: row.start)
    assert [row.start for row in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[
        :-1
    ].tolist()
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_sharded_token_files_round_trip_in_doc_id_order(
    wide_spark, plain_ids, tmp_path
):
    rows = [
        *((n * 37 % 101, generate_text(n, n)) for n in range(120)),
        (50, generate_text(0, 60_000)),
        *EDGE_CASE_ROWS,
    ]
    documents_df = make_documents(wide_spark, rows)
    path = f"{tmp_path}/tokens"
    write_token_files(documents_df, path, tokenizer_file(), end_id=70_000)

    token_rows = read_token_files(wide_spark, path).collect()
    assert len(list(tmp_path.glob("tokens/*.parquet"))) == 3
    assert_one_stream(token_rows)
    actual = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in token_rows
    )
    assert actual == Counter((row[0], *plain_ids(row[1]), 70_000) for row in rows)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents_df, path, tokenizer_file(), end_id=2)


def test_invalid_bytes_are_encoded_as_replacement_characters(
    spark, plain_ids, tmp_path
):
    # Synthetic test input with a deliberately invalid UTF-8 byte.
    documents_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    write_token_files(documents_df, f"{tmp_path}/tokens", tokenizer_file(), end_id=2)
    ids = read_token_files(spark, f"{tmp_path}/tokens").first().ids
    assert np.frombuffer(ids, "<u4").tolist() == [*plain_ids("a\ufffdb"), 2]


def test_token_report_matches_reference_tokenizer(spark, corpus, corpus_dir, plain_ids):
    def build_expected_row(document):
        ids = np.array([*plain_ids(document["text"]), 2], "<u4")
        return document["doc_id"], len(ids), zlib.crc32(ids.tobytes())

    rows = token_report(spark, corpus_dir).collect()
    assert_one_stream(rows)
    actual = Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows)
    assert actual == Counter(map(build_expected_row, corpus))
