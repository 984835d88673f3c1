"""Small test corpora, including edge-case rows that every operator must handle."""

import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from tests.support import arrow_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """row key added keep hash position size twin copies fingerprint label count draw shard
    digest toxic n_words n_lines hit_spans item_ids secrets mentions SCORE a.b""".split()

_SYLLABLES = {
    "en": "the ing and th er on wh ly of".split(),
    "de": "sch ein ung keit der ü ß zu ver".split(),
    "ru": "ост ни ко ва при что же ль".split(),
}


def generate_text(seed, num_words, lang="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (901, None, None, None),
    (902, "", "en", "b"),
    (903, " \t\r\n\x0b\x0c", "en", None),
    (904, "12 + 34 = 46 €", None, "b"),
    (905, "É\x00K İ 😀 x y\x1cz", "de", "é"),
    (None, generate_text(1, 30), "en", "a"),
    (None, generate_text(2, 30), "en", "a"),
    (906, generate_text(3, 40), "en", "a"),
    (906, generate_text(3, 40), "en", "a"),
    (906, generate_text(4, 40, "de"), "de", "B"),
    (-907, generate_text(1, 30), "en", "b"),
]


def make_documents(spark, rows, add_conflicts=True):
    """Build a 3-partition DataFrame of (doc_id, text, lang, source), trailing fields optional."""
    df = spark.createDataFrame(arrow_table(rows, DOCUMENTS_SCHEMA)).repartition(3)
    return df.select(
        "*",
        *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS if add_conflicts)
    )


def lower_ascii(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def split_tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def collect_by_text(df, column):
    return {row.text: row[column] for row in df.select("text", column).collect()}


def run_sql(statement, **tables) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def capture_materialized_tables(monkeypatch, module):
    """Patch ``module.materialize`` and return a list that records each DataFrame it produces."""
    materialized, materialize = [], module.materialize

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return materialized
