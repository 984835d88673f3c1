"""The insults and their deliberately obfuscated spellings are synthetic test data."""

import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starflow.llm.deobfuscation import LEETSPEAK, restore
from starflow.llm.jobs import toxicity_report
from starflow.llm.toxicity import fit_toxicity_model, deobfuscate_texts, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_text,
    make_documents,
    generate_text,
)
from tests.support import make_df

LABELS = "doc_id bigint, toxic int"
INSULTS = ["idiot", "stupid", "loser", "worthless"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "$tup!d!": "stupid!",
    "L0S3R,": "loser,",
    "10ser": "loser",
    "st*pid": "stupid",
    "i d i o t": "idiot",
    "s.t.u.p.i.d.": "stupid.",
    "l-0-s-3-r": "loser",
    "stuuuuupiiid": "stupid",
    "worthlesssss": "worthless",
    "w 0 r 7 h l 3 5 5": "worthless",
}


@pytest.fixture(scope="module")
def model(wide_spark):
    rng = random.Random(10)
    rows = [
        (
            n,
            " ".join(
                [
                    generate_text(n, 40),
                    *rng.sample(INSULTS, 2 * (n % 4 == 0)),
                    generate_text(-n, 9),
                ]
            ),
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    labels += [(None, 1), (1, None), (4, 0), (906, 0), (906, 0), (901, 0), (5000, 1)]
    documents_df = make_documents(wide_spark, rows + EDGE_CASE_ROWS)
    return fit_toxicity_model(documents_df, make_df(wide_spark, labels, LABELS))


def test_deobfuscation_restores_words_and_preserves_plain_text(spark, model):
    plain_text = f"{generate_text(77, 200)} in 2024, 3 + 4 (the 10%) é 😀"
    expected = {
        f"the  {obfuscated}\nand": f"the {original} and"
        for obfuscated, original in OBFUSCATIONS.items()
    }
    expected |= {plain_text: plain_text, None: "", "": ""}
    restored_df = deobfuscate_texts(
        make_documents(spark, list(enumerate(expected))), model
    )
    assert collect_by_text(restored_df, "restored") == expected


def test_viterbi_finds_minimum_cost_path():
    rng = random.Random(11)
    ngram_costs = np.random.default_rng(11).uniform(0, 9, 2**20)

    def compute_cost(candidate, observed):
        total = 2.5 * sum(a != b for a, b in zip(candidate, observed))
        context = 0
        for symbol in [ord(c) - 96 if c.isalpha() else 0 for c in candidate] + [0]:
            total += ngram_costs[context * 32 + symbol]
            context = symbol and (context * 32 + symbol) % 2**15
        return total

    words = [
        "x" + "".join(rng.sample("abc01346$@", rng.randrange(7))) for _ in range(80)
    ]
    for observed, decoded in zip(
        words, restore(pa.array(words), ngram_costs).to_pylist()
    ):
        paths = product(
            *(character + LEETSPEAK.get(character, "") for character in observed)
        )
        assert compute_cost(decoded, observed) == pytest.approx(
            min(compute_cost(path, observed) for path in paths)
        )


def test_obfuscated_insults_score_as_toxic_regardless_of_text_length(spark, model):
    long_text = generate_text(12, 700_000) + " " + "x1" * 2000
    toxic_texts = [
        f"{generate_text(13, 47)} {word} the w0rthless the 1d10t"
        for word in OBFUSCATIONS
    ]
    toxic_texts.append(long_text + " l0ser 1d10t" * 15_000)
    documents_df = make_documents(
        spark, [*enumerate([*toxic_texts, long_text]), *EDGE_CASE_ROWS]
    )
    rows = score_toxicity(documents_df, model).select("text", "score").collect()
    assert len(rows) == len(toxic_texts) + 1 + len(EDGE_CASE_ROWS)
    assert all(
        0.7 <= r.score <= 1 if r.text in toxic_texts else 0 <= r.score < 0.1
        for r in rows
    )


def test_held_out_precision_and_recall(spark, large_data_dir):
    labels = pq.read_table(f"{large_data_dir}/labels.parquet").to_pydict()
    label_by_id = dict(zip(labels["doc_id"], labels["toxic"]))
    rows = toxicity_report(spark, large_data_dir).collect()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert row.predicted == (row.score >= 0.7)
    held_out_pairs = [
        (label_by_id[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in label_by_id
    ]
    actual_positives, predicted_positives = np.sum(held_out_pairs, axis=0)
    assert held_out_pairs.count((1, 1)) >= 0.95 * predicted_positives
    # The recall threshold is lower because about 5% of texts labelled toxic have at most one insult.
    assert held_out_pairs.count((1, 1)) >= 0.9 * actual_positives
