"""Predefined ``(spark, data_dir)`` jobs that apply each operator to a whole table.

They return compact reports, with digests in place of texts and long lists, so that two runs or two
corpora are easy to compare. The operators themselves return the texts, spans and files.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.llm.decontamination import find_contamination
from starflow.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from starflow.llm.licenses import scan_licenses
from starflow.llm.line_dedup import drop_repeated_lines
from starflow.llm.mixing import plan_mix
from starflow.llm.neighbours import build_index, nearest_neighbours
from starflow.llm.secret_scan import NOVEL, SECRET_PATTERNS, scan_secrets
from starflow.llm.simhash import near_duplicate_groups
from starflow.llm.token_files import read_token_files, write_token_files
from starflow.llm.toxicity import fit_toxicity_model, score_toxicity
from starflow.runtime.files import TemporaryFolder
from starflow.runtime.scratch import get_checkpoint_dir
from starflow.sources.tables import read_input

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.7


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels, base phrase positions and confidence score."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    max_priority = F.coalesce(F.array_max("detections.priority"), F.lit(0))
    # A mention suppressed by an overlapping veto phrase still counts as a weak signal.
    mention_priority = F.when(F.size("mentions") > 0, 10).otherwise(0)
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("bigint").alias("n_base"),
        F.array_min("mentions.start").cast("bigint").alias("first_word"),
        F.array_max("mentions.start").cast("bigint").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "detections.label")).alias("labels"),
        (F.greatest(max_priority, mention_priority) / 100).alias("score"),
    )


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped as duplicates of earlier documents, and hash each remaining text."""
    return drop_repeated_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


REPEATED_LINE_REPORT_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id,
        string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
    FROM texts
), keyed AS (
    SELECT *, coalesce(doc_id, 9223372036854775807) AS id, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND id > min(id) OVER (PARTITION BY key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans and its match count for each known pattern."""

    def count_secrets(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span.kind == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    pattern_matches = F.filter("secrets", lambda span: span.kind != NOVEL)
    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            count_secrets(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in SECRET_PATTERNS
        ),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix, in at most 3 epochs."""
    return plan_mix(_read_documents(spark, data_dir), SOURCE_WEIGHTS).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hex and the smallest id among its near-duplicates."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return near_duplicate_groups(_read_documents(spark, data_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one with an id divisible by 50."""
    vectors = read_input(spark, data_dir, "embeddings")
    return nearest_neighbours(build_index(vectors), vectors.filter("vec_id % 50 = 0"))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents held out from training."""
    documents = _read_documents(spark, data_dir)
    return identify_languages(
        documents, fit_language_model_on_train_split(documents)
    ).select(
        "doc_id", _assign_fold(4).eqNullSafe(2).alias("held_out"), "lang_pred", "score"
    )


def fit_language_model_on_train_split(documents: DataFrame) -> LanguageModel:
    """Fit a model on the documents outside the held-out quarter. Null ids are in neither split."""
    return fit_language_model(documents.filter(_assign_fold(4) != 2))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matched item ids."""
    benchmark = read_input(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


CONTAMINATION_REPORT_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id, NULL AS item_id, text FROM documents
        UNION ALL SELECT true, NULL, CAST(item_id AS VARCHAR), text FROM benchmark
    )
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM texts WHERE is_item AND len(words) > 0
), phrases AS MATERIALIZED (
    SELECT row_no, is_item, item_id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ')
                FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts JOIN sizes ON NOT is_item OR size = least(len(words), 13)
), hit_words AS (
    SELECT own.row_no, item.item_id, unnest(range(own.start, own.start + own.size)) AS place
    FROM phrases own JOIN phrases item USING (phrase) WHERE item.is_item AND NOT own.is_item
), totals AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit_words GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256,
    coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN totals USING (row_no) WHERE NOT is_item
"""


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, and report each document as read back from them."""
    return tokenize_and_verify(_read_documents(spark, data_dir))


def tokenize_and_verify(
    documents: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read back doc_id, start, n_tokens and ids_crc32.

    Without ``path``, the files go under the checkpoint directory and last until the application
    exits. ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    spark = documents.sparkSession
    path = path or f"{TemporaryFolder(spark, get_checkpoint_dir(spark)).path}/tokens"
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(documents, path, tokenizer_file, EOS_TOKEN_ID)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with a third of the labels held out from training."""
    documents = _read_documents(spark, data_dir)
    train_labels = read_input(spark, data_dir, "labels").filter(_assign_fold(3) != 1)
    return score_toxicity(
        documents, fit_toxicity_model(documents, train_labels)
    ).select(
        "doc_id",
        _assign_fold(3).eqNullSafe(1).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "documents")


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
