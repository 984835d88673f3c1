"""Corpus pipeline: language filtering, deduplication, decontamination, mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the previous stage's full output. All but the last return rows of ``docs`` unchanged, including any
extra columns. All stages accept empty input. Each result is checkpointed as Parquet in the
session's shared directory, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from starflow.llm import jobs
from starflow.llm.decontamination import drop_contaminated
from starflow.llm.language_id import filter_by_language_score
from starflow.llm.mixing import mix_sources
from starflow.llm.simhash import drop_near_duplicates
from starflow.runtime.scratch import IterationCheckpoint, scratch_scope
from starflow.sources.tables import read_input


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or have no language covering half their words.

    The model is trained on ``docs``. Rows may lack a ``lang`` label, but if none is labeled, the
    model has no languages and the result is empty. Duplicate rows are kept or dropped together.
    """
    return filter_by_language_score(docs, jobs.fit_language_model_on_train_split(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest ID in each cluster.

    Uses SimHash over 4-word shingles with a maximum Hamming distance of 4. Null IDs sort last.
    Exact duplicates share a cluster, as do all null and empty texts.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in 13-grams that occur in the benchmark.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times so that each source's share of words matches its weight.

    A null source is treated as its own source and sorts last. Null and empty texts count as zero
    words, and duplicate rows are sampled individually.
    """
    return mix_sources(docs, jobs.SOURCE_WEIGHTS)


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write token files and return the stored doc_id, start, n_tokens and ids_crc32.

    Duplicate rows are all written. Null IDs sort last, and a null or empty text is encoded as a
    single end-of-document token.
    """
    return jobs.tokenize_and_verify(docs, token_dir)


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", tokenize),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Token files are written to the new directory ``token_dir``; if omitted, they last only as long
    as the application. A stage's intermediate tables are released once the next has been written.
    """
    first_stage, *remaining_stages = (stage for _, stage in STAGES)
    docs = IterationCheckpoint(
        first_stage(spark, read_input(spark, sf_dir, "documents"), sf_dir)
    )
    for stage in remaining_stages:
        options = {"token_dir": token_dir} if stage is tokenize else {}
        with scratch_scope():
            docs.replace(stage(spark, docs.rows, sf_dir, **options))
    return docs.rows
