"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word's features are its affixes, n-grams and lexicon memberships. Learned transition weights
let short or ambiguous words take their language from context while still allowing code-switching.
Labels are only available per document, so the model is trained on synthetic code-switched
sequences built from sampled passages.
"""

from collections.abc import Iterable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm import batches
from starflow.llm.columns import sanitized_text, with_fields
from starflow.llm.crf import ForwardBackward
from starflow.llm.fragments import Features, NgramExtractor, concatenate
from starflow.operators.joins import lookup_join
from starflow.runtime.scratch import materialize

UNDETERMINED = "und"

_FEATURE_BITS = 17
_LEXICON_WORDS = 200
_BATCH_WORDS = 4096
_MIN_STEPS = 40
_LEARNING_RATE = 0.15
_RESULT_SCHEMA = (
    "lang_pred string, score double,"
    " lang_spans array<struct<lang: string, start: bigint, end: bigint>>"
)


class LanguageModel(NamedTuple):
    languages: list[str]
    lexicons: list[list[str]]
    weights: np.ndarray
    transitions: np.ndarray


def fit_language_model(
    documents: DataFrame,
    sample_size: int = 4000,
    passage_chars: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping nulls and texts that contain no letters.

    Training uses a language-balanced sample of at most ``sample_size`` passages, each up to
    ``passage_chars`` characters from a random offset in its document. Sampling is deterministic for
    a given input and seed, and duplicate texts count once.
    """
    passage_langs, passages = _sample_passages(
        documents, sample_size, passage_chars, seed
    )
    words = _words(pa.array(passages, pa.string()))
    languages = sorted(set(passage_langs))
    labels = np.array([languages.index(lang) for lang in passage_langs], int)[
        words.owners()
    ]
    lexicons = [
        _most_common_words(words, labels == label) for label in range(len(languages))
    ]
    weights = np.zeros((len(languages), 2**_FEATURE_BITS + len(languages)), np.float32)
    model = LanguageModel(
        languages, lexicons, weights, np.zeros((len(languages), len(languages)))
    )
    if len(languages) > 1:
        _train(model, words, labels, np.random.default_rng(seed))
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans``, computed only from the full ``text``.

    ``lang_pred`` is the language with the highest expected fraction of words, and ``score`` is that
    fraction; ties are broken in code point order. ``lang_spans`` lists zero-based ranges of
    consecutive words with the same most likely language. A word is a sequence of letters.

    Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if the
    model has no languages. Duplicate rows get identical results. No shuffle is required.
    """
    # Per-chunk arrays have one row per language, so shrink the chunks as the language count grows.
    chunk_bytes = 2 * batches.CHUNK_BYTES // max(len(model.languages), 4)
    predictions = batches.map_texts(
        lambda texts: _predict_languages(texts, model),
        _RESULT_SCHEMA,
        limit=chunk_bytes,
    )
    return with_fields(documents, predictions)


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the original rows with an identified language scoring at least ``min_score``."""
    scored_df = identify_languages(
        documents.select(F.struct("*").alias("row"), "text"), model
    )
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return scored_df.filter(is_identified).select("row.*")


def _sample_passages(
    documents: DataFrame, sample_size: int, passage_chars: int, seed: int
) -> tuple[list[str], list[str]]:
    labelled_df = documents.filter("lang IS NOT NULL").select(
        "lang", sanitized_text().alias("text")
    )
    lang_counts_df = materialize(labelled_df.groupBy("lang").count())
    samples_per_lang = sample_size / max(lang_counts_df.count(), 1)
    start = (
        F.pmod("draw", F.greatest(F.length("text") - passage_chars + 1, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    passages_df = labelled_df.withColumn(
        "draw", F.xxhash64(F.lit(seed), "text")
    ).select("draw", "lang", F.substring("text", start, passage_chars).alias("passage"))
    rows = (
        lookup_join(passages_df, lang_counts_df, ["lang"])
        .filter(F.pmod(F.xxhash64("draw"), F.col("count")) < samples_per_lang)
        .distinct()
        .filter(F.col("passage").rlike(r"\p{L}"))
        .orderBy("draw", "lang")
        .limit(sample_size)
        .collect()
    )
    return [row.lang for row in rows], [row.passage for row in rows]


def _words(texts: pa.Array) -> batches.Words:
    words = batches.split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM]+", ""
    )
    return words._replace(vocabulary=normalized).keep(
        pc.match_substring_regex(normalized, r"\pL")
    )


def _most_common_words(words: batches.Words, mask: np.ndarray) -> list[str]:
    ids, counts = np.unique(words.ids[mask], return_counts=True)
    return words.vocabulary.take(
        ids[np.argsort(-counts, stable=True)[:_LEXICON_WORDS]]
    ).to_pylist()


def _extract_features(
    vocabulary: pa.Array, lexicons: list[list[str]]
) -> Iterator[Features]:
    """Yield sparse features as (word indices, feature indices), one pair per feature type."""
    extractor = NgramExtractor(vocabulary)
    for extract, size in product(
        (extractor.prefixes, extractor.suffixes, extractor.ngrams), (1, 2, 3)
    ):
        word_ids, hashes = extract(size)
        yield word_ids, (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)
    for feature_id, lexicon in enumerate(lexicons, 2**_FEATURE_BITS):
        matched_ids = np.flatnonzero(
            pc.is_in(vocabulary, pa.array(lexicon, vocabulary.type))
        )
        yield matched_ids, np.full(len(matched_ids), feature_id)


def _score_words(
    features: Iterable[Features], weights: np.ndarray, vocab_size: int
) -> np.ndarray:
    scores = np.zeros((len(weights), vocab_size))
    for word_ids, feature_ids in features:
        scores += [
            np.bincount(word_ids, row.take(feature_ids), vocab_size) for row in weights
        ]
    return scores


def _train(
    model: LanguageModel,
    words: batches.Words,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Maximize conditional likelihood with AdaGrad, updating ``model`` for roughly one epoch."""
    parameters = model.weights, model.transitions
    squared_grad_sums = [np.ones_like(param) for param in parameters]
    for _ in range(max(len(labels) // _BATCH_WORDS, _MIN_STEPS)):
        positions, is_first = _sample_code_switched_sequences(len(labels), rng)
        unique_ids, inverse = np.unique(words.ids[positions], return_inverse=True)
        word_ids, feature_ids = concatenate(
            _extract_features(words.vocabulary.take(unique_ids), model.lexicons)
        )
        scores = _score_words([(word_ids, feature_ids)], model.weights, len(unique_ids))
        posterior = ForwardBackward(scores[:, inverse], model.transitions, is_first)
        one_hot = np.eye(len(model.languages))[labels[positions]]
        word_grads = (
            np.bincount(inverse, errors) for errors in one_hot.T - posterior.marginals()
        )
        gradients = (
            np.stack(
                [
                    np.bincount(feature_ids, row[word_ids], model.weights.shape[1])
                    for row in word_grads
                ]
            ),
            (one_hot[:-1].T * ~is_first[1:]) @ one_hot[1:]
            - posterior.expected_transitions(),
        )
        for param, squared_grad_sum, gradient in zip(
            parameters, squared_grad_sums, gradients
        ):
            squared_grad_sum += gradient**2
            param += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)


def _sample_code_switched_sequences(
    word_count: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample spans of 1 to 64 consecutive words, concatenating about three per sequence."""
    span_lengths = (64 ** rng.random(_BATCH_WORDS // 15)).astype(int)
    _, positions = batches.expand_ranges(
        rng.integers(word_count, size=len(span_lengths)), span_lengths
    )
    is_first = np.zeros(len(positions), bool)
    is_first[batches.sizes_to_offsets(span_lengths)[:-1]] = (
        rng.random(len(span_lengths)) < 1 / 3
    )
    is_first[0] = True
    return positions % word_count, is_first


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.Array:
    words = _words(texts if model.languages else pa.repeat("", len(texts)))
    doc_indices = words.owners()
    word_counts = np.diff(words.offsets)
    is_first = np.diff(doc_indices, prepend=-1) != 0
    marginals = np.zeros((1, 0))
    if len(doc_indices):
        features = _extract_features(words.vocabulary, model.lexicons)
        scores = _score_words(features, model.weights, len(words.vocabulary)).take(
            words.ids, 1
        )
        marginals = ForwardBackward(scores, model.transitions, is_first).marginals()

    languages = pa.array([*model.languages, UNDETERMINED], pa.string())
    expected_counts = np.stack(
        [np.bincount(doc_indices, row, len(texts)) for row in marginals]
    )
    lang_fractions = np.round(expected_counts / np.maximum(word_counts, 1), 9)
    labels = marginals.argmax(axis=0)
    span_starts = np.flatnonzero(is_first | (np.diff(labels, prepend=-1) != 0))
    doc_offsets = words.offsets[doc_indices[span_starts]]
    spans = batches.struct_array(
        lang=languages.take(labels[span_starts]),
        start=span_starts - doc_offsets,
        end=np.append(span_starts, len(labels))[1:] - doc_offsets,
    )
    return batches.struct_array(
        lang_pred=languages.take(
            np.where(
                word_counts > 0, lang_fractions.argmax(axis=0), len(model.languages)
            )
        ),
        score=lang_fractions.max(axis=0),
        lang_spans=batches.list_array(
            np.searchsorted(span_starts, words.offsets), spans
        ),
    )
