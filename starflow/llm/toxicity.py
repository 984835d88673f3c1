"""Score toxicity on deobfuscated text.

The classifier is a logistic regression on the densities of selected n-grams (words and stems).
Weights are non-negative, so friendly words cannot offset insults. Less discriminative n-grams are
regularized more strongly, which lets the model learn from a few hundred labels.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.llm import batches
from starflow.llm.columns import sanitized_text, with_fields
from starflow.llm.deobfuscation import fit_character_model, restore
from starflow.llm.fragments import NgramExtractor, concatenate
from starflow.runtime.scratch import materialize

# An n-gram's density is log1p of its count per _PAGE_WORDS words. Text length is smoothed by adding
# _EXTRA_WORDS, so that a single word in a short text is not overweighted.
_PAGE_WORDS = 300
_EXTRA_WORDS = 10
_REGULARIZATION = 0.01
_ITERATIONS = 1000


class ToxicityModel(NamedTuple):
    gram_costs: np.ndarray
    fragments: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    max_features: int = 512,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a character model on all ``documents`` and a classifier on ``doc_id``, ``toxic`` labels.

    The classifier is fitted on a sample of at most ``sample_size`` labelled ids, using the
    ``max_features`` words and stems that best distinguish toxic texts. Null labels and ids are
    ignored, an id with several labels is toxic if any is 1, and texts are deduplicated.
    Without a toxic example, every text scores 0.
    """
    gram_costs = fit_character_model(documents)
    sample_df = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic").cast("int") == 1).alias("toxic"))
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"))
        .limit(sample_size)
    )
    deobfuscated = batches.map_texts(partial(restore, gram_costs=gram_costs), "string")
    train_df = materialize(
        documents.select("doc_id", sanitized_text().alias("text"))
        .join(F.broadcast(sample_df), "doc_id")
        .select("toxic", deobfuscated.alias("text"))
        .groupBy("text")
        .agg(F.bool_or("toxic").alias("toxic"))
    )
    return ToxicityModel(
        gram_costs, *_fit_classifier(train_df, sample_size, max_features)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that ``text`` as a whole is toxic.

    A null or empty text is scored from the bias alone. Duplicate rows get the same score.
    No other column is read, and nothing is shuffled.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        deobfuscated = restore(texts, model.gram_costs)
        rows, cols, values = _to_coo_arrays(
            _compute_densities(deobfuscated, model.fragments)
        )
        weighted_sums = np.bincount(rows, values * model.weights[cols], len(texts))
        return pa.array(_logistic(model.bias + weighted_sums))

    return with_fields(
        documents, F.struct(batches.map_texts(score_batch, "double").alias("score"))
    )


def deobfuscate_texts(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``restored``, the deobfuscated classifier input. A null text gives an empty string."""
    deobfuscated = batches.map_texts(
        partial(restore, gram_costs=model.gram_costs), "string"
    )
    return with_fields(documents, F.struct(deobfuscated.alias("restored")))


def _fit_classifier(
    train_df: DataFrame, sample_size: int, max_features: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit on the driver, collecting at most ``max_features`` values for each of ``sample_size`` texts."""
    toxic_rate = train_df.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    if not toxic_rate:
        return np.zeros(0, np.int64), np.zeros(0), -np.inf
    selected = _select_discriminative_ngrams(train_df, toxic_rate, max_features)
    ngrams = selected["fragment"].to_numpy()
    llr = selected["surprise"].to_numpy()
    train_table = (
        train_df.select(
            "toxic", F.xxhash64("text").alias("draw"), _density_column(ngrams)
        )
        .orderBy("draw")
        .limit(sample_size)
        .toArrow()
    )
    rows, cols, values = _to_coo_arrays(train_table["densities"].combine_chunks())
    labels = train_table["toxic"].to_numpy()
    penalties = _REGULARIZATION * llr.max(initial=0) / llr

    # Projected gradient ascent with Nesterov momentum. A curvature bound gives safe step sizes.
    row_sums = np.bincount(rows, values, len(labels)) + 1
    step_sizes = 1 / (
        np.bincount(cols, values * row_sums[rows], len(ngrams)) / 4 + penalties
    )
    params = lookahead = np.zeros(len(ngrams) + 1)
    for iteration in range(_ITERATIONS):
        weights, bias = lookahead[:-1], lookahead[-1]
        residuals = labels - _logistic(
            bias + np.bincount(rows, values * weights[cols], len(labels))
        )
        gradient = (
            np.bincount(cols, values * residuals[rows], len(weights))
            - penalties * weights
        )
        new_bias = bias + 4 * residuals.sum() / row_sums.sum()
        new_params = np.append(np.maximum(weights + step_sizes * gradient, 0), new_bias)
        params, lookahead = new_params, new_params + iteration / (iteration + 3) * (
            new_params - params
        )
    return ngrams, params[:-1], float(params[-1])


def _select_discriminative_ngrams(
    train_df: DataFrame, toxic_rate: float, limit: int
) -> pa.Table:
    """Select the n-grams most overrepresented in toxic texts, by log-likelihood ratio (LLR)."""
    observed = F.col("in_toxic")
    expected = F.col("in_all") * toxic_rate
    llr = F.round(observed * F.log(observed / expected) - (observed - expected), 6)
    return (
        train_df.select("toxic", F.inline(_density_column()))
        .groupBy("fragment")
        .agg(
            F.count_if("toxic").alias("toxic_texts"),
            F.expr("sum(density) FILTER (WHERE toxic) AS in_toxic"),
            F.sum("density").alias("in_all"),
        )
        .filter((F.col("toxic_texts") > 1) & (observed > expected) & (llr > 0))
        .select("fragment", llr.alias("surprise"))
        .orderBy(F.desc("surprise"), "fragment")
        .limit(limit)
        .toArrow()
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _density_column(known: np.ndarray | None = None) -> Column:
    schema = "array<struct<fragment: bigint, density: double>>"
    return batches.map_texts(
        partial(_compute_densities, known=known), schema, limit=2**20
    ).alias("densities")


def _compute_densities(texts: pa.Array, known: np.ndarray | None) -> pa.Array:
    """Compute each text's densities for all n-grams by hash, or only ``known`` n-grams by index."""
    words = batches.split_words(texts)
    extractor = NgramExtractor(words.vocabulary)
    word_ids, hashes = concatenate(
        [extractor.stems(range(4, 11)), extractor.suffixes(5)]
    )
    ngrams = hashes.view(np.int64)
    if known is not None:
        feature_ids = pc.index_in(ngrams, pa.array(known)).fill_null(-1).to_numpy()
        word_ids = word_ids[feature_ids >= 0]
        ngrams = feature_ids[feature_ids >= 0].astype(np.int64)

    unique_ngrams, codes = np.unique(ngrams[np.argsort(word_ids)], return_inverse=True)
    sizes = np.bincount(word_ids, minlength=len(words.vocabulary))
    positions, entries = batches.expand_ranges(
        batches.sizes_to_offsets(sizes)[words.ids], sizes[words.ids]
    )
    stride = len(unique_ngrams) + 1
    flat_indices, counts = np.unique(
        words.owners()[positions] * stride + codes[entries], return_counts=True
    )
    rows, cols = np.divmod(flat_indices, stride)
    density = np.log1p(
        counts * _PAGE_WORDS / (np.diff(words.offsets)[rows] + _EXTRA_WORDS)
    )
    features = batches.struct_array(fragment=unique_ngrams[cols], density=density)
    return batches.list_array(
        np.searchsorted(rows, np.arange(len(texts) + 1)), features
    )


def _to_coo_arrays(densities: pa.Array) -> list[np.ndarray]:
    """Return sparse COO arrays: the text index, n-gram and density of every entry."""
    columns = densities.value_parent_indices(), *densities.flatten().flatten()
    return [column.to_numpy() for column in columns]
