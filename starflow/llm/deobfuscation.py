"""Restore words obfuscated by leetspeak, spacing or repetition, using a noisy channel model.

Each observed character may be kept, replaced by a letter that it resembles, or deleted. These
choices form a lattice, and Viterbi decoding finds the lowest-cost path under the channel model
and a character language model of the corpus. All costs are in nats.
"""

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm import batches
from starflow.llm.columns import sanitized_text

# Maps each character to the letters that it can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "#": "h",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATOR_CHARS = " *-./_~"

# Contexts that determine whether a character can be deleted, and the deletion cost in each.
_NEVER, _DOUBLED, _STRETCHED, _SPACING = range(4)
_DELETION_COSTS = (np.inf, 7.0, 0.5, 1.0)
_LEET_COST = 2.5
_EPSILON_SYMBOL = 256

# The model has 32 symbols: 0 for a word boundary, a-z, and five classes of non-ASCII bytes. It
# predicts each from the previous three in the same word, so a four-gram packs into 20 bits.
_BITS, _ORDER = 5, 4
_GRAMS = 2 ** (_BITS * _ORDER)
_CONTEXTS = 2 ** (_BITS * (_ORDER - 1))
_SYMBOLS = np.zeros(_EPSILON_SYMBOL + 1, np.uint8)
_SYMBOLS[ord("A") : ord("Z") + 1] = _SYMBOLS[ord("a") : ord("z") + 1] = np.arange(1, 27)
_SYMBOLS[128:256] = 27 + np.arange(128) % 5

# Three or more space-separated characters are joined with this byte and decoded as one word.
_JOIN_MARKER = "\x1f"
_SPACED_LETTERS_PATTERN = r"(?:^|\s)[\"'(]?\S(?: \S){2,}[.,;:!?\"')]*"
_WORD_CHARS = string.ascii_lowercase + string.digits + string.punctuation + _JOIN_MARKER

# The piece size for decoding long words, and the limit on bytes decoded per batch.
_PIECE_BYTES = 256
_LATTICE_BYTES = 2**16


def fit_character_model(documents: DataFrame) -> np.ndarray:
    """Estimate the cost of every four-gram from all texts, with Witten-Bell interpolation.

    Tasks emit one partial count per four-gram, and at most 2 ** 20 totals are collected.
    """
    partial_counts = documents.select(sanitized_text()).mapInArrow(
        _count_ngrams, "gram long, n long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.bincount(totals["gram"].to_numpy(), totals["n"].to_numpy(), _GRAMS)
    probs = np.full((1, 2**_BITS), 2.0**-_BITS)
    for order in range(1, _ORDER + 1):
        order_counts = counts.reshape(-1, 2 ** (_BITS * (order - 1)), 2**_BITS).sum(
            axis=0
        )
        n_distinct = np.maximum((order_counts > 0).sum(axis=1, keepdims=True), 1)
        backoff_probs = np.tile(probs, (len(order_counts) // len(probs), 1))
        probs = (order_counts + n_distinct * backoff_probs) / (
            order_counts.sum(axis=1, keepdims=True) + n_distinct
        )
    costs = -np.log(probs).ravel().astype(np.float32)
    costs[0] = 0
    return costs


def _count_ngrams(text_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_GRAMS, np.int64)
    for batch in text_batches:
        for chunk in batches.iter_text_chunks(batch[0]):
            stream = b" ".join([b"  ", *batches.as_bytes(batch[0][chunk]), b""])
            symbols = np.frombuffer(
                stream.translate(_SYMBOLS[:256].tobytes()), np.uint8
            )
            bigrams = symbols[:-1].astype(np.uint32) << _BITS | symbols[1:]
            counts += np.bincount(
                bigrams[:-2] << 2 * _BITS | bigrams[2:], minlength=_GRAMS
            )
    observed_grams = grams = np.flatnonzero(counts)
    for shift in (_BITS, 2 * _BITS):
        starts_word = (grams >> shift) % 2**_BITS == 0
        grams = np.where(starts_word, grams % 2**shift, grams)
    yield pa.record_batch({"gram": grams, "n": counts[observed_grams]}).filter(
        grams > 0
    )


def restore(texts: pa.Array, gram_costs: np.ndarray) -> pa.Array:
    """Deobfuscate, lower-case and single-space the texts. Each distinct word is decoded once."""
    words = batches.split_words(_join_spaced_letters(texts), _WORD_CHARS)
    vocabulary = pc.replace_substring(
        pc.utf8_lower(words.vocabulary), _JOIN_MARKER, " "
    )
    observed, offsets = batches.to_buffers(vocabulary)
    outputs, costs = _build_channel_model()
    channel_rows = _classify_byte_contexts(observed, offsets) * 256 + observed

    def any_per_word(flags: np.ndarray) -> np.ndarray:
        return np.diff(batches.sizes_to_offsets(flags)[offsets]) > 0

    # Skip words with no letters (numbers, punctuation) and words whose lattice has a single path.
    has_alternatives = np.isfinite(costs).sum(axis=1) > 1
    ambiguous_words = np.flatnonzero(
        any_per_word(has_alternatives[channel_rows])
        & any_per_word(_SYMBOLS[observed] > 0)
    )
    piece_counts = -(-np.diff(offsets)[ambiguous_words] // _PIECE_BYTES)
    word_indices, piece_indices = batches.expand_ranges(
        np.zeros_like(ambiguous_words), piece_counts
    )
    starts = offsets[ambiguous_words[word_indices]] + piece_indices * _PIECE_BYTES
    ends = np.minimum(starts + _PIECE_BYTES, offsets[ambiguous_words[word_indices] + 1])

    decoded = observed.astype(np.int16)
    for chunk in batches.slice_by_size(ends - starts, _LATTICE_BYTES):
        for positions, best_outputs in _viterbi(
            channel_rows, starts[chunk], ends[chunk], outputs, costs, gram_costs
        ):
            decoded[positions] = best_outputs
    is_emitted = decoded != _EPSILON_SYMBOL
    offsets = batches.sizes_to_offsets(is_emitted)[offsets]
    decoded_words = batches.from_buffers(
        decoded[is_emitted].astype(np.uint8), offsets
    ).cast(pa.string())
    return pc.binary_join(
        batches.list_array(words.offsets, decoded_words.take(words.ids)), " "
    )


def _join_spaced_letters(texts: pa.Array) -> pa.Array:
    def join_with_marker(match: re.Match) -> str:
        return match[0][0] + match[0][1:].replace(" ", _JOIN_MARKER)

    has_match = pc.match_substring_regex(texts, rf"{_SPACED_LETTERS_PATTERN}(?:\s|$)")
    pattern = re.compile(rf"{_SPACED_LETTERS_PATTERN}(?!\S)", re.ASCII)
    joined_texts = [
        pattern.sub(join_with_marker, text)
        for text in texts.filter(has_match).to_pylist()
    ]
    return pc.replace_with_mask(texts, has_match, pa.array(joined_texts, texts.type))


def _classify_byte_contexts(observed: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(observed) + 1, bool)
    is_boundary[offsets] = True
    can_stretch = np.isin(
        observed, list((string.ascii_lowercase + "013457@$").encode())
    )
    is_repeat = (observed == np.roll(observed, 1)) & ~is_boundary[:-1] & can_stretch
    is_stretched = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    is_spacing = (
        np.isin(observed, list(SEPARATOR_CHARS.encode()))
        & ~is_boundary[:-1]
        & ~is_boundary[1:]
    )
    return np.select(
        [is_spacing, is_stretched, is_repeat], [_SPACING, _STRETCHED, _DOUBLED], _NEVER
    )


def _build_channel_model() -> tuple[np.ndarray, np.ndarray]:
    """Return candidate outputs and costs per (context, byte). An infinite cost means disallowed."""
    shape = len(_DELETION_COSTS), 256, 2 + max(map(len, LEETSPEAK.values()))
    outputs = np.full(shape, _EPSILON_SYMBOL, np.int16)
    costs = np.full(shape, np.inf)
    outputs[:, :, 0], costs[:, :, 0] = np.arange(256), 0
    costs[:, :, 1] = np.array(_DELETION_COSTS)[:, None]
    for character, letters in LEETSPEAK.items():
        outputs[:, ord(character), 2 : 2 + len(letters)] = list(letters.encode())
        costs[:, ord(character), 2 : 2 + len(letters)] = _LEET_COST
    return outputs.reshape(-1, shape[2]), costs.reshape(-1, shape[2])


def _viterbi(
    channel_rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    outputs: np.ndarray,
    costs: np.ndarray,
    gram_costs: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Decode a batch of lattices in lockstep, yielding positions and outputs on the best paths."""
    position = starts
    end = ends
    context = np.zeros_like(starts)
    path_cost = np.zeros(len(starts))
    active, backpointers = np.arange(len(starts)), []
    while len(active):
        parent, arc = np.nonzero(np.isfinite(costs[channel_rows[position]]))
        position = position[parent]
        end = end[parent]
        context = context[parent]
        output = outputs[channel_rows[position], arc]
        is_emitted = output != _EPSILON_SYMBOL
        gram = context << _BITS | _SYMBOLS[output]
        path_cost = (
            path_cost[parent]
            + costs[channel_rows[position], arc]
            + is_emitted * gram_costs[gram]
        )
        context = np.where(
            is_emitted, gram % _CONTEXTS * (_SYMBOLS[output] > 0), context
        )
        is_last = position + 1 == end
        path_cost += is_last * gram_costs[context << _BITS]

        state = position * _CONTEXTS + context * ~is_last
        order = np.lexsort((path_cost, state))
        best = order[np.diff(state[order], prepend=-1) != 0]
        backpointers.append(
            (position[best], output[best], active[parent[best]], is_last[best])
        )
        active = np.flatnonzero(~is_last[best])
        survivors = best[active]
        position = position[survivors] + 1
        end = end[survivors]
        context = context[survivors]
        path_cost = path_cost[survivors]
    for position, output, parent, is_last in reversed(backpointers):
        on_path = np.concatenate((active, np.flatnonzero(is_last)))
        yield position[on_path], output[on_path]
        active = parent[on_path]
