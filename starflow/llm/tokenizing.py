"""Convert texts to token ids with a ``tokenizers`` definition, encoding each distinct word once."""

import json
import re
import string
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# A tokenizer with these steps ignores case, drops whitespace and encodes each run of letters
# independently, so a text's token ids are the concatenation of its words' token ids.
_WORD_CACHEABLE_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# Lowercase letters that the steps above leave unchanged, regardless of adjacent characters.
_PLAIN_LETTERS = string.ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN_CAPITALS = string.ascii_uppercase + "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ"
_MARKUP_TOKEN = re.compile(r"<[!-~]*>")

_CACHE_BYTES = 2**25
_CACHE_PIECES = 128


def text_encoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes texts as packed 32-bit token ids, adding no special tokens.

    Any truncation or padding configured in the definition is disabled.
    """
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if (
        all(
            config[step] == expected
            for step, expected in _WORD_CACHEABLE_CONFIG.items()
        )
        and all(
            _MARKUP_TOKEN.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    ):
        return _CachingWordEncoder(tokenizer)
    return lambda texts: pa.array(
        [_encode(tokenizer, t) for t in texts.to_pylist()], pa.binary()
    )


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class _CachingWordEncoder:
    """Encoder that caches token ids for the first words seen, which tend to be the frequent ones."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in _PLAIN_LETTERS
        }
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        vocabulary = dict_encoded.dictionary
        letters = _PLAIN_CAPITALS + _PLAIN_LETTERS
        # "Word," is encoded as the token ids of "word" followed by those of ",".
        is_plain = pc.match_substring_regex(vocabulary, f"^[{letters}]+[[:punct:]]*$")
        normalized = pc.utf8_lower(pc.ascii_rtrim(vocabulary, string.punctuation))
        base_words = pc.if_else(is_plain, normalized, vocabulary)
        suffixes = pc.if_else(is_plain, pc.utf8_ltrim(vocabulary, letters), "")
        ids = self._ids_of(pa.concat_arrays([base_words, suffixes]))
        ids_by_word = pc.binary_join_element_wise(
            ids[: len(base_words)], ids[len(base_words) :], b""
        )
        ids_by_text = pa.ListArray.from_arrays(
            words.offsets, ids_by_word.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_by_text, b"")

    def _ids_of(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        matches = pc.index_in(self._known["word"], dict_encoded.dictionary)
        cached_ids = self._known["ids"].filter(matches.is_valid())
        positions = np.full(len(dict_encoded.dictionary), -1)
        positions[matches.drop_null().to_numpy()] = np.arange(len(cached_ids))
        new_words = dict_encoded.dictionary.filter(positions < 0)
        positions[positions < 0] = len(cached_ids) + np.arange(len(new_words))
        new_ids = pa.array(map(self._encode_word, new_words.to_pylist()), pa.binary())
        self._remember(pa.table({"word": new_words, "ids": new_ids}))
        return (
            pa.concat_arrays([*cached_ids.chunks, new_ids])
            .take(positions)
            .take(dict_encoded.indices)
        )

    def _remember(self, entries: pa.Table) -> None:
        """Cache ``entries`` if they fit, using a zero-copy append to avoid doubling memory use."""
        if len(entries) and self._known.nbytes + entries.nbytes <= _CACHE_BYTES:
            self._known = pa.concat_tables([self._known, entries])
            if self._known["word"].num_chunks > _CACHE_PIECES:
                self._known = self._known.combine_chunks()

    def _encode_word(self, word: str) -> bytes:
        if word.strip(_PLAIN_LETTERS) or not word:
            return _encode(self._tokenizer, word)
        # Plain words need no normalization or splitting, which take two thirds of the tokenizer's time.
        tokens = self._merge(word if word.isascii() else word.translate(self._spelling))
        return array("I", [token.id for token in tokens]).tobytes()
