"""Token encoding with the ``tokenizers`` library, deduplicating and caching words to avoid re-encoding them."""

import json
import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from earshot.llm.ragged import (
    RaggedArray,
    lengths_to_bounds,
    dictionary_encode_rows,
    is_whitespace,
)

# Size limit for each worker's cache of words and their token ids. Entries are never evicted.
MAX_CACHE_BYTES = 48 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WORDS_PER_CALL = 256
# Latin letters with an optional leading space, which a byte-level pre-tokenizer never splits.
_SINGLE_PRETOKEN_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ſ]+$"

# A byte-level vocabulary maps visible Latin-1 bytes to themselves and all other bytes to code points from 256 up.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")


class TokenEncoder:
    """Batch encoder that matches ``Tokenizer.encode`` with ``add_special_tokens=False``.

    A byte-level tokenizer splits text with a fixed regex and merges only within pre-tokens. Texts can therefore be
    split at guaranteed pre-token boundaries and each word encoded independently. Other tokenizers receive whole texts.
    With ``special_as_text``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, definition: str, special_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)
        config = json.loads(definition)
        self._added_tokens = "|".join(
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        self._splits_at_words = (
            not config["normalizer"]
            and expected.items() <= (config["pre_tokenizer"] or {}).items()
        )
        sizes = {id_: len(token) for token, id_ in self._tokenizer.get_vocab().items()}
        sizes.update(
            {
                token["id"]: len(token["content"].encode())
                for token in config["added_tokens"]
            }
        )
        self._token_bytes = np.array(
            [sizes.get(id_, 0) for id_ in range(max(sizes) + 1)]
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids for each text, treating null as an empty string."""
        if not self._splits_at_words:
            encodings = self._tokenizer.encode_batch_fast(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            return RaggedArray.of_lists(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        words, word_bounds = self._cut(texts)
        unique_words, indices = dictionary_encode_rows(words)
        return RaggedArray.of_lists(self._looked_up(unique_words).take(indices)).joined(
            word_bounds
        )

    def _cut(self, strings: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Split texts where an ASCII non-letter follows an ASCII letter, or whitespace follows Latin text.

        Texts that contain an added token are not split.
        """
        texts = RaggedArray.of_bytes(strings)
        data = texts.values
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        # Two-byte UTF-8 characters with a lead byte of 0xC3 or higher are never whitespace.
        ends_visible = (data - np.uint8(0x21) < 0x5E) | np.roll(
            data - np.uint8(0xC3) < 0x1D, 1
        )
        starts = (np.roll(is_letter, 1) & ~is_letter & (data < 0x80)) | (
            np.roll(ends_visible, 1) & is_whitespace(data)
        )
        return texts.cut(
            starts
            & ~np.repeat(_matches_pattern(strings, self._added_tokens), texts.lengths)
        )

    def _looked_up(self, words: pa.Array) -> pa.Array:
        """Look up the token ids for distinct ``words``, encoding any cache misses.

        The hash table is built from ``words`` and probed with the much larger cache.
        """
        matches = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        strings = words.take(misses).cast(pa.string())
        is_single = _matches_pattern(
            strings, _SINGLE_PRETOKEN_PATTERN
        ) & ~_matches_pattern(strings, self._added_tokens)
        new_ids = self._merged(strings.filter(is_single)), self._split_and_merged(
            strings.filter(~is_single)
        )
        misses = np.concatenate((misses[is_single], misses[~is_single]))
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        all_ids = pa.concat_arrays([self._word_ids, *new_ids])
        if self._words.nbytes + strings.nbytes + all_ids.nbytes <= MAX_CACHE_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, words.take(misses)]),
                all_ids,
            )
        return all_ids.take(cache_indices)

    def _merged(self, words: pa.Array) -> pa.Array:
        """Encode words that are a single pre-token directly with the model, skipping pre-tokenization."""
        raw = RaggedArray.of_bytes(words)
        tokenize = self._tokenizer.model.tokenize
        chars = _BYTE_TO_UNICODE[raw.values].tobytes().decode("utf-16-le")
        ids = [
            token.id
            for start, end in pairwise(raw.bounds.tolist())
            for token in tokenize(chars[start:end])
        ]
        return self._per_word(ids, raw)

    def _split_and_merged(self, words: pa.Array) -> pa.Array:
        ids: list[int] = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            ids += self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        return self._per_word(ids, RaggedArray.of_bytes(words))

    def _per_word(self, flat_ids: list[int], words: RaggedArray) -> pa.Array:
        """Group a flat list of token ids by word, using token byte lengths to find the boundaries."""
        ids = np.array(flat_ids, np.uint32)
        token_ends = lengths_to_bounds(self._token_bytes[ids])
        if token_ends[-1] != len(words.values):
            raise ValueError(
                "A byte-level tokenizer must have tokens for all bytes of a text."
            )
        return RaggedArray(ids, np.searchsorted(token_ends, words.bounds)).to_lists()


def _matches_pattern(strings: pa.Array, pattern: str) -> np.ndarray:
    """Return a mask of the strings that contain a regex match. Nulls and empty patterns never match."""
    if not pattern:
        return np.zeros(len(strings), bool)
    return (
        pc.match_substring_regex(strings, pattern)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


@lru_cache(maxsize=1)
def load_encoder(definition: str, special_as_text: bool = False) -> TokenEncoder:
    return TokenEncoder(definition, special_as_text)
