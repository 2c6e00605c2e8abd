"""Split a batch of texts into words, dictionary-encoded against a per-batch vocabulary."""

import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickwire.llm.ragged import binary_array, to_byte_buffers, lengths_to_offsets

_BYTES = np.arange(256)
NOT_SPACE = ~np.isin(_BYTES, list(string.whitespace.encode()))
ALPHANUMERIC = np.isin(
    _BYTES, list((string.ascii_letters + string.digits).encode())
) | (_BYTES >= 0x80)
_WHITESPACE_LAST_BYTE = np.isin(
    _BYTES, [char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()]
)
# Lookup table indexed by two consecutive bytes.
_TOKEN_BOUNDARY = np.outer(~_WHITESPACE_LAST_BYTE, ~NOT_SPACE) | np.outer(
    np.isin(_BYTES, list(string.ascii_letters.encode())), np.isin(_BYTES, list(b".,"))
)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. The words of text `n` are `vocabulary[ids[offsets[n]:offsets[n + 1]]]`, as bytes."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def _dictionary_encode(words: pa.Array, offsets: np.ndarray) -> EncodedWords:
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_words(texts: pa.Array, word_byte_mask: np.ndarray) -> EncodedWords:
    """Split texts into maximal runs of the bytes selected by `word_byte_mask`, lowercasing ASCII letters."""
    data, offsets = to_byte_buffers(texts)
    in_word = word_byte_mask.take(data)
    prev_in_word = np.concatenate(([False], in_word))
    prev_in_word[offsets] = False
    starts = np.flatnonzero(in_word & ~prev_in_word[:-1])
    word_data = np.frombuffer(data[in_word].tobytes().lower(), np.uint8)
    word_offsets = np.append(
        np.flatnonzero(~prev_in_word[:-1][in_word]), len(word_data)
    )
    return _dictionary_encode(
        binary_array(word_data, word_offsets), np.searchsorted(starts, offsets)
    )


def split_for_tokenizer(texts: pa.Array) -> EncodedWords:
    """Pre-tokenize texts losslessly at boundaries that no token spans.

    Splits occur before ASCII whitespace that follows non-whitespace, and between a letter and a full stop or comma.
    """
    data, offsets = to_byte_buffers(texts)
    candidates = np.flatnonzero(data <= ord("."))
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[candidates[_TOKEN_BOUNDARY[data[candidates - 1], data[candidates]]]] = (
        True
    )
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return _dictionary_encode(
        binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)
    )


def sum_by_text(words: EncodedWords, vocab_values: np.ndarray) -> np.ndarray:
    """Sum `vocab_values`, which holds one value per vocabulary entry, over the words of each text."""
    return np.diff(lengths_to_offsets(vocab_values[words.ids])[words.offsets])


class WordCache:
    """Memoizes an expensive per-word function across batches. The cache is cleared once it exceeds `max_bytes`."""

    def __init__(
        self, function: Callable[[list[str]], pa.Array], max_bytes: int = 48 << 20
    ) -> None:
        self._function = function
        self._max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._words, self._values = pa.array([], pa.large_binary()), self._function([])

    def __call__(self, vocabulary: pa.Array) -> pa.Array:
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._forget()
        # Build the hash table on the vocabulary, since it is the smaller side.
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = vocabulary.take(misses)
        values = self._function(
            [
                word.decode(errors="replace")
                for word in new_words.to_numpy(zero_copy_only=False)
            ]
        )
        self._words, self._values = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._values, values])
        return self._values.take(cache_indices)
