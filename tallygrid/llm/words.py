"""Tokenize batches of texts into words or lines, stored as flat arrays."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallygrid.llm.batches import lengths_to_offsets


@dataclass(frozen=True)
class EncodedTokens:
    """Dictionary-encoded tokens: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token integer or boolean values for each text."""
        return np.diff(lengths_to_offsets(values)[self.offsets])

    def total(self, dictionary_values: pa.Array) -> np.ndarray:
        """Sum token values for each text, given one value per dictionary entry."""
        return self.sum_per_text(
            dictionary_values.to_numpy(zero_copy_only=False)[self.codes]
        )


def split_words(texts: pa.Array) -> EncodedTokens:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D), dropping empty tokens."""
    return _encode_non_empty_tokens(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> EncodedTokens:
    """Split texts on line feeds, dropping empty lines."""
    return _encode_non_empty_tokens(pc.split_pattern(texts, "\n"))


def _encode_non_empty_tokens(token_lists: pa.ListArray) -> EncodedTokens:
    tokens = token_lists.flatten()
    is_non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_non_empty).dictionary_encode()
    offsets = lengths_to_offsets(is_non_empty)[token_lists.offsets.to_numpy()]
    return EncodedTokens(encoded.dictionary, encoded.indices.to_numpy(), offsets)
