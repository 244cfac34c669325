"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallygrid.llm.batches import list_array, lengths_to_offsets
from tallygrid.llm.words import split_words

TOKEN_DTYPE = np.dtype("<u4")

# Each entry uses about 100 bytes per worker. A smaller cache is slower but produces the same ids.
WORD_CACHE_SIZE = 1_000_000
_MAX_CACHED_WORD_LENGTH = 40
# Latin-1 letters are normalised independently and split from trailing punctuation, so a run of them
# can be passed directly to the tokenizer's model.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")

# Normalisers that use no context across whitespace, and a split pattern that never matches it.
_WORD_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_LOCAL_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts to the same ids as ``tokenizers``, without special tokens, padding or truncation.

    If the tokenizer drops whitespace and uses no context across it, a text's ids are the
    concatenation of its words' ids. Each distinct word is then tokenized once and cached, which is
    several times faster.
    """

    def __init__(self, definition: str, remembered_words: int = WORD_CACHE_SIZE):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        is_word_local = _is_word_local(json.loads(definition))
        self._words = (
            _WordIdCache(self._tokenizer, remembered_words) if is_word_local else None
        )
        self.vocabulary_size = self._tokenizer.get_vocab_size()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text offsets and a flat token id array, with ``end_id`` after each text."""
        if self._words is None:
            ids = _to_id_lists(
                [
                    _encode_with_tokenizer(self._tokenizer, text)
                    for text in texts.to_pylist()
                ]
            )
            offsets = ids.offsets.to_numpy()
        else:
            words = split_words(texts)
            encoded_words = [
                self._words[word]
                for word in words.distinct.to_numpy(zero_copy_only=False)
            ]
            ids = _to_id_lists(encoded_words).take(words.codes)
            offsets = ids.offsets.to_numpy()[words.offsets]
        terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
        return offsets + np.arange(len(offsets)), terminated_ids


class _WordIdCache(dict[str, bytes]):
    """A bounded cache of token ids by word, cleared when full."""

    def __init__(self, tokenizer: Tokenizer, max_size: int):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._limit = max_size
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self._spelling = {
            ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(normalize(letter))[0][
                0
            ]
            for letter in filter(_PLAIN_WORD.fullmatch, map(chr, range(256)))
        }

    def __missing__(self, word: str) -> bytes:
        if match := _PLAIN_WORD.fullmatch(word):
            tokens = self._model.tokenize(match[1].translate(self._spelling))
            ids = array("I", [token.id for token in tokens]).tobytes() + self[match[2]]
        else:
            ids = _encode_with_tokenizer(self._tokenizer, word)
        if len(self) >= self._limit:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, remembered_words: int = WORD_CACHE_SIZE
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file from the driver and return an encoder loader for use in tasks."""
    definition = spark.sparkContext.broadcast(Path(tokenizer_path).read_text("utf-8"))
    return lambda: _get_worker_encoder(definition.value, remembered_words)


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str, remembered_words: int) -> Encoder:
    # Each task has one core, so the library's thread pool would compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition, remembered_words)


def _encode_with_tokenizer(tokenizer: Tokenizer, text: str) -> bytes:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return array("I", encoding.ids).tobytes()


def _to_id_lists(encoded: list[bytes]) -> pa.ListArray:
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return list_array(
        lengths_to_offsets(sizes // TOKEN_DTYPE.itemsize),
        np.frombuffer(b"".join(encoded), TOKEN_DTYPE),
    )


def _is_word_local(definition: dict) -> bool:
    normalizer = definition["normalizer"] or {"normalizers": []}
    pre_tokenizer = definition["pre_tokenizer"] or {}
    first, *rest = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(
            step in _WORD_LOCAL_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and first == _WORD_LOCAL_SPLIT
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in rest
        )
        and not definition["model"].get("dropout")
        and not any(
            c.isspace()
            for token in definition["added_tokens"]
            for c in token["content"]
        )
    )
