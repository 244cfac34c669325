"""Per-document text statistics used by the quality rules."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallygrid.llm.batches import Columns, map_column
from tallygrid.llm.words import EncodedTokens, split_lines, split_words

MEASURES = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that occur twice or more, the first included",
    "n_lines": "lines with a word",
    "n_ended_lines": "lines that end like a sentence",
    "n_letter_words": "words with a letter",
    "n_short_words": "words of up to three letters, which are mostly function words",
    "n_upper_words": "words in capitals",
    "n_noisy_words": "words with a run of marks such as !! or ##",
    "n_distinct_words": "different words",
    "top_word_count": "occurrences of the most frequent word",
}


def measure_texts(docs: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with the count columns in :data:`MEASURES`."""
    return map_column(
        docs, "text", _compute_measures, ", ".join(f"{name} LONG" for name in MEASURES)
    )


def _compute_measures(texts: pa.Array) -> Columns:
    words = split_words(texts)
    lines = split_lines(texts)
    word_lengths = pc.utf8_length(words.distinct)
    per_text_codes, text_idx = _factorize_per_text(words)
    top_word_count = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_count, text_idx, np.bincount(per_text_codes))

    has_word = pc.match_substring_regex(lines.distinct, r"[^\x20\x09-\x0D]")
    is_nonblank = has_word.to_numpy(zero_copy_only=False)[lines.codes]
    is_duplicate = pd.Series(_factorize_per_text(lines)[0]).duplicated().to_numpy()
    has_terminal_punct = pc.match_substring_regex(
        lines.distinct, r"""[.!?…。！？।؟]["'”’»)]*\s*$"""
    )
    is_short = pc.and_(pc.utf8_is_alpha(words.distinct), pc.less_equal(word_lengths, 3))
    counts = {
        "n_words": words.lengths,
        "word_chars": words.total(word_lengths),
        "n_symbols": words.total(
            pc.count_substring_regex(words.distinct, "[#*$%&|<>]")
        ),
        "n_dup_lines": lines.sum_per_text(is_duplicate & is_nonblank),
        "n_repeat_words": words.sum_per_text(
            _in_repeated_window(words, per_text_codes)
        ),
        "n_lines": lines.sum_per_text(is_nonblank),
        "n_ended_lines": lines.total(has_terminal_punct),
        "n_letter_words": words.total(pc.match_substring_regex(words.distinct, r"\pL")),
        "n_short_words": words.total(is_short),
        "n_upper_words": words.total(pc.utf8_is_upper(words.distinct)),
        "n_noisy_words": words.total(
            pc.match_substring_regex(words.distinct, "[!?#*$%&|<>]{2}")
        ),
        "n_distinct_words": np.bincount(text_idx, minlength=len(texts)),
        "top_word_count": top_word_count,
    }
    return [counts[name] for name in MEASURES]


def _factorize_per_text(tokens: EncodedTokens) -> tuple[np.ndarray, np.ndarray]:
    """Factorize (text, token) pairs, returning each token's code and each code's text index."""
    base = max(1, len(tokens.distinct))
    codes, keys = pd.factorize(tokens.owners * base + tokens.codes)
    return codes, keys // base


def _in_repeated_window(words: EncodedTokens, per_text_codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a trigram that repeats within the same text."""
    is_repeated = np.bincount(per_text_codes)[per_text_codes] > 1
    in_same_text = words.owners[:-2] == words.owners[2:]
    starts = np.flatnonzero(
        is_repeated[:-2] & is_repeated[1:-1] & is_repeated[2:] & in_same_text
    )
    ngram_codes = per_text_codes[starts]
    for step in (1, 2):
        ngram_codes = pd.factorize(
            ngram_codes * len(words.distinct) + words.codes[starts + step]
        )[0]
    repeated_starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    is_covered = np.zeros(len(per_text_codes), bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    return is_covered
