"""Text tokenization helpers. Each split function returns an array column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE_AND_CONTROLS = "".join(map(chr, range(ord(" ") + 1)))


def strip_padding(text: Column) -> Column:
    """Strip leading and trailing characters up to U+0020; ``trim`` would leave tabs."""
    return F.btrim(text, F.lit(_SPACE_AND_CONTROLS))


def split_tokens(line: Column, delimiters: str = " ") -> Column:
    """Split a line on each delimiter, dropping trailing empty tokens.

    Leading and repeated delimiters produce empty tokens. A line of only delimiters produces no
    tokens, but an empty line produces one empty token.
    """
    trimmed = F.rtrim(line, F.lit(delimiters))
    has_tokens = (trimmed != "") | (line == "")
    return F.when(has_tokens, _split(trimmed, delimiters)).otherwise(F.array())


def split_words(text: Column, delimiters: str = " ") -> Column:
    """Split text on the delimiters, dropping all empty tokens."""
    return F.array_remove(_split(text, delimiters), "")


def split_spellings(text: Column) -> Column:
    """Extract maximal sequences of Unicode letters, combining marks and decimal digits."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)


def lower_case(text: Column) -> Column:
    """Lowercase text by Unicode default rules, using a collation to ignore the executor's locale.

    The collation is slow, so it is skipped for ASCII text, which Spark lowercases without a locale.
    """
    is_ascii = F.length(text) == F.octet_length(text)
    unicode_lower = F.lower(F.collate(text, "UNICODE")).cast("string")
    return F.when(is_ascii, F.lower(text)).otherwise(unicode_lower)


def _split(text: Column, delimiters: str) -> Column:
    """Split text on any of the delimiter characters.

    All delimiters are normalized to the first one, because the JVM splits on a single character
    without running a regular expression.
    """
    if not delimiters:
        raise ValueError("at least one delimiter is needed")
    first, *others = delimiters
    for delimiter in others:
        text = F.replace(text, F.lit(delimiter), F.lit(first))
    return F.split(text, "\\" + first if first in r".$|()[{^?*+\\" else first)
