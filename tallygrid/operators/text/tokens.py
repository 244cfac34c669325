"""Explode lines into one row per token or word, preserving all other columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.words import split_tokens, split_words


def tokenize(
    lines: DataFrame, delimiters: str = " ", *, keep_blank: bool = False
) -> DataFrame:
    """Explode ``line`` into one row per token, with its 1-based ``word_no`` and the ``word``.

    Leading and repeated delimiters produce empty tokens, but trailing delimiters do not. An empty
    line produces one empty token. With ``keep_blank``, a line containing only delimiters is kept
    as a row with null ``word_no`` and ``word``.
    """
    explode = F.posexplode_outer if keep_blank else F.posexplode
    tokens = explode(split_tokens(F.col("line"), delimiters)).alias("word_no", "word")
    return (
        lines.select("*", tokens)
        .withColumn("word_no", F.col("word_no") + 1)
        .drop("line")
    )


def explode_words(lines: DataFrame, delimiters: str = " ") -> DataFrame:
    """Explode ``line`` into one row per non-empty ``word``."""
    return lines.withColumn(
        "word", F.explode(split_words(F.col("line"), delimiters))
    ).drop("line")
