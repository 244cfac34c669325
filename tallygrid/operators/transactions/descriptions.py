"""Transaction value statistics grouped by description word."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.words import split_words, strip_padding
from tallygrid.operators.transactions.rule import (
    DEFAULT_RULE,
    ValueRule,
    qualifying_transactions,
)


def description_words() -> Column:
    """Return the distinct words in ``trans_desc``, or an empty array if it is null."""
    return F.array_distinct(
        split_words(strip_padding(F.coalesce("trans_desc", F.lit(""))))
    )


def description_word_stats(
    transactions: DataFrame, rule: ValueRule = DEFAULT_RULE
) -> DataFrame:
    """Compute the counts and mean total of qualifying transactions containing each ``word``."""
    return (
        qualifying_transactions(transactions, rule)
        .select("trans_total", F.explode(description_words()).alias("word"))
        .groupBy("word")
        .agg(*rule.counts(), F.avg("trans_total").alias("avg_total"))
    )
