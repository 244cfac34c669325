"""Approximate word statistics using bounded-size sketches, without shuffling the vocabulary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.operators.text.tokens import explode_words

# Number of intermediate merge groups, so that no single task has to merge every sketch.
_MERGE_GROUPS = 256


def vocabulary_sketches(lines: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Compute an exact ``word_count`` and a HyperLogLog ``sketch`` for each file that has words.

    A sketch takes at most about ``2**sketch_bits`` bytes; the default has a standard error of 0.8%.
    """
    sketch = F.hll_sketch_agg("word", sketch_bits).alias("sketch")
    return (
        explode_words(lines)
        .groupBy("file_name")
        .agg(F.count("*").alias("word_count"), sketch)
    )


def approx_vocabulary_size(sketches: DataFrame) -> DataFrame:
    """Compute a ``vocabulary_estimate`` per file using only the sketches.

    An additional row with a null file name holds the estimate across all files.
    """
    aggs = [
        F.zeroifnull(F.sum("word_count")).alias("word_count"),
        F.hll_union_agg("sketch", allowDifferentLgConfigK=True).alias("sketch"),
    ]
    partials = sketches.groupBy(
        F.pmod(F.xxhash64("file_name"), F.lit(_MERGE_GROUPS))
    ).agg(*aggs)
    return sketches.unionByName(partials.agg(*aggs), allowMissingColumns=True).select(
        "file_name",
        "word_count",
        F.hll_sketch_estimate("sketch").alias("vocabulary_estimate"),
    )


def approx_frequent_words(lines: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find every word with a relative frequency of at least ``1 / one_in`` in a single pass.

    Words below half that threshold are never reported. The error in each ``count_estimate`` is
    less than a quarter of the threshold, and ``total_words`` is exact.
    """
    # A Misra-Gries sketch with m slots has an error of at most 3.5 / m of the total, and Spark
    # allocates 4/3 slots per tracked item.
    max_items = F.lit(12 * one_in)
    partials = (
        explode_words(lines.select("line"))
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.count("*").alias("total_words"),
            F.call_function("approx_top_k_accumulate", F.col("word"), max_items).alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so input without words yields no rows; combining zero sketches would fail.
    overall = partials.groupBy(F.lit("all")).agg(
        F.sum("total_words").alias("total_words"),
        F.call_function("approx_top_k_combine", F.col("sketch"), max_items).alias(
            "sketch"
        ),
    )
    top_words = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * one_in)
    )
    candidates = overall.select(
        F.inline(top_words).alias("word", "count_estimate"), "total_words"
    )
    return candidates.filter(
        F.col("count_estimate") >= F.col("total_words") * 0.75 / one_in
    )
