"""Exact word counts. Map-side partial aggregation keeps frequent words from causing skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.words import lower_case, split_spellings, split_words
from tallygrid.operators.text.tokens import tokenize, explode_words
from tallygrid.plans.joins import salted_join
from tallygrid.plans.ranking import add_global_row_number, top_k
from tallygrid.plans.running import running_totals
from tallygrid.plans.scratch import materialize


def line_count(lines: DataFrame) -> DataFrame:
    """Return a single row with the number of lines, including blank lines."""
    return lines.agg(F.count("*").alias("line_count"))


def file_summary(lines: DataFrame) -> DataFrame:
    """Return the line count, empty line count and maximum line length per ``file_name``."""
    return lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("line") == "").alias("empty_lines"),
        F.max(F.length("line")).alias("longest_line"),
    )


def word_counts(words: DataFrame, *by: str) -> DataFrame:
    """Return the ``word_count`` of each ``word`` within each ``by`` group."""
    return words.groupBy(*by, "word").agg(F.count("*").alias("word_count"))


def word_report(lines: DataFrame, delimiters: str = " ") -> DataFrame:
    """Count the occurrences of each token, including the empty token."""
    return word_counts(tokenize(lines, delimiters))


def ranked_vocabulary(lines: DataFrame, delimiters: str = " ") -> DataFrame:
    """Rank tokens by descending count, then by code point, and add the rank as ``place``."""
    return add_global_row_number(
        word_report(lines, delimiters), [F.desc("word_count"), "word"]
    )


def vocabulary_size(lines: DataFrame, delimiters: str = " ") -> DataFrame:
    """Count total and distinct tokens per file, plus a grand total row with a null file name."""
    counts = (
        tokenize(lines, delimiters, keep_blank=True)
        .groupBy("file_name", "word")
        .agg(F.count("word").alias("n"))
    )
    aggregates = [
        F.zeroifnull(F.sum("n")).alias("word_count"),
        F.count("word").alias("vocabulary_size"),
    ]
    per_file = counts.groupBy("file_name").agg(*aggregates)
    overall = counts.groupBy("word").agg(F.sum("n").alias("n")).agg(*aggregates)
    return per_file.unionByName(overall, allowMissingColumns=True)


def top_words_per_file(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return each file's ``k`` most frequent words with their ``overall_count`` across files."""
    counts = word_counts(explode_words(lines), "file_name")
    overall = counts.groupBy("word").agg(F.sum("word_count").alias("overall_count"))
    top_words = top_k(counts, k, [F.desc("word_count"), "word"], by=["file_name"])
    return salted_join(top_words, overall, "word").select(
        "file_name", "place", "word", "word_count", "overall_count"
    )


def word_frequency_spectrum(lines: DataFrame) -> DataFrame:
    """Count the ``distinct_words`` that have each ``word_count``.

    ``coverage`` is the fraction of all occurrences from words with at least that frequency.
    """
    spectrum = materialize(
        word_counts(explode_words(lines))
        .groupBy("word_count")
        .agg(F.count("*").alias("distinct_words"))
    )
    occurrences = {"words": F.col("word_count") * F.col("distinct_words")}
    coverage = F.col("running_words") / F.col("overall_words")
    return running_totals(spectrum, occurrences, order=[-F.col("word_count")]).select(
        "word_count", "distinct_words", coverage.alias("coverage")
    )


def word_pair_counts(lines: DataFrame) -> DataFrame:
    """Count bigrams (pairs of consecutive words) within lines.

    ``follow_share`` is a bigram's fraction of all bigram occurrences with the same ``first_word``.
    """
    n_bigrams = F.greatest(F.size("words") - 1, F.lit(0))
    bigrams = F.arrays_zip(
        F.slice("words", 1, n_bigrams), F.slice("words", 2, n_bigrams)
    )
    pair_counts = materialize(
        lines.select(split_words(F.col("line")).alias("words"))
        .select(F.inline(bigrams).alias("first_word", "second_word"))
        .groupBy("first_word", "second_word")
        .agg(F.count("*").alias("pair_count"))
    )
    start_counts = pair_counts.groupBy("first_word").agg(
        F.sum("pair_count").alias("start_count")
    )
    share = F.col("pair_count") / F.col("start_count")
    return salted_join(pair_counts, start_counts, "first_word").select(
        *pair_counts.columns, share.alias("follow_share")
    )


def normalized_word_counts(lines: DataFrame) -> DataFrame:
    """Count words after removing punctuation and converting to lowercase.

    ``spelling_count`` is the number of distinct spellings that normalize to a word. Lowercasing
    runs once per distinct spelling rather than once per occurrence.
    """
    spellings = lines.select(F.explode(split_spellings(F.col("line"))).alias("word"))
    return (
        word_counts(spellings)
        .groupBy(lower_case(F.col("word")).alias("word"))
        .agg(
            F.sum("word_count").alias("word_count"),
            F.count("*").alias("spelling_count"),
        )
    )


def document_word_counts(documents: DataFrame) -> DataFrame:
    """Compute the occurrence count and document frequency per ``lang`` and word in ``text``.

    Each document emits all its words and then its distinct words, so both counts come from a
    single aggregation with no shuffle by document.
    """

    def tag_words(words: Column, per_document: bool) -> Column:
        return F.struct(
            words.alias("tallied"), F.lit(per_document).alias("per_document")
        )

    tagged = F.array(
        tag_words(F.col("words"), False), tag_words(F.array_distinct("words"), True)
    )
    return (
        documents.select("lang", split_words(F.col("text"), " \n\r").alias("words"))
        .select("lang", F.inline(tagged))
        .select("lang", "per_document", F.explode("tallied").alias("word"))
        .groupBy("lang", "word")
        .agg(
            F.count_if(~F.col("per_document")).alias("word_count"),
            F.count_if("per_document").alias("document_count"),
        )
    )
