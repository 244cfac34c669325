"""Queries on the ``text_lines`` and ``documents`` tables."""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.jobs.words import write_vocabulary
from tallygrid.operators.text import counts, sketches, tokens
from tallygrid.plans.scratch import get_path_or_scratch
from tallygrid.sources.tables import read_table


def line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all lines, including blank ones."""
    return counts.line_count(read_table(spark, data_dir, "text_lines"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token with its line ID and position, for looking up occurrences."""
    return tokens.tokenize(read_table(spark, data_dir, "text_lines").drop("file_name"))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each token per file."""
    return counts.word_counts(
        tokens.tokenize(_read_text_lines(spark, data_dir)), "file_name"
    )


def word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each token across all files."""
    return counts.word_report(_read_text_lines(spark, data_dir))


def word_count_listing(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the full vocabulary as ``word:count`` lines, most frequent first."""
    return write_vocabulary(
        _read_text_lines(spark, data_dir), get_path_or_scratch(spark, store)
    )


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact total and distinct token counts, per file and overall."""
    return counts.vocabulary_size(_read_text_lines(spark, data_dir))


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per file, with their counts across all files."""
    return counts.top_words_per_file(_read_text_lines(spark, data_dir))


def word_frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct words at each frequency, with their cumulative coverage of the text."""
    return counts.word_frequency_spectrum(_read_text_lines(spark, data_dir))


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams (pairs of consecutive words) to find common phrases."""
    return counts.word_pair_counts(_read_text_lines(spark, data_dir))


def folded_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, ignoring case and punctuation."""
    return counts.normalized_word_counts(_read_text_lines(spark, data_dir))


def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's occurrence count and document frequency per language."""
    return counts.document_word_counts(read_table(spark, data_dir, "documents"))


def approx_vocabulary_size(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write one sketch per file and estimate vocabulary sizes from the stored sketches only."""
    path = get_path_or_scratch(spark, store)
    sketch_df = sketches.vocabulary_sketches(_read_text_lines(spark, data_dir))
    sketch_df.write.parquet(path)
    return sketches.approx_vocabulary_size(
        spark.read.schema(sketch_df.schema).parquet(path)
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words make up at least 0.1% of the text, without a full word count."""
    return sketches.approx_frequent_words(_read_text_lines(spark, data_dir))


def _read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")
