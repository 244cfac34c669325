"""Jobs that compute word frequencies from text files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.operators.text.counts import file_summary, ranked_vocabulary
from tallygrid.operators.text.tokens import tokenize
from tallygrid.plans.scratch import materialize_with_metrics
from tallygrid.sources import filesystem
from tallygrid.sources.reports import format_line, parse_pairs, preview, write_pairs
from tallygrid.sources.text import list_hidden_files, read_lines

SPACES_AND_COMMAS = " ,"


@dataclass(frozen=True)
class WordCountRun:
    """Metrics for a word count run: lines read (including blank lines) and distinct words."""

    line_count: int
    vocabulary_size: int


def run_word_count_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    delimiters: str = " ",
    style: str = "tuple",
) -> WordCountRun:
    """Write one ``(word,count)`` line per distinct token to a new directory.

    Also prints the top 20 words as ``word:count``, the line count and the distinct word count.
    """
    filesystem.require_absent(spark, output_path)
    # Each line yields either a first token or a blank row, so the same pass can count lines.
    is_line_start = F.coalesce("word_no", F.lit(1)) == 1
    aggregated_df, metrics = materialize_with_metrics(
        tokenize(read_lines(spark, input_path), delimiters, keep_blank=True)
        .groupBy("word")
        .agg(
            F.count("*").alias("word_count"), F.count_if(is_line_start).alias("lines")
        ),
        F.zeroifnull(F.sum("lines")),
        F.count("word"),
    )
    counts_df = aggregated_df.filter(F.col("word").isNotNull()).drop("lines")
    run = WordCountRun(*metrics)
    write_pairs(counts_df, output_path, style)
    for word, count in preview(
        counts_df, order_by=[F.desc("word_count"), "word"]
    ).collect():
        print(f"{word}:{count}")
    print(f"Lines: {run.line_count}\nDistinct words: {run.vocabulary_size}")
    return run


def validate_input_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the :func:`file_summary` of a plain directory.

    Hidden files, which Spark cannot read, are listed with null counts.
    """
    hidden_files = F.lit(list_hidden_files(spark, input_dir)).cast("array<string>")
    hidden_df = spark.range(1).select(F.explode(hidden_files).alias("file_name"))
    return file_summary(read_lines(spark, input_dir)).unionByName(
        hidden_df, allowMissingColumns=True
    )


def read_word_counts(spark: SparkSession, path: str, style: str = "tuple") -> DataFrame:
    """Read saved word counts into a DataFrame with ``word`` and ``word_count`` columns."""
    pairs_df = parse_pairs(read_lines(spark, path), "word", "word_count", style)
    return pairs_df.withColumn("word_count", F.col("word_count").cast("long"))


def write_vocabulary(lines_df: DataFrame, path: str) -> DataFrame:
    """Write the full vocabulary as ``word:count`` lines, most frequent first.

    Reading the output files in name order preserves the ranking. Returns a DataFrame with each
    word's rank (``place``) and formatted line (``entry``).
    """
    filesystem.require_absent(lines_df.sparkSession, path)
    entry = format_line(["word", "word_count"], "colon").alias("entry")
    vocabulary_df = ranked_vocabulary(lines_df).select("place", entry)
    vocabulary_df.select("entry").write.text(path)
    return vocabulary_df
