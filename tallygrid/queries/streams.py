"""Queries that replay a table through a streaming job and return the job's output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallygrid.plans.scratch import create_scratch_folder
from tallygrid.streaming import jobs
from tallygrid.streaming.sinks import LiveTable, state_partitions
from tallygrid.streaming.sources import replay_table


def stream_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 cells after streaming all point lines."""
    return _replay_as_stream(spark, data_dir, "point_lines", jobs.stream_hotspots)


def stream_daily_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point counts per day and cell, including late-arriving rows."""
    return _replay_as_stream(spark, data_dir, "points", jobs.stream_daily_cell_counts)


def stream_basket_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item-count report over sliding seven-day windows."""
    return _replay_as_stream(
        spark, data_dir, "transaction_records", jobs.stream_basket_report
    )


def stream_high_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers who are high-value at the end of the stream."""
    return _replay_as_stream(
        spark, data_dir, "transaction_records", jobs.stream_high_value_customers
    )


def stream_distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the transaction stream by dropping redelivered records."""
    return _replay_as_stream(
        spark, data_dir, "transaction_records", jobs.stream_distinct_transactions
    )


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word frequencies after streaming all text lines."""
    return _replay_as_stream(spark, data_dir, "text_lines", jobs.stream_word_counts)


def _replay_as_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: Callable[[DataFrame, str], LiveTable],
) -> DataFrame:
    stream_df = replay_table(spark, data_dir, table)
    with state_partitions(spark):
        live_table = job(stream_df, create_scratch_folder(spark, "stream"))
    return live_table.result()
