"""Queries that fit a model to a table and return its output."""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.learning import centers, classifier, segments, topics
from tallygrid.plans.scratch import get_path_or_scratch
from tallygrid.sources.tables import read_table


def point_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 16 cluster centres that summarise the spatial distribution of the points."""
    return centers.fit_point_centers(read_table(spark, data_dir, "points"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer with qualifying transactions to one of five segments."""
    return segments.segment_customers(
        read_table(spark, data_dir, "transaction_records")
    )


def high_value_classifier(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Score the last week's transactions with a saved model trained on all earlier ones."""
    transactions_df = read_table(spark, data_dir, "transaction_records")
    scored_df = classifier.backtest_classifier(
        transactions_df, get_path_or_scratch(spark, store)
    )
    return scored_df.select(
        "trans_id", "trans_num_items", "trans_desc", "is_high", "probability"
    )


def text_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's topic distribution, with the top ten words of each topic."""
    return topics.learn_topics(read_table(spark, data_dir, "text_lines")).report()
