"""Queries on the ``transaction_records`` table.

A transaction qualifies if its total is at least 200, and is high-value if it exceeds 600. A
customer is high-value if more than a third of their qualifying transactions are high-value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.jobs.incremental import TransactionTable, assign_load_ids, stage_loads
from tallygrid.operators.transactions import (
    baskets,
    customers,
    descriptions,
    history,
    rule,
    versions,
    views,
)
from tallygrid.plans.scratch import get_path_or_scratch
from tallygrid.sources import filesystem, reports
from tallygrid.sources.tables import read_table
from tallygrid.sources.transactions import FIELDS


def qualifying_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the qualifying transactions that the reports are based on."""
    return rule.qualifying_transactions(
        _read_transaction_records(spark, data_dir)
    ).select(*FIELDS)


def high_value_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions with a total above 600."""
    return rule.high_value_transactions(
        _read_transaction_records(spark, data_dir)
    ).select(*FIELDS)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest high-value transactions in a deterministic order."""
    sort_cols = [F.desc("trans_total"), *FIELDS]
    return reports.preview(high_value_transactions(spark, data_dir), order_by=sort_cols)


def transaction_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each stage of the analysis as a SQL view and return the row count of each."""
    return views.view_sizes(
        views.register_transaction_views(_read_transaction_records(spark, data_dir))[
            "base"
        ]
    )


def item_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all finite totals per item count, including small purchases and refunds."""
    return baskets.item_count_stats(
        versions.clean_totals(_read_transaction_records(spark, data_dir))
    )


def basket_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, mean, minimum and maximum of qualifying totals per item count."""
    return baskets.basket_report(_read_transaction_records(spark, data_dir))


def basket_report_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the basket report per day, with subtotals and a grand total."""
    return baskets.basket_report_by_day(_read_transaction_records(spark, data_dir))


def basket_report_by_customer_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare basket statistics between high-value customers and all other customers."""
    return baskets.basket_report_by_customer_class(
        _read_transaction_records(spark, data_dir)
    )


def basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and upper percentiles per item count (robust to outliers)."""
    return baskets.basket_quantiles(_read_transaction_records(spark, data_dir))


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of all totals per item count, to help tune the thresholds."""
    return baskets.approx_basket_quantiles(_read_transaction_records(spark, data_dir))


def total_by_items_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of qualifying totals on item count."""
    return baskets.total_by_items_fit(_read_transaction_records(spark, data_dir))


def customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count qualifying and high-value transactions per customer."""
    return customers.customer_counts(_read_transaction_records(spark, data_dir))


def high_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-value transactions for each customer with at least one."""
    return customers.high_value_counts(_read_transaction_records(spark, data_dir))


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customers with at least one high-value transaction."""
    high_value_df = rule.drop_null_rows(
        high_value_transactions(spark, data_dir), "cust_id"
    )
    return customers.distinct_customers(high_value_df)


def compare_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-value customers by joining their high-value and qualifying transaction counts."""
    base_counts = customers.qualifying_counts(
        _read_transaction_records(spark, data_dir)
    )
    return customers.compare_customer_counts(
        high_value_counts(spark, data_dir), base_counts
    )


def high_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-value customers with their qualifying and high-value transaction counts."""
    return customers.high_value_customers(_read_transaction_records(spark, data_dir))


def high_value_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-value customers for each combination of thresholds and factor."""
    return customers.high_value_threshold_sweep(
        _read_transaction_records(spark, data_dir)
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by qualifying spend, with their share of the total."""
    return customers.top_customers(_read_transaction_records(spark, data_dir))


def high_value_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each customer gained or lost high-value status."""
    return history.high_value_status_changes(_read_transaction_records(spark, data_dir))


def weekly_high_value_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who enter, stay in and leave the high-value segment each week."""
    return history.weekly_high_value_movement(
        _read_transaction_records(spark, data_dir)
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active customers per day and over the trailing week."""
    return history.approx_active_customers(_read_transaction_records(spark, data_dir))


def description_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per description word to find those linked to high-value purchases."""
    return descriptions.description_word_stats(
        _read_transaction_records(spark, data_dir)
    )


def repeated_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that the reports overcount because of exact duplicates or conflicting versions."""
    return versions.repeated_transaction_ids(_read_transaction_records(spark, data_dir))


def upsert_transactions(
    spark: SparkSession, data_dir: str, loads: int = 3, store: str | None = None
) -> DataFrame:
    """Upsert records in equal-sized batches, in arrival order, and return the latest versions."""
    path = get_path_or_scratch(spark, store)
    filesystem.require_absent(spark, path)
    table = TransactionTable(spark, path)
    batches = stage_loads(
        assign_load_ids(
            _read_transaction_records(spark, data_dir),
            ["arrived_at", "trans_id"],
            loads,
        )
    )
    for batch_number, batch_df in enumerate(batches, 1):
        table.upsert(batch_df, f"load-{batch_number}")
    return table.read()


def _read_transaction_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transaction_records")
