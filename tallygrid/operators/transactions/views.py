"""SQL views for each stage of the transaction analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.operators.transactions.baskets import basket_report
from tallygrid.operators.transactions.customers import (
    high_value_counts,
    high_value_customers,
    qualifying_counts,
)
from tallygrid.operators.transactions.rule import (
    DEFAULT_RULE,
    ValueRule,
    high_value_transactions,
    qualifying_transactions,
)


def register_transaction_views(
    transactions: DataFrame, rule: ValueRule = DEFAULT_RULE
) -> dict[str, DataFrame]:
    """Register each stage as a session-scoped temporary view and return the DataFrames by name.

    ``base`` is the input. ``T1`` holds its qualifying rows, ``T2`` their statistics per item count
    and ``T3`` their count per customer. ``T4`` holds the high-value rows and ``T5`` their count per
    customer. ``T6`` lists the high-value customers.
    """
    views = {
        "base": transactions,
        "T1": qualifying_transactions(transactions, rule),
        "T2": basket_report(transactions, rule),
        "T3": qualifying_counts(transactions, rule),
        "T4": high_value_transactions(transactions, rule),
        "T5": high_value_counts(transactions, rule),
        "T6": high_value_customers(transactions, rule).select("cust_id"),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def view_sizes(transactions: DataFrame, rule: ValueRule = DEFAULT_RULE) -> DataFrame:
    """Return the ``row_count`` for each ``view_name``, using two scans instead of one per view."""
    customers = transactions.groupBy("cust_id").agg(
        F.count("*").alias("rows"), *rule.counts()
    )
    sizes = customers.agg(
        F.sum("rows").alias("base"),
        F.sum("base_count").alias("T1"),
        F.count_if(F.col("base_count") > 0).alias("T3"),
        F.sum("high_count").alias("T4"),
        F.count_if(F.col("high_count") > 0).alias("T5"),
        F.count_if(F.col("cust_id").isNotNull() & rule.flags()).alias("T6"),
    )
    basket_report_size = basket_report(transactions, rule).agg(
        F.lit("T2"), F.count("*")
    )
    return (
        sizes.fillna(0)
        .unpivot([], None, "view_name", "row_count")
        .union(basket_report_size)
    )
