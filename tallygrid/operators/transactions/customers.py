"""Identify and rank high-value customers."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.operators.transactions.rule import (
    DEFAULT_RULE,
    ValueRule,
    high_value_transactions,
    drop_null_rows,
    qualifying_transactions,
)
from tallygrid.plans.ranking import top_k
from tallygrid.plans.scratch import materialize


def customer_counts(
    transactions: DataFrame, rule: ValueRule = DEFAULT_RULE
) -> DataFrame:
    """Return ``base_count`` and ``high_count`` for each customer where either is nonzero.

    Null customer IDs form their own group.
    """
    return transactions.filter(rule.matters()).groupBy("cust_id").agg(*rule.counts())


def high_value_customers(
    transactions: DataFrame, rule: ValueRule = DEFAULT_RULE
) -> DataFrame:
    """Return high-value customers and their transaction counts, using one scan and one shuffle."""
    return customer_counts(drop_null_rows(transactions, "cust_id"), rule).filter(
        rule.flags()
    )


def qualifying_counts(
    transactions: DataFrame, rule: ValueRule = DEFAULT_RULE
) -> DataFrame:
    """Return the qualifying ``transaction_count`` per customer, omitting customers with none."""
    return _count_per_customer(qualifying_transactions(transactions, rule))


def high_value_counts(
    transactions: DataFrame, rule: ValueRule = DEFAULT_RULE
) -> DataFrame:
    """Return the high-value ``transaction_count`` per customer, omitting customers with none."""
    return _count_per_customer(high_value_transactions(transactions, rule))


def compare_customer_counts(
    high_counts: DataFrame, base_counts: DataFrame, rule: ValueRule = DEFAULT_RULE
) -> DataFrame:
    """Identify high-value customers by joining two per-customer ``transaction_count`` tables.

    Use this for precomputed counts. For raw transactions, :func:`high_value_customers` returns the
    same rows without a join.
    """
    base_counts = base_counts.select(
        "cust_id", F.col("transaction_count").alias("base_count")
    )
    high_counts = high_counts.select(
        "cust_id", F.col("transaction_count").alias("high_count")
    )
    return base_counts.join(high_counts, "cust_id").filter(rule.flags())


def distinct_customers(df: DataFrame) -> DataFrame:
    """Return the distinct ``cust_id`` values."""
    return df.select("cust_id").distinct()


def top_customers(
    transactions: DataFrame, rule: ValueRule = DEFAULT_RULE, k: int = 100
) -> DataFrame:
    """Return the top ``k`` customers by qualifying ``spend``, rounded to the cent.

    Ties are broken by lowest ID. ``spend_share`` is each customer's fraction of the total spend
    across all customers.
    """
    customers = materialize(
        drop_null_rows(qualifying_transactions(transactions, rule), "cust_id")
        .groupBy("cust_id")
        .agg(F.round(F.sum("trans_total"), 2).alias("spend"), *rule.counts())
    )
    share = F.try_divide("spend", customers.agg(F.sum("spend")).scalar())
    return top_k(customers, k, [F.desc("spend"), "cust_id"]).select(
        "cust_id",
        "place",
        "spend",
        share.alias("spend_share"),
        "base_count",
        "high_count",
    )


def high_value_threshold_sweep(
    transactions: DataFrame,
    min_totals: Sequence[float] = (0, 100, 200, 300),
    high_totals: Sequence[float] = (400, 600, 800, 1000),
    factors: Sequence[int] = (2, 3, 4),
) -> DataFrame:
    """Count qualifying and high-value customers for every combination of rule parameters.

    Each customer gets one count column per threshold, so all combinations share a single scan and
    rows are not duplicated per combination.
    """
    base_cols = {t: f"base_{i}" for i, t in enumerate(min_totals)}
    high_cols = {t: f"high_{i}" for i, t in enumerate(high_totals)}
    customers = (
        drop_null_rows(transactions, "cust_id")
        .filter(ValueRule(min(base_cols), min(high_cols)).matters())
        .groupBy("cust_id")
        .agg(
            *(
                F.count_if(ValueRule(min_total=t).qualifies()).alias(base_cols[t])
                for t in base_cols
            ),
            *(
                F.count_if(ValueRule(high_total=t).is_high()).alias(high_cols[t])
                for t in high_cols
            ),
        )
    )

    def evaluate(rule: ValueRule) -> Column:
        base_col = base_cols[rule.min_total]
        high_col = high_cols[rule.high_total]
        return F.struct(
            F.lit(rule.min_total).alias("min_total"),
            F.lit(rule.high_total).alias("high_total"),
            F.lit(rule.factor).alias("factor"),
            F.count_if(F.col(base_col) > 0).alias("base_customers"),
            F.count_if(rule.flags(base_col, high_col)).alias("flagged_customers"),
        )

    results = F.array(
        *(evaluate(ValueRule(*p)) for p in product(base_cols, high_cols, factors))
    )
    return customers.agg(results.alias("outcomes")).select(F.inline("outcomes"))


def _count_per_customer(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy("cust_id").agg(F.count("*").alias("transaction_count"))
