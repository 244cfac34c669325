"""Rules that define qualifying transactions, high-value transactions and high-value customers."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numbers import is_finite


@dataclass(frozen=True)
class ValueRule:
    """Thresholds shared by all transaction reports.

    A transaction qualifies with a finite total of at least ``min_total``, and is high-value with
    a finite total above ``high_total``. A threshold of ``None`` matches every row, including rows
    with a null total. A customer is high-value if they have a qualifying transaction and ``factor``
    times their high-value transaction count exceeds their qualifying transaction count.
    """

    min_total: float | None = 200
    high_total: float | None = 600
    factor: int = 3

    def without_thresholds(self) -> ValueRule:
        """Return the legacy report rule, under which every row qualifies and is high-value."""
        return replace(self, min_total=None, high_total=None)

    def qualifies(self) -> Column:
        if self.min_total is None:
            return F.lit(True)
        return is_finite(F.col("trans_total")) & (
            F.col("trans_total") >= self.min_total
        )

    def is_high(self) -> Column:
        if self.high_total is None:
            return F.lit(True)
        return is_finite(F.col("trans_total")) & (
            F.col("trans_total") > self.high_total
        )

    def matters(self) -> Column:
        """Return a predicate matching transactions that are qualifying or high-value."""
        return self.qualifies() | self.is_high()

    def counts(self) -> list[Column]:
        """Return the ``base_count`` (qualifying) and ``high_count`` (high-value) aggregates."""
        return [
            F.count_if(self.qualifies()).alias("base_count"),
            F.count_if(self.is_high()).alias("high_count"),
        ]

    def flags(
        self, base_col: str = "base_count", high_col: str = "high_count"
    ) -> Column:
        """Return a predicate matching high-value customers based on the given count columns."""
        return (F.col(base_col) > 0) & (F.col(high_col) * self.factor > F.col(base_col))


DEFAULT_RULE = ValueRule()


def qualifying_transactions(
    transactions: DataFrame, rule: ValueRule = DEFAULT_RULE
) -> DataFrame:
    """Return the transactions that meet the minimum total for reporting."""
    return transactions.filter(rule.qualifies())


def high_value_transactions(
    transactions: DataFrame, rule: ValueRule = DEFAULT_RULE
) -> DataFrame:
    """Return the transactions above the high-value threshold."""
    return transactions.filter(rule.is_high())


def drop_null_rows(transactions: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, this allows filter pushdown."""
    for name in columns:
        transactions = transactions.filter(F.col(name).isNotNull())
    return transactions
