"""Audit and deduplicate transactions that arrive more than once, as duplicates or corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numbers import finite_or_null
from tallygrid.operators.transactions.rule import drop_null_rows
from tallygrid.sources.transactions import FIELDS

# Sort keys for selecting the latest version of a transaction, in order of precedence.
_VERSION_ORDER_COLUMNS = (
    "arrived_at",
    "trans_total",
    "cust_id",
    "trans_num_items",
    "trans_desc",
)


def clean_totals(transactions: DataFrame) -> DataFrame:
    """Replace NaN and infinite totals with null so that all invalid totals compare as equal."""
    return transactions.withColumn("trans_total", finite_or_null(F.col("trans_total")))


def repeated_transaction_ids(transactions: DataFrame) -> DataFrame:
    """Audit duplicate transaction IDs, which the reports count more than once.

    A ``version_count`` of 1 means exact duplicates; a higher count means conflicting values.
    Timestamps are ignored. ``customer_count`` is the number of distinct customers for the ID. Both
    use multi-stage aggregation, so an ID's versions are never collected in a single task.
    """
    versions = (
        clean_totals(drop_null_rows(transactions, "trans_id")).groupBy(*FIELDS).count()
    )
    return (
        versions.groupBy("trans_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("version_count"),
            F.count_distinct("cust_id").alias("customer_count"),
        )
        .filter(F.col("row_count") > 1)
    )


def get_latest_versions(transactions: DataFrame) -> DataFrame:
    """Return the latest record for each ``trans_id``, with its five fields and ``arrived_at``.

    Ties are broken by greatest total, customer ID, item count and description, in that order, with
    nulls lowest. The result is therefore deterministic regardless of input row order.
    """
    latest = transactions.groupBy("trans_id").agg(
        F.max(F.struct(*_VERSION_ORDER_COLUMNS)).alias("winner")
    )
    return latest.select("trans_id", "winner.*").select(*FIELDS, "arrived_at")
