"""Streaming job definitions.

Each job takes a streaming DataFrame, an output table ``path`` and an optional trigger interval,
``every``. Without an interval, the job processes all available input and stops.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.grid import DEFAULT_GRID, Grid
from tallygrid.operators.spatial.cells import cell_counts
from tallygrid.operators.spatial.ranking import TOP_CELLS, score_cells, top_cells
from tallygrid.operators.spatial.timeline import daily_cell_counts
from tallygrid.operators.text.counts import word_report
from tallygrid.operators.transactions.baskets import (
    daily_baskets,
    sliding_basket_report,
)
from tallygrid.operators.transactions.customers import customer_counts
from tallygrid.operators.transactions.rule import (
    DEFAULT_RULE,
    ValueRule,
    drop_null_rows,
)
from tallygrid.operators.transactions.versions import clean_totals
from tallygrid.sources.points import ingest_points
from tallygrid.sources.transactions import FIELDS
from tallygrid.streaming.sinks import (
    LiveTable,
    append_to_table,
    publish_to_table,
    upsert_into_table,
)


def stream_hotspots(
    lines: DataFrame,
    path: str,
    grid: Grid = DEFAULT_GRID,
    k: int = TOP_CELLS,
    every: str | None = None,
) -> LiveTable:
    """Publish a hotspot ranking after each micro-batch of point lines, skipping invalid lines.

    The state holds one count per non-empty cell.
    """

    def rank_cells(counts_df: DataFrame) -> DataFrame:
        return top_cells(score_cells(counts_df, grid), k).select(
            "cell_id", "place", "score"
        )

    return publish_to_table(
        cell_counts(ingest_points(lines), grid), rank_cells, path, every
    )


def stream_daily_cell_counts(
    points: DataFrame, path: str, grid: Grid = DEFAULT_GRID, every: str | None = None
) -> LiveTable:
    """Maintain point counts per date and cell. Late rows count towards their event date."""
    return upsert_into_table(
        daily_cell_counts(points, grid), ["seen_on", "cell_id"], path, every
    )


def stream_basket_report(
    transactions: DataFrame,
    path: str,
    rule: ValueRule = DEFAULT_RULE,
    days: int = 7,
    every: str | None = None,
) -> LiveTable:
    """Maintain the item-count report over sliding windows of ``days`` days.

    State is stored per date, so each transaction updates one row instead of one per window.
    """

    def build_report(daily_df: DataFrame) -> DataFrame:
        return sliding_basket_report(daily_df, days)

    return publish_to_table(
        daily_baskets(transactions, rule), build_report, path, every
    )


def stream_high_value_customers(
    transactions: DataFrame,
    path: str,
    rule: ValueRule = DEFAULT_RULE,
    every: str | None = None,
) -> LiveTable:
    """Maintain a table of high-value customers, deleting those who no longer satisfy ``rule``."""
    counts_df = customer_counts(drop_null_rows(transactions, "cust_id"), rule)
    # Customers with no high-value transactions were never in the table and need no update.
    updates_df = counts_df.filter(F.col("high_count") > 0)
    return upsert_into_table(updates_df, ["cust_id"], path, every, keep=rule.flags())


def stream_distinct_transactions(
    transactions: DataFrame, path: str, every: str | None = None
) -> LiveTable:
    """Append transactions deduplicated on all five fields, however late the duplicates arrive.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. A record is new if its earliest and latest batch timestamps are equal.
    """
    batch_time = F.col("batch_time")
    new_records_df = (
        clean_totals(transactions)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*FIELDS)
        .agg((F.min(batch_time) == F.max(batch_time)).alias("is_new"))
        .filter("is_new")
    )
    return append_to_table(new_records_df.select(*FIELDS), path, every)


def stream_word_counts(
    lines: DataFrame, path: str, delimiters: str = " ", every: str | None = None
) -> LiveTable:
    """Maintain token frequencies. Each micro-batch upserts only the tokens it contains."""
    return upsert_into_table(word_report(lines, delimiters), ["word"], path, every)
