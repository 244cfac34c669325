"""Transaction totals grouped by item count. Null item counts form their own group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallygrid.functions.numbers import is_finite, parse_decimal
from tallygrid.operators.transactions.rule import (
    DEFAULT_RULE,
    ValueRule,
    drop_null_rows,
    qualifying_transactions,
)
from tallygrid.plans.running import running_totals
from tallygrid.plans.scratch import materialize_with_metrics


def item_count_stats(transactions: DataFrame) -> DataFrame:
    """Compute the sum, mean, minimum and maximum of all input totals per item count.

    String totals are parsed where possible for the sum and mean, but compared lexicographically
    to match legacy reports, so ``1000.0`` sorts before ``200``.
    """
    total = F.col("trans_total")
    is_string = isinstance(transactions.schema["trans_total"].dataType, StringType)
    return (
        transactions.withColumn("amount", parse_decimal(total) if is_string else total)
        .groupBy("trans_num_items")
        .agg(
            F.sum("amount").alias("sum_total"),
            F.avg("amount").alias("avg_total"),
            F.min(total).alias("min_total"),
            F.max(total).alias("max_total"),
        )
    )


def basket_report(transactions: DataFrame, rule: ValueRule = DEFAULT_RULE) -> DataFrame:
    """Compute summary statistics of qualifying totals per item count."""
    return item_count_stats(qualifying_transactions(transactions, rule))


def daily_baskets(transactions: DataFrame, rule: ValueRule = DEFAULT_RULE) -> DataFrame:
    """Compute count, sum, min and max of qualifying totals per ``trans_on`` date and item count.

    Reports over longer periods roll up this small aggregate instead of scanning the transactions.
    """
    return (
        drop_null_rows(qualifying_transactions(transactions, rule), "trans_at")
        .groupBy(F.to_date("trans_at").alias("trans_on"), "trans_num_items")
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("trans_total").alias("sum_total"),
            F.min("trans_total").alias("min_total"),
            F.max("trans_total").alias("max_total"),
        )
    )


def basket_report_by_day(
    transactions: DataFrame, rule: ValueRule = DEFAULT_RULE
) -> DataFrame:
    """Build the basket report by date and item count, with subtotals for each and a grand total.

    ``grain`` is ``day_items``, ``day``, ``items`` or ``all``, and distinguishes subtotal rows from
    the group of null item counts.
    """
    grain = F.lit(["day_items", "day", "items", "all"])[F.grouping_id()]
    cube = daily_baskets(transactions, rule).cube("trans_on", "trans_num_items")
    report = cube.agg(grain.alias("grain"), *_build_rollup_aggregates())
    return report.select("grain", *report.drop("grain").columns)


def sliding_basket_report(daily_stats: DataFrame, days: int = 7) -> DataFrame:
    """Roll up :func:`daily_baskets` into ``days``-day sliding windows keyed by ``window_start``."""
    window_starts = F.sequence(F.date_sub("trans_on", days - 1), F.col("trans_on"))
    return (
        daily_stats.withColumn("window_start", F.explode(window_starts))
        .groupBy("window_start", "trans_num_items")
        .agg(*_build_rollup_aggregates())
    )


def basket_report_by_customer_class(
    transactions: DataFrame, rule: ValueRule = DEFAULT_RULE
) -> DataFrame:
    """Build the basket report for each ``customer_class``.

    The classes are ``high_value``, ``other`` and ``unknown`` (null customer ID). Transactions are
    pre-aggregated by customer and item count, so each customer's window partition has one row per
    item count regardless of their transaction volume.
    """
    customer_window = Window.partitionBy("cust_id")
    baskets = (
        transactions.filter(rule.matters())
        .groupBy("cust_id", "trans_num_items")
        .agg(
            *rule.counts(),
            F.sum(F.when(rule.qualifies(), F.col("trans_total"))).alias("spend"),
        )
        .withColumns(
            {
                "customer_base": F.sum("base_count").over(customer_window),
                "customer_high": F.sum("high_count").over(customer_window),
            }
        )
    )
    customer_class = (
        F.when(F.col("cust_id").isNull(), "unknown")
        .when(rule.flags("customer_base", "customer_high"), "high_value")
        .otherwise("other")
    )
    return (
        baskets.filter(F.col("base_count") > 0)
        .groupBy(customer_class.alias("customer_class"), "trans_num_items")
        .agg(
            F.sum("base_count").alias("transaction_count"),
            F.count("cust_id").alias("customer_count"),
            F.sum("spend").alias("sum_total"),
            (F.sum("spend") / F.sum("base_count")).alias("avg_total"),
        )
    )


def basket_quantiles(
    transactions: DataFrame,
    rule: ValueRule = DEFAULT_RULE,
    percents: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute exact percentiles of qualifying totals per item count, as ``p<percent>_total``.

    For ``n`` totals in ascending order, percentile ``p`` is the value at rank ``ceil(p*n/100)``.
    This uses running counts over range partitions because Spark's ``percentile`` would collect all
    of a group's distinct totals in a single task.
    """
    counts = (
        qualifying_transactions(transactions, rule)
        .groupBy("trans_num_items", "trans_total")
        .count()
    )
    ranked = running_totals(
        counts, {"n": F.col("count")}, ["trans_total"], ["trans_num_items"]
    )

    def compute_percentile(percent: int) -> Column:
        reaches_rank = F.col("running_n") * 100 >= F.col("overall_n") * percent
        return F.min(F.when(reaches_rank, F.col("trans_total"))).alias(
            f"p{percent}_total"
        )

    return ranked.groupBy("trans_num_items").agg(
        F.sum("count").alias("transaction_count"), *map(compute_percentile, percents)
    )


def approx_basket_quantiles(
    transactions: DataFrame,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate percentiles of all finite totals per item count, to help choose thresholds.

    Returns one row per item count and ``pct``. Each ``total_estimate`` is one of the group's totals
    and has a relative rank error of at most ``1 / accuracy``.
    """
    estimates = F.percentile_approx(
        "trans_total", [p / 100 for p in percents], accuracy
    )
    pairs = F.arrays_zip(F.lit(list(percents)).alias("pct"), "total_estimate")
    return (
        transactions.filter(is_finite(F.col("trans_total")))
        .groupBy("trans_num_items")
        .agg(F.count("*").alias("transaction_count"), estimates.alias("total_estimate"))
        .select("trans_num_items", "transaction_count", F.inline(pairs))
        .select("trans_num_items", "pct", "transaction_count", "total_estimate")
    )


def total_by_items_fit(
    transactions: DataFrame, rule: ValueRule = DEFAULT_RULE
) -> DataFrame:
    """Fit the least-squares regression ``total = intercept + slope * items`` to qualifying rows.

    Scans the input once and returns one row. With fewer than two distinct item counts the fit is
    undefined, and ``intercept``, ``slope`` and ``rmse`` are null. Residuals are summed per item
    count because subtracting explained variance from total variance would lose precision in the
    presence of an extreme outlier.
    """
    n = F.col("n")
    items = F.col("trans_num_items").cast("double")
    mean = F.col("mean")

    def weighted_avg(value: Column) -> Column:
        return F.sum(n * value) / F.sum(n)

    group_stats = (
        drop_null_rows(qualifying_transactions(transactions, rule), "trans_num_items")
        .groupBy("trans_num_items")
        .agg(
            F.count("*").alias("n"),
            F.avg("trans_total").alias("mean"),
            F.var_pop("trans_total").alias("variance"),
        )
    )
    groups, (n_groups, mean_items, mean_total) = materialize_with_metrics(
        group_stats, F.count(n), weighted_avg(items), weighted_avg(mean)
    )
    fit = dict.fromkeys(("intercept", "slope", "rmse"), F.lit(None).cast("double"))
    if n_groups > 1:
        dx, dy = items - mean_items, mean - mean_total
        slope = groups.agg(weighted_avg(dx * dy) / weighted_avg(dx * dx)).first()[0]
        rmse = F.sqrt(weighted_avg(F.col("variance") + (dy - slope * dx) ** 2))
        fit.update(
            intercept=F.lit(mean_total - slope * mean_items),
            slope=F.lit(slope),
            rmse=rmse,
        )
    count = F.zeroifnull(F.sum(n)).alias("transaction_count")
    return groups.agg(count, *(value.alias(name) for name, value in fit.items()))


def _build_rollup_aggregates() -> list[Column]:
    """Build the aggregate expressions that roll up :func:`daily_baskets` into report statistics."""
    return [
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("sum_total").alias("sum_total"),
        (F.sum("sum_total") / F.sum("transaction_count")).alias("avg_total"),
        F.min("min_total").alias("min_total"),
        F.max("max_total").alias("max_total"),
    ]
