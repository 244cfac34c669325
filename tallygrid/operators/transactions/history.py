"""Customer activity over time. Transactions with a null customer ID or timestamp are skipped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.operators.transactions.rule import (
    DEFAULT_RULE,
    ValueRule,
    drop_null_rows,
    qualifying_transactions,
)
from tallygrid.plans.running import running_totals
from tallygrid.plans.scratch import materialize


def high_value_status_changes(
    transactions: DataFrame, rule: ValueRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row for each time a customer gains or loses high-value status.

    Customers start unflagged, and transactions with the same timestamp are applied together. Each
    row has the customer's ``change_no``, the ``changed_on`` date, the new ``flagged`` value and the
    cumulative counts. Long customer histories are distributed across multiple tasks.
    """
    per_timestamp = (
        drop_null_rows(transactions, "cust_id", "trans_at")
        .filter(rule.matters())
        .groupBy("cust_id", "trans_at")
        .agg(*rule.counts())
    )
    counts = {"base": F.col("base_count"), "high": F.col("high_count")}
    changes = materialize(
        running_totals(per_timestamp, counts, order=["trans_at"], by=["cust_id"])
        .withColumns(
            {
                f"earlier_{n}": F.col(f"running_{n}") - count
                for n, count in counts.items()
            }
        )
        .withColumn("flagged", rule.flags("running_base", "running_high"))
        .filter(F.col("flagged") != rule.flags("earlier_base", "earlier_high"))
        .select("cust_id", "trans_at", "flagged", "running_base", "running_high")
    )
    numbered = running_totals(
        changes, {"changes": F.lit(1)}, order=["trans_at"], by=["cust_id"]
    )
    return numbered.select(
        "cust_id",
        F.col("running_changes").cast("int").alias("change_no"),
        F.to_date("trans_at").alias("changed_on"),
        "flagged",
        F.col("running_base").alias("base_count"),
        F.col("running_high").alias("high_count"),
    )


def weekly_high_value_movement(
    transactions: DataFrame, rule: ValueRule = DEFAULT_RULE
) -> DataFrame:
    """Count the customers who entered, stayed in or left the high-value segment each week.

    Status is evaluated independently for each Monday-to-Sunday week and compared with the previous
    calendar week. Returns one row per ``week_start`` with a qualifying transaction. A high-value
    customer who stops buying counts as having left.
    """
    day = F.to_date("trans_at")
    weekly_counts = (
        drop_null_rows(transactions, "cust_id", "trans_at")
        .filter(rule.matters())
        .groupBy("cust_id", F.date_sub(day, F.weekday(day)).alias("week_start"))
        .agg(*rule.counts())
    )
    # Emit each flagged row for both its own week and the next. Unflagged rows only indicate
    # activity, so their customer ID is nulled to aggregate them by week before the shuffle.
    is_flagged = rule.flags()
    is_next_week = F.col("days_later") > 0
    offsets = F.when(is_flagged, F.lit([0, 7])).otherwise(F.lit([0]))
    weekly_status = (
        weekly_counts.withColumn("days_later", F.explode(offsets))
        .groupBy(
            F.when(is_flagged, F.col("cust_id")),
            F.date_add("week_start", "days_later").alias("week_start"),
        )
        .agg(
            F.bool_or(~is_next_week & (F.col("base_count") > 0)).alias("active"),
            F.bool_or(~is_next_week & is_flagged).alias("now"),
            F.bool_or(is_next_week).alias("before"),
        )
    )
    is_high_value = F.col("now")
    was_high_value = F.col("before")
    return (
        weekly_status.groupBy("week_start")
        .agg(
            F.bool_or("active").alias("active"),
            F.count_if(is_high_value & ~was_high_value).alias("entered_count"),
            F.count_if(is_high_value & was_high_value).alias("stayed_count"),
            F.count_if(~is_high_value & was_high_value).alias("left_count"),
        )
        .filter("active")
        .drop("active")
    )


def approx_active_customers(
    transactions: DataFrame, rule: ValueRule = DEFAULT_RULE, sketch_bits: int = 14
) -> DataFrame:
    """Estimate the distinct customers with qualifying purchases per date and trailing week.

    Each date gets one HyperLogLog sketch of ``2**sketch_bits`` buckets (0.8% standard error by
    default). Weekly estimates merge seven daily sketches, so customer IDs are never shuffled.
    """
    daily_sketches = (
        drop_null_rows(
            qualifying_transactions(transactions, rule), "cust_id", "trans_at"
        )
        .groupBy(F.to_date("trans_at").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("cust_id", sketch_bits).alias("sketch"),
        )
    )

    def get_same_day_value(value: Column) -> Column:
        return F.max(F.when(F.col("days_later") == 0, value))

    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(6)))
        )
        .groupBy(F.date_add("day", "days_later").alias("trans_on"))
        .agg(
            get_same_day_value(F.col("rows")).alias("transaction_count"),
            get_same_day_value(F.hll_sketch_estimate("sketch")).alias("day_customers"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_customers"),
        )
        .filter(F.col("transaction_count").isNotNull())
    )
